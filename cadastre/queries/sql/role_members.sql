SELECT e.*, r.name AS role_name, m.name AS member_name, m.type_desc AS member_type
FROM (
    SELECT instance_id, database_id, database_name, unnest(role_members, recursive := true) FROM collected_databases) e
JOIN known_principals r
  ON r.instance_id = e.instance_id AND r.database_id = e.database_id AND r.principal_id = e.role_principal_id
JOIN known_principals m
  ON m.instance_id = e.instance_id AND m.database_id = e.database_id AND m.principal_id = e.member_principal_id
