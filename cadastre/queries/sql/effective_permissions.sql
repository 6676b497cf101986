WITH RECURSIVE principal AS (
  SELECT instance_id, database_id, unnest(principals, recursive := true) FROM collected_databases
), membership AS (
  SELECT m.* FROM (SELECT instance_id, database_id, unnest(role_members, recursive := true) FROM collected_databases) m
  SEMI JOIN principal r ON (r.instance_id, r.database_id, r.principal_id) = (m.instance_id, m.database_id, role_principal_id)
), holder AS (
  SELECT instance_id, database_id, principal_id, principal_id AS grantee_principal_id FROM principal
  UNION
  SELECT instance_id, database_id, principal_id, role_principal_id
  FROM holder JOIN membership USING (instance_id, database_id) WHERE member_principal_id = grantee_principal_id
), grantee AS (
  SELECT * FROM holder
  UNION
  SELECT instance_id, database_id, p.principal_id, everyone.principal_id
  FROM principal p JOIN principal everyone USING (instance_id, database_id) WHERE lower(rtrim(everyone.name)) = 'public'
), entry AS (
  SELECT instance_id, database_id, unnest(permissions, recursive := true) FROM collected_databases
)
SELECT instance_id, database_id, principal_id, o.object_id, lower(rtrim(e.permission_name)) AS permission_name,
       p.name AS principal_name, o.schema_name, o.name AS object_name,
       bool_and(lower(rtrim(state_desc)) <> 'deny') AS allowed, bool_or(grantee_principal_id = principal_id) AS is_direct
FROM principal p
JOIN grantee USING (instance_id, database_id, principal_id)
JOIN entry e USING (instance_id, database_id, grantee_principal_id)
JOIN scoped_objects o USING (instance_id, database_id)
WHERE lower(rtrim(p.type)) IN ('s', 'u', 'g')
  AND lower(rtrim(state_desc)) IN ('grant', 'grant_with_grant_option', 'deny')
  AND CASE lower(rtrim(class_desc))
        WHEN 'object_or_column' THEN major_id = o.object_id WHEN 'schema' THEN major_id = o.schema_id WHEN 'database' THEN true
      END
  AND CASE WHEN lower(rtrim(o.type)) IN ('u', 'v', 'if', 'tf')
             THEN lower(rtrim(e.permission_name)) IN ('select', 'insert', 'update', 'delete')
           WHEN lower(rtrim(o.type)) IN ('p', 'fn') THEN lower(rtrim(e.permission_name)) = 'execute'
      END
GROUP BY ALL
