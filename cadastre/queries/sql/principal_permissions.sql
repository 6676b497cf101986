SELECT p.instance_id, p.database_id, p.database_name, p.name AS principal, p.type_desc AS principal_type,
       g.permission_name, g.state_desc AS permission_state, g.class_desc, o.schema_name AS obj_schema,
       o.name AS obj_name
FROM known_principals p
LEFT JOIN (SELECT instance_id, database_id, unnest(permissions, recursive := true) FROM sql_databases) g
  ON g.instance_id = p.instance_id AND g.database_id = p.database_id AND g.grantee_principal_id = p.principal_id
LEFT JOIN typed_objects o
  ON o.instance_id = p.instance_id AND o.database_id = p.database_id AND o.object_id = g.major_id
WHERE p.is_reported
