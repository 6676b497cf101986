SELECT o.* REPLACE (s.schema_name AS schema_name), s.database_name
FROM typed_objects o
JOIN collected_schemas s USING (instance_id, database_id, schema_id)
