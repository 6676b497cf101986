SELECT instance_id, database_id, d.database_name, coalesce(s.schema_name, '') AS schema_name
FROM collected_databases d
LEFT JOIN collected_schemas s USING (instance_id, database_id)
