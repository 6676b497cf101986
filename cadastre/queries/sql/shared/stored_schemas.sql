SELECT instance_id, database_id, s.schema_id, s.name AS schema_name
FROM (SELECT instance_id, database_id, unnest(schemas) AS s FROM sql_databases)
