SELECT *, lower(rtrim(database_name, ' ')) AS folded_database, lower(rtrim(schema_name, ' ')) AS folded_schema
FROM (
    SELECT 0 AS level, instance_id, '' AS database_name, '' AS schema_name FROM sql_instances
    UNION ALL SELECT 1, instance_id, database_name, '' FROM collected_databases
    UNION ALL SELECT 2, instance_id, database_name, schema_name FROM collected_schemas)
