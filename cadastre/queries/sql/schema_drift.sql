WITH copies AS (
    SELECT *, min(id) OVER (PARTITION BY database_name, schema_name, table_name) AS baseline
    FROM (
        SELECT [instance_id, database_id, object_id] AS id, lower(rtrim(database_name, ' ')) AS database_name,
               lower(rtrim(schema_name, ' ')) AS schema_name, lower(rtrim(name, ' ')) AS table_name
        FROM scoped_objects
        WHERE kind = 'U')
), shapes AS (
    SELECT [instance_id, database_id, object_id] AS id, lower(rtrim(c.name, ' ')) AS column_name,
           json_array(c.max_length, c.precision, c.scale, c.is_nullable, lower(rtrim(y.name, ' ')))::VARCHAR AS shape
    FROM db_columns c
    LEFT JOIN stored_types y USING (instance_id, database_id, user_type_id)
), sides AS (
    SELECT c.*, column_name, shape AS found, NULL AS wanted FROM copies c JOIN shapes s ON s.id = c.id
    UNION ALL
    SELECT c.*, column_name, NULL, shape FROM copies c JOIN shapes s ON s.id = c.baseline
)
SELECT id[1] AS instance_id, id[2] AS database_id, id[3] AS object_id, database_name, schema_name, table_name,
       column_name, baseline[1] AS baseline_instance_id,
       CASE WHEN max(wanted) IS NULL THEN 'added' WHEN max(found) IS NULL THEN 'missing' ELSE 'changed' END AS change
FROM sides
GROUP BY ALL
HAVING max(found) IS DISTINCT FROM max(wanted)
