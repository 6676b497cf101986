-- Each compared field is held as text, in the order of its name.
WITH fields AS (
    SELECT 'db_objects' AS view_name, ['definition', 'name', 'schema_id', 'type'] AS names
    UNION ALL
    SELECT 'db_columns',
           ['default_object_id', 'is_identity', 'is_nullable', 'max_length', 'name', 'precision', 'scale', 'user_type_id']
), before AS (
    SELECT 'db_objects' AS view_name, instance_id, database_id, object_id, 0::BIGINT AS column_id, name,
           [definition, name, schema_id::VARCHAR, type] AS state
    FROM db_objects
    UNION ALL
    SELECT 'db_columns', instance_id, database_id, object_id, column_id, name,
           [default_object_id::VARCHAR, is_identity::VARCHAR, is_nullable::VARCHAR, max_length::VARCHAR, name,
            "precision"::VARCHAR, scale::VARCHAR, user_type_id::VARCHAR]
    FROM db_columns
), after AS (
    SELECT view_name, instance_id, database_id, (j ->> 'object_id')::BIGINT AS object_id,
           if(view_name = 'db_columns', try_cast(j ->> 'column_id' AS BIGINT), 0) AS column_id, j ->> 'name' AS name,
           [if(json_type(j, '$.' || n) != CASE n WHEN 'definition' THEN 'VARCHAR' WHEN 'is_nullable' THEN 'BOOLEAN' END,
               NULL, json_extract_string(j, '$.' || n)) FOR n IN names] AS state
    FROM reply_entries JOIN fields USING (view_name)
    WHERE is_sound
    QUALIFY row_number() OVER (
        PARTITION BY view_name, instance_id, database_id, object_id, column_id ORDER BY packet_no DESC, position DESC) = 1
)
SELECT view_name AS relation, instance_id, database_id, object_id, column_id,
       CASE WHEN b.state IS NULL THEN 'added' WHEN a.state IS NULL THEN 'dropped' ELSE 'altered' END AS change,
       coalesce(a.name, b.name) AS name,
       if(change = 'altered', array_to_string(
           [names[i] FOR i IN range(1, len(names) + 1) IF a.state[i] IS DISTINCT FROM b.state[i]], ','), ''
       ) AS changed_fields
FROM before b
FULL JOIN after a USING (view_name, instance_id, database_id, object_id, column_id)
JOIN land_live_catalog USING (view_name, instance_id, database_id)
JOIN fields USING (view_name)
WHERE status = 'ok' AND a.state IS DISTINCT FROM b.state AND (a.state IS NOT NULL OR rows_rejected = 0)
