SELECT instance_id, database_id, database_name, schema_name, object_id, name AS table_name,
       coalesce(partition_number, 0) AS partition_number, row_count, 'SIN PK - RIESGO CDC' AS alert
FROM scoped_objects
LEFT JOIN table_partitions USING (instance_id, database_id, object_id)
ANTI JOIN (SELECT * FROM db_indexes WHERE is_primary_key) USING (instance_id, database_id, object_id)
WHERE kind = 'U'
