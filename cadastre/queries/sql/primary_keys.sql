SELECT instance_id, database_id, database_name, schema_name, object_id, t.name AS table_name, index_name AS pk_name,
       index_column_id, c.name AS column_name, key_ordinal AS position
FROM scoped_objects t
JOIN index_entries USING (instance_id, database_id, object_id)
JOIN db_columns c USING (instance_id, database_id, object_id, column_id)
WHERE is_primary_key
