SELECT instance_id, database_id, database_name, schema_name, object_id, t.name AS table_name, index_id,
       i.name AS index_name, i.type_desc, is_unique, is_primary_key, filter_definition, key_columns, included_columns
FROM scoped_objects t
JOIN db_indexes i USING (instance_id, database_id, object_id)
LEFT JOIN (
    SELECT instance_id, database_id, object_id, index_id,
           string_agg(name, ', ' ORDER BY key_ordinal NULLS FIRST, index_column_id)
               FILTER (NOT is_included_column) AS key_columns,
           string_agg(name, ', ' ORDER BY key_ordinal NULLS FIRST, index_column_id)
               FILTER (is_included_column) AS included_columns
    FROM index_entries
    JOIN db_columns USING (instance_id, database_id, object_id, column_id)
    GROUP BY ALL) USING (instance_id, database_id, object_id, index_id)
WHERE i.name IS NOT NULL AND object_id > 100
