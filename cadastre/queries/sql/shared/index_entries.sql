SELECT instance_id, database_id, object_id, index_id, name AS index_name, is_primary_key,
       unnest(index_columns, recursive := true)
FROM db_indexes
