SELECT t.instance_id, t.database_id, t.database_name, t.schema_name, t.object_id, t.name AS table_name, t.create_date,
       t.modify_date, coalesce(p.partition_number, 0) AS partition_number, p.row_count, c.column_id,
       c.name AS column_name, y.name AS data_type, c.max_length, c.precision, c.scale, c.is_nullable, c.is_identity,
       d.definition AS default_value,
       [e.value FOR e IN t.properties
           IF e.class = 1 AND e.minor_id = c.column_id AND lower(rtrim(e.name, ' ')) = 'ms_description'
       ][1] AS column_description
FROM scoped_objects t
JOIN db_columns c USING (instance_id, database_id, object_id)
JOIN stored_types y USING (instance_id, database_id, user_type_id)
LEFT JOIN table_partitions p USING (instance_id, database_id, object_id)
LEFT JOIN (SELECT * FROM typed_objects WHERE kind = 'D') d
  ON d.instance_id = c.instance_id AND d.database_id = c.database_id AND d.object_id = c.default_object_id
WHERE t.kind = 'U'
