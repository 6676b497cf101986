SELECT k.instance_id, k.database_id, k.object_id, k.name AS fk_name, t.schema_name, t.name AS child_table,
       len(k.fk_columns)::INT AS key_columns,
       (SELECT sum(row_count)::BIGINT FROM table_partitions p
        WHERE p.instance_id = t.instance_id AND p.database_id = t.database_id AND p.object_id = t.object_id
       ) AS child_rows
FROM typed_objects k
JOIN scoped_objects t
  ON t.instance_id = k.instance_id AND t.database_id = k.database_id AND t.object_id = k.parent_object_id
WHERE k.kind = 'F' AND len(k.fk_columns) > 0 AND NOT EXISTS (
    SELECT 1 FROM db_indexes i
    WHERE i.instance_id = t.instance_id AND i.database_id = t.database_id AND i.object_id = t.object_id
      AND i.filter_definition IS NULL
      AND list_sort([e.column_id FOR e IN i.index_columns IF e.key_ordinal BETWEEN 1 AND len(k.fk_columns)])
        = list_sort([e.parent_column_id FOR e IN k.fk_columns]))
