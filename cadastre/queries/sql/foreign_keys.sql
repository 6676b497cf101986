SELECT k.instance_id, k.database_id, t.database_name, t.schema_name, t.name AS child_table, k.object_id,
       k.name AS fk_name, k.constraint_column_id AS position, a.name AS fk_column, p.schema_name AS parent_schema,
       p.name AS parent_table, b.name AS parent_column, k.delete_action, k.update_action, k.is_disabled
FROM (SELECT *, unnest(fk_columns, recursive := true) FROM typed_objects WHERE kind = 'F') k
JOIN scoped_objects t
  ON t.instance_id = k.instance_id AND t.database_id = k.database_id AND t.object_id = k.parent_object_id
JOIN db_columns a
  ON a.instance_id = k.instance_id AND a.database_id = k.database_id
 AND a.object_id = k.parent_object_id AND a.column_id = k.parent_column_id
JOIN db_columns b
  ON b.instance_id = k.instance_id AND b.database_id = k.database_id
 AND b.object_id = k.referenced_object_id AND b.column_id = k.referenced_column_id
LEFT JOIN typed_objects p
  ON p.instance_id = k.instance_id AND p.database_id = k.database_id AND p.object_id = k.referenced_object_id
