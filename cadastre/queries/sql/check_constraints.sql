SELECT t.instance_id, t.database_id, t.database_name, t.schema_name, t.name AS table_name, c.object_id,
       c.name AS constraint_name, c.definition, c.is_disabled
FROM typed_objects c
JOIN scoped_objects t
  ON t.instance_id = c.instance_id AND t.database_id = c.database_id AND t.object_id = c.parent_object_id
WHERE c.kind = 'C'
