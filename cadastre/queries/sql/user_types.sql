SELECT t.instance_id, t.database_id, database_name, schema_name, t.user_type_id, t.name AS type_name,
       b.name AS base_type, t.max_length, t.precision, t.scale, t.is_nullable, t.is_table_type
FROM stored_types t
JOIN collected_schemas USING (instance_id, database_id, schema_id)
LEFT JOIN stored_types b
  ON b.instance_id = t.instance_id AND b.database_id = t.database_id AND b.user_type_id = t.system_type_id
WHERE t.is_user_defined
