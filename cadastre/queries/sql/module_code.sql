SELECT instance_id, database_id, database_name, schema_name, object_id,
       CASE kind WHEN 'P' THEN 'procedure_code' WHEN 'V' THEN 'view_code' ELSE 'function_code' END AS report,
       name AS object_name, type_desc, create_date, modify_date, definition
FROM scoped_objects
WHERE kind IN ('P', 'FN', 'IF', 'TF', 'V')
