SELECT DISTINCT s.instance_id, s.database_id, s.database_name, s.schema_name, a.schema_name AS referencing_schema,
       a.name AS referencing_object, d.referencing_minor_id,
       coalesce(d.referenced_schema_name, b.schema_name) AS referenced_schema,
       coalesce(d.referenced_entity_name, b.name) AS referenced_object,
       d.referenced_server_name, d.referenced_database_name
FROM db_dependencies d
JOIN collected_schemas s ON s.instance_id = d.instance_id AND s.database_id = d.database_id
LEFT JOIN typed_objects a
  ON a.instance_id = d.instance_id AND a.database_id = d.database_id AND a.object_id = d.referencing_id
LEFT JOIN typed_objects b
  ON b.instance_id = d.instance_id AND b.database_id = d.database_id AND b.object_id = d.referenced_id
WHERE a.schema_id = s.schema_id OR lower(rtrim(d.referenced_schema_name, ' ')) = lower(rtrim(s.schema_name, ' '))
