SELECT o.*, upper(rtrim(o.type, ' ')) AS kind, s.schema_name
FROM db_objects o
LEFT JOIN stored_schemas s USING (instance_id, database_id, schema_id)
