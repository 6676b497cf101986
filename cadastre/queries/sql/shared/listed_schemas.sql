SELECT l.*, s.schema_id
FROM (
    SELECT instance_id, database_id, database_name, unnest(['dbo', 'ETL', 'staging', 'guest']) AS schema_name
    FROM collected_databases) l
LEFT JOIN stored_schemas s
  ON s.instance_id = l.instance_id AND s.database_id = l.database_id
 AND lower(rtrim(s.schema_name, ' ')) = lower(l.schema_name)
