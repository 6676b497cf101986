SELECT DISTINCT instance_id, database_id, database_name, schema_id, schema_name
FROM typed_objects
JOIN collected_databases USING (instance_id, database_id)
WHERE kind IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TR')
  AND lower(rtrim(schema_name, ' ')) NOT IN (
      'sys', 'information_schema', 'guest', 'db_owner', 'db_accessadmin', 'db_securityadmin', 'db_ddladmin',
      'db_backupoperator', 'db_datareader', 'db_datawriter', 'db_denydatareader', 'db_denydatawriter')
