SELECT instance_id, database_id, database_name, schema_name, object_id, name AS object_name, modify_date, is_ms_shipped,
       definition
           .regexp_replace('(password|pwd)[\s\v]*=[\s\v]*[^;"\r\n]+', '\1=***REDACTED***', 'gi')
           .regexp_replace('(password|pwd)="[^"]*"', '\1="***REDACTED***"', 'gi')
           .regexp_replace('(token|apikey|secret|api_key)[\s\v]*=[\s\v]*[^\s\v]+', '\1=***REDACTED***', 'gi')
           AS definition
FROM scoped_objects
WHERE kind IN ('V', 'P', 'FN', 'IF', 'TF', 'TR')
