SELECT instance_id, run_id, line_no, database_name, schema_name, report,
       if(denied, 'permission_denied', 'error') AS failure_class, message
FROM extract_lines
WHERE event = 'failure'
UNION ALL
SELECT instance_id, run_id, line_no, regexp_extract(message, '(?s)''(.*?)'' omitida', 1), NULL, NULL,
       'database_skipped', NULL
FROM log_lines
WHERE message LIKE '[ACCESO DENEGADO] BD ''%'' omitida%'
