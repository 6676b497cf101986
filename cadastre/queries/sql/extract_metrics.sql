SELECT instance_id, run_id, line_no, logged_at, database_name, schema_name, report, row_count,
       try_cast(megabytes AS DOUBLE) AS size_mb, try_cast(seconds AS DOUBLE) AS elapsed_s
FROM extract_lines
WHERE event = 'success'
