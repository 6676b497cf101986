SELECT DISTINCT instance_id, run_id, line_no, try_strptime(line[2:20], '%Y-%m-%d %H:%M:%S') AS logged_at,
       regexp_extract(line, '(?s)^.{22}\[[A-Z]+\] +(.*)$', 1) AS message
FROM run_log
WHERE regexp_matches(line, '^\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\] \[[A-Z]+\] ') AND logged_at IS NOT NULL
