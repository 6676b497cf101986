SELECT instance_id, date_trunc('hour', logged_at) AS hour_start, count(*) FILTER (event = 'success') AS succeeded,
       count(*) FILTER (event = 'failure') AS failed, count(*) FILTER (denied) AS denied,
       coalesce(sum(row_count), 0)::BIGINT AS rows_extracted
FROM extract_lines
WHERE event <> 'start'
GROUP BY ALL
