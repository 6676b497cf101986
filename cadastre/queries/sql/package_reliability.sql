SELECT instance_id, lower(rtrim(folder_name, ' ')) AS folder_name, lower(rtrim(project_name, ' ')) AS project_name,
       lower(rtrim(package_name, ' ')) AS package_name, count(*) AS executions,
       count(*) FILTER (status = 7) AS succeeded, count(*) FILTER (status IN (4, 6)) AS failed,
       failed / nullif(succeeded + failed, 0) AS failure_rate,
       list_max([length(streak) FOR streak IN string_split(string_agg(
           CASE WHEN status = 7 THEN ' ' WHEN status IN (4, 6) THEN 'x' ELSE '' END, ''
           ORDER BY start_time NULLS FIRST, execution_id), ' ')]) AS longest_failure_streak,
       sum(duration_seconds) FILTER (status = 7 AND duration_seconds >= 0)
           / count(*) FILTER (status = 7 AND duration_seconds >= 0) AS mean_seconds,
       max(start_time) AS last_start
FROM latest_polls
GROUP BY 1, 2, 3, 4
