WITH starts AS (
    SELECT *,
           epoch_us(start_time) - lag(epoch_us(start_time)) OVER (PARTITION BY instance_id ORDER BY start_time) AS gap
    FROM (SELECT DISTINCT instance_id, execution_id, start_time FROM etl_executions WHERE start_time IS NOT NULL)
)
SELECT instance_id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS starts
FROM (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY instance_id ORDER BY start_time) AS pauses FROM starts)
GROUP BY instance_id, pauses
