WITH spans AS (
    SELECT instance_id, start_time AT TIME ZONE 'UTC' AS began, end_time AT TIME ZONE 'UTC' AS ended
    FROM latest_polls
    WHERE end_time > start_time
), loads AS (
    SELECT m.instance_id, moment, count(*) AS running, count(*) FILTER (began = moment) AS started
    FROM (SELECT DISTINCT instance_id, unnest([began, began::DATE::TIMESTAMP]) AS moment FROM spans) m
    JOIN spans s ON s.instance_id = m.instance_id AND began <= moment AND moment < ended
    GROUP BY ALL
)
SELECT instance_id, moment::DATE AS run_date, sum(started)::BIGINT AS started, max(running) AS peak_running,
       first(moment ORDER BY running DESC, moment) AT TIME ZONE 'UTC' AS peak_at
FROM loads
GROUP BY ALL
