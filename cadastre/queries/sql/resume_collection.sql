SELECT instance_id, p.database_name, p.schema_name, report,
       CASE WHEN bool_or(event = 'failure') THEN 'failed'
            WHEN bool_or(event = 'start') THEN 'interrupted'
            ELSE 'not_started' END AS reason
FROM collected_places p
JOIN report_levels USING (level)
LEFT JOIN (
    SELECT * FROM extract_lines e
    WHERE run_id = (SELECT max(run_id) FROM run_log l WHERE l.instance_id = e.instance_id)
) USING (instance_id, folded_database, folded_schema, report)
GROUP BY ALL
HAVING count(*) FILTER (event = 'success') = 0
