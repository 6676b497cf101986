WITH successes AS (
    SELECT * FROM extract_lines WHERE event = 'success'
), gaps AS (
    SELECT r.instance_id, r.run_id,
           2 - (SELECT count(DISTINCT report) FROM successes s
                WHERE s.instance_id = r.instance_id AND s.run_id = r.run_id
                  AND report IN ('Server Config', 'Database Summary')) AS missing_files,
           (SELECT count(*) FROM collected_places p
            WHERE p.instance_id = r.instance_id AND level = 1 AND NOT EXISTS (
                SELECT 1 FROM successes s
                WHERE s.instance_id = r.instance_id AND s.run_id = r.run_id
                  AND s.folded_database = p.folded_database)) AS missing_databases,
           (SELECT count(*) FROM collected_places p
            WHERE p.instance_id = r.instance_id AND level = 2 AND NOT EXISTS (
                SELECT 1 FROM successes s
                WHERE s.instance_id = r.instance_id AND s.run_id = r.run_id
                  AND s.folded_database = p.folded_database AND s.folded_schema = p.folded_schema)) AS missing_schemas,
           EXISTS (SELECT 1 FROM log_lines l
                   WHERE l.instance_id = r.instance_id AND l.run_id = r.run_id
                     AND starts_with(message, 'RECOLECCION COMPLETADA')) AS finished
    FROM (SELECT DISTINCT instance_id, run_id FROM run_log) r
)
SELECT *, missing_files = 0 AND missing_databases = 0 AS passed FROM gaps
