SELECT instance_id, run_id, line_no, logged_at, m.label AS label, nullif(m.db, '') AS database_name,
       nullif(m.sch, '') AS schema_name, m.report AS report,
       CASE m.outcome[1:2] WHEN 'OK' THEN 'success' WHEN 'ER' THEN 'failure' ELSE 'start' END AS event,
       try_cast(m.n AS BIGINT) AS row_count, m.x AS megabytes, m.y AS seconds, m.error AS message,
       regexp_matches(lower(m.error),
           'permission was denied|does not have permission|login failed|cannot open database|access denied') AS denied,
       lower(rtrim(m.db, ' ')) AS folded_database, lower(rtrim(m.sch, ' ')) AS folded_schema
FROM (
    SELECT *, regexp_extract(message,
        '(?s)^\[((?:\[([^\[\]]+)\](?:\.\[([^\[\]]+)\])? )?([^\[\]]+))\] '
        || '(ejecutando\.\.\.|OK \((\d+) filas, (\d+(?:\.\d+)?) MB, (\d+(?:\.\d+)?)s\)|ERROR: (.*))$',
        ['label', 'db', 'sch', 'report', 'outcome', 'n', 'x', 'y', 'error']) AS m
    FROM log_lines)
JOIN report_levels r ON r.report = m.report AND r.level = (m.db <> '')::INT + (m.sch <> '')::INT
