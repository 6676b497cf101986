WITH decisive AS (
    SELECT instance_id, database_id, view_name, error, coalesce(elapsed_ms > 600000, false) AS is_late
    FROM catalog_replies
    QUALIFY row_number() OVER (
        PARTITION BY instance_id, database_id, view_name ORDER BY (is_late OR error IS NOT NULL) DESC, packet_no) = 1
), answered AS (
    SELECT *, CASE
        WHEN is_late THEN 'timeout'
        WHEN error IS NULL THEN 'ok'
        WHEN regexp_matches(lower(error),
            'permission was denied|does not have permission|login failed|cannot open database|access denied')
            THEN 'permission_denied'
        ELSE 'error' END AS outcome
    FROM decisive
), online AS (
    SELECT DISTINCT instance_id, try_cast(j ->> 'database_id' AS BIGINT) AS database_id, true AS is_listed
    FROM reply_entries JOIN answered USING (instance_id, database_id, view_name)
    WHERE view_name = 'sql_databases' AND outcome = 'ok' AND is_sound AND lower(rtrim(j ->> 'state_desc', ' ')) = 'online'
), opened AS (
    SELECT instance_id, database_id, true AS is_open FROM answered WHERE view_name = 'schemas' AND outcome = 'ok'
), judged AS (
    SELECT *, if(
        view_name IN ('sql_instances', 'servers', 'logins', 'environments', 'variables', 'sql_databases', 'files',
                      'agent_jobs', 'steps', 'schedules')
        OR (database_id > 4 AND is_listed AND (is_open OR view_name = 'schemas')), outcome, 'skipped') AS status
    FROM answered LEFT JOIN online USING (instance_id, database_id) LEFT JOIN opened USING (instance_id, database_id)
)
SELECT instance_id, database_id, view_name, status,
       if(status IN ('permission_denied', 'error'), regexp_replace(regexp_replace(regexp_replace(error,
           '(password|pwd)[\s\v]*=[\s\v]*[^;"\r\n]+', '\1=***REDACTED***', 'gi'),
           '(password|pwd)="[^"]*"', '\1="***REDACTED***"', 'gi'),
           '(token|apikey|secret|api_key)[\s\v]*=[\s\v]*[^\s\v]+', '\1=***REDACTED***', 'gi'), NULL) AS message,
       count(*) FILTER (status = 'ok' AND is_sound) AS rows_landed,
       count(*) FILTER (status = 'ok' AND NOT is_sound) AS rows_rejected
FROM judged LEFT JOIN reply_entries USING (instance_id, database_id, view_name)
GROUP BY instance_id, database_id, view_name, status, error
