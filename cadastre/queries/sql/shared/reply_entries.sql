SELECT instance_id, database_id, view_name, packet_no, position, j,
       j IS NOT NULL AND bool_and(field IS NULL OR coalesce(CASE kind
           WHEN 'text' THEN json_type(j -> field) = 'VARCHAR'
           WHEN 'time' THEN json_type(j -> field) = 'VARCHAR' AND try_cast(j ->> field AS TIMESTAMP) IS NOT NULL
           WHEN 'flag' THEN json_type(j -> field) = 'BOOLEAN'
           ELSE json_type(j -> field) LIKE '%BIGINT' AND try_cast(j ->> field AS BIGINT) IS NOT NULL
       END, false)) AS is_sound
FROM (
    SELECT *, CASE WHEN json_valid(entry) AND regexp_matches(entry, '^\s*\{') THEN entry END AS j
    FROM (
        SELECT DISTINCT instance_id, database_id, view_name, packet_no,
               unnest(range(len("rows"))) AS position, unnest("rows") AS entry
        FROM catalog_replies))
LEFT JOIN required_fields USING (view_name)
GROUP BY instance_id, database_id, view_name, packet_no, position, j
