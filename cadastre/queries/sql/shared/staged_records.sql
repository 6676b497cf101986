SELECT buffer_id, load_date, lower(rtrim(feed, ' ')) AS feed, lower(rtrim(status, ' ')) AS state, j,
       CASE WHEN json_type(j, '$.firstName') = 'VARCHAR' THEN j ->> 'firstName' END AS first_name,
       CASE WHEN json_type(j, '$.lastName') = 'VARCHAR' THEN j ->> 'lastName' END AS last_name,
       CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN j ->> 'email' END AS email
FROM (
    SELECT *, CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{') THEN raw_json END AS j
    FROM staging_buffer)
