WITH screened AS (
    SELECT *, lower(rtrim(email, ' ')) AS address,
           CASE WHEN j IS NULL THEN 'bad_json'
                WHEN first_name IS NULL OR last_name IS NULL THEN 'missing_name'
                WHEN length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 255 THEN 'too_long'
           END AS flaw
    FROM staged_records
    WHERE feed = 'customer'
)
SELECT buffer_id, first_name, last_name, email, coalesce(flaw, if(EXISTS (
           SELECT 1 FROM screened o
           WHERE o.address = r.address
             AND (o.state = 'processed' OR (o.state = 'new' AND o.flaw IS NULL AND o.buffer_id < r.buffer_id))
       ), 'duplicate_email', NULL)) AS reject_reason
FROM screened r
WHERE state = 'new'
