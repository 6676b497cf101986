WITH changes AS (
    SELECT buffer_id, load_date, first_name || ' ' || last_name AS full_name, email,
           if(json_type(j, '$.customerId') LIKE '%BIGINT', try_cast(j ->> 'customerId' AS BIGINT), NULL) AS customer_id
    FROM staged_records
    WHERE feed = 'customer' AND state IN ('processed', 'new')
), openings AS (
    SELECT * FROM changes
    WHERE customer_id IS NOT NULL AND load_date IS NOT NULL AND full_name IS NOT NULL
    QUALIFY lag([full_name, email]) OVER (PARTITION BY customer_id ORDER BY load_date, buffer_id)
        IS DISTINCT FROM [full_name, email]
)
SELECT customer_id, (row_number() OVER history)::INT AS version_no, full_name, email, load_date AS valid_from,
       lead(load_date) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY customer_id ORDER BY load_date, buffer_id)
