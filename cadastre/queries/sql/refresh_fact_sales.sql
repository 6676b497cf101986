SELECT if(is_early, 1, 2) AS load_no, date_key, customer_key, product_id, quantity, amount
FROM (
    SELECT strftime(o_orderdate, '%Y%m%d')::INT AS date_key, c_custkey AS customer_key, l_partkey AS product_id,
           quantity, try_cast(line_total AS DECIMAL(18, 2)) AS amount,
           coalesce(l_shipdate < TIMESTAMP '1998-01-01', false) AS is_early
    FROM priced_lines
    JOIN customer ON c_custkey = o_custkey)
QUALIFY is_early OR NOT bool_or(is_early) OVER (PARTITION BY date_key, customer_key, product_id)
