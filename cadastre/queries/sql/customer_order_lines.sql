SELECT o_custkey AS customer_id, o_orderkey AS order_id, o_orderdate AS order_date,
       try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS total_amount, o_orderstatus AS status,
       l_partkey AS product_id, p_name AS product_name, quantity, unit_price, line_total
FROM priced_lines
JOIN part ON p_partkey = l_partkey
