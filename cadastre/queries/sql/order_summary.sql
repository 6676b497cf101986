SELECT c_custkey AS customer_id, c_name AS customer_name, count(o_orderkey) AS total_orders,
       sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2))) AS total_spent,
       try_cast(coalesce(total_spent, 0) AS DECIMAL(18, 2)) AS total_spent_or_zero
FROM customer
LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey, c_name
