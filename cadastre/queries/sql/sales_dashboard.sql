SELECT o_orderdate::DATE AS full_date, year(o_orderdate)::INT AS year, monthname(o_orderdate) AS month_name,
       c_name AS customer, quantity, try_cast(line_total AS DECIMAL(18, 2)) AS amount
FROM priced_lines
JOIN customer ON c_custkey = o_custkey
WHERE o_orderdate IS NOT NULL
