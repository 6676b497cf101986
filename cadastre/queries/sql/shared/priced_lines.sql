SELECT *, try_cast(trunc(l_quantity) AS INT) AS quantity,
       try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2)) AS unit_price,
       unit_price::DECIMAL(38, 2) * quantity AS line_total
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
