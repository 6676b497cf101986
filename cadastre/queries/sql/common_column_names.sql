SELECT lower(rtrim(name, ' ')) AS column_name, count(*) AS uses, count(DISTINCT (instance_id, database_id)) AS databases
FROM db_columns
GROUP BY ALL
HAVING uses * 1000 >= (SELECT count(*) FROM db_columns)
