SELECT instance_id, database_id, database_name, schema_name, object_id, name AS table_name, row_count,
       (sum(total_pages)::BIGINT * 0.0078125)::DECIMAL(18, 2) AS total_mb,
       (sum(used_pages)::BIGINT * 0.0078125)::DECIMAL(18, 2) AS used_mb,
       (sum(data_pages)::BIGINT * 0.0078125)::DECIMAL(18, 2) AS data_mb
FROM scoped_objects
JOIN (
    SELECT instance_id, database_id, object_id, p.rows AS row_count, unnest(p.allocation_units, recursive := true)
    FROM (SELECT *, unnest(partitions) AS p FROM db_indexes)) USING (instance_id, database_id, object_id)
WHERE kind = 'U'
GROUP BY ALL
