SELECT instance_id, database_id, object_id, p.partition_number, p.rows AS row_count
FROM (SELECT *, unnest(partitions) AS p FROM db_indexes WHERE index_id IN (0, 1))
