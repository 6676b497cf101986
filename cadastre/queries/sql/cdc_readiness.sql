SELECT instance_id, database_id, database_name, count(object_id) AS tables,
       count(*) FILTER (at_risk) AS tables_without_pk,
       count(*) FILTER (at_risk AND has_substitute) AS tables_with_substitute,
       coalesce(sum(table_rows), 0)::BIGINT AS total_rows,
       coalesce(sum(table_rows) FILTER (at_risk), 0)::BIGINT AS rows_at_risk,
       rows_at_risk / nullif(total_rows, 0) AS risk_share
FROM collected_databases
LEFT JOIN (
    SELECT instance_id, database_id, object_id, count(*) FILTER (is_primary_key) = 0 AS at_risk,
           bool_or(is_unique AND filter_definition IS NULL) AS has_substitute,
           sum(list_sum([p.rows FOR p IN partitions])) FILTER (index_id IN (0, 1)) AS table_rows
    FROM scoped_objects
    LEFT JOIN db_indexes USING (instance_id, database_id, object_id)
    WHERE kind = 'U'
    GROUP BY ALL) USING (instance_id, database_id)
GROUP BY instance_id, database_id, database_name
