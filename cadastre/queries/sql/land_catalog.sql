WITH distinct_rows AS (
    SELECT 'sql_instances' AS relation, instance_id, [instance_id] AS owner, copies
    FROM (SELECT *, count(*) AS copies FROM sql_instances GROUP BY ALL)
    UNION ALL SELECT 'sql_databases', instance_id, [instance_id], copies
    FROM (SELECT *, count(*) AS copies FROM sql_databases GROUP BY ALL)
    UNION ALL SELECT 'agent_jobs', instance_id, [instance_id], copies
    FROM (SELECT *, count(*) AS copies FROM agent_jobs GROUP BY ALL)
    UNION ALL SELECT 'db_objects', instance_id, [instance_id, database_id], copies
    FROM (SELECT *, count(*) AS copies FROM db_objects GROUP BY ALL)
    UNION ALL SELECT 'db_columns', instance_id, [instance_id, database_id, object_id], copies
    FROM (SELECT *, count(*) AS copies FROM db_columns GROUP BY ALL)
    UNION ALL SELECT 'db_indexes', instance_id, [instance_id, database_id, object_id], copies
    FROM (SELECT *, count(*) AS copies FROM db_indexes GROUP BY ALL)
    UNION ALL SELECT 'db_dependencies', instance_id, [instance_id, database_id, referencing_id], copies
    FROM (SELECT *, count(*) AS copies FROM db_dependencies GROUP BY ALL)
), owners AS (
    SELECT [instance_id] AS present FROM sql_instances
    UNION SELECT [instance_id, database_id] FROM sql_databases
    UNION SELECT [instance_id, database_id, object_id] FROM db_objects
)
SELECT relation, instance_id, sum(copies)::BIGINT AS rows_read, sum(copies - 1)::BIGINT AS repeats,
       count(*) - count(present) AS quarantined, count(present) AS landed
FROM distinct_rows
LEFT JOIN owners ON present = owner
GROUP BY ALL
