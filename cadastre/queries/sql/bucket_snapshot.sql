SELECT instance_id, database_id, object_id, schema_name, name AS object_name, type,
       coalesce(c.n, 0) AS columns, coalesce(i.n, 0) AS indexes, coalesce(d.n, 0) AS dependencies
FROM db_objects
LEFT JOIN stored_schemas USING (instance_id, database_id, schema_id)
LEFT JOIN (SELECT instance_id, database_id, object_id, count(*) AS n FROM db_columns GROUP BY ALL) c
    USING (instance_id, database_id, object_id)
LEFT JOIN (SELECT instance_id, database_id, object_id, count(*) AS n FROM db_indexes GROUP BY ALL) i
    USING (instance_id, database_id, object_id)
LEFT JOIN (SELECT instance_id, database_id, referencing_id AS object_id, count(*) AS n FROM db_dependencies GROUP BY ALL) d
    USING (instance_id, database_id, object_id)
