SELECT unnest(['comma', 'tab']) AS format,
       translate(unnest([array_to_string(cells, ','), array_to_string(cells, E'\t')]), E'\r\n', '  ') AS line
FROM (
    SELECT [coalesce(cell, '') FOR cell IN [
        instance_id::VARCHAR, database_id::VARCHAR, referencing_id::VARCHAR, referencing_minor_id::VARCHAR,
        referenced_id::VARCHAR, referenced_schema_name, referenced_entity_name, referenced_server_name,
        referenced_database_name]] AS cells
    FROM db_dependencies)
