SELECT instance_id, database_id, unnest(types, recursive := true) FROM sql_databases
