SELECT instance_id, database_id, name AS database_name, create_date, compatibility_level, recovery_model_desc,
       state_desc, collation_name, is_read_only, is_auto_shrink_on,
       list_sum([f.size FOR f IN files IF f.type = 0])::DOUBLE / 128 AS data_mb,
       list_sum([f.size FOR f IN files IF f.type = 1])::DOUBLE / 128 AS log_mb
FROM sql_databases
WHERE database_id > 4
