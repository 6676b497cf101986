SELECT *, name AS database_name
FROM sql_databases
WHERE database_id > 4 AND lower(rtrim(state_desc, ' ')) = 'online'
