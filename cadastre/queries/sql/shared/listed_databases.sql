SELECT *, name AS database_name
FROM sql_databases
WHERE lower(rtrim(name, ' ')) IN ('warehouse', 'landing', 'msdb', 'nowhere')
