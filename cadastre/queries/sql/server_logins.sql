SELECT * EXCLUDE (type)
FROM (SELECT instance_id, unnest(logins, recursive := true) FROM sql_instances)
WHERE upper(rtrim(type, ' ')) IN ('S', 'U', 'G')
  AND NOT starts_with(name, '##')
  AND lower(rtrim(name, ' ')) NOT IN ('sa', 'nt authority\system', 'nt service\mssqlserver')
