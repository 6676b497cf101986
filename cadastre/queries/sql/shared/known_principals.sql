SELECT *,
       upper(rtrim(type, ' ')) IN ('S', 'U', 'G', 'R')
           AND lower(rtrim(name, ' ')) NOT IN ('dbo', 'guest', 'information_schema', 'sys', 'public') AS is_reported
FROM (SELECT instance_id, database_id, database_name, unnest(principals, recursive := true) FROM collected_databases)
