SELECT * EXCLUDE (is_linked)
FROM (SELECT instance_id, unnest(servers, recursive := true) FROM sql_instances)
WHERE is_linked
