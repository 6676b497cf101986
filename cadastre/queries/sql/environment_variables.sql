SELECT instance_id, e.folder_name, e.name AS environment_name, v.name AS variable_name, v.type AS data_type,
       if(v.sensitive, '***SENSITIVE/REDACTED***', v.value[1:4000]) AS value, v.description
FROM (SELECT *, unnest(e.variables) AS v FROM (SELECT instance_id, unnest(environments) AS e FROM sql_instances))
