SELECT instance_id, project_id, folder_name, name AS project_name, p.parameter_name, p.data_type,
       if(p.sensitive, '***SENSITIVE/REDACTED***', p.design_default_value[1:4000]) AS default_value,
       p.description, p.required
FROM (SELECT *, unnest(parameters) AS p FROM etl_projects)
WHERE p.object_type = 20
