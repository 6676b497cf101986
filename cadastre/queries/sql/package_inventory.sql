SELECT instance_id, project_id, folder_name, name AS project_name, p.name AS package_name, deployed_by_name,
       last_deployed_time, description AS project_desc
FROM (SELECT *, unnest(packages) AS p FROM etl_projects)
