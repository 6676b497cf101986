SELECT instance_id, min(root) AS root, bool_or(is_configured) AS is_configured
FROM (
    SELECT instance_id, true AS is_configured, unnest([
        'C:\SSIS', 'D:\SSIS', 'E:\SSIS', 'C:\ETL', 'D:\ETL', 'C:\SSISPackages', 'D:\SSISPackages']) AS root
    FROM sql_instances
    UNION ALL
    SELECT instance_id, false, regexp_extract(dtsx_path, '(?s)^[ \t\r\n\v\f]*(.*)\\', 1)
    FROM job_package_paths
    SEMI JOIN sql_instances USING (instance_id)) r
WHERE r.root <> ''
GROUP BY instance_id, lower(rtrim(r.root, ' '))
