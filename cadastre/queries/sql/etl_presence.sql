SELECT instance_id,
       instance_id IN (SELECT instance_id FROM sql_databases WHERE lower(rtrim(name, ' ')) = 'ssisdb')
           AS has_etl_catalog,
       (SELECT count(DISTINCT (folder, name)) FROM package_files f
        WHERE f.instance_id = i.instance_id AND store = 'legacy') AS legacy_package_count
FROM sql_instances i
