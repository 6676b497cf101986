SELECT instance_id, server_name, machine_name, instance_name, i.product_version, i.product_level AS service_pack,
       i.edition, engine_edition, "collation", is_clustered, is_hadr, fulltext,
       (SELECT count(*) FROM sql_databases d WHERE d.instance_id = i.instance_id AND database_id > 4) AS user_db_count,
       sqlserver_start_time AS start_time,
       if(major >= 11, physical_memory_kb // 1024, physical_memory_in_bytes // 1048576) AS memory_mb, cpu_count
FROM sql_instances i
JOIN version_census USING (instance_id)
