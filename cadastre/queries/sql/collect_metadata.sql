WITH instance_rows AS (
    SELECT instance_id, 'server_config' AS report FROM server_config
    UNION ALL SELECT instance_id, 'linked_servers' FROM linked_servers
    UNION ALL SELECT instance_id, 'job_step_schedules' FROM job_step_schedules
    UNION ALL SELECT instance_id, 'server_logins' FROM server_logins
    UNION ALL SELECT instance_id, 'database_summary' FROM database_summary
), database_rows AS (
    SELECT instance_id, database_name, 'database_principals' AS report FROM database_principals
    UNION ALL SELECT instance_id, database_name, 'role_members' FROM role_members
    UNION ALL SELECT instance_id, database_name, 'principal_permissions' FROM principal_permissions
    UNION ALL SELECT instance_id, database_name, 'object_summary' FROM object_summary
), schema_rows AS (
    SELECT instance_id, database_name, schema_name, report FROM module_code
    UNION ALL SELECT instance_id, database_name, schema_name, 'data_dictionary' FROM data_dictionary
    UNION ALL SELECT instance_id, database_name, schema_name, 'primary_keys' FROM primary_keys
    UNION ALL SELECT instance_id, database_name, schema_name, 'tables_without_pk' FROM tables_without_pk
    UNION ALL SELECT instance_id, database_name, schema_name, 'foreign_keys' FROM foreign_keys
    UNION ALL SELECT instance_id, database_name, schema_name, 'index_definitions' FROM index_definitions
    UNION ALL SELECT instance_id, database_name, schema_name, 'check_constraints' FROM check_constraints
    UNION ALL SELECT instance_id, database_name, schema_name, 'trigger_code' FROM trigger_code
    UNION ALL SELECT instance_id, database_name, schema_name, 'table_sizes' FROM table_sizes
    UNION ALL SELECT instance_id, database_name, schema_name, 'extended_properties' FROM extended_properties
    UNION ALL SELECT instance_id, database_name, schema_name, 'object_dependencies' FROM object_dependencies
    UNION ALL SELECT instance_id, database_name, schema_name, 'user_types' FROM user_types
), counts AS (
    SELECT instance_id, coalesce(database_name, '') AS database_name, coalesce(schema_name, '') AS schema_name, report,
           count(*) AS row_count
    FROM (FROM instance_rows UNION ALL BY NAME FROM database_rows UNION ALL BY NAME FROM schema_rows)
    GROUP BY ALL
), due AS (
    SELECT instance_id, database_name, schema_name, unnest([
        ['server_config', 'linked_servers', 'job_step_schedules', 'server_logins', 'database_summary'],
        ['database_principals', 'role_members', 'principal_permissions', 'object_summary'],
        ['data_dictionary', 'primary_keys', 'tables_without_pk', 'foreign_keys', 'index_definitions',
         'check_constraints', 'procedure_code', 'function_code', 'trigger_code', 'view_code', 'table_sizes',
         'extended_properties', 'object_dependencies', 'user_types']][level + 1]) AS report
    FROM collected_places
)
SELECT due.*, coalesce(row_count, 0) AS row_count
FROM due
LEFT JOIN counts USING (instance_id, database_name, schema_name, report)
