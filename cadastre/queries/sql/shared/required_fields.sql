-- The fields without which an entry of a view is rejected, and the kind of value that each must have.
SELECT view_name, field,
       CASE WHEN field LIKE '%name' OR field IN ('job_id', 'type', 'type_desc') THEN 'text'
            WHEN field LIKE '%date' THEN 'time'
            WHEN field LIKE 'is%' OR field = 'enabled' THEN 'flag'
            ELSE 'number' END AS kind
FROM (
    SELECT view_name, unnest(string_split(fields, ' ')) AS field
    FROM (VALUES
        ('sql_instances', 'server_name'),
        ('servers', 'name'),
        ('logins', 'name'),
        ('environments', 'folder_name name'),
        ('variables', 'folder_name environment_name name'),
        ('sql_databases', 'database_id name create_date compatibility_level'),
        ('files', 'database_id'),
        ('agent_jobs', 'job_id name enabled'),
        ('steps', 'job_id step_id'),
        ('schedules', 'job_id schedule_id'),
        ('schemas', 'schema_id name'),
        ('types', 'user_type_id'),
        ('principals', 'principal_id'),
        ('role_members', 'role_principal_id member_principal_id'),
        ('db_objects', 'object_id schema_id name type type_desc is_ms_shipped create_date modify_date parent_object_id'),
        ('fk_columns', 'object_id constraint_column_id'),
        ('properties', 'object_id class minor_id name'),
        ('db_columns', 'object_id column_id name user_type_id max_length precision scale is_identity default_object_id'),
        ('db_indexes', 'object_id index_id'),
        ('index_columns', 'object_id index_id index_column_id'),
        ('partitions', 'object_id index_id partition_number rows'),
        ('allocation_units', 'object_id index_id partition_number'),
        ('db_dependencies', 'referencing_id referencing_minor_id')) views (view_name, fields))
