"""Explicit schemas for the snapshot tables. Schemas are never inferred from files.

Small catalog views are nested as arrays in their parent row. Only ``instance_id`` is globally
unique, so joins always use the full composite keys defined here.
"""

INSTANCE_KEY = ["instance_id"]
DATABASE_KEY = [*INSTANCE_KEY, "database_id"]
SCHEMA_KEY = [*DATABASE_KEY, "schema_id"]
OBJECT_KEY = [*DATABASE_KEY, "object_id"]
COLUMN_KEY = [*OBJECT_KEY, "column_id"]
PROJECT_KEY = [*INSTANCE_KEY, "project_id"]
EXECUTION_KEY = [*INSTANCE_KEY, "execution_id"]
ARTIFACT_KEY = [*INSTANCE_KEY, "origin", "path"]
RUN_KEY = [*INSTANCE_KEY, "run_id"]
LINE_KEY = [*RUN_KEY, "line_no"]

CATALOG_TABLES = {
    "sql_instances": """
        instance_id bigint, server_name string, machine_name string, instance_name string,
        product_version string, product_level string, edition string, full_version string,
        engine_edition int, collation string, is_clustered boolean, is_hadr boolean,
        fulltext boolean, sqlserver_start_time timestamp_ntz, physical_memory_kb bigint,
        physical_memory_in_bytes bigint, cpu_count int,
        servers array<struct<
            name string, product string, provider string, data_source string, catalog string,
            is_linked boolean, is_remote_login_enabled boolean, is_data_access_enabled boolean,
            modify_date timestamp_ntz>>,
        logins array<struct<
            name string, type string, type_desc string, is_disabled boolean,
            create_date timestamp_ntz, modify_date timestamp_ntz, default_database_name string,
            default_language_name string>>,
        environments array<struct<
            folder_name string, name string,
            variables array<struct<
                name string, type string, sensitive boolean, value string, description string>>>>
    """,
    "sql_databases": """
        instance_id bigint, database_id bigint, name string, create_date timestamp_ntz,
        compatibility_level int, recovery_model_desc string, state_desc string,
        collation_name string, is_read_only boolean, is_auto_shrink_on boolean,
        files array<struct<type int, size bigint>>,
        schemas array<struct<schema_id bigint, name string>>,
        types array<struct<
            user_type_id bigint, system_type_id bigint, schema_id bigint, name string,
            max_length int, precision int, scale int, is_nullable boolean,
            is_user_defined boolean, is_table_type boolean>>,
        principals array<struct<
            principal_id bigint, name string, type string, type_desc string,
            default_schema_name string, create_date timestamp_ntz, modify_date timestamp_ntz,
            authentication_type_desc string>>,
        role_members array<struct<role_principal_id bigint, member_principal_id bigint>>,
        permissions array<struct<
            grantee_principal_id bigint, permission_name string, state_desc string,
            class_desc string, major_id bigint>>
    """,
    "db_objects": """
        instance_id bigint, database_id bigint, object_id bigint, schema_id bigint, name string,
        type string, type_desc string, is_ms_shipped boolean, create_date timestamp_ntz,
        modify_date timestamp_ntz, parent_object_id bigint, definition string,
        is_disabled boolean, is_instead_of_trigger boolean, referenced_object_id bigint,
        delete_action string, update_action string,
        fk_columns array<struct<
            constraint_column_id bigint, parent_column_id bigint, referenced_column_id bigint>>,
        properties array<struct<class int, minor_id bigint, name string, value string>>
    """,
    "db_columns": """
        instance_id bigint, database_id bigint, object_id bigint, column_id bigint, name string,
        user_type_id bigint, max_length int, precision int, scale int, is_nullable boolean,
        is_identity boolean, default_object_id bigint
    """,
    "db_indexes": """
        instance_id bigint, database_id bigint, object_id bigint, index_id bigint, name string,
        type_desc string, is_unique boolean, is_primary_key boolean, filter_definition string,
        index_columns array<struct<
            index_column_id bigint, column_id bigint, key_ordinal int,
            is_included_column boolean>>,
        partitions array<struct<
            partition_number int, rows bigint,
            allocation_units array<struct<
                total_pages bigint, used_pages bigint, data_pages bigint>>>>
    """,
    "db_dependencies": """
        instance_id bigint, database_id bigint, referencing_id bigint,
        referencing_minor_id bigint, referenced_id bigint, referenced_schema_name string,
        referenced_entity_name string, referenced_server_name string,
        referenced_database_name string
    """,
    "agent_jobs": """
        instance_id bigint, job_id string, name string, enabled boolean, description string,
        category string,
        steps array<struct<
            step_id bigint, step_name string, subsystem string, command string,
            database_name string, output_file_name string>>,
        schedules array<struct<
            schedule_id bigint, name string, enabled boolean, freq_type int, freq_interval int,
            freq_subday_type int, freq_subday_interval int, active_start_time int>>
    """,
}

ETL_TABLES = {
    "etl_projects": """
        instance_id bigint, project_id bigint, folder_name string, name string,
        description string, deployed_by_name string, last_deployed_time timestamp_ltz,
        packages array<struct<
            name string, description string, package_format_version int, version_build int>>,
        parameters array<struct<
            object_type int, parameter_name string, data_type string, sensitive boolean,
            design_default_value string, description string, required boolean>>,
        archive binary
    """,
    "package_files": """
        instance_id bigint, store string, folder string, name string, description string,
        createdate timestamp_ntz, vermajor int, verminor int, content binary
    """,
    "etl_executions": """
        instance_id bigint, execution_id bigint, folder_name string, project_name string,
        package_name string, status int, start_time timestamp_ltz, end_time timestamp_ltz,
        executed_as_name string, polled_at timestamp_ltz
    """,
}

LOG_TABLES = {
    "run_log": "instance_id bigint, run_id bigint, line_no bigint, line string",
    "catalog_replies": """
        instance_id bigint, database_id bigint, view_name string, packet_no bigint, elapsed_ms bigint, error string,
        rows array<string>
    """,
}

WAREHOUSE_TABLES = {
    "staging_buffer": """
        buffer_id bigint, feed string, raw_json string, load_date timestamp_ntz, status string
    """,
    "customer": "c_custkey bigint, c_name string",
    "part": "p_partkey bigint, p_name string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz
    """,
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double,
        l_shipdate timestamp_ntz
    """,
}

TABLES = CATALOG_TABLES | ETL_TABLES | LOG_TABLES | WAREHOUSE_TABLES
