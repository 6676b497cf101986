"""Row builders and sample data for a small estate. All names, packages and credentials are synthetic."""

from datetime import datetime

from tests.support import parse_utc, make_zip

CREATED_AT = datetime(2024, 1, 1, 12, 0, 0, 123456)
DBO = 1
GUEST = 2
SYS = 4
STAGING = 5
EMPTY = 6
TYPES_ONLY = 7
SCHEMAS = {
    DBO: "dbo",
    GUEST: "guest",
    SYS: "sys",
    STAGING: "Staging",
    EMPTY: "empty",
    TYPES_ONLY: "kinds",
}
INT, TEXT, CODE = 56, 231, 257
CUSTOMERS = 101
ORDERS = 102
AUDIT = 103
RAW = 104
GUEST_TABLE = 105
ORDER_VIEW = 106
LOAD = 107

PACKAGE_XML = """<DTS:Executable xmlns:DTS="www.vendor.example/SqlServer/Dts" xmlns:SQLTask="urn:t"
    DTS:ObjectName="Nightly">
  <DTS:ConnectionManager DTS:ObjectName="Warehouse">
    <DTS:ObjectData>
      <DTS:ConnectionManager DTS:ConnectionString="Host=h1;Password=made-up;" ServerName="H1" InitialCatalog="Shop"/>
    </DTS:ObjectData>
  </DTS:ConnectionManager>
  <DTS:Executable DTS:ObjectName="Clear">
    <SQLTask:SqlTaskData SQLTask:SqlStatementSource=" TRUNCATE TABLE stg.sales "/>
  </DTS:Executable>
  <DTS:Executable DTS:ObjectName="Load" DTS:CreationName="Pipeline">
    <component ObjectName="Read" CreationName="OLEDBSource" SqlCommand="SELECT id FROM src"/>
    <component ObjectName="Match" CreationName="Lookup" OpenRowset="dim.c"/>
    <component ObjectName="Write" CreationName="OLEDBDestination" OpenRowset="stg.sales"/>
    <note><![CDATA[UPDATE stg.sales SET loaded = 1]]></note>
  </DTS:Executable>
  <DTS:Executable DTS:ObjectName="Notify" DTS:CreationName="ScriptTask">
    <ScriptProject><File Name="Main.cs">cHVibGljIGNsYXNzIE1haW4ge30=</File></ScriptProject>
  </DTS:Executable>
</DTS:Executable>"""


def make_instance(instance_id, **fields):
    return {
        "instance_id": instance_id,
        "server_name": f"H{instance_id}",
        "product_version": "15.0.2000.5",
        **fields,
    }


def database(instance_id, database_id, name, **fields):
    return {
        "instance_id": instance_id,
        "database_id": database_id,
        "name": name,
        "create_date": CREATED_AT,
        "compatibility_level": 150,
        "state_desc": "ONLINE",
        "schemas": [
            {"schema_id": schema_id, "name": schema}
            for schema_id, schema in SCHEMAS.items()
        ],
        "types": [
            {
                "user_type_id": INT,
                "system_type_id": INT,
                "schema_id": SYS,
                "name": "int",
            },
            {
                "user_type_id": TEXT,
                "system_type_id": TEXT,
                "schema_id": SYS,
                "name": "nvarchar",
            },
            {
                "user_type_id": CODE,
                "system_type_id": TEXT,
                "schema_id": DBO,
                "name": "Code",
                "is_user_defined": True,
            },
            {
                "user_type_id": 258,
                "system_type_id": 243,
                "schema_id": DBO,
                "name": "Ids",
                "is_user_defined": True,
            },
            {
                "user_type_id": 259,
                "system_type_id": INT,
                "schema_id": TYPES_ONLY,
                "name": "Far",
                "is_user_defined": True,
            },
        ],
        **fields,
    }


def make_db_object(object_id, name, kind, schema_id=DBO, **fields):
    return {
        "instance_id": 1,
        "database_id": 5,
        "object_id": object_id,
        "schema_id": schema_id,
        "name": name,
        "type": kind.ljust(2),
        "type_desc": kind.upper(),
        "is_ms_shipped": False,
        "create_date": CREATED_AT,
        "modify_date": CREATED_AT,
        "parent_object_id": 0,
        **fields,
    }


def make_column(object_id, column_id, name, user_type_id=INT, **fields):
    key_fields = {
        "instance_id": 1,
        "database_id": 5,
        "object_id": object_id,
        "column_id": column_id,
    }
    defaults = {
        "max_length": 4,
        "precision": 10,
        "scale": 0,
        "is_identity": False,
        "default_object_id": 0,
    }
    return {
        **key_fields,
        "name": name,
        "user_type_id": user_type_id,
        **defaults,
        **fields,
    }


def index(
    object_id, index_id, name, key_columns=(), included_columns=(), rows=(), **fields
):
    """Build an index row with its columns in reverse order and one 16-page partition per row count in `rows`."""
    ordinals = [
        *enumerate(key_columns, start=1),
        *((0, column_id) for column_id in included_columns),
    ]
    index_columns = [
        {
            "index_column_id": number,
            "column_id": column_id,
            "key_ordinal": ordinal,
            "is_included_column": not ordinal,
        }
        for number, (ordinal, column_id) in enumerate(ordinals, start=1)
    ]
    partitions = [
        {
            "partition_number": number,
            "rows": row_count,
            "allocation_units": [{"total_pages": 16, "used_pages": 1}],
        }
        for number, row_count in enumerate(rows, start=1)
    ]
    key_fields = {
        "instance_id": 1,
        "database_id": 5,
        "object_id": object_id,
        "index_id": index_id,
    }
    return {
        **key_fields,
        "name": name,
        "index_columns": index_columns[::-1],
        "partitions": partitions,
        **fields,
    }


def make_foreign_key(
    object_id, name, referencing_id, referenced_id, column_pairs, **fields
):
    fk_columns = [
        {
            "constraint_column_id": number,
            "parent_column_id": column_id,
            "referenced_column_id": referenced_column_id,
        }
        for number, (column_id, referenced_column_id) in enumerate(
            column_pairs, start=1
        )
    ]
    table_ids = {
        "parent_object_id": referencing_id,
        "referenced_object_id": referenced_id,
    }
    return make_db_object(
        object_id, name, "F", fk_columns=fk_columns, **table_ids, **fields
    )


def make_dependency(
    referencing_id,
    referenced_id=None,
    schema=None,
    entity=None,
    database=None,
    server=None,
    **fields,
):
    name_parts = {
        "schema": schema,
        "entity": entity,
        "database": database,
        "server": server,
    }
    return {
        "instance_id": 1,
        "database_id": 5,
        "referencing_id": referencing_id,
        "referencing_minor_id": 0,
        "referenced_id": referenced_id,
        **{f"referenced_{level}_name": name for level, name in name_parts.items()},
        **fields,
    }


def make_job(name, *steps, **fields):
    """Build an agent job row from (subsystem, command) steps."""
    step_rows = [
        {
            "step_id": step_id,
            "step_name": f"step {step_id}",
            "subsystem": subsystem,
            "command": command,
        }
        for step_id, (subsystem, command) in enumerate(steps, start=1)
    ]
    return {
        "instance_id": 1,
        "job_id": name,
        "name": name,
        "enabled": True,
        "steps": step_rows,
        **fields,
    }


def make_project(project_id, archive, **fields):
    return {
        "instance_id": 1,
        "project_id": project_id,
        "folder_name": "Ops",
        "name": f"P{project_id}",
        "deployed_by_name": "someone",
        "last_deployed_time": parse_utc("2025-01-01"),
        "packages": [{"name": "Listed.dtsx"}],
        "archive": archive,
        **fields,
    }


def make_file(path, content, store="disk", instance_id=1):
    folder, _, name = path.rpartition("\\")
    content = content.encode() if isinstance(content, str) else content
    return {
        "instance_id": instance_id,
        "store": store,
        "folder": folder or None,
        "name": name,
        "content": content,
    }


def make_poll(execution_id, status, start, end=None, polled="2025-04-01", **fields):
    times = {
        "start_time": start and parse_utc(start),
        "end_time": end and parse_utc(end),
        "polled_at": parse_utc(polled),
    }
    names = {"folder_name": "Ops", "project_name": "P1", "package_name": "Nightly.dtsx"}
    return {
        "instance_id": 1,
        "execution_id": execution_id,
        "status": status,
        **names,
        **times,
        **fields,
    }


def logged(message, time="10:00:00"):
    return f"[2025-01-01 {time}] [INFO]   {message}"


def log(*lines, run_id=1, instance_id=1):
    key_fields = {"instance_id": instance_id, "run_id": run_id}
    return [
        {**key_fields, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_staging_row(buffer_id, raw_json, status="New", feed="customer", day=1):
    load_date = day and datetime(2025, 1, day)
    return {
        "buffer_id": buffer_id,
        "feed": feed,
        "raw_json": raw_json,
        "load_date": load_date,
        "status": status,
    }


SECURITY_METADATA = {
    "principals": [
        {"principal_id": 1, "name": "DBO ", "type": "S"},
        {
            "principal_id": 5,
            "name": "clerk",
            "type": "s",
            "type_desc": "USER",
            "authentication_type_desc": "INSTANCE",
        },
        {"principal_id": 6, "name": "certificate", "type": "C"},
        {"principal_id": 63, "name": "team", "type": "R", "type_desc": "ROLE"},
        {"principal_id": 16384, "name": "db_owner", "type": "R", "type_desc": "ROLE"},
    ],
    "role_members": [
        {"role_principal_id": role, "member_principal_id": member}
        for role, member in [(63, 5), (16384, 63), (16384, 1), (63, 999)]
    ],
    "permissions": [
        {
            "grantee_principal_id": 5,
            "permission_name": "SELECT",
            "major_id": GUEST_TABLE,
        },
        {"grantee_principal_id": 5, "permission_name": "CONNECT", "major_id": 0},
        {"grantee_principal_id": 5, "permission_name": "CONNECT", "major_id": 0},
    ],
}
DESCRIPTIONS = [
    {"class": 1, "minor_id": 0, "name": "MS_Description", "value": "x" * 4001},
    {"class": 1, "minor_id": 2, "name": "ms_description", "value": "Where to write"},
    {"class": 7, "minor_id": 1, "name": "MS_Description", "value": "About the index"},
]

# Instance 2 reuses instance 1's IDs for different objects, so tests catch a missing join key.
SAMPLE_TABLES = {
    "sql_instances": [
        make_instance(
            1,
            physical_memory_kb=2047,
            servers=[
                {"name": "FAR", "data_source": "h2 ", "is_linked": True},
                {"name": "H1", "is_linked": None},
            ],
            logins=[
                {"name": name, "type": "S"}
                for name in ("SA ", "##internal##", "nt authority\\system", "app")
            ],
            environments=[
                {
                    "folder_name": "Ops",
                    "name": "Live",
                    "variables": [
                        {"name": "flagged", "sensitive": True},
                        {"name": "open", "value": "pwd=made-up"},
                    ],
                }
            ],
        ),
        make_instance(
            2,
            product_version="10.50.1600.1",
            physical_memory_kb=4096,
            physical_memory_in_bytes=3 << 20,
        ),
    ],
    "sql_databases": [
        database(1, 4, "msdb"),
        database(
            1,
            5,
            "Shop",
            files=[{"type": 0, "size": 1}, {"type": 0, "size": 1}, {"type": 1}],
            **SECURITY_METADATA,
        ),
        database(1, 6, "Asleep", state_desc="OFFLINE"),
        database(1, 7, "ssisdb", state_desc="online "),
        database(2, 5, "SHOP", **SECURITY_METADATA),
    ],
    "db_objects": [
        make_db_object(CUSTOMERS, "Customers", "U", properties=DESCRIPTIONS),
        make_db_object(ORDERS, "Orders", "u"),
        make_db_object(AUDIT, "Audit", "U"),
        make_db_object(RAW, "Raw", "U", STAGING),
        make_db_object(GUEST_TABLE, "Visitors", "U", GUEST),
        make_db_object(
            ORDER_VIEW,
            "Recent",
            "V",
            definition="CREATE VIEW Recent AS SELECT o.Id FROM Orders o",
        ),
        make_db_object(
            LOAD,
            "Load",
            "P",
            STAGING,
            definition="EXEC x 'password = \"made-up\"'\r\nDELETE FROM Staging.Raw",
        ),
        make_db_object(108, "Sealed", "FN"),
        make_db_object(
            109,
            "OnOrders",
            "TR",
            STAGING,
            parent_object_id=ORDERS,
            definition="PRINT 1",
        ),
        make_db_object(110, "OnDatabase", "TR"),
        make_db_object(
            111, "Positive", "C", parent_object_id=ORDERS, definition="([Id]>(0))"
        ),
        make_db_object(112, "Orphan", "C", 99, parent_object_id=999),
        make_db_object(
            113, "Blank", "D", parent_object_id=CUSTOMERS, definition="('')"
        ),
        make_foreign_key(114, "ToCustomers", ORDERS, CUSTOMERS, [(3, 1)]),
        make_foreign_key(115, "ToOrders", AUDIT, ORDERS, [(1, 1), (9, 2)]),
        make_db_object(CUSTOMERS, "Jobs", "U", database_id=4),
        make_db_object(CUSTOMERS, "Hidden", "U", database_id=6),
        make_db_object(ORDERS, "CUSTOMERS", "U", instance_id=2),
    ],
    "db_columns": [
        make_column(CUSTOMERS, 1, "Id"),
        make_column(CUSTOMERS, 2, "Email", TEXT, default_object_id=113),
        make_column(ORDERS, 1, "Id"),
        make_column(ORDERS, 2, "Year"),
        make_column(ORDERS, 3, "CustomerId"),
        make_column(AUDIT, 1, "OrderId"),
        make_column(AUDIT, 2, "Shape", 999),
        make_column(RAW, 1, "Body", CODE),
        make_column(ORDER_VIEW, 1, "Id"),
        make_column(ORDERS, 1, "ID", TEXT, instance_id=2),
        make_column(ORDERS, 4, "Phone", instance_id=2),
    ],
    "db_indexes": [
        index(CUSTOMERS, 1, "PK_Customers", [1], rows=[3], is_primary_key=True),
        index(ORDERS, 1, "PK_Orders", [2, 1], rows=[5, 7], is_primary_key=True),
        index(ORDERS, 2, "IX_Orders", [3], [2, 9, 1], rows=[5]),
        index(AUDIT, 0, None, rows=[10, 10]),
        index(AUDIT, 2, "UQ_Audit", [1], is_unique=True),
        index(CUSTOMERS, 1, "PK_Elsewhere", [1], is_primary_key=True, instance_id=2),
    ],
    "db_dependencies": [
        make_dependency(ORDER_VIEW, ORDERS),
        make_dependency(ORDER_VIEW, ORDERS),
        make_dependency(LOAD, ORDER_VIEW, "DBO", "recent"),
        make_dependency(LOAD, None, None, "customers", "shop", "far"),
        make_dependency(LOAD, None, "x", "y", None, "FAR"),
        make_dependency(LOAD, None, "x", "y", "shop", "gone"),
        make_dependency(LOAD, 999, "x", "y"),
    ],
    "agent_jobs": [
        make_job(
            "Nightly",
            ("SSIS", '/FILE "F:\\Jobs\\Nightly.dtsx" /SET Password=made-up'),
            ("TSQL", "-- first\r\nSELECT 'token=made-up' FROM Shop..Audit"),
            ("CmdExec", "upload pwd=made-up"),
            schedules=[
                {"schedule_id": 1, "freq_type": 4},
                {"schedule_id": 2, "freq_type": 2},
            ],
        ),
        make_job("Idle", instance_id=2),
        make_job("Without instance", instance_id=9),
    ],
    "etl_projects": [
        make_project(
            1,
            make_zip({"Nightly.dtsx": PACKAGE_XML, "Project.params": "secret=made-up"}),
        ),
        make_project(2, None),
    ],
    "package_files": [
        make_file("F:\\Jobs\\_old\\Nightly.dtsx", PACKAGE_XML),
        make_file("C:\\ETL\\Cut.dtsx", PACKAGE_XML[:400]),
        make_file("G:\\Elsewhere\\Nightly.dtsx", PACKAGE_XML),
        make_file("C:\\ProgramData\\SSIS\\a.config", "ConnectionString pwd=made-up"),
        make_file("C:\\ProgramData\\SSIS\\b.config", None),
        make_file("C:\\ETL\\Blank.dtsx", b""),
        make_file("Lost", None, "legacy", instance_id=2),
        make_file(
            "Old\\Nightly", PACKAGE_XML.encode("utf-16"), "legacy", instance_id=2
        ),
    ],
    "etl_executions": [
        make_poll(1, 7, "2025-01-01 00:00:00.9", "2025-01-01 00:00:01.1")
    ],
}
