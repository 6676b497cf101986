"""Mappings from snapshot tables to the system views of a live SQL Server instance.

Each table and nested array is read with one flat ``SELECT`` over the documented system views. Its
columns come from the snapshot schema, so only those that differ in the source are listed here.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql.types import ArrayType, StructField, StructType

from cadastre.sources.schemas import DATABASE_KEY, INSTANCE_KEY, TABLES

# Where a view is read: once per instance, in each collected database, or in the ETL catalog.
INSTANCE = "instance"
DATABASE = "database"
ETL_CATALOG = "etl_catalog"

# Views used to discover which databases and schemas to collect.
DISCOVERY_VIEWS = DATABASE_LIST, SCHEMA_LIST = "sql_databases", "schemas"


@dataclass(frozen=True)
class View:
    """The source query definition for one snapshot table or nested array.

    Attributes:
        path: the dotted path to the rows: the table name, then any enclosing array fields.
        source: the statement's ``FROM`` clause.
        columns: SQL expressions for fields that do not map directly to ``t.<name>``.
        owner: additional fields that identify the parent row.
        key: the fields that uniquely identify a row within its parent, if any.
        filled: other fields that must be non-null for a row to be usable.
        sliced_by: the partition column used to split large reads.
        columns_2008: column overrides for versions before SQL Server 2012.
    """

    path: str
    level: str
    source: str
    columns: Mapping[str, str] = field(default_factory=dict)
    owner: tuple[str, ...] = ()
    key: tuple[str, ...] | None = None
    filled: tuple[str, ...] = ()
    sliced_by: str | None = None
    columns_2008: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rpartition(".")[2]

    def children(self) -> list[View]:
        return [
            view for view in VIEWS.values() if view.path == f"{self.path}.{view.name}"
        ]

    def place(self) -> list[str]:
        """Return the key columns of the instance or database that the rows are read from."""
        return DATABASE_KEY if self.level == DATABASE else INSTANCE_KEY

    def identity(self) -> list[str]:
        """Return the columns that identify a row across all instances."""
        return [*self.place(), *self.owner, *(self.key or ())]

    def required(self) -> tuple[str, ...]:
        return (*self.owner, *(self.key or ()), *self.filled)

    def declared(self) -> StructType:
        """Return the view's row schema as declared in the snapshot."""
        return _get_declared_schema(self.path)

    def columns_landed(self) -> StructType:
        """Return the flat landing schema, with the instance or database key and the parent key first."""
        if "." in self.path:
            parent = VIEWS[self.path.split(".")[-2]]
            key_types = (
                parent.columns_landed()[name].dataType for name in parent.identity()
            )
            key_fields = list(map(StructField, [*self.place(), *self.owner], key_types))
        else:
            key_fields = []
        return StructType(
            [
                *key_fields,
                *(
                    col
                    for col in self.declared()
                    if not isinstance(col.dataType, ArrayType)
                ),
            ]
        )

    def fields(self) -> StructType:
        """Return the schema of the source query's result."""
        return StructType(self.columns_landed().fields[len(self.place()) :])

    def statements(self, partition_id: int = 0, num_partitions: int = 1) -> list[str]:
        """Build the SQL statements, in fallback order, that read all rows or one partition."""
        names, statements = self.fields().names, []
        for columns in (self.columns, {**self.columns, **self.columns_2008}):
            select_exprs = {name: columns.get(name, f"t.[{name}]") for name in names}
            where_clause = (
                f" WHERE ABS({select_exprs[self.sliced_by]} % {num_partitions}) = {partition_id}"
                if num_partitions > 1
                else ""
            )
            statements.append(
                f"SELECT {', '.join(select_exprs.values())} FROM {self.source}{where_clause}"
            )
        return list(dict.fromkeys(statements))


@cache
def _get_declared_schema(path: str) -> StructType:
    parent, _, name = path.rpartition(".")
    return (
        _get_declared_schema(parent)[name].dataType.elementType
        if parent
        else StructType.fromDDL(TABLES[name])
    )


def _server_property(name: str, sql_type: str = "nvarchar(256)") -> str:
    return f"CAST(SERVERPROPERTY('{name}') AS {sql_type})"


def _iso_timestamp_sql(column: str) -> str:
    return f"CONVERT(varchar(40), {column}, 127)"


_ALL_VIEWS = (
    View(
        "sql_instances",
        INSTANCE,
        "sys.dm_os_sys_info t",
        {
            "server_name": _server_property("ServerName"),
            "machine_name": _server_property("MachineName"),
            "instance_name": _server_property("InstanceName"),
            "product_version": _server_property("ProductVersion"),
            "product_level": _server_property("ProductLevel"),
            "edition": _server_property("Edition"),
            "full_version": "@@VERSION",
            "engine_edition": _server_property("EngineEdition", "int"),
            "collation": _server_property("Collation"),
            "is_clustered": _server_property("IsClustered", "bit"),
            "is_hadr": _server_property("IsHadrEnabled", "bit"),
            "fulltext": _server_property("IsFullTextInstalled", "bit"),
            "physical_memory_in_bytes": "NULL",
        },
        key=(),
        filled=("server_name",),
        columns_2008={
            "physical_memory_kb": "NULL",
            "physical_memory_in_bytes": "t.physical_memory_in_bytes",
        },
    ),
    View("sql_instances.servers", INSTANCE, "sys.servers t", key=("name",)),
    View("sql_instances.logins", INSTANCE, "sys.server_principals t", key=("name",)),
    View(
        "sql_instances.environments",
        ETL_CATALOG,
        "catalog.environments t JOIN catalog.folders f ON f.folder_id = t.folder_id",
        {"folder_name": "f.name"},
        key=("folder_name", "name"),
    ),
    View(
        "sql_instances.environments.variables",
        ETL_CATALOG,
        """catalog.environment_variables t
        JOIN catalog.environments e ON e.environment_id = t.environment_id
        JOIN catalog.folders f ON f.folder_id = e.folder_id""",
        {
            "folder_name": "f.name",
            "environment_name": "e.name",
            "value": "CAST(t.value AS nvarchar(max))",
        },
        owner=("folder_name", "environment_name"),
        key=("name",),
    ),
    View(
        "sql_databases",
        INSTANCE,
        "sys.databases t",
        key=("database_id",),
        filled=("name", "create_date", "compatibility_level"),
    ),
    View("sql_databases.files", INSTANCE, "sys.master_files t", owner=("database_id",)),
    View(
        "sql_databases.schemas",
        DATABASE,
        "sys.schemas t",
        key=("schema_id",),
        filled=("name",),
    ),
    View("sql_databases.types", DATABASE, "sys.types t", key=("user_type_id",)),
    View(
        "sql_databases.principals",
        DATABASE,
        "sys.database_principals t",
        key=("principal_id",),
        columns_2008={"authentication_type_desc": "NULL"},
    ),
    View(
        "sql_databases.role_members",
        DATABASE,
        "sys.database_role_members t",
        key=("role_principal_id", "member_principal_id"),
    ),
    View(
        "sql_databases.permissions",
        DATABASE,
        "sys.database_permissions t",
        sliced_by="major_id",
    ),
    View(
        "db_objects",
        DATABASE,
        """sys.objects t
        LEFT JOIN sys.sql_modules m ON m.object_id = t.object_id
        LEFT JOIN sys.check_constraints c ON c.object_id = t.object_id
        LEFT JOIN sys.default_constraints d ON d.object_id = t.object_id
        LEFT JOIN sys.triggers g ON g.object_id = t.object_id
        LEFT JOIN sys.foreign_keys f ON f.object_id = t.object_id""",
        {
            "definition": "COALESCE(m.definition, c.definition, d.definition)",
            "is_disabled": "COALESCE(g.is_disabled, c.is_disabled, f.is_disabled)",
            "is_instead_of_trigger": "g.is_instead_of_trigger",
            "referenced_object_id": "f.referenced_object_id",
            "delete_action": "f.delete_referential_action_desc",
            "update_action": "f.update_referential_action_desc",
        },
        key=("object_id",),
        filled=(
            *("schema_id", "name", "type", "type_desc", "is_ms_shipped"),
            *("create_date", "modify_date", "parent_object_id"),
        ),
        sliced_by="object_id",
    ),
    View(
        "db_objects.fk_columns",
        DATABASE,
        "sys.foreign_key_columns t",
        {"object_id": "t.constraint_object_id"},
        owner=("object_id",),
        key=("constraint_column_id",),
        sliced_by="object_id",
    ),
    View(
        "db_objects.properties",
        DATABASE,
        "(SELECT * FROM sys.extended_properties WHERE class IN (1, 7)) t",
        {"object_id": "t.major_id", "value": "CAST(t.value AS nvarchar(max))"},
        owner=("object_id",),
        key=("class", "minor_id", "name"),
        sliced_by="object_id",
    ),
    View(
        "db_columns",
        DATABASE,
        "sys.columns t",
        key=("object_id", "column_id"),
        filled=(
            "name",
            "user_type_id",
            "max_length",
            "precision",
            "scale",
            "is_identity",
            "default_object_id",
        ),
        sliced_by="object_id",
    ),
    View(
        "db_indexes",
        DATABASE,
        "sys.indexes t",
        key=("object_id", "index_id"),
        sliced_by="object_id",
    ),
    View(
        "db_indexes.index_columns",
        DATABASE,
        "sys.index_columns t",
        owner=("object_id", "index_id"),
        key=("index_column_id",),
        sliced_by="object_id",
    ),
    View(
        "db_indexes.partitions",
        DATABASE,
        "sys.partitions t",
        owner=("object_id", "index_id"),
        key=("partition_number",),
        filled=("rows",),
        sliced_by="object_id",
    ),
    View(
        "db_indexes.partitions.allocation_units",
        DATABASE,
        "sys.allocation_units t JOIN sys.partitions p ON p.partition_id = t.container_id",
        {
            "object_id": "p.object_id",
            "index_id": "p.index_id",
            "partition_number": "p.partition_number",
        },
        owner=("object_id", "index_id", "partition_number"),
        sliced_by="object_id",
    ),
    View(
        "db_dependencies",
        DATABASE,
        "sys.sql_expression_dependencies t",
        filled=("referencing_id", "referencing_minor_id"),
        sliced_by="referencing_id",
    ),
    View(
        "agent_jobs",
        INSTANCE,
        "msdb.dbo.sysjobs t LEFT JOIN msdb.dbo.syscategories c ON c.category_id = t.category_id",
        {"enabled": "CAST(t.enabled AS bit)", "category": "c.name"},
        key=("job_id",),
        filled=("name", "enabled"),
    ),
    View(
        "agent_jobs.steps",
        INSTANCE,
        "msdb.dbo.sysjobsteps t",
        owner=("job_id",),
        key=("step_id",),
    ),
    View(
        "agent_jobs.schedules",
        INSTANCE,
        "msdb.dbo.sysschedules t JOIN msdb.dbo.sysjobschedules j ON j.schedule_id = t.schedule_id",
        {"job_id": "j.job_id", "enabled": "CAST(t.enabled AS bit)"},
        owner=("job_id",),
        key=("schedule_id",),
    ),
    # An archive can only be fetched through a stored procedure that decrypts it on the server's own host.
    View(
        "etl_projects",
        ETL_CATALOG,
        "catalog.projects t JOIN catalog.folders f ON f.folder_id = t.folder_id",
        {
            "folder_name": "f.name",
            "last_deployed_time": _iso_timestamp_sql("t.last_deployed_time"),
            "archive": "NULL",
        },
        key=("project_id",),
    ),
    View(
        "etl_projects.packages",
        ETL_CATALOG,
        "catalog.packages t",
        owner=("project_id",),
        key=("name",),
    ),
    View(
        "etl_projects.parameters",
        ETL_CATALOG,
        "catalog.object_parameters t",
        {"design_default_value": "CAST(t.design_default_value AS nvarchar(max))"},
        owner=("project_id",),
    ),
    View(
        "etl_executions",
        ETL_CATALOG,
        "catalog.executions t",
        {
            "start_time": _iso_timestamp_sql("t.start_time"),
            "end_time": _iso_timestamp_sql("t.end_time"),
            "polled_at": _iso_timestamp_sql("SYSDATETIMEOFFSET()"),
        },
        key=("execution_id",),
    ),
    View(
        "package_files",
        INSTANCE,
        "msdb.dbo.sysssispackages t LEFT JOIN msdb.dbo.sysssispackagefolders f ON f.folderid = t.folderid",
        {"store": "'legacy'", "folder": "f.foldername", "content": "t.packagedata"},
        filled=("name",),
    ),
)
VIEWS = {view.name: view for view in _ALL_VIEWS}
