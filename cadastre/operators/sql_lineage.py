"""Table- and column-level lineage for the SQL in modules, job steps and packages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions import sql_text
from cadastre.functions.dynamic_sql import expand_dynamic_sql
from cadastre.functions.evaluation import let
from cadastre.functions.text import folded, is_one_of
from cadastre.operators.catalog.dependencies import (
    DEFAULT_SCHEMA,
    instance_addresses,
    server_links,
)
from cadastre.operators.catalog.scope import (
    FUNCTIONS,
    MODULES,
    TABLE,
    VIEW,
    filter_by_type,
    schema_names,
)
from cadastre.operators.etl.jobs import SQL_SUBSYSTEM, job_steps
from cadastre.operators.packages import mining
from cadastre.operators.skew import join_aggregate, ensure_min_partitions
from cadastre.sinks.scratch import materialize
from cadastre.sources.schemas import ARTIFACT_KEY, DATABASE_KEY, OBJECT_KEY, SCHEMA_KEY
from cadastre.sources.snapshot import Snapshot
from cadastre.sources.streamed_files import package_fragments

SCRIPT_KEY = ["instance_id", "source", "location"]
TABLE_NAME_COLUMNS = ["database_name", "schema_name", "table_name"]
TARGET_KEY = [f"target_{key}" for key in OBJECT_KEY]

UNKNOWN_SERVER = ""


def embedded_sql_lineage(snapshot: Snapshot) -> DataFrame:
    """Return one row for each table and each column that a script reads or writes.

    ``source`` is "module", "job_step" or "package", and ``location`` identifies the script in JSON.
    ``access`` is "read" or "write"; table-level rows have a null ``column_name``. Names are case-folded,
    and ``server_name`` is null for the script's own instance and empty if the server is unknown.

    Names are resolved against the catalogs, across linked servers and package connections. An
    unresolved table has null ``target_`` ids and no column-level rows. It is excluded unless its
    name is qualified, since it may be a built-in function.

    Columns are attributed through aliases, per query block (see ``sql_text.extract_table_references``).
    ``*``, an insert without a column list and a data flow component that names a table expand to all
    of the table's columns, excluding identity columns for writes. Only the literal parts of dynamic
    SQL are analysed.
    """
    references = materialize(
        _resolve_references(
            _extract_table_references(_extract_scripts(snapshot)), snapshot
        )
    )
    lineage_key = [*SCRIPT_KEY, "server_name", *TABLE_NAME_COLUMNS, *TARGET_KEY]

    resolved = references.filter(F.col("target_object_id").isNotNull())
    names_by_access = F.create_map(
        F.lit("write"), "written_columns", F.lit("read"), "other_names"
    )
    lookup_names = F.array_distinct(F.array("column_name", F.lit(sql_text.ALL_COLUMNS)))
    catalog_columns = (
        snapshot.columns.select(*OBJECT_KEY, folded("name"), "is_identity")
        .toDF(*TARGET_KEY, "column_name", "is_identity")
        .withColumn("used_as", F.explode(lookup_names))
    )
    column_lineage = (
        resolved.select(
            *lineage_key, F.explode(names_by_access).alias("access", "names")
        )
        .select(
            *lineage_key,
            "access",
            F.explode(F.array_distinct("names")).alias("used_as"),
        )
        .join(catalog_columns, [*TARGET_KEY, "used_as"])
        .filter(
            ~(
                F.col("is_identity")
                & (F.col("access") == "write")
                & (F.col("used_as") == sql_text.ALL_COLUMNS)
            )
        )
        .select(*lineage_key, "access", "column_name")
    )

    # Keep a reference with an unknown server only if none of the package's connections resolves the table.
    is_unknown_server = F.col("server_name").eqNullSafe(UNKNOWN_SERVER)
    unmatched = references.filter(is_unknown_server).join(
        resolved, [*SCRIPT_KEY, "schema_name", "table_name"], "left_anti"
    )
    table_lineage = references.filter(~is_unknown_server).unionByName(unmatched)
    table_lineage = table_lineage.select(
        *lineage_key,
        F.when(F.col("is_written"), "write").otherwise("read").alias("access"),
    )
    lineage = table_lineage.unionByName(
        column_lineage, allowMissingColumns=True
    ).distinct()
    return lineage.select(
        *SCRIPT_KEY,
        "access",
        "server_name",
        *TABLE_NAME_COLUMNS,
        "column_name",
        *TARGET_KEY,
    )


def _extract_scripts(snapshot: Snapshot) -> DataFrame:
    """Return each ``sql`` script with the ``home_server`` (null if local) and ``home_database`` it runs in."""

    def select_scripts(source: str, df: DataFrame, *location_columns: str) -> DataFrame:
        with_location = df.withColumns(
            {
                "source": F.lit(source),
                "location": F.to_json(F.struct(*location_columns)),
            }
        )
        return with_location.select(
            *SCRIPT_KEY,
            "sql",
            "home_server",
            "is_guess",
            folded("database_name").alias("home_database"),
        )

    def with_local_server(df: DataFrame, sql_column: str) -> DataFrame:
        server_columns = {
            "home_server": F.lit(None).cast("string"),
            "is_guess": F.lit(False),
        }
        return df.withColumnRenamed(sql_column, "sql").withColumns(server_columns)

    databases = snapshot.databases.select(
        *DATABASE_KEY, F.col("name").alias("database_name")
    )
    modules = filter_by_type(ensure_min_partitions(snapshot.objects), *MODULES).join(
        databases, DATABASE_KEY, "left"
    )
    steps = job_steps(snapshot.jobs).filter(is_one_of("subsystem", [SQL_SUBSYSTEM]))
    return (
        select_scripts(
            "module",
            with_local_server(modules, "definition"),
            "database_id",
            "object_id",
            "name",
        )
        .union(
            select_scripts(
                "job_step", with_local_server(steps, "command"), "job_id", "step_id"
            )
        )
        .union(
            select_scripts(
                "package",
                _extract_package_sql(package_fragments(snapshot)),
                "origin",
                "path",
            )
        )
        .filter(F.col("sql").isNotNull())
    )


def _extract_package_sql(fragments: DataFrame) -> DataFrame:
    """Return each package statement with the server and database of its component's connection.

    A statement without a connection gets one row with an unknown server, plus one candidate row
    (``is_guess``) for each server and database that the package connects to.
    """

    def build_target(connection: Column, is_guess: bool) -> Column:
        return F.struct(
            F.coalesce(folded(connection["server_name"]), F.lit(UNKNOWN_SERVER)).alias(
                "home_server"
            ),
            folded(connection["database_name"]).alias("database_name"),
            F.lit(is_guess).alias("is_guess"),
        )

    def build_statement(sql: Column, connection_name: Column) -> Column:
        return F.struct(
            sql.alias("sql"), connection_name.cast("string").alias("connection_name")
        )

    def build_attribute_statement(match: Column) -> Column:
        return build_statement(
            match["sql"],
            mining.get_attribute(
                mining.get_element(match["node_id"]), "ConnectionName"
            ),
        )

    def build_component_statement(component: Column) -> Column:
        sql_prefix = F.when(
            component["component_type"] == mining.DESTINATION, "INSERT "
        ).otherwise("SELECT * FROM ")
        table_name = F.coalesce(component["open_rowset"], component["table_or_view"])
        return build_statement(
            F.concat(sql_prefix, table_name), component["connection_name"]
        )

    statements = F.concat(
        F.transform(mining.embedded_sql(), build_attribute_statement),
        F.transform(
            mining.cdata_sql(), lambda match: build_statement(match["sql"], F.lit(None))
        ),
        F.transform(mining.components(), build_component_statement),
    )
    connection = F.col("connection")
    candidates = F.array_distinct(
        F.transform("places", lambda candidate: build_target(candidate, is_guess=True))
    )
    targets = F.array_append(
        F.when(connection.isNull(), candidates).otherwise(F.array()),
        build_target(connection, False),
    )
    return mining.with_connections(fragments, statements).select(
        *ARTIFACT_KEY, "sql", F.inline(targets)
    )


def _extract_table_references(scripts: DataFrame) -> DataFrame:
    """Return one row per statement and referenced table, with its candidate column names."""
    script_columns = [*SCRIPT_KEY, "home_server", "home_database", "is_guess"]
    return (
        scripts.select(
            *script_columns, F.explode(expand_dynamic_sql("sql")).alias("sql")
        )
        .select(
            *script_columns,
            F.explode(F.array_distinct(sql_text.statements("sql"))).alias("statement"),
        )
        .select(
            *script_columns,
            F.inline(sql_text.extract_table_references(F.col("statement"))),
        )
        .withColumns(
            {
                "table_name": sql_text.name_part("name", 1),
                "schema_name": F.coalesce(
                    sql_text.name_part("name", 2), F.lit(DEFAULT_SCHEMA)
                ),
                "database_name": F.coalesce(
                    sql_text.name_part("name", 3), "home_database"
                ),
                "linked_server": sql_text.name_part("name", 4),
            }
        )
    )


def _resolve_references(references: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Resolve table references to catalog ids. Linked server names are scoped to an instance."""
    addresses = instance_addresses(snapshot.instances).toDF(
        "home_server", "home_instance_id"
    )
    links = server_links(snapshot.instances).select(
        "instance_id", "server", "target_instance_id"
    )
    relations = (
        filter_by_type(snapshot.objects, TABLE, VIEW, *FUNCTIONS)
        .join(
            schema_names(
                snapshot.databases.withColumnRenamed("name", "database_name"),
                "database_name",
            ),
            SCHEMA_KEY,
        )
        .select(
            *OBJECT_KEY, folded("database_name"), folded("schema_name"), folded("name")
        )
        .toDF(*TARGET_KEY, *TABLE_NAME_COLUMNS)
    )

    def resolve_instance_id(
        server_column: str, default_column: str, resolved_column: str
    ) -> Column:
        return F.when(F.col(server_column).isNull(), F.col(default_column)).otherwise(
            F.col(resolved_column)
        )

    return (
        join_aggregate(references, addresses, ["home_server"], "left")
        .withColumn(
            "home_instance_id",
            resolve_instance_id("home_server", "instance_id", "home_instance_id"),
        )
        .join(
            links.toDF("home_instance_id", "linked_server", TARGET_KEY[0]),
            ["home_instance_id", "linked_server"],
            "left",
        )
        .withColumn(
            TARGET_KEY[0],
            resolve_instance_id("linked_server", "home_instance_id", TARGET_KEY[0]),
        )
        .join(relations, [TARGET_KEY[0], *TABLE_NAME_COLUMNS], "left")
        .filter(
            F.col("target_object_id").isNotNull()
            | (F.col("name").contains(sql_text.DOT) & ~F.col("is_guess"))
        )
        .select(
            *SCRIPT_KEY,
            F.coalesce("linked_server", "home_server").alias("server_name"),
            *TABLE_NAME_COLUMNS,
            *TARGET_KEY,
            "is_written",
            "written_columns",
            "other_names",
        )
    )
