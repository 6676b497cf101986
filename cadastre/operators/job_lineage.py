"""Table-level read and write lineage of scheduled jobs, traced through SQL, packages, procedures and views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions import sql_text
from cadastre.functions.dynamic_sql import expand_dynamic_sql
from cadastre.functions.text import folded, is_one_of, trimmed
from cadastre.operators import graphs
from cadastre.operators.catalog.dependencies import (
    DEFAULT_SCHEMA,
    TARGET_DATABASE,
    instance_addresses,
    locate,
)
from cadastre.operators.catalog.scope import (
    FUNCTIONS,
    PROCEDURE,
    TABLE,
    VIEW,
    filter_by_type,
    schema_names,
)
from cadastre.operators.etl.jobs import SQL_SUBSYSTEM, job_package_links, job_steps
from cadastre.operators.packages import mining
from cadastre.operators.skew import join_aggregate, salted_join, ensure_min_partitions
from cadastre.sinks.scratch import materialize
from cadastre.sources.artifacts import get_package_sizes
from cadastre.sources.schemas import ARTIFACT_KEY, DATABASE_KEY, OBJECT_KEY, SCHEMA_KEY
from cadastre.sources.snapshot import Snapshot
from cadastre.sources.streamed_files import sought_fragments

JOB_KEY = ["instance_id", "job_id"]
TARGET_KEY = [f"target_{key}" for key in OBJECT_KEY]

# Identifies the job, package or module that references a name. Columns for the other two types are null.
USER = ["instance_id", "job_id", "origin", "path", "database_id", "object_id"]


def job_table_lineage(snapshot: Snapshot) -> DataFrame:
    """Return one row per job (enabled or not), table it reaches on any instance, and ``access``: "read" or "write".

    Lineage starts from the references in a job's SQL steps and in the data flow components of the packages it calls.
    Referenced views, procedures and functions are expanded transitively, including through cycles. Writing to a
    view turns all its underlying reads into writes. Triggers are ignored, and unresolved references are dropped.

    Each SQL text is parsed once, and the module graph is traversed once per distinct entry point across all jobs.
    """
    package_calls = job_package_links(
        snapshot.jobs, get_package_sizes(snapshot)
    ).filter(F.isnotnull("path"))
    package_calls = materialize(
        package_calls.select(*ARTIFACT_KEY, "job_id").distinct()
    )
    references = materialize(
        _resolve_references(
            materialize(_extract_name_references(snapshot, package_calls)), snapshot
        )
    )

    direct_refs = references.select("user.*", _target_node(F.lit(False)).alias("node"))
    package_refs = (
        direct_refs.filter(F.isnotnull("path"))
        .drop("job_id")
        .join(package_calls, ARTIFACT_KEY)
    )
    entry_points = (
        direct_refs.filter(F.isnotnull("job_id"))
        .unionByName(package_refs)
        .select(*JOB_KEY, "node")
        .distinct()
    )

    # Each module has two nodes: one for normal access, and one for access through a write to a view.
    is_write_through = F.col("is_beneath")
    module = F.struct(
        *(F.col(f"user.{key}").alias(name) for key, name in zip(OBJECT_KEY, TARGET_KEY))
    )
    edges = (
        references.filter(F.isnotnull("user.object_id"))
        .withColumn("is_beneath", F.explode(F.lit([False, True])))
        .select(
            _state(module, F.lit(None), is_write_through).alias("src"),
            _target_node(is_write_through).alias("dst"),
        )
    )
    entry_points = materialize(entry_points)
    is_table = F.isnotnull("node.table_name")
    reachable_tables = graphs.find_reachable_nodes(
        entry_points.filter(~is_table).select("node").distinct(), edges
    ).filter(is_table)
    indirect_refs = salted_join(
        entry_points.filter(~is_table).withColumnRenamed("node", "start"),
        reachable_tables,
        ["start"],
    )
    access = F.when(F.col("node.is_written"), "write").otherwise("read")
    return (
        entry_points.filter(is_table)
        .unionByName(indirect_refs.drop("start"))
        .distinct()
        .join(snapshot.jobs.select(*JOB_KEY, F.col("name").alias("job_name")), JOB_KEY)
        .select(
            *JOB_KEY,
            "node.object.*",
            access.alias("access"),
            "job_name",
            "node.table_name",
        )
    )


def _state(target: Column, table_name: Column, is_written: Column) -> Column:
    """Build a lineage graph node. ``table_name`` is set only for tables."""
    name = table_name.cast("string").alias("table_name")
    return F.struct(target.alias("object"), name, is_written.alias("is_written"))


def _target_node(is_write_through: Column) -> Column:
    """Build the lineage graph node for a reference's target."""
    return _state(
        F.struct(*TARGET_KEY),
        F.col("table_name"),
        F.col("is_written") | is_write_through,
    )


def _extract_name_references(snapshot: Snapshot, package_calls: DataFrame) -> DataFrame:
    """Extract the ``name`` of every table reference and routine call (``is_call``) for each referrer (``user``).

    Names are relative to ``home_database`` (default: the referrer's own database) and, for packages, ``home_server``.
    """
    steps = job_steps(snapshot.jobs).filter(is_one_of("subsystem", [SQL_SUBSYSTEM]))
    modules = filter_by_type(
        ensure_min_partitions(snapshot.objects), VIEW, PROCEDURE, *FUNCTIONS
    )
    components = mining.with_connections(
        sought_fragments(snapshot, package_calls), _data_flow_components()
    )
    connection_columns = {
        "home_server": folded("connection.server_name"),
        "home_database": F.col("connection.database_name"),
    }
    sources = (
        steps.select(
            *JOB_KEY,
            F.col("command").alias("sql"),
            F.col("database_name").alias("home_database"),
        ),
        modules.select(*OBJECT_KEY, F.col("definition").alias("sql")),
        components.withColumns(connection_columns).drop("connection", "places"),
    )

    def make_reference(name: Column, is_written: Column, is_call: bool) -> Column:
        return F.struct(
            name.alias("name"),
            is_written.alias("is_written"),
            F.lit(is_call).alias("is_call"),
        )

    statement = F.col("statement")
    context_columns = [
        "user",
        "home_server",
        "home_database",
        "table",
        "is_destination",
    ]
    table_refs = F.transform(
        sql_text.extract_table_references(statement),
        lambda ref: make_reference(ref["name"], ref["is_written"], False),
    )
    routine_refs = F.transform(
        sql_text.extract_routine_calls(statement),
        lambda name: make_reference(name, F.lit(False), True),
    )
    component_ref = make_reference(F.col("table"), F.col("is_destination"), False)
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources)
        .withColumn("user", F.struct(*USER))
        .select(
            *context_columns,
            F.explode(expand_dynamic_sql(F.coalesce("sql", F.lit("")))).alias("sql"),
        )
        .select(
            *context_columns,
            F.explode(F.array_distinct(sql_text.statements("sql"))).alias("statement"),
        )
        .select(
            *context_columns[:3],
            F.inline_outer(
                F.array_distinct(
                    F.concat(table_refs, routine_refs, F.array(component_ref))
                )
            ),
        )
        .filter(F.isnotnull("name"))
    )


def _data_flow_components() -> Column:
    """Return a package's data flow components as structs of ``sql``, ``table``, ``is_destination`` and ``connection_name``."""

    def parse_component(component: Column) -> Column:
        table = F.lower(
            trimmed(F.coalesce(component["open_rowset"], component["table_or_view"]))
        )
        # The table name is not SQL text and may be unquoted, so bracket-quote each of its parts.
        parts = F.translate(
            F.regexp_replace(table, r"\.(?![^\[]*\])", sql_text.DOT), "[]", ""
        )
        return F.struct(
            component["sql_command"].alias("sql"),
            F.regexp_replace(parts, f"[^{sql_text.DOT}]+", "[$0]").alias("table"),
            (component["component_type"] == mining.DESTINATION).alias("is_destination"),
            component["connection_name"].alias("connection_name"),
        )

    return F.transform(mining.components(), parse_component)


def _resolve_references(name_refs: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the distinct references to existing objects, with target ids, ``table_name`` (tables only) and ``is_written``."""
    server = sql_text.name_part("name", 4)
    database = sql_text.name_part("name", 3)
    uses_default_database = server.isNull() & database.isNull()
    is_package_ref = F.isnotnull("user.path")
    addresses = instance_addresses(snapshot.instances).toDF(
        "home_server", "instance_id"
    )
    references = (
        name_refs.filter(~is_package_ref)
        .withColumn("instance_id", F.col("user.instance_id"))
        .unionByName(
            join_aggregate(name_refs.filter(is_package_ref), addresses, ["home_server"])
        )
        .withColumns(
            {
                "referenced_server_name": server,
                "referenced_database_name": F.when(
                    uses_default_database, F.col("home_database")
                ).otherwise(database),
                "schema": F.coalesce(
                    sql_text.name_part("name", 2), F.lit(DEFAULT_SCHEMA)
                ),
                "entity": sql_text.name_part("name", 1),
            }
        )
    )
    objects = (
        filter_by_type(snapshot.objects, TABLE, VIEW, PROCEDURE, *FUNCTIONS)
        .join(schema_names(snapshot.databases), SCHEMA_KEY)
        .select(*OBJECT_KEY, folded("schema_name"), folded("name"), "name", "type")
        .toDF(*TARGET_KEY, "schema", "entity", "stored_name", "type")
    )
    # Most references point to the module's own database, so its ids need no lookup.
    is_local = uses_default_database & F.isnotnull("user.database_id")
    local_database_ids = {f"target_{key}": F.col(f"user.{key}") for key in DATABASE_KEY}
    databases = snapshot.databases.withColumnRenamed("name", "database_name")
    return (
        locate(references.filter(~is_local), snapshot.instances, databases)
        .unionByName(references.filter(is_local).withColumns(local_database_ids))
        .join(objects, [*TARGET_DATABASE, "schema", "entity"])
        .filter(
            F.when(F.col("is_call"), ~is_one_of("type", [TABLE, VIEW])).otherwise(
                ~is_one_of("type", [PROCEDURE])
            )
        )
        .select(
            "user",
            *TARGET_KEY,
            F.when(is_one_of("type", [TABLE]), F.col("stored_name")).alias(
                "table_name"
            ),
            (F.col("is_written") & is_one_of("type", [TABLE, VIEW])).alias(
                "is_written"
            ),
        )
        .distinct()
    )
