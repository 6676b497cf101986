"""Save a snapshot from any source in the folder layout that all queries read.

A snapshot is written once and read many times. In the *bucketed* layout, object-level tables are shuffled once by
object key, so reports can join them without another shuffle. Hashing by object also avoids skew, as a hot instance
or database is spread across all buckets. Two lookups that use other join keys are precomputed as well: columns
are enriched with their default definition, and a narrow index stores the schema and name of every object.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.operators.catalog.scope import filter_by_type, schema_names
from cadastre.operators.skew import left_join_where
from cadastre.sinks import scratch
from cadastre.sinks.buckets import read_bucketed, write_bucketed
from cadastre.sinks.delivery import Delivery
from cadastre.sinks.steps import run_steps
from cadastre.sources.schemas import (
    CATALOG_TABLES,
    DATABASE_KEY,
    ETL_TABLES,
    OBJECT_KEY,
    SCHEMA_KEY,
)
from cadastre.sources.snapshot import (
    DEFAULT_CONSTRAINT_TYPE,
    NAME_INDEX,
    Snapshot,
    table_path,
)

# Bucketing columns for each table, which identify the object that a row describes.
BUCKET_KEYS = {
    "db_objects": OBJECT_KEY,
    "db_columns": OBJECT_KEY,
    "db_indexes": OBJECT_KEY,
    "db_dependencies": [*DATABASE_KEY, "referencing_id"],
    NAME_INDEX: OBJECT_KEY,
}

# Target bucket size for shared lookups, in db_columns rows. Bucketing is skipped if they fit in one bucket.
COLUMNS_PER_BUCKET = 1_000_000


def save_snapshot(snapshot: Snapshot, delivery: Delivery, buckets: int = 0) -> None:
    """Write the catalog and ETL tables. Snapshots are not redacted.

    Args:
        buckets: Number of buckets, or 0 for no bucketing. One task reads each bucket; aim for 128 MB of objects each.
    """

    def prepare_for_bucketing(name: str) -> DataFrame:
        if name == NAME_INDEX:
            return snapshot.object_names.drop("schema_name").join(
                schema_names(snapshot.databases), SCHEMA_KEY, "left"
            )
        return (
            snapshot.columns_with_defaults
            if name == "db_columns"
            else snapshot.table(name)
        )

    def save_table(name: str) -> None:
        if buckets and name in BUCKET_KEYS:
            write = partial(
                write_bucketed,
                prepare_for_bucketing(name),
                key=BUCKET_KEYS[name],
                buckets=buckets,
            )
        else:
            write = (
                snapshot.table(name).sortWithinPartitions("instance_id").write.parquet
            )
        delivery.publish(table_path("", name), write)

    table_names = [*CATALOG_TABLES, *ETL_TABLES, *([NAME_INDEX] if buckets else [])]
    delivery.run({name: partial(save_table, name) for name in table_names})


def with_shared_lookups(
    snapshot: Snapshot, log: Callable[[int, str], None]
) -> Snapshot:
    """Return the snapshot with its columns and object names materialized as bucketed scratch tables.

    Most schema reports join one or both and would otherwise each reshuffle them. A lookup that fails to
    build is logged and skipped, so an unreadable table fails only the reports that depend on it.
    """
    spark = snapshot.spark

    def materialize_lookup(
        build_lookup: Callable[[Snapshot], DataFrame],
    ) -> DataFrame | None:
        num_buckets = math.ceil(snapshot.columns.count() / COLUMNS_PER_BUCKET)
        if num_buckets < 2:
            return None
        path = scratch.new_scratch_path(spark, "table")
        write_bucketed(
            build_lookup(snapshot),
            path,
            OBJECT_KEY,
            max(num_buckets, spark.sparkContext.defaultParallelism),
        )
        return read_bucketed(spark, path)

    builders = {
        "db_columns": _columns_with_defaults,
        NAME_INDEX: lambda snap: snap.object_names,
    }
    steps = {
        name: partial(materialize_lookup, builder)
        for name, builder in builders.items()
        if not snapshot.is_prepared(name)
    }
    outcomes = run_steps(
        spark, steps, lambda level, message: log(level, f"Lookup of {message}")
    )
    return snapshot.with_prepared(
        **{name: outcome.result for name, outcome in outcomes.items() if outcome.result}
    )


def _columns_with_defaults(snapshot: Snapshot) -> DataFrame:
    """Compute ``Snapshot.columns_with_defaults`` using a second scan, so the many columns with no default skip the join."""
    join_key = [*DATABASE_KEY, "default_object_id"]
    defaults = (
        filter_by_type(snapshot.objects, DEFAULT_CONSTRAINT_TYPE)
        .select(*OBJECT_KEY, "definition")
        .toDF(*join_key, "default_value")
    )
    return left_join_where(
        snapshot.columns, F.zeroifnull("default_object_id") != 0, defaults, join_key
    )
