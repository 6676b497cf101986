"""Landing zone that ingests raw catalog extracts into a validated snapshot, updated per instance."""

from __future__ import annotations

import logging
import math
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.operators.skew import join_aggregate, bloom_filter_join
from cadastre.sinks.scratch import materialize
from cadastre.sinks.steps import run_steps
from cadastre.sinks.store import BATCH_COLUMN, TableStore, Table, Writer
from cadastre.sources.schemas import (
    CATALOG_TABLES,
    DATABASE_KEY,
    INSTANCE_KEY,
    OBJECT_KEY,
)
from cadastre.sources.snapshot import Snapshot

logger = logging.getLogger(__name__)


class ParentRelation(NamedTuple):
    """A parent relation, its key, and the child's foreign key columns (``held_in``)."""

    relation: str
    key: list[str]
    held_in: list[str]


PARENT_RELATIONS = {
    "sql_databases": ParentRelation("sql_instances", INSTANCE_KEY, INSTANCE_KEY),
    "agent_jobs": ParentRelation("sql_instances", INSTANCE_KEY, INSTANCE_KEY),
    "db_objects": ParentRelation("sql_databases", DATABASE_KEY, DATABASE_KEY),
    "db_columns": ParentRelation("db_objects", OBJECT_KEY, OBJECT_KEY),
    "db_indexes": ParentRelation("db_objects", OBJECT_KEY, OBJECT_KEY),
    "db_dependencies": ParentRelation(
        "db_objects", OBJECT_KEY, [*DATABASE_KEY, "referencing_id"]
    ),
}

# Deduplication runs in memory, so target this many rows per task regardless of the relation's size.
ROWS_PER_TASK = 250_000

# Keys of relations that nest entire catalog views as arrays. Their rows get extra weight when sizing partitions.
NESTED_KEYS = {
    "sql_instances": INSTANCE_KEY,
    "sql_databases": DATABASE_KEY,
    "agent_jobs": [*INSTANCE_KEY, "job_id"],
}
NESTED_ROW_WEIGHT = 10

# High-cardinality keys that colocate duplicate rows in the same partition.
REPARTITION_KEYS = (
    {name: parent.held_in for name, parent in PARENT_RELATIONS.items()}
    | NESTED_KEYS
    | {"db_objects": OBJECT_KEY}
)

RELATIONS = {
    name: Table(
        name,
        f"{schema}, copies bigint, quarantine_reason string, is_quarantined boolean",
        key=INSTANCE_KEY,
        split_by=["is_quarantined"],
    )
    for name, schema in CATALOG_TABLES.items()
}
COUNT_COLUMNS = ["rows_read", "repeats", "quarantined", "landed"]
LEDGER = Table(
    "ledger",
    "relation string, instance_id bigint, "
    + ", ".join(f"{column} bigint" for column in COUNT_COLUMNS),
    key=["relation", "instance_id"],
)


class LandingResult(NamedTuple):
    """A batch's row counts per relation and instance, and the error for each failed relation."""

    counts: DataFrame
    failures: dict[str, str]


class LandingZone:
    """A directory for incrementally ingesting catalog extracts from any set of instances.

    Each batch writes only its own rows. For every relation read successfully, they replace the earlier rows
    of all instances that appear anywhere in the batch. Other instances and relations are unchanged.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root, LEDGER, *RELATIONS.values())

    def land(self, extracts: Snapshot) -> LandingResult:
        """Ingest the catalog relations, removing duplicates and quarantining orphan rows."""
        failures: dict[str, str] = {}

        def write_batch(write: Writer) -> None:
            def land_relation(name: str) -> DataFrame:
                return _count(
                    name, write(RELATIONS[name], validate_relation(extracts, name))
                )

            outcomes = run_steps(
                extracts.spark,
                {name: partial(land_relation, name) for name in RELATIONS},
                logger.log,
            )
            failures.update(
                {
                    name: outcome.error
                    for name, outcome in outcomes.items()
                    if outcome.error
                }
            )
            counts = {
                name: outcome.result
                for name, outcome in outcomes.items()
                if not outcome.error
            }
            if counts:
                write(LEDGER, _build_ledger(counts))

        batch_id = self.store.next_batch()
        self.store.commit(batch_id, write_batch)
        ledger = self.store.read_with_batch(LEDGER)
        return LandingResult(
            ledger.filter(
                (F.col(BATCH_COLUMN) == batch_id) & (F.col("rows_read") > 0)
            ).drop(BATCH_COLUMN),
            failures,
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the non-quarantined rows from each instance's latest batch."""
        audit_cols = ["copies", "quarantine_reason", "is_quarantined"]
        tables = {
            name: self._current(name).filter(~F.col("is_quarantined")).drop(*audit_cols)
            for name in RELATIONS
        }
        return Snapshot.of(self.store.spark, **tables)

    def quarantine(self, relation: str) -> DataFrame:
        """Return a relation's quarantined rows with their ``quarantine_reason``."""
        return self._current(relation).filter("is_quarantined").drop("is_quarantined")

    def _current(self, relation: str) -> DataFrame:
        # Use the ledger because it also records batches in which an instance had no rows left in this relation.
        latest_batches = self.store.read_with_batch(LEDGER).filter(
            F.col("relation") == relation
        )
        df = self.store.read_with_batch(RELATIONS[relation])
        return join_aggregate(
            df, latest_batches, ["instance_id", BATCH_COLUMN], "left_semi"
        ).drop(BATCH_COLUMN)


def validate_relation(extracts: Snapshot, relation: str) -> DataFrame:
    """Deduplicate a relation, adding each row's occurrence count (``copies``) and any ``quarantine_reason``.

    A quarantined parent row still counts as present. If the parent relation cannot be read, this relation
    fails too; otherwise all of its rows would be quarantined and replace valid rows from earlier batches.
    """
    df = extracts.table(relation)
    flagged = df.withColumn("quarantine_reason", F.lit(None).cast("string"))
    if parent := PARENT_RELATIONS.get(relation):
        # Compare keys only, so the rows of a large database are never shuffled into a single partition.
        parent_keys = (
            extracts.table(parent.relation).select(*parent.key).toDF(*parent.held_in)
        )
        missing_keys = materialize(
            _find_missing_keys(df.select(*parent.held_in), parent_keys)
        )
        is_orphan = F.greatest(F.isnotnull("is_lost"), *map(F.isnull, parent.held_in))
        flagged = bloom_filter_join(
            df, missing_keys.withColumn("is_lost", F.lit(True)), parent.held_in, "left"
        )
        flagged = flagged.withColumn(
            "quarantine_reason",
            F.when(is_orphan, f"its owner is not in {parent.relation}"),
        )
    weighted_count = df.count() * (NESTED_ROW_WEIGHT if relation in NESTED_KEYS else 1)
    num_partitions = max(
        math.ceil(weighted_count / ROWS_PER_TASK),
        extracts.spark.sparkContext.defaultParallelism,
    )
    return (
        flagged.repartition(num_partitions, *REPARTITION_KEYS[relation])
        .groupBy(*df.columns, "quarantine_reason")
        .agg(F.count("*").alias("copies"))
        .withColumn("is_quarantined", F.col("quarantine_reason").isNotNull())
    )


def _find_missing_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return the distinct keys in ``child_keys`` that are missing from ``parent_keys``.

    Avoids an anti join, which Catalyst would push below the aggregation, shuffling every row of a hot key.
    """
    combined = child_keys.withColumn("is_present", F.lit(False)).union(
        parent_keys.withColumn("is_present", F.lit(True))
    )
    keys = combined.groupBy(*child_keys.columns).agg(
        F.bool_or("is_present").alias("is_present")
    )
    return keys.filter(~F.col("is_present")).drop("is_present")


def _count(relation: str, df: DataFrame) -> DataFrame:
    quarantined = F.col("is_quarantined").cast("bigint")
    counts = (F.col("copies"), F.col("copies") - 1, quarantined, 1 - quarantined)
    return df.select(F.lit(relation), "instance_id", *counts).toDF(
        *LEDGER.key, *COUNT_COLUMNS
    )


def _build_ledger(counts: dict[str, DataFrame]) -> DataFrame:
    """Aggregate row counts for every ingested relation and instance in the batch, filling missing pairs with zeros."""
    sum_exprs = (F.sum(column).alias(column) for column in COUNT_COLUMNS)
    totals = materialize(
        reduce(DataFrame.union, counts.values()).groupBy(*LEDGER.key).agg(*sum_exprs)
    )
    all_keys = (
        totals.select("instance_id")
        .distinct()
        .withColumn("relation", F.explode(F.lit(list(counts))))
    )
    return all_keys.join(totals, LEDGER.key, "left").fillna(0)
