"""Object, code and column changes between a snapshot and a later read of the same instances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.operators.skew import MAY_MATCH, with_bloom_filter_flag
from cadastre.sources.replies import ENTRY_KEY, OK, READ_KEY, Replies, latest
from cadastre.sources.schemas import COLUMN_KEY, DATABASE_KEY, OBJECT_KEY
from cadastre.sources.snapshot import Snapshot

COMPARED_FIELDS = {
    "db_objects": ("name", "schema_id", "type", "definition"),
    "db_columns": (
        *("name", "user_type_id", "max_length", "precision", "scale"),
        *("is_nullable", "is_identity", "default_object_id"),
    ),
}


def catalog_changes(snapshot: Snapshot, responses: Replies) -> DataFrame:
    """Return one row per object (``column_id`` 0) or column that was "added", "dropped" or "altered".

    Only successful reads are compared, each against its whole database. If a read has rejected rows, missing
    records may be among them and are not reported as dropped. Field comparisons are exact and null-safe, and
    ``changed_fields`` lists the fields that differ. ``name`` is the latest known name.
    """
    return reduce(
        DataFrame.union,
        (_diff_relation(relation, snapshot, responses) for relation in COMPARED_FIELDS),
    )


def uncompared_reads(responses: Replies) -> DataFrame:
    """Return object and column reads ``compared`` "not at all" (unsuccessful) or "in part" (rejected rows)."""
    is_ok = F.col("status") == OK
    return (
        responses.reads.filter(
            F.col("view_name").isin(*COMPARED_FIELDS)
            & (~is_ok | (F.col("rows_rejected") > 0))
        )
        .withColumn("compared", F.when(is_ok, "in part").otherwise("not at all"))
        .select(*READ_KEY, "compared", "status", "message", "rows_rejected")
    )


def _diff_relation(relation: str, snapshot: Snapshot, responses: Replies) -> DataFrame:
    """Diff one relation by record key to avoid skew from large databases. Definitions are shuffled as hashes."""
    fields = sorted(COMPARED_FIELDS[relation])
    reads = responses.reads.filter(
        (F.col("view_name") == relation) & (F.col("status") == OK)
    )
    key = (
        COLUMN_KEY
        if relation == "db_columns"
        else [*OBJECT_KEY, F.lit(0).cast("bigint").alias("column_id")]
    )
    state = F.struct(
        *(
            F.unhex(F.sha2(name, 256)).alias(name) if name == "definition" else name
            for name in fields
        )
    )

    def name_if_changed(name: str) -> Column:
        return F.when(~F.col("before")[name].eqNullSafe(F.col("after")[name]), name)

    previous = (
        with_bloom_filter_flag(snapshot.table(relation), reads, DATABASE_KEY)
        .filter(MAY_MATCH)
        .select(*key, state.alias("before"))
    )
    current = latest(
        responses.rows(relation).select(*key, state.alias("after"), *ENTRY_KEY),
        COLUMN_KEY,
    )
    change = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "dropped")
        .otherwise("altered")
    )
    return (
        previous.join(current, COLUMN_KEY, "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .join(reads.select(*DATABASE_KEY, "rows_rejected"), DATABASE_KEY)
        .filter(F.isnotnull("after") | (F.col("rows_rejected") == 0))
        .select(
            F.lit(relation).alias("relation"),
            *COLUMN_KEY,
            change.alias("change"),
            F.coalesce("after.name", "before.name").alias("name"),
            F.when(change == "altered", F.concat_ws(",", *map(name_if_changed, fields)))
            .otherwise("")
            .alias("changed_fields"),
        )
    )
