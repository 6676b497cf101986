"""Validate, cast and nest the live or recorded responses from instances' flat catalog views.

A *read* consists of all packets for one instance, database and view (:mod:`cadastre.sources.system_views`). A
packet's *entries* are JSON objects; fields that are missing or have the wrong type become null. Packets are
deduplicated, and their input order does not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegralType, StructField

from cadastre.functions.evaluation import evaluate_once
from cadastre.functions.json_records import (
    parse_json_record,
    primitive_field,
    string_field,
)
from cadastre.functions.redaction import STRICT_RULES, redacted
from cadastre.operators.catalog.scope import collected_databases
from cadastre.operators.runs import is_permission_denied
from cadastre.operators.skew import (
    MAY_MATCH,
    drop_sparse_duplicates,
    with_bloom_filter_flag,
    ensure_min_partitions,
)
from cadastre.sinks import scratch
from cadastre.sinks.scratch import materialize
from cadastre.sources.schemas import DATABASE_KEY, TABLES
from cadastre.sources.snapshot import Snapshot, empty_table
from cadastre.sources.system_views import (
    DATABASE,
    DATABASE_LIST,
    SCHEMA_LIST,
    VIEWS,
    View,
)

READ_KEY = [*DATABASE_KEY, "view_name"]
ENTRY_KEY = ["packet_no", "position"]
READ_TIMEOUT_SECONDS = 600

OK, SKIPPED = "ok", "skipped"


@dataclass(frozen=True)
class Replies:
    """Parsed catalog responses. A read loads either all of its valid entries or none.

    Attributes:
        reads: one row per read with its ``status``, ``message``, ``rows_landed``, ``rows_rejected``, ``elapsed_ms``
            and a more strictly redacted ``log_message``.
        databases: the databases in scope, with their ``database_name`` and a ``have_schemas`` flag.
        entries: every entry of every read as a parsed ``record``, with any rejection reason in ``flaw``.
        landed_views: the names of the views with at least one loaded row.
    """

    reads: DataFrame
    databases: DataFrame
    entries: DataFrame
    landed_views: Sequence[str]

    @classmethod
    def of(
        cls,
        packets: DataFrame,
        databases: Sequence[str] = (),
        limit_seconds: int = READ_TIMEOUT_SECONDS,
    ) -> Replies:
        """Parse a stored table of packets and determine the status of each read.

        A database-level read is "skipped" unless the instance's database list shows that database as in scope and,
        for views other than the schema list, its schemas could be read. Otherwise the first packet that timed out
        or has an error sets the status: "timeout" if it timed out, else "permission_denied" or "error" with the
        redacted ``message``. A read without such a packet is "ok". Only "ok" reads load or reject entries.

        Args:
            databases: the names of the databases to collect. Defaults to all online user databases.
        """
        entries = _parse_packets(packets)
        read_summaries = materialize(_summarize_reads(entries, limit_seconds))
        is_ok = F.col("status") == OK

        listed_databases = _cast_valid_entries(
            entries.join(read_summaries.filter(is_ok), READ_KEY, "left_semi"),
            VIEWS[DATABASE_LIST],
        )
        target_databases = collected_databases(listed_databases, databases).groupBy(
            *DATABASE_KEY
        )
        schema_reads = read_summaries.filter(F.col("view_name") == SCHEMA_LIST).select(
            *DATABASE_KEY, is_ok.alias("have_schemas")
        )
        target_databases = target_databases.agg(
            F.min("database_name").alias("database_name")
        )
        target_databases = materialize(
            target_databases.join(schema_reads, DATABASE_KEY, "left").fillna(False)
        )

        is_in_scope = (
            F.when(F.col("view_name") == SCHEMA_LIST, F.isnotnull("have_schemas"))
            .when(_is_database_level(), F.col("have_schemas"))
            .otherwise(True)
        )
        reads = (
            read_summaries.join(target_databases, DATABASE_KEY, "left")
            .withColumn(
                "status", F.when(is_in_scope, F.col("status")).otherwise(SKIPPED)
            )
            .select(
                *READ_KEY,
                "status",
                *(
                    F.when(is_in_scope, F.col(name)).alias(name)
                    for name in ("message", "log_message")
                ),
                *(
                    F.when(is_ok, F.col(name)).otherwise(0).alias(name)
                    for name in ("rows_landed", "rows_rejected")
                ),
                "elapsed_ms",
            )
        )
        observation = Observation()
        nonempty_views = F.collect_set(
            F.when(F.col("rows_landed") > 0, F.col("view_name"))
        )
        reads = materialize(reads.observe(observation, nonempty_views.alias("views")))
        return cls(
            reads,
            target_databases,
            entries,
            sorted(VIEWS.keys() & observation.get["views"]),
        )

    def rows(self, view_name: str) -> DataFrame:
        """Return a view's loaded rows, typed but not deduplicated, with their ``packet_no`` and ``position``."""
        has_rows = view_name in self.landed_views
        matches_view = F.col("view_name") == view_name
        return _cast_valid_entries(
            self._of_good_reads(matches_view) if has_rows else self.entries.limit(0),
            VIEWS[view_name],
        )

    def rejects(self) -> DataFrame:
        """The entries of good reads that are no JSON object or lack a required field, as sent, with the ``reason``."""
        rejected = self.entries.filter(F.isnotnull("flaw")).join(
            self.reads.filter("rows_rejected > 0"), READ_KEY, "left_semi"
        )
        return rejected.select(
            *READ_KEY, *ENTRY_KEY, F.col("flaw").alias("reason"), "entry"
        )

    def problems(self) -> DataFrame:
        """Return the failed reads, plus a "database_skipped" row for each database whose schemas could not be read."""
        failed_reads = self.reads.filter(~F.col("status").isin(OK, SKIPPED)).join(
            self.databases, DATABASE_KEY, "left"
        )
        skipped_databases = self.databases.filter("NOT have_schemas").withColumn(
            "status", F.lit("database_skipped")
        )
        all_problems = failed_reads.unionByName(
            skipped_databases, allowMissingColumns=True
        )
        problem = F.col("status").alias("problem")
        message = F.col("log_message").alias("message")
        return all_problems.select(
            *DATABASE_KEY, "database_name", "view_name", problem, message
        )

    def snapshot(self) -> Snapshot:
        """Nest the loaded rows into snapshot tables, keeping the latest row for each key."""
        spark = self.reads.sparkSession

        def read_table(name: str) -> DataFrame:
            if name not in VIEWS:
                return empty_table(spark, TABLES[name])
            return self._nested(VIEWS[name]).select(*VIEWS[name].declared().names)

        return Snapshot(spark, read_table)

    def _of_good_reads(self, condition: Column) -> DataFrame:
        """Return the matching entries of "ok" reads. Few reads fail, so a Bloom filter lets most skip the shuffle."""
        excluded_reads = self.reads.filter(condition & (F.col("status") != OK))
        flagged_entries = with_bloom_filter_flag(
            self.entries.filter(condition), excluded_reads, READ_KEY
        )
        false_positives = flagged_entries.filter(MAY_MATCH).join(
            excluded_reads, READ_KEY, "left_anti"
        )
        return flagged_entries.filter(~F.col(MAY_MATCH)).unionByName(false_positives)

    def _nested(self, view: View) -> DataFrame:
        """Return a view's rows with each child view nested as an array, which is null if there are no child rows."""
        rows = self.rows(view.name)
        rows = (
            rows.drop(*ENTRY_KEY) if view.key is None else latest(rows, view.identity())
        )
        for child in view.children():
            parent_key = [*child.place(), *child.owner]
            child_array = F.collect_list(F.struct(*child.declared().names))
            children_by_parent = (
                self._nested(child)
                .groupBy(*parent_key)
                .agg(child_array)
                .toDF(*view.identity(), child.name)
            )
            rows = rows.join(children_by_parent, view.identity(), "left")
        return rows


def latest(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, by ``packet_no`` and then ``position``."""
    latest_row = F.max_by(F.struct(*df.drop(*ENTRY_KEY).columns), F.struct(*ENTRY_KEY))
    return df.groupBy(*key).agg(latest_row.alias("last")).select("last.*")


def _is_database_level() -> Column:
    return F.col("view_name").isin(
        [name for name, view in VIEWS.items() if view.level == DATABASE]
    )


@cache
def _rejection_reason() -> Column:
    """Return the reason an entry is rejected, or null if it is valid."""

    def check_required_fields(view: View) -> Column:
        fields = view.fields()
        null_checks = (
            F.when(F.isnull(_cast_field(fields[name])), f"no {name}")
            for name in view.required()
        )
        return F.when(
            F.col("view_name") == view.name, F.coalesce(*null_checks, F.lit(None))
        )

    return F.when(F.isnull("record"), "no JSON object").otherwise(
        F.coalesce(*map(check_required_fields, VIEWS.values()))
    )


def _parse_packets(packets: DataFrame) -> DataFrame:
    """Parse each entry once and write it to scratch storage, partitioned by view. An empty packet keeps one row."""
    entries = (
        drop_sparse_duplicates(ensure_min_partitions(packets), [*READ_KEY, "packet_no"])
        .select(
            *READ_KEY,
            "packet_no",
            "elapsed_ms",
            "error",
            F.posexplode_outer("rows").alias("position", "entry"),
        )
        .withColumn("record", evaluate_once(parse_json_record("entry")))
        .withColumn("flaw", F.when(F.isnotnull("position"), _rejection_reason()))
        .withColumn("entry", F.when(F.isnotnull("flaw"), F.col("entry")))
    )
    scratch_path = scratch.new_scratch_path(packets.sparkSession, "replies")
    entries.write.partitionBy("view_name").parquet(scratch_path)
    return packets.sparkSession.read.schema(entries.schema).parquet(scratch_path)


def _summarize_reads(entries: DataFrame, limit_seconds: int) -> DataFrame:
    """Compute the status, row counts and elapsed time of each read, whether or not it is in scope."""
    is_timed_out = (F.col("elapsed_ms") > 1000 * limit_seconds).eqNullSafe(True)
    failure = F.when(
        is_timed_out | F.isnotnull("error"),
        F.struct("packet_no", is_timed_out.alias("is_late"), "error"),
    )
    error = F.when(~F.col("trouble.is_late"), F.col("trouble.error"))
    status = (
        F.when(F.isnull("trouble"), OK)
        .when(F.col("trouble.is_late"), "timeout")
        .when(is_permission_denied(error), "permission_denied")
        .otherwise("error")
    )
    return (
        entries.groupBy(*READ_KEY)
        .agg(
            F.min(failure).alias("trouble"),
            (F.count("position") - F.count("flaw")).alias("rows_landed"),
            F.count("flaw").alias("rows_rejected"),
            F.max("elapsed_ms").alias("elapsed_ms"),
        )
        .withColumns(
            {
                "status": status,
                "message": redacted(error),
                "log_message": redacted(error, STRICT_RULES),
            }
        )
        .drop("trouble")
    )


def _cast_valid_entries(entries: DataFrame, view: View) -> DataFrame:
    valid_entries = entries.filter(
        (F.col("view_name") == view.name) & F.isnotnull("position") & F.isnull("flaw")
    )
    return valid_entries.select(
        *view.place(), *map(_cast_field, view.fields()), *ENTRY_KEY
    )


def _cast_field(field: StructField) -> Column:
    record = F.col("record")
    if isinstance(field.dataType, BooleanType | IntegralType):
        return primitive_field(record, field.name, field.dataType).alias(field.name)
    text = string_field(record, field.name)
    is_binary = isinstance(field.dataType, BinaryType)
    return (
        F.try_to_binary(text, F.lit("base64"))
        if is_binary
        else text.try_cast(field.dataType)
    ).alias(field.name)
