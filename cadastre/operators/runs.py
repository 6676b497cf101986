"""Audit previous collection runs from their logs, regardless of duplicate lines or line order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.numbers import finite_double, two_places
from cadastre.functions.text import ColumnOrName, contains_any, folded, empty_if_null
from cadastre.operators.catalog.scope import Catalog
from cadastre.operators.skew import join_aggregate, salted_join
from cadastre.sinks.scratch import materialize
from cadastre.sources import logs
from cadastre.sources.schemas import INSTANCE_KEY, LINE_KEY, RUN_KEY

# Columns that locate an extract. Extract listings use an empty string for levels that do not apply.
LOCATION_KEY = ["instance_id", "database_name", "schema_name"]
LABEL_PARTS = ["database_name", "schema_name", "report"]

# Phrases that identify permission errors in server and operating system messages.
PERMISSION_DENIED_PHRASES = (
    "permission was denied",
    "does not have permission",
    "Login failed",
    "Cannot open database",
    "access denied",
)

# The folder for instance-level reports, and the characters that are invalid in Windows folder names.
INSTANCE_FOLDER = "_instance"
UNSAFE_FOLDER_CHARS = '\\/:*?"<>|'
ALL_FOLDERS = "*"

# Instance-level reports that a collection needs in order to be usable.
REQUIRED_REPORTS = ("Server Config", "Database Summary")

# The kinds of item that a run must deliver, and the key columns of an item.
ITEM_KINDS = ("file", "database", "schema")
ITEM_KEY = ["instance_id", "kind", "database", "schema", "report"]


def is_permission_denied(message: ColumnOrName) -> Column:
    """Return whether an error message indicates a permission error."""
    return contains_any(message, PERMISSION_DENIED_PHRASES)


def extract_metrics(log: DataFrame) -> DataFrame:
    """Return the row count, size in MB and elapsed seconds of each successful extract."""
    return (
        logs.parse_extract_lines(log, logs.SUCCESS)
        .select(
            *LINE_KEY,
            "logged_at",
            *LABEL_PARTS,
            "row_count",
            finite_double(F.col("size_mb")).alias("size_mb"),
            finite_double(F.col("elapsed_s")).alias("elapsed_s"),
        )
        .distinct()
    )


def classify_failures(log: DataFrame) -> DataFrame:
    """Classify failed extracts as "permission_denied" or "error", and skipped databases as "database_skipped"."""
    failure_class = F.when(
        is_permission_denied("message"), "permission_denied"
    ).otherwise("error")
    failures = logs.parse_extract_lines(log, logs.FAILURE).select(
        *LINE_KEY, *LABEL_PARTS, failure_class.alias("failure_class"), "message"
    )
    skipped = logs.parse_skipped_database_lines(log).withColumn(
        "failure_class", F.lit("database_skipped")
    )
    return failures.unionByName(skipped, allowMissingColumns=True).distinct()


def output_summary(log: DataFrame) -> DataFrame:
    """Aggregate each run's size in MB and file, database and schema counts, by top-level folder and overall ("*")."""
    files = (
        logs.parse_extract_lines(log, logs.SUCCESS)
        .select(
            *LINE_KEY,
            folded("database_name").alias("database"),
            folded("schema_name").alias("schema"),
            F.col("size_mb").try_cast("decimal(38,16)").alias("size_mb"),
        )
        .distinct()
    )
    # Aggregate one level at a time so that plain counts can replace distinct counts.
    totals = [F.sum("files").alias("files"), F.try_sum("size_mb").alias("size_mb")]
    per_schema = (
        files.withColumn("files", F.lit(1))
        .groupBy(*RUN_KEY, "database", "schema")
        .agg(*totals)
    )
    per_database = per_schema.groupBy(*RUN_KEY, "database").agg(
        *totals, F.count("schema").alias("schemas")
    )
    folder = F.translate(
        "database", UNSAFE_FOLDER_CHARS, "_" * len(UNSAFE_FOLDER_CHARS)
    )
    rollup_folders = F.array(
        F.coalesce(folder, F.lit(INSTANCE_FOLDER)), F.lit(ALL_FOLDERS)
    )
    return (
        per_database.withColumn("top_dir", F.explode(rollup_folders))
        .groupBy(*RUN_KEY, "top_dir")
        .agg(
            *totals,
            F.count("database").alias("databases"),
            F.sum("schemas").alias("schemas"),
        )
        .withColumn("size_mb", two_places("size_mb"))
    )


def expected_extracts(
    catalog: Catalog,
    instance_reports: Sequence[str],
    database_reports: Sequence[str],
    schema_reports: Sequence[str],
) -> DataFrame:
    """Return one row per ``report`` expected for each instance, database and schema."""
    levels = (
        (catalog.snapshot.instances.select(*LOCATION_KEY[:1]), instance_reports),
        (catalog.databases.select(*LOCATION_KEY[:2]), database_reports),
        (catalog.schemas.select(*LOCATION_KEY), schema_reports),
    )
    extracts = (
        locations.withColumn("report", F.explode(F.lit(list(reports))))
        for locations, reports in levels
    )
    return _union_levels(extracts).select(*LOCATION_KEY, "report")


def pending_extracts(catalog: Catalog) -> DataFrame:
    """Return the extracts that each instance's latest run did not complete.

    ``run_id`` identifies that run, and is null if the instance has no runs.
    ``reason`` is "failed", "interrupted" (started with no logged outcome) or "not_started".
    """
    log = catalog.snapshot.run_log
    extract_key = ["instance_id", "database", "schema", "report"]
    latest_runs = log.groupBy("instance_id").agg(F.max("run_id").alias("run_id"))
    event_flags = {
        event: F.bool_or(F.col("event") == event).alias(event)
        for event in logs.EVENT_PATTERNS
    }
    progress = (
        _with_folded_location(logs.parse_extract_lines(log))
        .groupBy(*extract_key, "run_id")
        .agg(*event_flags.values())
    )
    reason = (
        F.when(F.col(logs.FAILURE), "failed")
        .when(F.col(logs.START), "interrupted")
        .otherwise("not_started")
    )
    expected = expected_extracts(
        catalog, logs.INSTANCE_REPORTS, logs.DATABASE_REPORTS, logs.SCHEMA_REPORTS
    )
    return (
        join_aggregate(
            _with_folded_location(expected), latest_runs, INSTANCE_KEY, "left"
        )
        .join(progress, [*extract_key, "run_id"], "left")
        .filter(~F.col(logs.SUCCESS).eqNullSafe(True))
        .select(*LOCATION_KEY, "report", reason.alias("reason"), "run_id")
    )


def with_line_counts(extracts: DataFrame, log: DataFrame) -> DataFrame:
    """Add the number of ``starts`` and ``successes`` logged for each extract under its ``run_id``.

    Expects a run's own log, which contains no duplicate lines.
    """
    extract_key = [*RUN_KEY, "database", "schema", "report"]
    event_by_column = {"starts": logs.START, "successes": logs.SUCCESS}
    counts = (
        _with_folded_location(logs.parse_extract_lines(log, *event_by_column.values()))
        .groupBy(*extract_key)
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(name)
                for name, event in event_by_column.items()
            )
        )
    )
    with_counts = _with_folded_location(extracts).join(counts, extract_key, "left")
    return with_counts.select(*extracts.columns, *event_by_column).fillna(
        0, list(event_by_column)
    )


class Verification(NamedTuple):
    """The result of reconciling logged runs against their instances' catalogs.

    Attributes:
        verdicts: per run, the number of missing files, databases and schemas, and whether it passed.
        missing_items: each missing item with its ``severity``; a missing schema is only a warning.
    """

    verdicts: DataFrame
    missing_items: DataFrame


def verify_runs(catalog: Catalog) -> Verification:
    """Check each run for the required instance files and for every collected database and schema."""
    log = catalog.snapshot.run_log
    required = materialize(_required_items(catalog))
    delivered = materialize(_delivered_items(log).join(required, ITEM_KEY, "left_semi"))

    def count_by_kind(items: DataFrame, prefix: str, keys: list[str]) -> DataFrame:
        return items.groupBy(*keys).agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"{prefix}_{kind}")
                for kind in ITEM_KINDS
            )
        )

    runs = log.groupBy(*RUN_KEY).agg(
        F.bool_or(logs.is_completion_line()).alias("finished")
    )
    runs = runs.join(count_by_kind(delivered, "delivered", RUN_KEY), RUN_KEY, "left")
    missing_counts = {
        f"missing_{kind}s": F.col(f"required_{kind}") - F.col(f"delivered_{kind}")
        for kind in ITEM_KINDS
    }
    verdicts = materialize(
        join_aggregate(
            runs, count_by_kind(required, "required", INSTANCE_KEY), INSTANCE_KEY
        )
        .fillna(0)
        .withColumns(missing_counts)
        .select(
            *RUN_KEY,
            *missing_counts,
            "finished",
            F.expr("missing_files + missing_databases = 0").alias("passed"),
        )
    )

    # Join only runs with missing items to their instance's required items. Each resulting row is a
    # delivered or a missing item, so the join is bounded by the size of the log plus the final result.
    severity = F.when(F.col("kind") == "schema", "warning").otherwise("failure")
    missing_items = (
        salted_join(
            verdicts.filter(F.greatest(*missing_counts) > 0), required, INSTANCE_KEY
        )
        .join(delivered, ["run_id", *ITEM_KEY], "left_anti")
        .select(*RUN_KEY, severity.alias("severity"), "kind", *LABEL_PARTS)
    )
    return Verification(verdicts, missing_items)


def _required_items(catalog: Catalog) -> DataFrame:
    """Return the files, databases and schemas required for each instance.

    Files are required for every instance that logged a run, even if it has no catalog.
    """
    instances = catalog.snapshot.run_log.select("instance_id").distinct()
    items = (
        instances.withColumn("report", F.explode(F.lit(list(REQUIRED_REPORTS)))),
        catalog.databases.select(*LOCATION_KEY[:2]),
        catalog.schemas.select(*LOCATION_KEY),
    )
    return _with_folded_location(
        _union_levels(
            df.withColumn("kind", F.lit(kind)) for kind, df in zip(ITEM_KINDS, items)
        )
    )


def _delivered_items(log: DataFrame) -> DataFrame:
    """Return the items each run delivered. A schema-level extract also counts for its database."""
    kinds = (
        F.when(F.col("schema_name").isNotNull(), F.lit(["database", "schema"]))
        .when(F.col("database_name").isNotNull(), F.lit(["database"]))
        .otherwise(F.lit(["file"]))
    )
    return (
        _with_folded_location(logs.parse_extract_lines(log, logs.SUCCESS))
        .withColumn("kind", F.explode(kinds))
        .withColumn(
            "schema", F.when(F.col("kind") == "schema", F.col("schema")).otherwise("")
        )
        .withColumn(
            "report", F.when(F.col("kind") == "file", F.col("report")).otherwise("")
        )
        .select("run_id", *ITEM_KEY)
        .distinct()
    )


def _union_levels(levels: Iterable[DataFrame]) -> DataFrame:
    """Union the per-level DataFrames by name, filling missing columns with empty strings."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels
    ).fillna("")


def _with_folded_location(extracts: DataFrame) -> DataFrame:
    return extracts.withColumns(
        {
            level: empty_if_null(folded(f"{level}_name"))
            for level in ("database", "schema")
        }
    )
