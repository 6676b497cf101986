"""Metadata collection job: writes all 23 catalog reports and resumes interrupted collections."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from enum import IntEnum
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cadastre.functions.text import lookup_label
from cadastre.operators import runs
from cadastre.operators.catalog import (
    database_reports,
    instance_reports,
    schema_reports,
)
from cadastre.operators.catalog.scope import (
    DEFAULT_SCOPE,
    FUNCTIONS,
    PROCEDURE,
    VIEW,
    Catalog,
    Scope,
    find_missing_databases,
)
from cadastre.operators.etl.jobs import job_step_schedules
from cadastre.operators.runs import LOCATION_KEY
from cadastre.plans.snapshots import with_shared_lookups
from cadastre.sinks import reports
from cadastre.sinks.delivery import Delivery
from cadastre.sinks.journal import EXTRACT, RunLog, build_timing_struct
from cadastre.sinks.scratch import materialize
from cadastre.sinks.steps import format_error
from cadastre.sinks.store import TableStore, Table
from cadastre.sources.schemas import RUN_KEY
from cadastre.sources.snapshot import Snapshot

FINISHED_EXTRACTS = Table(
    "finished",
    "instance_id bigint, database_name string, schema_name string, report string, run_id bigint",
)


class ReportLevel(IntEnum):
    """Granularity of a report. The value is the number of columns in its location key."""

    INSTANCE = 1
    DATABASE = 2
    SCHEMA = 3

    @property
    def place(self) -> list[str]:
        return LOCATION_KEY[:self]


@dataclass(frozen=True)
class Report:
    """Definition of a catalog report.

    Attributes:
        label: Name used in collection logs.
        order: Sort columns within each location. A leading minus sign means descending.
        free_text: Columns to redact on write.
    """

    name: str
    label: str
    level: ReportLevel
    build: Callable[[Catalog], DataFrame]
    order: Sequence[str] = ()
    free_text: Sequence[str] = ()


VERSION = Report(
    "version_census",
    "Version",
    ReportLevel.INSTANCE,
    lambda catalog: instance_reports.version_census(catalog.snapshot.instances),
)

REPORTS = (
    Report(
        "server_config",
        "Server Config",
        ReportLevel.INSTANCE,
        lambda catalog: instance_reports.server_config(
            catalog.snapshot.instances, catalog.snapshot.databases
        ),
    ),
    Report(
        "linked_servers",
        "Linked Servers",
        ReportLevel.INSTANCE,
        lambda catalog: instance_reports.linked_servers(catalog.snapshot.instances),
        order=["name"],
        free_text=["data_source"],
    ),
    Report(
        "job_step_schedules",
        "SQL Agent Jobs",
        ReportLevel.INSTANCE,
        lambda catalog: job_step_schedules(catalog.snapshot.jobs),
        order=["job_name", "step_id"],
        free_text=["job_description", "step_command"],
    ),
    Report(
        "server_logins",
        "Server Logins",
        ReportLevel.INSTANCE,
        lambda catalog: instance_reports.server_logins(catalog.snapshot.instances),
        order=["name"],
    ),
    Report(
        "database_summary",
        "Database Summary",
        ReportLevel.INSTANCE,
        lambda catalog: instance_reports.database_summary(catalog.snapshot.databases),
        order=["database_name"],
    ),
    Report(
        "database_principals",
        "DB Principals",
        ReportLevel.DATABASE,
        database_reports.database_principals,
        order=["type_desc", "name"],
    ),
    Report(
        "role_members",
        "Role Members",
        ReportLevel.DATABASE,
        database_reports.role_members,
        order=["role_name", "member_name"],
    ),
    Report(
        "principal_permissions",
        "Permissions",
        ReportLevel.DATABASE,
        database_reports.principal_permissions,
        order=["principal", "permission_name"],
    ),
    Report(
        "object_summary",
        "Object Summary",
        ReportLevel.DATABASE,
        database_reports.object_summary,
        order=["schema_name", "type_desc"],
    ),
    Report(
        "data_dictionary",
        "Tables+Columns",
        ReportLevel.SCHEMA,
        schema_reports.data_dictionary,
        order=["table_name", "column_id"],
        free_text=["default_value", "column_description"],
    ),
    Report(
        "primary_keys",
        "Primary Keys",
        ReportLevel.SCHEMA,
        schema_reports.primary_keys,
        order=["table_name", "position"],
    ),
    Report(
        "tables_without_pk",
        "No-PK Tables",
        ReportLevel.SCHEMA,
        schema_reports.tables_without_pk,
        order=["-row_count"],
    ),
    Report(
        "foreign_keys",
        "Foreign Keys",
        ReportLevel.SCHEMA,
        schema_reports.foreign_keys,
        order=["child_table", "fk_name", "position"],
    ),
    Report(
        "index_definitions",
        "Indexes",
        ReportLevel.SCHEMA,
        schema_reports.index_definitions,
        order=["table_name", "index_name"],
        free_text=["filter_definition"],
    ),
    Report(
        "check_constraints",
        "Check Constraints",
        ReportLevel.SCHEMA,
        schema_reports.check_constraints,
        order=["table_name", "constraint_name"],
        free_text=["definition"],
    ),
    Report(
        "procedure_code",
        "SP Code",
        ReportLevel.SCHEMA,
        partial(schema_reports.module_code, types=[PROCEDURE]),
        order=["object_name"],
        free_text=["definition"],
    ),
    Report(
        "function_code",
        "Function Code",
        ReportLevel.SCHEMA,
        partial(schema_reports.module_code, types=FUNCTIONS),
        order=["object_name"],
        free_text=["definition"],
    ),
    Report(
        "trigger_code",
        "Trigger Code",
        ReportLevel.SCHEMA,
        schema_reports.trigger_code,
        order=["table_name", "trigger_name"],
        free_text=["definition"],
    ),
    Report(
        "view_code",
        "View Code",
        ReportLevel.SCHEMA,
        partial(schema_reports.module_code, types=[VIEW]),
        order=["object_name"],
        free_text=["definition"],
    ),
    Report(
        "table_sizes",
        "Table Sizes",
        ReportLevel.SCHEMA,
        schema_reports.table_sizes,
        order=["-total_mb"],
    ),
    Report(
        "extended_properties",
        "Extended Properties",
        ReportLevel.SCHEMA,
        schema_reports.extended_properties,
        order=["object_name", "minor_id"],
        free_text=["property_value"],
    ),
    Report(
        "object_dependencies",
        "Dependencies",
        ReportLevel.SCHEMA,
        schema_reports.object_dependencies,
        order=[
            "referencing_schema",
            "referencing_object",
            "referenced_schema",
            "referenced_object",
        ],
    ),
    Report(
        "user_types",
        "User Types",
        ReportLevel.SCHEMA,
        schema_reports.user_types,
        order=["type_name"],
    ),
)
LOGGED_REPORTS = (VERSION, *REPORTS)

# Reports in a batch run concurrently. Small reports go first, so an interrupted run still gives an estate overview.
REPORT_BATCHES = ((ReportLevel.INSTANCE, ReportLevel.DATABASE), (ReportLevel.SCHEMA,))

# Each run log write costs a Spark job, so reports that finish within this many seconds are logged together.
LOG_INTERVAL_S = 60


class CollectionResult(NamedTuple):
    """The catalog a collection covered and the outputs it wrote.

    Attributes:
        extracts: The ``manifest`` rows plus the version extracts, with reports identified by log label.
        log: Log entries for the run, in the ``run_log`` table schema.
        due: Extracts that were pending when this attempt started, each with its ``reason``.
    """

    catalog: Catalog
    manifest: DataFrame
    extracts: DataFrame
    log: DataFrame
    due: DataFrame


def collect_metadata(
    snapshot: Snapshot, delivery: Delivery, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run :func:`collect` and return only the manifest."""
    return collect(snapshot, delivery, scope).manifest


def collect(
    snapshot: Snapshot, delivery: Delivery, scope: Scope = DEFAULT_SCOPE
) -> CollectionResult:
    """Write all reports and the manifest, logging progress. A failed report does not stop the others.

    Reports are written as Parquet, and optionally also as CSV, with free-text columns redacted. Each
    instance's version is recorded alongside them.

    An extract's start is logged before it runs, and its success only after its records are written. If the output
    folder contains an interrupted run, whatever the cause, that run resumes with the extracts its log shows as
    unfinished. If the last run ended with failures, a new run starts and reuses the completed reports. If it
    succeeded, nothing is collected.

    The manifest has one row per report and location, even where the report is empty, with the
    ``row_count`` and the ``size_bytes`` of those rows as CSV records. ``started_at`` and ``elapsed_s`` apply
    to the whole report. A failed report has an ``error`` and no count or size.
    """
    catalog = Catalog.of(snapshot, scope).pinned()
    if scope.databases:
        catalog = catalog.narrowed()
        missing_databases = find_missing_databases(snapshot, scope)
        delivery.run(
            {
                "absent_databases": partial(
                    delivery.warnings, "absent_databases", missing_databases
                )
            }
        )

    run_log, pending, labels = _get_pending_work(catalog, delivery)
    pending_reports = [
        report
        for report in LOGGED_REPORTS
        if report.label in labels or not delivery.holds_report(report.name)
    ]
    for levels in REPORT_BATCHES:
        batch = [report for report in pending_reports if report.level in levels]
        if labels_to_start := labels.intersection(report.label for report in batch):
            run_log.started(
                pending.filter(F.col("report").isin(labels_to_start)).select(*EXTRACT)
            )
        if any(
            report.level == ReportLevel.SCHEMA
            and not delivery.holds_report(report.name)
            for report in batch
        ):
            catalog = replace(
                catalog, snapshot=with_shared_lookups(catalog.snapshot, delivery.log)
            )
        _ReportBatch(catalog, delivery, run_log, pending).run(batch)
    if not run_log.has_ended():
        run_log.ended(snapshot.instances)

    outcomes = run_log.outcomes()
    is_version = F.col("report") == VERSION.label
    report_name = lookup_label(
        "report", {report.label: report.name for report in REPORTS}
    )
    manifest = delivery.record(
        "manifest", outcomes.filter(~is_version).withColumn("report", report_name)
    )
    # Reuse the manifest: reading from the run log would reshuffle all outcomes each time the extracts are used.
    report_label = lookup_label(
        "report", {report.name: report.label for report in REPORTS}
    )
    extracts = manifest.withColumn("report", report_label).unionByName(
        outcomes.filter(is_version)
    )
    return CollectionResult(catalog, manifest, extracts, run_log.lines(), pending)


def recover_collection(
    snapshot: Snapshot, delivery: Delivery, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Resume a collection from the run log in its output folder and return each extract's status by log label.

    ``state_at_stop`` is "finished" or the reason the extract was pending: "interrupted", "failed" or "not_started".
    ``starts`` and ``successes`` count its log entries after recovery, and ``row_count`` counts its stored records.
    """
    result = collect(snapshot, delivery, scope)
    state = F.coalesce("reason", F.lit("finished")).alias("state_at_stop")
    return (
        runs.with_line_counts(result.extracts, result.log)
        .join(result.due, EXTRACT, "left")
        .select(*EXTRACT, state, "starts", "successes", "row_count")
    )


def audit_collection(snapshot: Snapshot, delivery: Delivery) -> DataFrame:
    """Run a collection, validate it against its run log, and write the missing items and totals.

    Returns one row per extract, identified by log label, with its row count, size and duration, the total bytes
    for its database, and whether its instance's run ``passed``. Instance-level reports are grouped under an
    empty database name.
    """
    catalog, _, extracts, log_entries, _ = collect(snapshot, delivery)
    verification = runs.verify_runs(
        replace(catalog, snapshot=snapshot.replacing(run_log=log_entries))
    )
    delivery.record("missing_items", verification.missing_items)

    def aggregate_totals(*group_cols: str) -> DataFrame:
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("row_count", "size_bytes")
        )
        return extracts.groupBy(*group_cols).agg(
            F.count("*").alias("extracts"), F.count("error").alias("failed"), *sums
        )

    database_totals = delivery.record(
        "database_totals", aggregate_totals(*RUN_KEY, "database_name")
    )
    run_totals = delivery.record(
        "run_totals", aggregate_totals(*RUN_KEY).join(verification.verdicts, RUN_KEY)
    )
    database_bytes = database_totals.select(
        *ReportLevel.DATABASE.place, F.col("size_bytes").alias("database_bytes")
    )
    return (
        extracts.join(database_bytes, ReportLevel.DATABASE.place)
        .join(run_totals.select("instance_id", "passed"), "instance_id")
        .select(
            *EXTRACT, "row_count", "size_bytes", "database_bytes", "elapsed_s", "passed"
        )
    )


def resume_collection(snapshot: Snapshot, delivery: Delivery) -> DataFrame:
    """Write the extracts not yet completed by the latest logged run or any of its restarts.

    Each restart writes to its own subfolder and then checkpoints the extracts it completed. Returns the
    extracts that were pending when it started, with the ``reason`` from the log.
    """
    catalog = Catalog.of(snapshot).pinned()
    checkpoint_store = TableStore(
        snapshot.spark, delivery.path("progress"), FINISHED_EXTRACTS
    )
    batch_id = checkpoint_store.next_batch()
    with delivery.part(f"restart-{batch_id:04d}") as restart_output:
        unfinished = runs.pending_extracts(catalog)
        finished = checkpoint_store.read(FINISHED_EXTRACTS)
        join_condition = [
            unfinished[name].eqNullSafe(finished[name]) for name in finished.columns
        ]
        pending = restart_output.table(
            "pending", unfinished.join(finished, join_condition, "left_anti")
        )
        # Safe to collect: at most one row per report type.
        labels = {row.report for row in pending.select("report").distinct().collect()}
        pending_reports = [
            report for report in LOGGED_REPORTS if report.label in labels
        ]
        restart_output.log(
            logging.INFO, f"{len(pending_reports)} reports have pending extracts"
        )

        filtered_catalog = _filter_catalog_to_extracts(pending, catalog)
        written = restart_output.run(
            {
                report.name: partial(
                    _write_report, report, filtered_catalog, restart_output, pending
                )
                for report in pending_reports
            }
        )
        is_written = F.col("report").isin(
            [report.label for report in pending_reports if report.name in written]
        )
        checkpoint_store.commit(
            batch_id, lambda write: write(FINISHED_EXTRACTS, pending.filter(is_written))
        )
    return pending.drop("run_id")


def _get_pending_work(
    catalog: Catalog, delivery: Delivery
) -> tuple[RunLog, DataFrame, set[str]]:
    """Start or resume a run and return its log, the pending extracts and their report labels."""

    def materialize_pending(extracts: DataFrame) -> tuple[DataFrame, set[str]]:
        observation = Observation()
        pending = materialize(
            extracts.select(*EXTRACT, "reason").observe(
                observation, F.collect_set("report").alias("labels")
            )
        )
        return pending, set(observation.get["labels"])

    if run_log := RunLog.latest(delivery.spark, delivery.path("runs")):
        catalog_with_log = replace(
            catalog, snapshot=catalog.snapshot.replacing(run_log=run_log.lines())
        )
        pending, labels = materialize_pending(runs.pending_extracts(catalog_with_log))
        if not (labels and run_log.has_ended()):
            delivery.log(
                logging.INFO,
                f"Run {run_log.run_id} has {len(labels)} unfinished reports",
            )
            return run_log, pending, labels
    labels_by_level = (
        [report.label for report in LOGGED_REPORTS if report.level == level]
        for level in ReportLevel
    )
    pending, labels = materialize_pending(
        runs.expected_extracts(catalog, *labels_by_level).withColumn(
            "reason", F.lit("not_started")
        )
    )
    return (
        RunLog.begin(delivery.spark, delivery.path(delivery.run_folder)),
        pending,
        labels,
    )


class _ReportBatch:
    """Writes reports concurrently, logging outcomes for the pending (``due``) extracts only after each write."""

    def __init__(
        self, catalog: Catalog, delivery: Delivery, run_log: RunLog, pending: DataFrame
    ) -> None:
        self.catalog = catalog
        self.delivery = delivery
        self.journal = run_log
        self.due = pending
        self._unlogged: list[tuple[Report, DataFrame, Column]] = []
        self._logged_at = time.monotonic()
        self._lock = threading.Lock()

    def run(self, batch: Sequence[Report]) -> None:
        self.delivery.run(
            {report.name: partial(self._write, report) for report in batch}
        )
        self._log_successes(interval_s=0)

    def _write(self, report: Report) -> None:
        started_at = datetime.now(UTC)
        try:
            written_df = _write_report(report, self.catalog, self.delivery)
        except Exception as error:
            self.journal.failed(
                self._extracts({report.label: build_timing_struct(started_at)}),
                format_error(error),
            )
            raise
        self._log_successes(
            LOG_INTERVAL_S, (report, written_df, build_timing_struct(started_at))
        )

    def _log_successes(
        self, interval_s: float, *finished: tuple[Report, DataFrame, Column]
    ) -> None:
        with self._lock:
            self._unlogged += finished
            if not self._unlogged or time.monotonic() < self._logged_at + interval_s:
                return
            batch, self._unlogged, self._logged_at = (
                self._unlogged,
                [],
                time.monotonic(),
            )

        def select_record_sizes(report: Report, df: DataFrame) -> DataFrame:
            location_cols = (
                name if name in report.level.place else F.lit("").alias(name)
                for name in LOCATION_KEY
            )
            return df.select(
                *location_cols,
                F.lit(report.label).alias("report"),
                reports.RECORD_BYTES_COLUMN,
            )

        stats = reports.compute_report_stats(
            reduce(
                DataFrame.union,
                (select_record_sizes(report, df) for report, df, _ in batch),
            ),
            EXTRACT,
        )
        extracts = self._extracts({report.label: timing for report, _, timing in batch})
        self.journal.succeeded(extracts.join(stats, EXTRACT, "left").fillna(0))

    def _extracts(self, timings: dict[str, Column]) -> DataFrame:
        """Return the pending extracts for the report labels in ``timings``, with each report's timing columns."""
        report_timing = F.coalesce(
            *(
                F.when(F.col("report") == label, timing)
                for label, timing in timings.items()
            )
        )
        return (
            self.due.filter(F.col("report").isin(*timings))
            .withColumn("times", report_timing)
            .select(*EXTRACT, "times.*")
        )


def _write_report(
    report: Report,
    catalog: Catalog,
    delivery: Delivery,
    extracts: DataFrame | None = None,
) -> DataFrame:
    """Write a report for the given extracts or, by default, for all locations in known instances and databases."""
    df = report.build(catalog)
    if extracts is not None:
        locations = extracts.filter(F.col("report") == report.label)
        df = df.join(locations, report.level.place, "left_semi").select(*df.columns)
    elif report.level == ReportLevel.INSTANCE:
        df = df.join(catalog.snapshot.instances, "instance_id", "left_semi")
    return delivery.report(
        report.name,
        df,
        report.order,
        report.free_text,
        report.level.place,
        measured=True,
    )


def _filter_catalog_to_extracts(extracts: DataFrame, catalog: Catalog) -> Catalog:
    """Filter the catalog to the databases and schemas that have pending extracts."""
    database_keys = materialize(extracts.select(*ReportLevel.DATABASE.place).distinct())
    databases = catalog.databases.join(
        database_keys, ReportLevel.DATABASE.place, "left_semi"
    )
    schemas = catalog.schemas.join(extracts, ReportLevel.SCHEMA.place, "left_semi")
    return replace(catalog, databases=databases, schemas=schemas).pinned().narrowed()
