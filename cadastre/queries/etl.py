"""Reports and predictions over the ETL catalog, scheduled jobs and package executions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cadastre.operators import job_lineage
from cadastre.operators.etl import disks, executions, inventory, jobs
from cadastre.operators.models.executions import predict_durations, predict_failures
from cadastre.sources.artifacts import get_package_sizes, stored_files
from cadastre.sources.snapshot import Snapshot

TRAIN_BEFORE = "2025-03-01"


def etl_presence(spark: SparkSession, source: str) -> DataFrame:
    """Report which instances have an ETL catalog or legacy packages."""
    return inventory.etl_presence(Snapshot.open(spark, source))


def environment_variables(spark: SparkSession, source: str) -> DataFrame:
    """List the ETL catalog's environment variables, with sensitive values masked."""
    return inventory.environment_variables(Snapshot.open(spark, source).instances)


def project_parameters(spark: SparkSession, source: str) -> DataFrame:
    """List all project parameters, with sensitive defaults masked."""
    return inventory.project_parameters(Snapshot.open(spark, source).projects)


def project_list(spark: SparkSession, source: str) -> DataFrame:
    """List all projects, including empty ones, and whether each archive is readable."""
    return inventory.project_list(Snapshot.open(spark, source).projects)


def package_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List all deployed packages, with who deployed them and when."""
    return inventory.package_inventory(Snapshot.open(spark, source).projects)


def unexported_packages(spark: SparkSession, source: str) -> DataFrame:
    """List deployed packages that cannot be exported because their archive is missing or corrupt."""
    return inventory.unexported_packages(Snapshot.open(spark, source).projects)


def legacy_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List packages in the legacy store with their versions, sizes and export names."""
    return inventory.legacy_inventory(
        stored_files(Snapshot.open(spark, source).package_files)
    )


def job_step_schedules(spark: SparkSession, source: str) -> DataFrame:
    """List every scheduled job with its steps and schedules."""
    return jobs.job_step_schedules(Snapshot.open(spark, source).jobs)


def job_package_paths(spark: SparkSession, source: str) -> DataFrame:
    """List the package files referenced by job steps."""
    return jobs.job_package_paths(Snapshot.open(spark, source).jobs)


def scan_roots(spark: SparkSession, source: str) -> DataFrame:
    """List the directories scanned for packages on each instance."""
    snapshot = Snapshot.open(spark, source)
    return disks.scan_roots(snapshot.instances, snapshot.jobs)


def job_package_links(spark: SparkSession, source: str) -> DataFrame:
    """Map each job step to the package it calls, including packages that no longer exist."""
    snapshot = Snapshot.open(spark, source)
    return jobs.job_package_links(snapshot.jobs, get_package_sizes(snapshot))


def job_table_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace the tables each job reads and writes through its SQL, packages, procedures and views."""
    return job_lineage.job_table_lineage(Snapshot.open(spark, source))


def unused_packages(spark: SparkSession, source: str) -> DataFrame:
    """List packages that could be retired because they are unreferenced and have never run."""
    snapshot = Snapshot.open(spark, source)
    return jobs.unused_packages(
        snapshot.jobs, snapshot.execution_polls, get_package_sizes(snapshot)
    )


def execution_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest 200 package executions for each instance."""
    return executions.execution_history(_load_execution_polls(spark, source))


def package_reliability(spark: SparkSession, source: str) -> DataFrame:
    """Report failure frequency, failure streaks and duration for each package."""
    return executions.package_reliability(_load_execution_polls(spark, source))


def execution_concurrency(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily peak of concurrent package executions for each instance."""
    return executions.execution_concurrency(_load_execution_polls(spark, source))


def duration_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the median and tail percentiles of execution duration for each instance."""
    return executions.duration_percentiles(_load_execution_polls(spark, source))


def predict_execution_failure(
    spark: SparkSession, source: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Train on executions before a cutoff date (UTC), and predict failure probability for the rest."""
    return predict_failures(
        _load_execution_polls(spark, source), _parse_utc_date(train_before)
    )


def predict_execution_duration(
    spark: SparkSession, source: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Train on executions before a cutoff date (UTC), and predict duration for the rest."""
    return predict_durations(
        _load_execution_polls(spark, source), _parse_utc_date(train_before)
    )


def _load_execution_polls(spark: SparkSession, source: str) -> DataFrame:
    return Snapshot.open(spark, source).execution_polls


def _parse_utc_date(day: str) -> datetime:
    return datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=UTC)
