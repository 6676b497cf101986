"""Streaming queries that run until all available input is processed.

When rerun with the same ``output``, each stream resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastre.queries.common import output_folder
from cadastre.sources.snapshot import read_stream
from cadastre.streaming.base import StreamingJob
from cadastre.streaming.executions import ExecutionStateStream, LoadSessionStream
from cadastre.streaming.intake import OrderAuditStream, PackageIngestionStream
from cadastre.streaming.monitoring import HourlyOutcomeStream, StalledExtractStream


def stream_execution_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest state of each package execution."""
    return _run_stream(ExecutionStateStream, spark, source, output)


def stream_load_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sessionize package start events into load windows for each instance."""
    return _run_stream(LoadSessionStream, spark, source, output)


def stream_failure_windows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count successes, failures and permission denials per hour for running collections."""
    return _run_stream(HourlyOutcomeStream, spark, source, output)


def stream_stalled_extracts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Alert on extracts in running collections that exceeded their timeout or never finished."""
    return _run_stream(StalledExtractStream, spark, source, output)


def stream_package_intake(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate, redact and store package files as they arrive."""
    return _run_stream(PackageIngestionStream, spark, source, output)


def order_status_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain an audit log of updates that set an order's status."""
    return _run_stream(OrderAuditStream, spark, source, output)


def _run_stream(
    kind: type[StreamingJob], spark: SparkSession, source: str, output: str | None
) -> DataFrame:
    return kind(spark, output_folder(spark, output)).catch_up(
        read_stream(spark, source, kind.source_table)
    )
