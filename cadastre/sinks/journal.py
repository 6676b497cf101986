"""Write-ahead log for a collection run, which survives the process being killed.

The log is a ``run_log`` table in the directory of the attempt that started the run, so all batch and streaming log
queries can read it while it is being written. Lines are appended in *segments*, written by tasks and committed with
a single rename. Line numbers increase over time but are not consecutive. Outcome entries store their exact metrics
alongside the log text.
"""

from __future__ import annotations

import posixpath
import time
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.sinks import filesystem
from cadastre.sources import logs
from cadastre.sources.schemas import LINE_KEY, TABLES
from cadastre.sources.snapshot import table_path

EXTRACT = ["instance_id", "database_name", "schema_name", "report"]
FIGURES = ["row_count", "size_bytes", "started_at", "elapsed_s", "error"]
LOG_ENTRY_SCHEMA = (
    f"{TABLES['run_log']}, database_name string, schema_name string, report string, "
    "row_count bigint, size_bytes bigint, started_at timestamp_ltz, elapsed_s double, error string"
)

RUN_ID_FILE = "run_id.txt"
END_MARK = "_ended"
SEGMENT = "segment="

# monotonically_increasing_id uses 33 bits for the row number within a task, so a segment needs 45 bits.
TASKS_PER_SEGMENT = 2**12
LINES_PER_SEGMENT = TASKS_PER_SEGMENT << 33


def build_timing_struct(started_at: datetime) -> Column:
    """Build a struct of ``started_at`` and ``elapsed_s``, measured up to the current time."""
    elapsed_s = max((datetime.now(UTC) - started_at).total_seconds(), 0.0)
    return F.struct(
        F.lit(started_at).alias("started_at"), F.lit(elapsed_s).alias("elapsed_s")
    ).alias("times")


class RunLog:
    """Log of the run started in a directory. Supports one process at a time, with any number of threads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.path = table_path(folder, "run_log")
        self.run_id = int(
            filesystem.read_text(spark, filesystem.join(folder, RUN_ID_FILE))
        )
        segment_ids = (
            int(name.removeprefix(SEGMENT))
            for name in filesystem.list_names(spark, self.path)
        )
        self._segments = count(max(segment_ids, default=-1) + 1)

    @classmethod
    def begin(cls, spark: SparkSession, folder: str) -> RunLog:
        """Start a new run. The run ID is the epoch time in milliseconds, so later runs have higher IDs."""
        filesystem.make_folder(spark, table_path(folder, "run_log"))
        filesystem.write_text(
            spark,
            filesystem.join(folder, RUN_ID_FILE),
            str(time.time_ns() // 1_000_000),
        )
        return cls(spark, folder)

    @classmethod
    def latest(cls, spark: SparkSession, attempts_dir: str) -> RunLog | None:
        """Return the log of the latest run started in a subdirectory of ``attempts_dir``, or None."""
        run_id_paths = filesystem.glob_paths(spark, attempts_dir, f"*/{RUN_ID_FILE}")
        return (
            cls(spark, posixpath.dirname(max(run_id_paths))) if run_id_paths else None
        )

    def started(self, extracts_df: DataFrame) -> None:
        """Log a start line for each extract that is about to run."""
        self._append(
            extracts_df, logs.format_extract_line(logs.START, datetime.now(UTC))
        )

    def succeeded(self, extracts_df: DataFrame) -> None:
        """Log success for extracts with ``row_count``, ``size_bytes`` and timings from :func:`build_timing_struct`."""
        self._append(
            extracts_df, logs.format_extract_line(logs.SUCCESS, datetime.now(UTC))
        )

    def failed(self, extracts_df: DataFrame, error: str) -> None:
        self._append(
            extracts_df.withColumn("error", F.lit(error)),
            logs.format_extract_line(logs.FAILURE, datetime.now(UTC)),
        )

    def ended(self, instances_df: DataFrame) -> None:
        """Log a completion line for each instance."""
        self._append(
            instances_df.select("instance_id"),
            logs.format_completion_line(datetime.now(UTC)),
            END_MARK,
        )

    def has_ended(self) -> bool:
        return bool(
            filesystem.glob_paths(self.spark, self.path, f"{SEGMENT}*/{END_MARK}")
        )

    def lines(self) -> DataFrame:
        """Return the lines committed so far as a ``run_log`` table."""
        return self._entries().select(*LINE_KEY, "line")

    def outcomes(self) -> DataFrame:
        """Return the metrics and ``run_id`` of the latest outcome for each extract that has one."""
        return (
            self._entries()
            .filter(F.isnotnull("started_at"))
            .groupBy(*EXTRACT)
            .agg(F.max_by(F.struct(*FIGURES, "run_id"), "line_no").alias("latest"))
            .select(*EXTRACT, "latest.*")
        )

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(LOG_ENTRY_SCHEMA).parquet(self.path)

    def _append(
        self, df: DataFrame, line: Column, marker_file: str | None = None
    ) -> None:
        segment_id = next(self._segments)
        line_no = F.monotonically_increasing_id() + (segment_id * LINES_PER_SEGMENT + 1)
        log_cols = {
            "run_id": F.lit(self.run_id).cast("bigint"),
            "line_no": line_no,
            "line": line,
        }
        path = filesystem.join(self.path, f"{SEGMENT}{segment_id:06d}")
        # Stage outside the table directory so that a killed process leaves no partial files in it.
        with filesystem.publishing(
            self.spark, path, staging=self.folder
        ) as staging_path:
            df.coalesce(TASKS_PER_SEGMENT).withColumns(log_cols).write.parquet(
                staging_path
            )
            if marker_file:
                filesystem.write_text(
                    self.spark, filesystem.join(staging_path, marker_file), ""
                )
