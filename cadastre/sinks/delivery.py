"""Output directory management for batch jobs: write-once results, isolated steps and per-run logs."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from functools import cache
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from cadastre.functions.redaction import STRICT_RULES, redacted
from cadastre.sinks import filesystem, reports
from cadastre.sinks.loose_files import write_artifact_files
from cadastre.sinks.steps import (
    StepOutcome,
    Step,
    StepsFailedError,
    format_error,
    run_steps,
)
from cadastre.sources.snapshot import Snapshot, empty_table, table_path

logger = logging.getLogger(__name__)

INPUTS_FILE = "inputs.json"


class Delivery:
    """Context manager for a job's output directory during a single run.

    Results are published atomically and never overwritten, so rerunning a job on the same directory
    writes only the missing results and creates no duplicates. A directory is tied to one
    ``request``. A different request or changed input (see :meth:`open_snapshot`) is rejected to avoid
    returning mismatched results. Per-run output, such as the log, is written to
    ``runs/<number>/``. Each log line is flushed immediately.

    Args:
        browsable: also write reports as partitioned CSV and artifacts as standalone files, under ``browse/``.
        csv: also write each report as a small number of CSV files, under ``csv/``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        request: Mapping[str, object] | None = None,
        *,
        browsable: bool = False,
        csv: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root
        self.request = dict(request or {})
        self.browsable = browsable
        self.csv = csv
        self.outcomes: dict[str, StepOutcome] = {}
        self._open_files = ExitStack()
        self._add_to_log: Callable[[str], None] = lambda text: None
        self._inputs: dict[str, str | None] = {}
        self._claim_folder()
        previous_runs = filesystem.list_names(spark, self.path("runs"))
        self.run_folder = filesystem.join("runs", f"{len(previous_runs) + 1:04d}")

    def __enter__(self) -> Delivery:
        log_file = filesystem.growing_text(
            self.spark, self.path(self.run_folder, "run.log")
        )
        self._add_to_log = self._open_files.enter_context(log_file)
        self.log(logging.INFO, f"Writing to {self.root}")
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is not None:
            self.log(logging.ERROR, f"Stopped: {format_error(error)}")
        file_count, size_bytes = filesystem.get_disk_usage(self.spark, self.root)
        level = logging.ERROR if self.failures else logging.INFO
        self.log(
            level,
            f"Summary: {file_count} files, {size_bytes / 2**20:.2f} MB, failed steps: {len(self.failures)}",
        )
        self._open_files.close()
        if self._inputs:
            manifest = {
                "complete": error is None and not self.failures,
                "tables": self._inputs,
            }
            filesystem.write_text(
                self.spark,
                self.path(self.run_folder, INPUTS_FILE),
                json.dumps(manifest, indent=2),
            )

    def open_snapshot(self, snapshot_dir: str) -> Snapshot:
        """Open the input snapshot, recording a fingerprint of each table that is read.

        Raises ``FileExistsError`` if a table has changed since a completed run, whose stale results would otherwise
        appear current. A change after a failed run may be a fix for that failure, so it is only logged.
        """

        @cache
        def get_fingerprint(name: str) -> str | None:
            return filesystem.state(self.spark, table_path(snapshot_dir, name))

        for path in filesystem.glob_paths(
            self.spark, self.root, f"runs/*/{INPUTS_FILE}"
        ):
            manifest = json.loads(filesystem.read_text(self.spark, path))
            if changed := ", ".join(
                name
                for name, previous in manifest["tables"].items()
                if get_fingerprint(name) != previous
            ):
                if manifest["complete"]:
                    raise FileExistsError(
                        f"{self.root} was completed before {changed} changed; use a new folder"
                    )
                self.log(
                    logging.WARNING,
                    f"{changed} changed since an unfinished run, whose results are kept",
                )

        def track_input(name: str, df: DataFrame) -> DataFrame:
            self._inputs[name] = get_fingerprint(name)
            return df

        return Snapshot.open(self.spark, snapshot_dir).through(track_input)

    def path(self, *parts: str) -> str:
        return filesystem.join(self.root, *parts)

    @contextmanager
    def part(self, name: str) -> Iterator[Delivery]:
        """Yield a ``Delivery`` in a subdirectory for a nested job, then merge its step outcomes into this one."""
        with Delivery(
            self.spark,
            self.path(name),
            self.request,
            browsable=self.browsable,
            csv=self.csv,
        ) as child:
            yield child
        self.outcomes.update(
            {f"{name}/{step}": outcome for step, outcome in child.outcomes.items()}
        )
        for step, error in child.failures.items():
            self.log(logging.ERROR, f"{name}/{step}: failed: {error}")

    def log(self, level: int, message: str) -> None:
        logger.log(level, message)
        self._add_to_log(
            f"[{datetime.now(UTC):%Y-%m-%d %H:%M:%S}] [{logging.getLevelName(level)}] {message}\n"
        )

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new directory with ``write_fn`` unless a previous run published it, and return its path."""
        path = self.path(name)
        if filesystem.exists(self.spark, path):
            self.log(logging.INFO, f"{name}: kept from an earlier run")
        else:
            with filesystem.publishing(self.spark, path) as temp_path:
                write_fn(temp_path)
            self.log(logging.INFO, f"{name}: written")
        return path

    def table(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Write a table and read it back."""

        def write_parquet(temp_path: str) -> None:
            reports.write_table(df, temp_path, order)
            if all(
                entry.startswith("_")
                for entry in filesystem.list_names(self.spark, temp_path)
            ):
                # Readers need at least one data file to infer the schema of an empty table.
                empty_table(self.spark, df.schema).write.mode("append").parquet(
                    temp_path
                )

        return reports.read_table(
            self.spark, self.publish(name, write_parquet), df.schema
        )

    def report(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        free_text: Iterable[str] = (),
        place: Sequence[str] = ("instance_id",),
        measured: bool = False,
    ) -> DataFrame:
        """Write a report via :meth:`table`, redacting ``free_text`` columns and adding CSV copies if requested.

        Args:
            place: lookup columns, used as the leading sort keys and to partition the browsable CSV.
            measured: also store each row's CSV record size, for :func:`reports.compute_report_stats`.
        """
        redacted_df = df.withColumns(
            {column: redacted(column, STRICT_RULES) for column in free_text}
        )
        if measured:
            redacted_df = redacted_df.withColumn(
                reports.RECORD_BYTES_COLUMN, reports.csv_record_bytes(redacted_df)
            )
        written_df = self.table(name, redacted_df, [*place, *order])
        csv_df = written_df.drop(reports.RECORD_BYTES_COLUMN)
        if self.csv:
            self.publish(
                f"csv/{name}",
                lambda temp_path: reports.copy_as_csv(
                    csv_df, temp_path, [*place, *order]
                ),
            )
        if self.browsable:
            self.publish(
                f"browse/{name}",
                lambda temp_path: reports.write_csv(
                    csv_df, temp_path, order, tree=place
                ),
            )
        return written_df

    def holds_report(self, name: str) -> bool:
        """Return whether a report exists in all requested formats."""
        formats = {"": True, "csv": self.csv, "browse": self.browsable}
        return all(
            filesystem.exists(self.spark, self.path(subdir, name))
            for subdir, enabled in formats.items()
            if enabled
        )

    def files(self, name: str, files_df: DataFrame) -> DataFrame:
        """Write already redacted files via :meth:`table`, and as standalone files if ``browsable`` is set."""
        written_df = self.table(name, files_df, ("origin", "path", "file_name"))
        if self.browsable:
            self.publish(
                f"browse/{name}",
                lambda temp_path: write_artifact_files(written_df, temp_path),
            )
        return written_df

    def warnings(self, name: str, skipped_df: DataFrame) -> None:
        """Write a table of skipped inputs, and log a warning if it is not empty."""
        if count := self.table(name, skipped_df).count():
            self.log(logging.WARNING, f"{name}: {count} passed over")

    def record(self, name: str, df: DataFrame) -> DataFrame:
        """Write a summary to this run's directory via :meth:`table`. Later runs write their own."""
        return self.table(filesystem.join(self.run_folder, name), df)

    def run(self, steps: Mapping[str, Step]) -> dict[str, DataFrame]:
        """Run independent steps, log any failures, and return the results of the successful steps."""
        outcomes = run_steps(self.spark, steps, self.log)
        self.outcomes.update(outcomes)
        return {
            name: outcome.result
            for name, outcome in outcomes.items()
            if outcome.result is not None
        }

    @property
    def failures(self) -> dict[str, str]:
        return {
            name: outcome.error
            for name, outcome in self.outcomes.items()
            if outcome.error is not None
        }

    def require_complete(self) -> None:
        if self.failures:
            raise StepsFailedError(self.failures)

    def _claim_folder(self) -> None:
        path = self.path("request.json")
        request_json = json.dumps(self.request, indent=2, sort_keys=True)
        if not filesystem.exists(self.spark, path):
            filesystem.write_text(self.spark, path, request_json)
        elif filesystem.read_text(self.spark, path) != request_json:
            raise FileExistsError(
                f"{self.root} holds the results of a different request; see {path}"
            )
