"""Parquet tables written in numbered batches, for incremental loads and streaming.

Parquet supports neither updates nor transactions, so each batch writes only its new or changed rows,
for all tables, to one directory that is committed with a single rename. Replaying a batch after a
restart is idempotent: it is skipped if already committed and otherwise written from scratch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastre.operators.skew import join_aggregate
from cadastre.sinks import filesystem, key_index, reports
from cadastre.sources.snapshot import empty_table

BATCH_COLUMN = "batch"
RANGE_COLUMN = "range_from"
COMPACTED_SUFFIX = "-merged"
COMMIT_FOLDER_PATTERN = re.compile(
    rf"commit=(?P<batch>\d+)(?P<merges>(?:{COMPACTED_SUFFIX})*)"
)

# This many commits at the same level are compacted into one directory that supersedes them, and compacted
# commits are compacted again in the same way. Read and write amplification therefore grow only logarithmically.
COMPACTION_THRESHOLD = 16


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    Attributes:
        key: upsert key. If set, a batch replaces all earlier rows with matching key values.
            Otherwise the table is append-only.
        split_by: low-cardinality columns to partition by.
        ranges: SQL expression for a non-null integer used for range partitioning, such as the week
            of a timestamp. In a keyed table it must be derived from the key.
        hashed_by: lookup columns to hash-partition by, instead of ``ranges`` (:mod:`cadastre.sinks.key_index`).
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    split_by: Sequence[str] = ()
    ranges: str | None = None
    hashed_by: Sequence[str] = ()

    def stored_schema(self) -> StructType:
        """Return the table schema plus a column for the ID of the batch that wrote each row."""
        return StructType.fromDDL(f"{self.schema}, {BATCH_COLUMN} bigint")


# Writes a DataFrame to a table in the current batch and returns it as read back from storage.
Writer = Callable[[Table, DataFrame], DataFrame]


class TableStore:
    """A directory of tables that are committed together. Supports one writer at a time and never deletes data."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *tables: Table,
        merge_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = tables
        self.merge_after = merge_after

    def last_batch(self) -> int | None:
        commits = self._commits()
        return int(commits[-1]["batch"]) if commits else None

    def next_batch(self) -> int:
        return (self.last_batch() or 0) + 1

    def commit(
        self,
        batch_id: int,
        write_batch: Callable[[Writer], None],
        idempotency_key: str | None = None,
    ) -> None:
        """Call ``write_batch`` and commit its output, unless this batch or a later one is already committed.

        While the callback runs, :meth:`read` still returns the tables as they were before the batch.
        """
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        self._merge_full_runs()
        with filesystem.publishing(
            self.spark, filesystem.join(self.root, f"commit={batch_id:012d}")
        ) as staging_path:
            filesystem.make_folder(self.spark, staging_path)
            batch_col = F.lit(batch_id).cast("bigint")
            write_batch(
                lambda table, rows: self._write(
                    staging_path, table, rows.withColumn(BATCH_COLUMN, batch_col)
                ).drop(BATCH_COLUMN)
            )
            if idempotency_key:
                filesystem.write_text(
                    self.spark,
                    filesystem.join(staging_path, f"_input-{idempotency_key}"),
                    str(batch_id),
                )

    def commit_once(
        self, idempotency_key: str, write_batch: Callable[[int, Writer], None]
    ) -> int:
        """Call ``write_batch`` with the next batch ID and commit, unless ``idempotency_key`` is already committed.

        Returns the ID of the new or existing batch for that key.
        """
        for marker_path in filesystem.glob_paths(
            self.spark, self.root, f"commit=*/_input-{idempotency_key}"
        ):
            return int(filesystem.read_text(self.spark, marker_path))
        batch_id = self.next_batch()
        self.commit(
            batch_id, lambda writer: write_batch(batch_id, writer), idempotency_key
        )
        return batch_id

    def read(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, semi-joined with ``among`` if given.

        For a keyed table, ``among`` must contain only key columns. For a range- or hash-partitioned table,
        the partition must be derivable from those columns, and only matching partitions are scanned.
        """
        return self._current(table, self._commits(), near=among, among=among).drop(
            BATCH_COLUMN
        )

    def read_near(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows of only the partitions that the rows of ``lookup_df`` map to."""
        return self._current(table, self._commits(), near=lookup_df).drop(BATCH_COLUMN)

    def read_with_batch(self, table: Table) -> DataFrame:
        """Return all current rows, each with the ID of the ``batch`` that wrote it."""
        return self._current(table, self._commits())

    def read_batch(self, table: Table, batch_id: int) -> DataFrame:
        """Return the rows written by one batch, scanning only the commit that contains it."""
        batch_commits = [
            commit for commit in self._commits() if int(commit["batch"]) >= batch_id
        ][:1]
        return (
            self._current(table, batch_commits)
            .filter(F.col(BATCH_COLUMN) == batch_id)
            .drop(BATCH_COLUMN)
        )

    def _current(
        self,
        table: Table,
        commits: list[re.Match],
        near: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        paths = (
            filesystem.join(self.root, commit[0], f"table={table.name}")
            for commit in commits
        )
        paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if paths and table.ranges and near is not None:
            df = self._scan_near(table, paths, near)
        elif table.hashed_by and near is not None:
            df = self._scan(
                table,
                self.root,
                key_index.find_partitions_for_keys(paths, near, table.hashed_by),
            )
        else:
            df = self._scan(table, self.root, paths)
        df = df.select(*table.stored_schema().names)
        if among is not None:
            df = join_aggregate(
                df, among.distinct(), among.columns, "left_semi"
            ).select(*df.columns)
        if not table.key or len(paths) < 2:
            return df
        latest_batch_df = df.groupBy(*table.key).agg(
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
        )
        return join_aggregate(
            df, latest_batch_df, latest_batch_df.columns, "left_semi"
        ).select(*df.columns)

    def _scan_near(
        self, table: Table, paths: Sequence[str], lookup_df: DataFrame
    ) -> DataFrame:
        """Scan the partitions matching ``lookup_df``. Collects only partition values and lists each commit once."""
        instance_partition = (
            reports.instance_partition()
            if "instance_id" in lookup_df.columns
            else F.lit(0)
        )
        range_values, instance_partitions = lookup_df.agg(
            F.collect_set(F.expr(table.ranges)), F.collect_set(instance_partition)
        ).first()
        pattern = f"{RANGE_COLUMN}={{{','.join(map(str, range_values))}}}"
        range_paths = [
            range_path
            for path in paths
            for range_path in filesystem.glob_paths(self.spark, path, pattern)
        ]
        df = self._scan(table, self.root, range_paths)
        return (
            df.filter(F.col(reports.PARTITION_COLUMN).isin(instance_partitions))
            if reports.PARTITION_COLUMN in df.columns
            else df
        )

    def _commits(self) -> list[re.Match]:
        """Return the active commit directories, excluding those superseded by a later compaction."""
        active_commits: list[re.Match] = []
        for commit in filter(
            None,
            map(
                COMMIT_FOLDER_PATTERN.fullmatch,
                filesystem.list_names(self.spark, self.root),
            ),
        ):
            active_commits = [
                *(
                    previous
                    for previous in active_commits
                    if previous["merges"] >= commit["merges"]
                ),
                commit,
            ]
        return active_commits

    def _merge_full_runs(self) -> None:
        while commits := self._commits():
            level_commits = [
                commit
                for commit in commits
                if commit["merges"] == commits[-1]["merges"]
            ]
            if len(level_commits) < max(self.merge_after, 2):
                return
            with filesystem.publishing(
                self.spark,
                filesystem.join(self.root, level_commits[-1][0] + COMPACTED_SUFFIX),
            ) as staging_path:
                filesystem.make_folder(self.spark, staging_path)
                for table in self.tables:
                    self._write(
                        staging_path, table, self._current(table, level_commits)
                    )

    def _write(self, commit_dir: str, table: Table, df: DataFrame) -> DataFrame:
        path = filesystem.join(commit_dir, f"table={table.name}")
        schema = table.stored_schema()
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in schema)
        )
        if table.ranges:
            reports.write_table(
                typed_df.withColumn(RANGE_COLUMN, F.expr(table.ranges)),
                path,
                split_by=[RANGE_COLUMN, *table.split_by],
            )
        elif table.hashed_by:
            key_index.write_run(typed_df, path, table.hashed_by)
        else:
            reports.write_table(typed_df, path, split_by=table.split_by)
        return self._scan(table, path, [path]).select(*schema.names)

    def _scan(self, table: Table, base_path: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, table.stored_schema())
        return (
            self.spark.read.schema(table.stored_schema())
            .option("basePath", base_path)
            .parquet(*paths)
        )
