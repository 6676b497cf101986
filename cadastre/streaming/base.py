"""Base classes for append and upsert streams with exactly-once semantics.

Polls and log lines can arrive days late and must not be dropped, so no stream uses a watermark.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cadastre.sinks import filesystem
from cadastre.sinks.store import TableStore, Table, Writer


def week_start_sql(epoch_day: str) -> str:
    """Build a SQL expression that rounds an epoch day down to the start of its seven-day period."""
    return f"({epoch_day}) - pmod({epoch_day}, 7)"


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under one root folder."""

    source_table: ClassVar[str]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.checkpoint_folder = filesystem.join(root, "checkpoint")
        self.tables_folder = filesystem.join(root, "tables")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with a trigger interval such as "1 minute", or ``availableNow`` by default."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.writer(stream_df)
            .option("checkpointLocation", self.checkpoint_folder)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all rows processed so far."""


class AppendStream(StreamingJob):
    """An append-only stream that writes to Spark's built-in file sink."""

    schema: ClassVar[str]
    split_by: ClassVar[str]

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to append."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sink = (
            self.transform(stream_df)
            .writeStream.format("parquet")
            .partitionBy(self.split_by)
        )
        return sink.option("path", self.tables_folder)

    def appended(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.tables_folder)


class UpsertStream(StreamingJob):
    """A stream whose results can be updated by late-arriving rows.

    Without a watermark, Spark's state store could never evict a row. State is therefore kept in
    tables and committed together with each batch's result updates. The tables are partitioned by
    time or id range, and a batch reads only the partitions it affects.
    """

    tables: ClassVar[Sequence[Table]]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.store = TableStore(spark, self.tables_folder, *self.tables)

    @abstractmethod
    def parse(self, rows: DataFrame) -> DataFrame:
        """Extract the relevant rows and columns from the input. Computed once per batch."""

    @abstractmethod
    def merge(self, parsed_df: DataFrame, write: Writer) -> None:
        """Upsert a parsed batch into the tables."""

    def take_in(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, skipping committed batches that are replayed after a restart."""
        if batch_id < (self.store.last_batch() or 0):
            raise RuntimeError(
                f"the checkpoint in {self.checkpoint_folder} is older than the tables"
            )
        parsed_df = self.parse(rows).persist()
        try:
            self.store.commit(batch_id, lambda write: self.merge(parsed_df, write))
        finally:
            parsed_df.unpersist()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.take_in)

    def unseen(
        self,
        rows: DataFrame,
        table: Table,
        key: Sequence[str],
        scan_filter: Column | None = None,
    ) -> DataFrame:
        """Return the distinct rows whose key is not yet in the table.

        Assumes that a duplicate falls in the same partition as the stored row it matches.

        Args:
            scan_filter: a predicate used for file skipping. All matching stored rows must satisfy it.
        """
        existing_df = self.store.read_near(table, rows)
        return rows.distinct().join(
            existing_df if scan_filter is None else existing_df.filter(scan_filter),
            list(key),
            "left_anti",
        )
