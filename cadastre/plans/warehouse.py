"""Incremental loads for the sales warehouse.

Each load commits its output atomically, together with a fingerprint of its input rows. Input that has
already been loaded is skipped, and new input gets the next load number. Loads are therefore idempotent:
an interrupted load can be rerun, and new input is never mistaken for a retry. Inputs are never modified.

State from earlier loads is partitioned by lookup key, so the cost of a load scales with its input
size rather than with the length of the history.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadastre.functions.text import folded
from cadastre.operators import warehouse
from cadastre.operators.skew import join_aggregate
from cadastre.operators.warehouse import CUSTOMER_FEED, NEW, PROCESSED, has_status
from cadastre.sinks.scratch import materialize
from cadastre.sinks.store import TableStore, Table, Writer
from cadastre.sources.schemas import TABLES

BUFFER = Table("staging_buffer", TABLES["staging_buffer"])


def _fingerprint_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregates that fingerprint a DataFrame regardless of row order and partitioning."""
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    aggregates = {
        "rows": F.count("*"),
        "xor": F.bit_xor(row_hash),
        "sum": F.sum(F.shiftright(row_hash, 40)),
    }
    return [expr.alias(name) for name, expr in aggregates.items()]


def _hash_summary(summary: Iterable[int | None], occasion: str = "") -> str:
    return hashlib.sha256(repr((occasion, *summary)).encode()).hexdigest()


def _compute_fingerprint(df: DataFrame, occasion: str = "") -> str:
    return _hash_summary(df.agg(*_fingerprint_aggregates(df)).first(), occasion)


def _materialize_with_fingerprint(df: DataFrame) -> tuple[DataFrame, str]:
    """Materialize ``df`` as a scratch table and return it with a fingerprint computed during the write."""
    observation = Observation()
    return materialize(
        df.observe(observation, *_fingerprint_aggregates(df))
    ), _hash_summary(observation.get.values())


class BufferLoader:
    """Marks new staging buffer rows as processed and logs the row counts."""

    SOURCE = "StagingBuffer"
    IMPORT_LOG = Table(
        "import_log",
        "load_no int, source string, import_count bigint, processed_rows bigint, other_rows bigint",
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root, BUFFER, self.IMPORT_LOG)

    def load(self, staging_df: DataFrame, occasion: str = "") -> DataFrame:
        """Log the load, even if there are no new rows, and return the updated buffer.

        Args:
            occasion: Tag added to the fingerprint so that loads of identical buffers can be logged separately.
        """

        def write_batch(load_no: int, write: Writer) -> None:
            write(BUFFER, warehouse.mark_processed(staging_df))
            log_entry = staging_df.agg(
                F.count_if(has_status(NEW)).alias("import_count"),
                F.count_if(has_status(NEW, PROCESSED)).alias("processed_rows"),
                F.count_if(~has_status(NEW, PROCESSED)).alias("other_rows"),
            )
            write(
                self.IMPORT_LOG,
                log_entry.withColumns(
                    {"load_no": F.lit(load_no), "source": F.lit(self.SOURCE)}
                ),
            )

        return self.store.read_batch(
            BUFFER,
            self.store.commit_once(
                _compute_fingerprint(staging_df, occasion), write_batch
            ),
        )

    def import_log(self) -> DataFrame:
        """Return each load's imported row count and the counts of processed and other rows after the load."""
        return self.store.read(self.IMPORT_LOG)


class CustomerLoader:
    """Validates new customer records in the staging buffer and writes them as customers or rejects."""

    CUSTOMERS = Table(
        "customers",
        "buffer_id bigint, first_name string, last_name string, email string",
    )
    REJECTS = Table("rejects", f"{CUSTOMERS.schema}, reject_reason string")

    # Indexes that prevent records from being validated twice and keep normalized customer emails unique.
    SCREENED_IDS = Table("screened_ids", "buffer_id bigint", hashed_by=["buffer_id"])
    ADDRESSES = Table("addresses", "address string", hashed_by=["address"])

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(
            spark,
            root,
            BUFFER,
            self.CUSTOMERS,
            self.REJECTS,
            self.SCREENED_IDS,
            self.ADDRESSES,
        )

    def load(self, staging_df: DataFrame) -> DataFrame:
        """Validate the new records and return the buffer with all of them marked as processed.

        A record validated by an earlier load counts as processed even if the buffer is stale. The only history
        read is the two indexes, pruned to the hash partitions of the new records' IDs and emails.
        """

        def write_batch(_load_no: int, write: Writer) -> None:
            candidates = materialize(warehouse.customer_candidates(staging_df))
            seen_ids = self.store.read(
                self.SCREENED_IDS, among=candidates.filter("is_new").select("buffer_id")
            )
            candidate_emails = candidates.filter(warehouse.is_email_candidate()).select(
                "address"
            )
            flagged = candidates.join(
                seen_ids.withColumn("is_seen", F.lit(True)), "buffer_id", "left"
            )
            flagged = flagged.withColumn(
                "is_new", F.col("is_new") & F.isnull("is_seen")
            )
            validated = materialize(
                warehouse.validate_customers(
                    flagged, self.store.read(self.ADDRESSES, among=candidate_emails)
                )
            )

            accepted = write(
                self.CUSTOMERS, validated.filter(F.col("reject_reason").isNull())
            )
            write(
                self.ADDRESSES,
                accepted.select(folded("email").alias("address")).dropna(),
            )
            write(self.REJECTS, validated.filter(F.col("reject_reason").isNotNull()))
            write(self.SCREENED_IDS, validated)
            write(BUFFER, warehouse.mark_processed(staging_df, CUSTOMER_FEED))

        return self.store.read_batch(
            BUFFER,
            self.store.commit_once(_compute_fingerprint(staging_df), write_batch),
        )

    def customers(self) -> DataFrame:
        return self.store.read(self.CUSTOMERS)

    def screened(self) -> DataFrame:
        """Return the accepted and rejected records from all loads. Accepted records have a null ``reject_reason``."""
        return self.customers().unionByName(
            self.store.read(self.REJECTS), allowMissingColumns=True
        )


class CustomerDimension:
    """SCD Type 2 dimension that stores every version of each customer with its validity period."""

    CHANGES = Table(
        "changes",
        "buffer_id bigint, customer_id bigint, load_date timestamp_ntz, full_name string, email string",
        hashed_by=["customer_id"],
    )
    VERSIONS = Table(
        "versions",
        "customer_id bigint, version_no int, full_name string, email string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
        key=["customer_id"],
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root, self.CHANGES, self.VERSIONS)

    def merge(self, staging_df: DataFrame) -> None:
        """Merge customer records from the staging buffer, ignoring those already merged.

        Versions are rebuilt only for customers with new records. The rebuild uses their full change
        history, because a late-arriving record can split a version that spans several identical records.
        The history is hash-partitioned by customer, so only the relevant partitions are read.
        """
        incoming, fingerprint = _materialize_with_fingerprint(
            warehouse.customer_changes(staging_df)
        )

        def write_batch(_load_no: int, write: Writer) -> None:
            history = self.store.read(
                self.CHANGES, among=incoming.select("customer_id")
            )
            new_changes = write(
                self.CHANGES,
                materialize(incoming.join(history, "buffer_id", "left_anti")),
            )
            affected_history = join_aggregate(
                history,
                new_changes.select("customer_id").distinct(),
                ["customer_id"],
                "left_semi",
            )
            write(
                self.VERSIONS,
                warehouse.customer_versions(affected_history.unionByName(new_changes)),
            )

        self.store.commit_once(fingerprint, write_batch)

    def versions(self) -> DataFrame:
        return self.store.read(self.VERSIONS)


class SalesFacts:
    """Appends sales facts whose (date, customer, product) key has not been loaded before."""

    # Partitioned by month, with a separate partition for null dates.
    FACTS = Table(
        "facts",
        "load_no int, date_key int, customer_key bigint, product_id bigint, quantity int, amount decimal(18,2)",
        ranges="coalesce(date_key div 100, 0)",
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root, self.FACTS)

    def load(
        self, orders: DataFrame, order_lines: DataFrame, customers: DataFrame
    ) -> None:
        """Append new facts, reading existing partitions only for the months in the incoming data."""
        incoming, fingerprint = _materialize_with_fingerprint(
            warehouse.sales_facts(orders, order_lines, customers).drop("full_name")
        )

        def write_batch(load_no: int, write: Writer) -> None:
            new_facts = warehouse.unloaded_facts(
                incoming, self.store.read_near(self.FACTS, incoming)
            )
            write(self.FACTS, new_facts.withColumn("load_no", F.lit(load_no)))

        self.store.commit_once(fingerprint, write_batch)

    def facts(self) -> DataFrame:
        return self.store.read(self.FACTS)
