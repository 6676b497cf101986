"""Joins and ordered scans that stay parallel when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cadastre.sinks.scratch import materialize

SLICE = "slice"

# A narrow table of id columns is broadcast only if its row count is known and within this limit.
MAX_BROADCAST_KEYS = 200_000

# Maximum size of a broadcast Bloom filter in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**19
MAY_MATCH = "may_match"

# The number of salt values that a hot join key is spread across.
NUM_SALTS = 64


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is at most ``MAX_BROADCAST_KEYS``."""
    return F.broadcast(table) if row_count <= MAX_BROADCAST_KEYS else table


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a DataFrame that was aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. An aggregate on the join keys would instead share a stage with the join, sending
    all rows of a hot key to one task. Rebalancing the small, aggregated side separates the stages.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def left_join_where(
    rows: DataFrame, condition: Column, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join only the rows that meet a condition, which must not be null.

    The remaining rows, typically a large number sharing a placeholder key, bypass the shuffle.
    """
    joined = rows.filter(condition).join(table, list(keys), "left")
    return joined.unionByName(rows.filter(~condition), allowMissingColumns=True)


def salted_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two small inputs on salted keys to handle a large fan-out, which AQE cannot predict.

    Each key's rows are spread across up to ``NUM_SALTS`` tasks, and the rows of ``table`` are
    replicated only for the salts in use.
    """
    salted_keys = [*keys, "salt"]
    rows = rows.withColumn("salt", F.pmod(F.xxhash64(*rows.columns), F.lit(NUM_SALTS)))
    replicated = join_aggregate(table, rows.select(*salted_keys).distinct(), keys)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(num_partitions, *salted_keys)
        .join(replicated.repartition(num_partitions, *salted_keys), salted_keys)
        .drop("salt")
    )


def with_bloom_filter_flag(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``may_match`` flag that is false only if the row's key is definitely not in ``table``.

    Broadcasts a blocked Bloom filter of bounded size, so the rows are not shuffled. The false
    positive rate grows with the number of keys in the table, but there are no false negatives.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(SIEVE_WORDS))
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = table.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bitmask).alias("sieve_bits")
    )
    return (
        rows.join(F.broadcast(bloom_filter), word_index == F.col("sieve_word"), "left")
        .withColumn(
            MAY_MATCH, F.col("sieve_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        )
        .drop("sieve_word", "sieve_bits")
    )


def bloom_filter_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large or wide DataFrame to a materialized table that matches only a small fraction of its rows.

    Only rows that pass a Bloom filter of the table's keys are shuffled. A left or anti join scans
    ``rows`` a second time to add back the rest.
    """
    flagged = with_bloom_filter_flag(rows, table, keys)
    joined = flagged.filter(MAY_MATCH).join(table, list(keys), how)
    if how in ("left", "left_anti"):
        joined = joined.unionByName(
            flagged.filter(~F.col(MAY_MATCH)), allowMissingColumns=True
        )
    return joined.drop(MAY_MATCH)


def drop_sparse_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a wide, materialized table by key when duplicates are rare.

    Duplicates are detected from the key columns alone, so other rows can bypass the shuffle.
    """
    flagged = with_bloom_filter_flag(
        rows, rows.groupBy(*keys).count().filter("count > 1"), keys
    )
    return (
        flagged.filter(~F.col(MAY_MATCH))
        .union(flagged.filter(MAY_MATCH).dropDuplicates(list(keys)))
        .drop(MAY_MATCH)
    )


def ensure_min_partitions(table: DataFrame) -> DataFrame:
    """Ensure a materialized table has at least one partition per core before expensive per-row work.

    A table that already has enough partitions is not shuffled.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table
        if table.rdd.getNumPartitions() >= num_cores
        else table.repartition(num_cores)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups of any size.

    A regular window processes each group in a single task. This class range-partitions the rows
    into *slices* of similar size. The window runs within each slice, and a small table supplies
    the carry-over values from the group's other slices.

    Attributes:
        keys: the columns that identify a group; never null.
        order: the columns that define a total order within a group, ascending with nulls first.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows and add ``slice``. The result is materialized because range bounds are sampled."""
        partitioned = rows.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))

    def scan(
        self,
        rows: DataFrame,
        *,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running totals and previous or next non-null values within each group.

        The result keeps its ``slice`` column, so subsequent scans reuse the same slices.

        Args:
            totals: running sums of non-null expressions, including the current row.
            previous: for each expression, the nearest preceding non-null value.
            following: for each expression, the nearest following non-null value.
        """
        if SLICE not in rows.columns:
            rows = self.sliced(rows)
        partition_keys = [*self.keys, SLICE]
        preceding_rows, following_rows = _preceding_and_following_windows(
            partition_keys, self.order
        )
        preceding_slices, following_slices = _preceding_and_following_windows(
            self.keys, [SLICE]
        )

        slice_aggs = []
        carry_columns = {}
        output_columns = {}
        for name, amount in (totals or {}).items():
            carry_name = f"carried_{name}"
            slice_aggs.append(F.sum(amount).alias(carry_name))
            carry_columns[carry_name] = F.sum(carry_name).over(preceding_slices)
            running_sum = F.sum(amount).over(
                preceding_rows.rowsBetween(Window.unboundedPreceding, 0)
            )
            output_columns[name] = running_sum + F.coalesce(carry_name, F.lit(0))
        for values, agg_func, row_window, slice_window in (
            (previous, F.max_by, preceding_rows, preceding_slices),
            (following, F.min_by, following_rows, following_slices),
        ):
            for name, value in (values or {}).items():
                carry_name = f"carried_{name}"
                sort_key = F.when(value.isNotNull(), F.struct(*self.order))
                slice_aggs.append(agg_func(value, sort_key).alias(carry_name))
                carry_columns[carry_name] = F.last(carry_name, ignorenulls=True).over(
                    slice_window
                )
                output_columns[name] = F.coalesce(
                    F.last(value, ignorenulls=True).over(row_window), carry_name
                )

        # Only the first and last groups in a slice can span multiple slices, so this table has at
        # most two rows per shuffle partition, regardless of data size.
        carry_over = (
            rows.groupBy(*partition_keys)
            .agg(*slice_aggs)
            .withColumns(
                {
                    **carry_columns,
                    "slices": F.count("*").over(Window.partitionBy(*self.keys)),
                }
            )
            .filter(F.col("slices") > 1)
            .drop("slices")
        )
        return (
            rows.join(F.broadcast(carry_over), partition_keys, "left")
            .withColumns(output_columns)
            .drop(*carry_columns)
        )


def _preceding_and_following_windows(
    keys: Sequence[str], order: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return windows over all preceding and all following rows, each ending at the adjacent row.

    The second window reverses the sort order, because Spark evaluates an unbounded following frame
    in quadratic time.
    """
    window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return window.orderBy(*order), window.orderBy(*map(F.desc, order))
