"""Hash partitioning by key, so that point lookups read only a few small partitions.

A *run* is the output of one batch or one compaction. It is partitioned by the leading bits of the key's hash,
using enough bits to keep the average partition within ``PART_ROWS`` rows. A key lookup therefore reads at most one
partition per run regardless of history size, and a small run is still a single file. A partition ID is the hash
prefix preceded by a sentinel 1 bit, which encodes the prefix length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.sinks import filesystem

PARTITION_COLUMN = "key_part"
PART_ROWS = 2**20
HASH_BITS = 62


def write_run(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Hash-partition a materialized table into a new directory. Skewed partitions are split across tasks."""
    bits = (max(rows.count() - 1, 0) // PART_ROWS).bit_length()
    partitioned_df = rows.withColumn(
        PARTITION_COLUMN, _hash_partition_id(key, bits)
    ).hint("rebalance", PARTITION_COLUMN)
    partitioned_df.sortWithinPartitions(PARTITION_COLUMN, *key).write.partitionBy(
        PARTITION_COLUMN
    ).parquet(path)


def find_partitions_for_keys(
    runs: Sequence[str], keys_df: DataFrame, key: Sequence[str]
) -> list[str]:
    """Return the partition directories in ``runs`` that may contain the keys in ``keys_df``.

    Each run is listed once. Only partition IDs are collected, not keys, so the amount of data sent to the driver
    is bounded by the partition count of a single run.
    """
    partitions = [
        (int(name.removeprefix(f"{PARTITION_COLUMN}=")), filesystem.join(run, name))
        for run in runs
        for name in filesystem.list_names(keys_df.sparkSession, run)
        if name.startswith(PARTITION_COLUMN)
    ]
    if not partitions:
        return []
    bits = max(partitions)[0].bit_length() - 1
    longest_prefix_ids = keys_df.agg(
        F.collect_set(_hash_partition_id(key, bits))
    ).first()[0]
    candidate_ids = {
        partition_id >> shift
        for partition_id in longest_prefix_ids
        for shift in range(bits + 1)
    }
    return [path for partition_id, path in partitions if partition_id in candidate_ids]


def _hash_partition_id(key: Sequence[str], bits: int) -> Column:
    hash_with_sentinel = F.shiftrightunsigned(
        F.xxhash64(*key), 64 - HASH_BITS
    ).bitwiseOR(1 << HASH_BITS)
    return F.shiftright(hash_with_sentinel, HASH_BITS - bits)
