"""Mergeable quantile sketches with bounded relative error, stored as ordinary DataFrames.

A sketch counts values in buckets whose bounds grow geometrically. Merging adds counts, so the
result does not depend on partitioning, order or retries, and sketches of separate batches can be
stored and merged later. See Masson, Rim and Lee, "DDSketch" (VLDB 2019).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets are never collapsed: values between 1e-9 and 1e9 need at most about 4,000 buckets.
RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count non-negative values per key and ``bucket``. Zeros go in the null bucket; nulls are skipped."""
    bucket = F.when(value > 0, F.ceil(F.log(value) / log(BUCKET_GROWTH_FACTOR)))
    counts = df.groupBy(*keys, bucket.alias("bucket")).agg(
        F.count(value).alias("count")
    )
    return counts.filter("count > 0")


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches of the same or finer granularity into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the ``count`` per key and one quantile column for each named probability.

    A quantile is the smallest value whose cumulative frequency reaches the probability.
    """
    value = F.coalesce(
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    quantile_cols = (
        F.min(F.when(F.col("rank") >= probability * F.col("total"), value)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        _rank_buckets(sketches, keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )


def rescale_sketches(
    sketches: DataFrame, keys: Sequence[str], target_count: int
) -> DataFrame:
    """Resample each key's sketch to exactly ``target_count`` values at evenly spaced quantiles."""

    def rescale_rank(rank: Column) -> Column:
        return F.floor(rank * target_count / F.col("total") + 0.5)

    scaled_count = rescale_rank(F.col("rank")) - rescale_rank(
        F.col("rank") - F.col("count")
    )
    return (
        _rank_buckets(sketches, keys)
        .select(*keys, "bucket", scaled_count.alias("count"))
        .filter("count > 0")
    )


def _rank_buckets(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches and add each bucket's cumulative count (``rank``) and its key's ``total``."""
    window = Window.partitionBy(*keys)
    return merge(sketches, keys).withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )
