"""An exact Jaccard similarity self-join using prefix filtering.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008). With members globally ordered by ascending frequency, two similar sets must share a
member in their prefixes. Boilerplate sorts last, so it generates no candidate pairs no matter how
many sets contain it.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastre.functions.evaluation import evaluate_once
from cadastre.operators.skew import join_aggregate
from cadastre.sinks.scratch import materialize

# Sets that share a block are split into tiles of about this many sets, each with its own join key.
TILE_SETS = 256


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least the threshold.

    Args:
        sets: rows with a unique, orderable ``item`` and its ``members``, an array without duplicates.

    Returns:
        ``item_a``, ``item_b`` and their ``similarity``, where ``item_a < item_b``.
    """
    sets_with_id = materialize(sets.withColumn("id", F.monotonically_increasing_id()))
    candidates = _generate_candidate_pairs(
        materialize(_prefix_blocks(sets_with_id, threshold)), threshold
    )

    def prefix_columns(prefix: str) -> DataFrame:
        return sets_with_id.select(
            *(
                F.col(column).alias(f"{prefix}_{column}")
                for column in sets_with_id.columns
            )
        )

    union_size = F.size("small_members") + F.size("large_members") - F.col("in_both")
    return (
        candidates.join(prefix_columns("small"), "small_id")
        .join(prefix_columns("large"), "large_id")
        .withColumn(
            "in_both",
            evaluate_once(F.size(F.array_intersect("small_members", "large_members"))),
        )
        .filter(_meets_ratio(F.col("in_both"), threshold, union_size))
        .select(
            F.least("small_item", "large_item").alias("item_a"),
            F.greatest("small_item", "large_item").alias("item_b"),
            (F.col("in_both") / union_size).alias("similarity"),
        )
    )


def _meets_ratio(part: Column, share: Fraction, total: Column) -> Column:
    """Test ``part >= share * total`` in integer arithmetic, so pairs exactly at the threshold are kept."""
    return (
        part.cast("bigint") * share.denominator
        >= total.cast("bigint") * share.numerator
    )


def _prefix_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the blocks where its overlap with a similar set could begin.

    Members that occur in exactly the same sets form a *block*, so a long shared passage becomes
    one join key instead of hundreds. ``remaining`` counts the set's members in this and later blocks.
    """
    members = sets.select(
        "id", F.size("members").alias("size"), F.explode("members").alias("member")
    )
    members = members.withColumn("member", F.xxhash64("member"))
    shared_members = (
        members.groupBy("member")
        .agg(F.count("*").alias("holders"), F.bit_xor(F.xxhash64("id")).alias("block"))
        .filter(F.col("holders") > 1)
    )
    frequency_desc_window = Window.partitionBy("id").orderBy(
        F.desc("holders"), F.desc("block")
    )
    return (
        join_aggregate(members, shared_members, ["member"])
        .groupBy("id", "size", "holders", "block")
        .count()
        .select(
            "id",
            "size",
            "block",
            F.sum("count").over(frequency_desc_window).alias("remaining"),
        )
        .filter(_meets_ratio(F.col("remaining"), threshold, F.col("size")))
    )


def _generate_candidate_pairs(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets that share a prefix block and can still reach the threshold."""
    min_overlap_ratio = threshold / (1 + threshold)
    small_side_blocks = blocks.filter(
        _meets_ratio(F.col("remaining"), 2 * min_overlap_ratio, F.col("size"))
    )
    tile_counts = small_side_blocks.groupBy("block").agg(
        F.ceil(F.count("*") / TILE_SETS).alias("tiles")
    )
    entry = F.struct("size", "id", "remaining")
    small = join_aggregate(small_side_blocks, tile_counts, ["block"]).select(
        "block",
        F.pmod(F.xxhash64("id"), F.col("tiles")).alias("tile"),
        entry.alias("small"),
    )
    large = join_aggregate(blocks, tile_counts, ["block"]).select(
        "block",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        entry.alias("large"),
    )
    max_overlap = F.least("small.remaining", "large.remaining")
    return (
        small.join(large, ["block", "tile"])
        .filter(F.col("small") < F.col("large"))
        .filter(
            _meets_ratio(
                max_overlap,
                min_overlap_ratio,
                F.col("small.size") + F.col("large.size"),
            )
        )
        .select(
            F.col("small.id").alias("small_id"), F.col("large.id").alias("large_id")
        )
        .distinct()
    )
