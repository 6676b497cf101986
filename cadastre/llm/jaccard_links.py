"""Exact Jaccard verification of candidate sets that share a bucket, for buckets of any size.

Candidate pairs are never materialized. Sets are compared in *groups* of bounded size, using one matrix
product per group within a task, and each group emits only enough edges to connect its similar sets. A
normal-sized bucket is a single group. Candidates in oversized buckets are pruned in three exact steps:

1. Prefix and positional filtering: two similar sets must share one of their rarest shingles, early enough
   to reach the required overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
   This separates the many variants of a common text that are not similar to each other.
2. Pivot comparison: when many sets share such a shingle, each is compared with the most typical one, the
   pivot. Sets similar to the pivot are connected through it and need not be compared with each other.
3. Blocking: the remaining sets are compared with all others block by block, distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.operators.skew import join_aggregate, bloom_filter_join
from cadastre.sinks.scratch import materialize, materialize_and_count

GROUP_SIZE = 256
SHINGLE_BATCH_SIZE = 8192

# Prevents floating-point rounding from dropping a pair whose similarity equals the threshold.
TOLERANCE = 1e-9


def find_verified_edges(
    members: DataFrame, sets: DataFrame, similarity: float, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting any two nodes that share a bucket and meet the similarity threshold.

    Two nodes are connected only if there is a path between them in which every pair meets the threshold.

    Args:
        members: one row per ``node`` and shared ``bucket``, with the bucket's node ``count``.
        sets: a materialized table of each ``node`` and its distinct ``shingles``.
    """
    threshold = similarity - TOLERANCE
    groups = _build_candidate_groups(
        members.filter(F.col("count") <= group_size), "bucket"
    )
    skewed_nodes, skewed_count = materialize_and_count(
        members.filter(F.col("count") > group_size).select("node").distinct()
    )
    if not skewed_count:
        return _compare_within_groups(groups, sets, threshold)

    prefixes = _find_shared_prefixes(
        bloom_filter_join(sets, skewed_nodes, ["node"], "left_semi"), threshold
    )
    pivot_pairs = _compare_with_pivots(
        prefixes.filter(F.col("count") > group_size), sets, threshold
    )
    groups = groups.union(
        _build_candidate_groups(
            prefixes.filter(F.col("count") <= group_size), "shingle"
        )
    )
    groups = groups.union(
        _build_candidate_groups(
            _assign_block_pairs(pivot_pairs, group_size), "pivot", "blocks"
        )
    )
    return _compare_within_groups(groups, sets, threshold).union(
        pivot_pairs.filter("is_close").select("node", "pivot")
    )


def _build_candidate_groups(df: DataFrame, *keys: str) -> DataFrame:
    groups = df.groupBy(*keys).agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    return groups.select("nodes").filter(F.size("nodes") > 1)


def _find_shared_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``node`` and shared ``shingle`` that passes the prefix and positional filters.

    Each row includes the shingle's node ``count`` and its ``pivot``, the node with the highest mean shingle frequency.
    """
    size, position = F.col("size"), F.col("place")
    shingles = materialize(sets).select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    # Shingles unique to one set sort first, so only their count is needed.
    sorted_sets = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"),
            F.sum("count").alias("total"),
        )
        .join(sets.select("node", F.size("shingles").alias("size")), "node")
    )
    prefixes = materialize(
        sorted_sets.withColumns(
            {"own": size - F.size("shared"), "typicality": F.col("total") / size}
        )
        .select(
            "node",
            "size",
            "own",
            "typicality",
            F.posexplode("shared.shingle").alias("place", "shingle"),
        )
        .withColumn("place", position + F.col("own"))
        .filter(size - position >= threshold * size)
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.count("*").alias("count"),
        F.min(size).alias("smallest"),
        F.max(F.struct("typicality", "node"))["node"].alias("pivot"),
    )
    min_overlap = threshold / (1 + threshold) * (size + F.col("smallest"))
    return materialize(
        join_aggregate(prefixes, shingle_stats.filter("count > 1"), ["shingle"])
        .filter(size - position >= min_overlap)
        .select("node", "shingle", "count", "pivot")
    )


def _compare_with_pivots(
    prefixes: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct (``node``, ``pivot``) pairs, with ``is_close`` marking those that meet the threshold."""
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles"))
    is_close = overlap * (1 + threshold) >= threshold * (
        F.size("shingles") + F.size("pivot_shingles")
    )
    pairs = materialize(prefixes.select("node", "pivot").distinct())
    pivots = bloom_filter_join(
        sets.toDF("pivot", "pivot_shingles"),
        pairs.select("pivot").distinct(),
        ["pivot"],
        "left_semi",
    )
    joined = join_aggregate(bloom_filter_join(sets, pairs, ["node"]), pivots, ["pivot"])
    return materialize(joined.select("node", "pivot", is_close.alias("is_close")))


def _assign_block_pairs(pivot_pairs: DataFrame, group_size: int) -> DataFrame:
    """Hash each ``node`` into one of its pivot's blocks and emit a row for each pair of ``blocks`` to compare.

    Every pair includes a block of distant nodes (those not close to the pivot). These blocks are numbered first.
    """
    is_close = F.col("is_close")
    distant_blocks = F.col("distant_blocks")
    close_blocks = F.col("close_blocks")
    block_counts = pivot_pairs.groupBy("pivot").agg(
        F.ceil(F.count_if(~is_close) / group_size).alias("distant_blocks"),
        F.ceil(F.count_if(is_close) / group_size).alias("close_blocks"),
    )

    def hash_to_block(block_count: Column) -> Column:
        return F.pmod(F.xxhash64("node"), block_count)

    block = F.when(is_close, distant_blocks + hash_to_block(close_blocks)).otherwise(
        hash_to_block(distant_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_close, distant_blocks).otherwise(distant_blocks + close_blocks) - 1,
    )
    return (
        join_aggregate(pivot_pairs, block_counts.filter(distant_blocks > 0), ["pivot"])
        .select(
            "node",
            "pivot",
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .withColumn("blocks", F.sort_array(F.array("block", "partner")))
    )


def _compare_within_groups(
    groups: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the edges within each group. Groups are deduplicated first, as similar sets collide in many buckets."""
    group_id = F.unhex(
        F.md5(F.concat_ws("", F.transform("nodes", lambda node: F.hex(node))))
    )
    node_type = sets.schema["node"].dataType.simpleString()
    return (
        groups.distinct()
        .select(group_id.alias("group"), "nodes")
        .select("group", F.explode("nodes").alias("node"))
        .join(sets, "node")
        .groupBy("group")
        .agg(F.collect_list(F.struct("node", "shingles")).alias("members"))
        .select("members")
        .mapInArrow(
            partial(_iter_group_edges, threshold), f"src {node_type}, dst {node_type}"
        )
    )


def _iter_group_edges(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        nodes, sets = batch["members"].flatten().flatten()
        shingles, offsets = sets.values.to_numpy(), sets.offsets.to_numpy()
        bounds = np.cumsum([0, *batch["members"].value_lengths().to_numpy()])
        labels = np.concatenate(
            [
                start + _label_components(shingles, offsets[start : end + 1], threshold)
                for start, end in zip(bounds, bounds[1:])
            ]
        )
        src_indexes = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.RecordBatch.from_pydict(
            {"src": nodes.take(src_indexes), "dst": nodes.take(labels[src_indexes])}
        )


def _label_components(
    shingles: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Label each set delimited by ``offsets`` with the lowest index in its connected component of similar sets."""
    sizes = np.diff(offsets)
    _, inverse, counts = np.unique(
        shingles[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    overlaps = np.zeros((len(sizes), len(sizes)))
    shared_count = np.count_nonzero(counts > 1)
    for start in range(0, shared_count, SHINGLE_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + SHINGLE_BATCH_SIZE)
        incidence = np.zeros(
            (len(sizes), min(SHINGLE_BATCH_SIZE, shared_count - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    adjacency = overlaps * (1 + threshold) >= threshold * np.add.outer(sizes, sizes)
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(sizes))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels
