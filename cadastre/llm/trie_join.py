"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

The trie is traversed in node pairs. Each mismatched bit consumes one unit of the error budget, and
a pair is pruned when it exceeds the budget. Spark traverses the upper levels, a few bits per step,
until both subtries of a pair fit in one task. The task then continues locally, bit by bit. Dense
regions of the trie just take more Spark steps, so task size stays bounded as the data grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.operators.skew import broadcast_if_small
from cadastre.sinks.scratch import materialize, materialize_and_count

FINGERPRINT_BITS = 64
STEP_BITS = 4

# Maximum number of fingerprints in a subtrie that is traversed within a task.
SUBTRIE_SIZE = 2**17

# Tasks expand node pairs depth-first in batches of this size to bound memory usage.
PAIRS_AT_ONCE = 2**15


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, subtrie_size: int = SUBTRIE_SIZE
) -> DataFrame:
    """Return each unordered pair of fingerprints within ``max_distance`` bits once, as ``src`` and ``dst``.

    Args:
        fingerprints: a materialized table of distinct, non-null values in the bigint column ``fingerprint``.
    """
    if max_distance < 0 or subtrie_size < 1:
        raise ValueError(
            "the distance must not be negative, and a subtrie must hold a fingerprint"
        )
    pairs = fingerprints.sparkSession.range(1).select("id", "id").toDF("left", "right")
    remaining = fingerprints.select("fingerprint")
    matches = []
    for depth in range(STEP_BITS, FINGERPRINT_BITS + 1, STEP_BITS):
        node_fingerprints = remaining.withColumn(
            "node", F.shiftrightunsigned("fingerprint", FINGERPRINT_BITS - depth)
        )
        nodes = materialize(
            node_fingerprints.groupBy("node").agg(
                (F.count("*") > subtrie_size).alias("is_large")
            )
        )
        pairs, num_large = materialize_and_count(
            _expand_child_pairs(pairs, nodes, max_distance), F.col("is_large")
        )
        matches.append(
            _join_subtries(
                pairs.filter("NOT is_large"), node_fingerprints, depth, max_distance
            )
        )
        if not num_large:
            break
        pairs = pairs.filter("is_large")
        remaining = materialize(
            _get_descendant_fingerprints(pairs, node_fingerprints).select("fingerprint")
        )
    return reduce(DataFrame.unionByName, matches)


def _prefix_distance() -> Column:
    """Return the Hamming distance between two node ids. Ids are bit prefixes, so this is the budget used so far."""
    return F.bit_count(F.col("left").bitwiseXOR(F.col("right")))


def _expand_child_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: int
) -> DataFrame:
    """Return the pairs of existing child nodes within ``max_distance``, without symmetric duplicates."""
    flip_masks = [
        mask for mask in range(2**STEP_BITS) if mask.bit_count() <= max_distance
    ]
    low_bits = F.col("node").bitwiseAND(2**STEP_BITS - 1).bitwiseXOR(F.col("flip"))
    right_node = F.shiftleft("right", STEP_BITS).bitwiseOR(low_bits)
    return (
        children.withColumn("left", F.shiftrightunsigned("node", STEP_BITS))
        .join(pairs.select("left", "right"), "left")
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .select(
            F.col("node").alias("left"),
            right_node.alias("right"),
            F.col("is_large").alias("left_is_large"),
        )
        .filter(
            (_prefix_distance() <= max_distance)
            & (_unsigned_sort_key("left") <= _unsigned_sort_key("right"))
        )
        .join(children.withColumnRenamed("node", "right"), "right")
        .select(
            "left",
            "right",
            (F.col("left_is_large") | F.col("is_large")).alias("is_large"),
        )
    )


def _unsigned_sort_key(node: str) -> Column:
    return F.col(node).bitwiseXOR(-(2 ** (FINGERPRINT_BITS - 1)))


def _get_descendant_fingerprints(
    pairs: DataFrame, node_fingerprints: DataFrame
) -> DataFrame:
    """Return the fingerprints under any node in ``pairs``."""
    nodes = pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct()
    return node_fingerprints.join(
        broadcast_if_small(*materialize_and_count(nodes)), "node", "left_semi"
    )


def _join_subtries(
    pairs: DataFrame, node_fingerprints: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prefix_distance, left, right in zip(*batch.columns):
                subtries = [
                    np.sort(side.values.to_numpy().view(np.uint64))
                    for side in (left, right)
                ]
                for src, dst in walk_subtries(
                    *subtries, depth, max_distance - prefix_distance.as_py()
                ):
                    yield pa.RecordBatch.from_pydict(
                        {"src": src.view(np.int64), "dst": dst.view(np.int64)}
                    )

    subtries = (
        _get_descendant_fingerprints(pairs, node_fingerprints)
        .groupBy("node")
        .agg(F.collect_list("fingerprint"))
    )
    return (
        pairs.join(subtries.toDF("left", "left_leaves"), "left")
        .join(subtries.toDF("right", "right_leaves"), "right")
        .repartition("left", "right")
        .select(_prefix_distance().alias("errors"), "left_leaves", "right_leaves")
        .mapInArrow(find_matches, "src bigint, dst bigint")
    )


def walk_subtries(
    left: np.ndarray, right: np.ndarray, depth: int, budget: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the pairs of distinct leaves that differ in at most ``budget`` bits below ``depth``.

    Each subtrie is a sorted array of leaves, in which every node is a contiguous range. The two
    subtries must be either identical or disjoint.
    """
    leaves = left if left[0] == right[0] else np.concatenate([left, right])
    cumulative_ones = np.zeros((FINGERPRINT_BITS, len(leaves) + 1), np.int32)
    for level in range(depth, FINGERPRINT_BITS):
        np.cumsum(
            leaves >> np.uint64(FINGERPRINT_BITS - 1 - level) & np.uint64(1),
            out=cumulative_ones[level, 1:],
        )

    stack = [
        (
            depth,
            np.array(
                [[0], [len(left)], [len(leaves) - len(right)], [len(leaves)], [budget]],
                np.int32,
            ),
        )
    ]
    while stack:
        level, pairs = stack.pop()
        # A pair of single leaves cannot branch further, so compare all remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_idx, _, right_idx, _, budgets = pairs.compress(is_leaf_pair, axis=1)
        diff_bits = (leaves[left_idx] ^ leaves[right_idx]) & np.uint64(
            2 ** (FINGERPRINT_BITS - level) - 1
        )
        if (
            is_match := (np.bitwise_count(diff_bits) <= budgets)
            & (left_idx != right_idx)
        ).any():
            yield leaves[left_idx[is_match]], leaves[right_idx[is_match]]
        if not is_leaf_pair.all():
            children = _expand_range_pairs(
                pairs.compress(~is_leaf_pair, axis=1), cumulative_ones[level]
            )
            batch_starts = range(0, children.shape[1], PAIRS_AT_ONCE)
            stack.extend(
                (level + 1, children[:, start : start + PAIRS_AT_ONCE])
                for start in batch_starts
            )


def _expand_range_pairs(pairs: np.ndarray, cumulative_ones: np.ndarray) -> np.ndarray:
    """Expand node pairs into their child pairs.

    The five rows of ``pairs`` are the start and end of each of the two leaf ranges, and the remaining budget.
    """
    a_start, a_end, b_start, b_end, budgets = pairs
    a_split = a_end - (cumulative_ones[a_end] - cumulative_ones[a_start])
    b_split = b_end - (cumulative_ones[b_end] - cumulative_ones[b_start])
    # Avoid emitting the children in both orders when a node is paired with itself.
    mirrored_budgets = np.where(a_start == b_start, -1, budgets - 1)
    children = np.hstack(
        [
            [a_start, a_split, b_start, b_split, budgets],
            [a_split, a_end, b_split, b_end, budgets],
            [a_start, a_split, b_split, b_end, budgets - 1],
            [a_split, a_end, b_start, b_split, mirrored_budgets],
        ]
    )
    return children.compress(
        (children[0] < children[1]) & (children[2] < children[3]) & (children[4] >= 0),
        axis=1,
    )
