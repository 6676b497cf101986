"""A byte-level language model based on context-tree weighting (CTW).

A byte is decomposed into eight binary decisions, most significant bit first. Each of the 255 possible
decisions has a context tree over the preceding bytes. A node counts the zeros and ones seen in its context
and computes their Krichevsky-Trofimov (KT) estimate. Its *weighted* probability is the mean of that estimate
and the product of its children's weighted probabilities, so the root mixes all prunings of the tree. See
Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method: Basic Properties" (1995).

These probabilities depend only on counts, not on the order of observations. The tree is therefore built with
one aggregation per depth, in which no node has more than 256 children, and is never collected on one
machine. Scoring uses the trained tree's predictions and does not update it.

ASCII letters are lowercased, and null text is treated as empty. Each text is padded on both sides with a
byte that UTF-8 never uses, which makes the model a distribution over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from math import log, log2, log10, pi, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm.additive import (
    MAX_FREQUENT_UNITS,
    UnitSplitter,
    count_units,
    select_most_frequent,
    sum_weights,
)
from cadastre.llm.documents import DOC
from cadastre.sinks import filesystem
from cadastre.sinks.scratch import materialize, materialize_and_count

# Maximum context length in bytes. A context and its next byte are packed into one bigint, most recent byte lowest.
DEFAULT_DEPTH = 4
MAX_DEPTH = 6

BOUNDARY = b"\xff"


@dataclass(frozen=True)
class ContextTree:
    """A trained context-tree weighting model.

    Attributes:
        nodes: for each ``depth`` and ``node``, the probabilities of a ``zero`` and a ``one`` when this is the
            longest context seen in training. The low byte of a node identifies its decision: a
            leading one, followed by the bits already decided.
        frequent: the most frequent n-grams, each a ``unit`` with its last byte's log10 probability as ``weight``.
    """

    depth: int
    nodes: DataFrame
    frequent: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        depth: int = DEFAULT_DEPTH,
        max_frequent_units: int = MAX_FREQUENT_UNITS,
    ) -> ContextTree:
        """Train on every byte of all rows, including duplicates. With no rows, the model assigns 8 bits per byte."""
        if not 0 <= depth <= MAX_DEPTH:
            raise ValueError(f"the depth must be between 0 and {MAX_DEPTH}")
        ngram_counts = materialize(count_units(docs, _build_ngram_splitter(depth)))
        nodes = _compute_node_predictions(_compute_node_weights(ngram_counts, depth))
        return cls(
            depth,
            nodes,
            _log_probabilities(
                select_most_frequent(ngram_counts, max_frequent_units), nodes, depth
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ContextTree:
        depth = int(filesystem.read_text(spark, filesystem.join(path, "depth")))
        return cls(
            depth,
            *(
                spark.read.parquet(filesystem.join(path, name))
                for name in ("nodes", "frequent")
            ),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.nodes.sparkSession
        with filesystem.publishing(spark, path) as staging_dir:
            self.nodes.write.parquet(filesystem.join(staging_dir, "nodes"))
            self.frequent.write.parquet(filesystem.join(staging_dir, "frequent"))
            filesystem.write_text(
                spark, filesystem.join(staging_dir, "depth"), str(self.depth)
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc``, log10 probability ``score``, ``n_bytes`` and code length ``bits_per_byte``.

        The end-of-text marker is also scored, and counts as a byte in ``bits_per_byte``. Other input columns are
        ignored; see :mod:`cadastre.llm.documents` for null ids and duplicate rows.
        """

        def get_weights(ngrams: DataFrame) -> DataFrame:
            return _log_probabilities(ngrams.distinct(), self.nodes, self.depth)

        return sum_weights(
            docs, _build_ngram_splitter(self.depth), self.frequent, get_weights
        ).select(
            DOC,
            F.col("weight").alias("score"),
            (F.col("n_units") - 1).alias("n_bytes"),
            (-log2(10) * F.col("weight") / F.col("n_units")).alias("bits_per_byte"),
        )


def _build_ngram_splitter(depth: int) -> UnitSplitter:
    return UnitSplitter("bigint", partial(_extract_ngrams, depth=depth))


def _extract_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Pack each byte of each text, and its end-of-text marker, with the ``depth`` preceding bytes."""

    def sliding_windows(text: bytes) -> np.ndarray:
        return np.ndarray(
            len(text) + 1, ">i8", 7 * BOUNDARY + text.lower() + BOUNDARY, strides=1
        )

    ngrams = [sliding_windows(text) for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, ngrams)])
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(ngrams, dtype=np.int64) & _context_mask(depth)
    )


def _context_mask(depth: int) -> int:
    """Return a bitmask that keeps the low byte of an n-gram or node and ``depth`` bytes of its context."""
    return 256 ** (depth + 1) - 1


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each ``unit`` into a row per ``bit`` of its last byte, with its deepest ``node`` and ``is_one`` flag."""
    unit = F.col("unit")
    context = unit.bitwiseAND(~255)
    prefixed_byte = unit.bitwiseAND(255) + 256
    decisions = (
        F.struct(
            F.lit(bit).alias("bit"),
            (context + F.shiftright(prefixed_byte, bit + 1)).alias("node"),
            (F.bit_get(unit, F.lit(bit)) == 1).alias("is_one"),
        )
        for bit in range(8)
    )
    return ngrams.select("*", F.inline(F.array(*decisions)))


def _compute_node_weights(ngram_counts: DataFrame, depth: int) -> list[DataFrame]:
    """Compute node weights bottom-up and return one DataFrame per tree level, root first.

    Each ``node`` has its counts of ``zeros`` and ``ones``, the log of its ``weighted`` probability, and the ``share``
    of that probability contributed by its own KT estimate.
    """
    count = F.col("count")
    is_one = F.col("is_one")
    estimate = F.col("estimate")
    split = F.col("split")
    leaves = (
        _explode_bit_decisions(ngram_counts)
        .groupBy("node")
        .agg(
            F.sum(count * (~is_one).cast("int")).alias("zeros"),
            F.sum(count * is_one.cast("int")).alias("ones"),
        )
    )
    levels = [
        materialize(leaves).withColumns(
            {"weighted": _log_kt_estimate(), "share": F.lit(1.0)}
        )
    ]
    for level in reversed(range(depth)):
        parents = (
            levels[0]
            .groupBy(F.col("node").bitwiseAND(_context_mask(level)).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("weighted").alias("split"),
            )
            .withColumn("estimate", _log_kt_estimate())
            .withColumn(
                "weighted",
                F.greatest(estimate, split)
                + F.log1p(F.exp(-F.abs(estimate - split)))
                - log(2),
            )
            .withColumn("share", 1 / (1 + F.exp(split - estimate)))
        )
        levels.insert(0, materialize(parents.drop("estimate", "split")))
    return levels


def _compute_node_predictions(levels: list[DataFrame]) -> DataFrame:
    """Compute the predicted bit probabilities of all nodes, top-down.

    Along a path, each node adds its estimate to the running mixture, weighted by its share of the
    remaining weight (``left``). Any weight remaining at the end goes to unseen nodes, which predict 0.5.
    """
    node_weight = F.col("left") * F.col("share")
    total_count = F.col("zeros") + F.col("ones")
    mixture = {
        bit: F.col(bit) + node_weight * (F.col(f"{bit}s") + 0.5) / (total_count + 1)
        for bit in ("zero", "one")
    }
    predictions = [(F.col(bit) + F.col("left") / 2).alias(bit) for bit in mixture]
    parents, level_predictions = None, []
    for depth, level in enumerate(levels):
        if parents is None:
            level = level.withColumns(
                {"zero": F.lit(0.0), "one": F.lit(0.0), "left": F.lit(1.0)}
            )
        else:
            level = level.withColumn(
                "parent", F.col("node").bitwiseAND(_context_mask(depth - 1))
            )
            level = level.join(parents.withColumnRenamed("node", "parent"), "parent")
        level = level.withColumns({**mixture, "left": F.col("left") - node_weight})
        parents = materialize(level.select("node", *mixture, "left"))
        level_predictions.append(
            parents.select(F.lit(depth).alias("depth"), "node", *predictions)
        )
    return reduce(DataFrame.unionByName, level_predictions)


def _log_probabilities(ngrams: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    """Return each ``unit`` with the log10 probability of its last byte as ``weight``.

    Nearly all decisions match a node at full depth. Unmatched decisions are the trailing bits of their byte,
    and only they back off to shorter contexts.
    """
    log_probability = F.log10(
        F.when(F.col("is_one"), F.col("one")).otherwise(F.col("zero"))
    )
    full_depth_scores, backoff_count = materialize_and_count(
        _explode_bit_decisions(ngrams.select("unit"))
        .join(nodes.filter(F.col("depth") == depth), "node", "left")
        .groupBy("unit")
        .agg(
            F.zeroifnull(F.sum(log_probability)).alias("weight"),
            F.count_if(F.isnull("depth")).alias("open_bits"),
        ),
        F.col("open_bits") > 0,
    )
    complete_scores = full_depth_scores.filter("open_bits = 0").drop("open_bits")
    if not backoff_count:
        return complete_scores
    ancestors = F.array(
        *(
            F.col("node").bitwiseAND(_context_mask(level))
            for level in range(max(depth, 1))
        )
    )
    matched_depth = F.when(F.isnotnull("one"), F.col("depth"))
    backoff_scores = (
        _explode_bit_decisions(full_depth_scores.filter("open_bits > 0"))
        .filter("bit < open_bits")
        .select(
            "unit",
            "weight",
            "bit",
            "is_one",
            F.posexplode(ancestors).alias("depth", "node"),
        )
        .join(nodes.filter(F.col("depth") < depth), ["node", "depth"], "left")
        .groupBy("unit", "weight", "bit")
        .agg(
            F.coalesce(
                F.max_by(log_probability, matched_depth), F.lit(log10(0.5))
            ).alias("decision")
        )
        .groupBy("unit")
        .agg((F.max("weight") + F.sum("decision")).alias("weight"))
    )
    return complete_scores.unionByName(backoff_scores)


def _log_kt_estimate() -> Column:
    """Return the log Krichevsky-Trofimov probability of any sequence with a node's counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - log(pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 8`` where it is accurate to eleven digits."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    return (
        (z - 0.5) * F.log(z)
        - z
        + log(2 * pi) / 2
        + series
        - F.log(prod(x + step for step in range(8)))
    )
