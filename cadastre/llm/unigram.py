"""A smoothed word unigram model, used as a scoring baseline for stronger models.

Text is tokenized by lowercasing A to Z, splitting on ASCII whitespace, and appending one
end-of-text token. Null text is treated as empty and yields only the end-of-text token.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.llm.additive import (
    MAX_FREQUENT_UNITS,
    UnitSplitter,
    count_units,
    select_most_frequent,
    sum_weights,
)
from cadastre.llm.documents import DOC
from cadastre.sinks.scratch import materialize

SMOOTHING = 0.1


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. The end-of-text token is the empty string produced by splitting on a trailing space."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    suffixes = pa.array(np.where(pc.binary_length(trimmed).to_numpy() > 0, " ", ""))
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(trimmed, suffixes, ""))


TOKEN_SPLITTER = UnitSplitter("string", _tokens)


@dataclass(frozen=True)
class UnigramModel:
    """Materialized training token ``counts``, with the ``total`` token count and the vocabulary size ``distinct``."""

    counts: DataFrame
    total: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Fit the model by counting tokens across all rows, including duplicates."""
        counts = materialize(count_units(docs, TOKEN_SPLITTER))
        return cls(
            counts, *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    def score(
        self, docs: DataFrame, frequent_units: int = MAX_FREQUENT_UNITS
    ) -> DataFrame:
        """Return each row's ``doc``, ``n_tokens``, ``n_known`` (seen in training) and log10 probability ``score``.

        Adds ``SMOOTHING`` to every count, with one extra vocabulary entry shared by all unseen tokens.
        With no training rows, every token therefore has probability 1.
        """
        unseen_log_prob = log10(
            SMOOTHING / (self.total + SMOOTHING * (self.distinct + 1))
        )
        weights = self.counts.withColumn(
            "weight", F.log10((F.col("count") + SMOOTHING) / SMOOTHING)
        )
        return sum_weights(
            docs,
            TOKEN_SPLITTER,
            select_most_frequent(weights, frequent_units),
            lambda _: weights,
        ).select(
            DOC,
            F.col("n_units").alias("n_tokens"),
            F.col("n_weighed").alias("n_known"),
            (F.col("weight") + F.col("n_units") * unseen_log_prob).alias("score"),
        )
