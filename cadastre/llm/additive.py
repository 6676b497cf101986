"""Count the units in texts, and score each text as the sum of its units' weights.

Units are words or byte n-grams. The unit table grows with the corpus and stays distributed. Only a
bounded number of the most frequent units are broadcast and summed map-side. The rest go through
a shuffle join, which therefore handles a small share of the corpus and none of its hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastre.llm.batches import iter_blocks
from cadastre.llm.documents import DOC, doc_key
from cadastre.llm.expressions import encode_utf8
from cadastre.sinks.scratch import materialize

# Limits on the number and byte length of broadcast units.
MAX_FREQUENT_UNITS = 2**19
MAX_FREQUENT_UNIT_BYTES = 32


@dataclass(frozen=True)
class UnitSplitter:
    """A strategy for splitting texts into units.

    Attributes:
        data_type: the Spark type of a unit.
        cut: returns a non-empty list of units for each binary text in a block.
    """

    data_type: str
    cut: Callable[[pa.Array], pa.ListArray]


def count_units(docs: DataFrame, splitter: UnitSplitter) -> DataFrame:
    """Return each ``unit`` with its ``count`` across the texts of all rows."""
    split = splitter.cut

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tables = (
                pa.table({"unit": split(texts).values})
                for _, texts in iter_blocks(batch["text"])
            )
            counts = [
                table.group_by("unit", use_threads=False).aggregate([([], "count_all")])
                for table in tables
            ]
            totals = (
                pa.concat_tables(counts)
                .group_by("unit", use_threads=False)
                .aggregate([("count_all", "sum")])
            )
            yield from totals.select(["unit", "count_all_sum"]).rename_columns(
                ["unit", "count"]
            ).to_batches()

    counts = docs.select(encode_utf8("text").alias("text")).mapInArrow(
        count_batches, f"unit {splitter.data_type}, count bigint"
    )
    return counts.groupBy("unit").agg(F.sum("count").alias("count"))


def select_most_frequent(
    counts: DataFrame, limit: int = MAX_FREQUENT_UNITS
) -> DataFrame:
    """Select up to ``limit`` most frequent short units from materialized counts, using a histogram to avoid a sort."""
    short_units = counts.filter(
        F.octet_length(F.col("unit").cast("string")) <= MAX_FREQUENT_UNIT_BYTES
    )
    # Eight buckets per power of two give at most 512 buckets.
    count_bucket = F.floor(8 * F.log2("count"))
    histogram = dict(
        sorted(short_units.groupBy(count_bucket).count().collect(), reverse=True)
    )
    top_buckets = [
        bucket
        for bucket, total in zip(histogram, accumulate(histogram.values()))
        if total <= limit
    ]
    return (
        short_units.filter(count_bucket >= top_buckets[-1])
        if top_buckets
        else short_units.limit(0)
    )


def sum_weights(
    docs: DataFrame,
    splitter: UnitSplitter,
    frequent_weights: DataFrame,
    get_weights: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each row's ``doc``, ``n_units``, ``n_weighed`` (units that have a weight) and total ``weight``.

    Args:
        frequent_weights: ``unit`` and ``weight`` for the units chosen by :func:`select_most_frequent`.
        get_weights: given the occurrences of all other units, returns each distinct ``unit`` with its ``weight``.
    """
    lookup = docs.sparkSession.sparkContext.broadcast(
        frequent_weights.select("unit", "weight").toArrow().combine_chunks()
    )
    split = splitter.cut
    texts = docs.select(doc_key(), encode_utf8("text").alias("text"))
    sum_fields = StructType.fromDDL(
        f"n_weighed bigint, weight double, others array<{splitter.data_type}>"
    )
    partial_sums = materialize(
        texts.mapInArrow(
            lambda batches: _sum_frequent_weights(batches, split, lookup.value),
            StructType([texts.schema[DOC], *sum_fields]),
        ).withColumns(
            {
                "row_no": F.monotonically_increasing_id(),
                "n_units": F.col("n_weighed") + F.size("others"),
            }
        )
    )
    remaining_units = partial_sums.select("row_no", F.explode("others").alias("unit"))
    remaining_sums = (
        remaining_units.join(get_weights(remaining_units.select("unit")), "unit")
        .groupBy("row_no")
        .agg(F.count("*").alias("n_rest"), F.sum("weight").alias("rest"))
    )
    return partial_sums.join(remaining_sums, "row_no", "left").select(
        DOC,
        "n_units",
        (F.col("n_weighed") + F.zeroifnull("n_rest")).alias("n_weighed"),
        (F.col("weight") + F.zeroifnull("rest")).alias("weight"),
    )


def _sum_frequent_weights(
    batches: Iterator[pa.RecordBatch],
    split: Callable[[pa.Array], pa.ListArray],
    frequent_weights: pa.Table,
) -> Iterator[pa.RecordBatch]:
    sentinel_index = len(frequent_weights)
    weights = np.append(frequent_weights["weight"].to_numpy(), 0.0)
    for batch in batches:
        for offset, texts in iter_blocks(batch["text"]):
            units = split(texts)
            unit_offsets = units.offsets.to_numpy()
            weight_indices = (
                pc.index_in(units.values, frequent_weights["unit"])
                .fill_null(sentinel_index)
                .to_numpy()
            )
            unmatched_indices = np.flatnonzero(weight_indices == sentinel_index)
            unmatched_offsets = np.searchsorted(unmatched_indices, unit_offsets)
            yield pa.RecordBatch.from_pydict(
                {
                    DOC: batch[DOC].slice(offset, len(texts)),
                    "n_weighed": np.diff(unit_offsets - unmatched_offsets),
                    "weight": np.add.reduceat(
                        weights.take(weight_indices), unit_offsets[:-1]
                    ),
                    "others": pa.ListArray.from_arrays(
                        unmatched_offsets, units.values.take(unmatched_indices)
                    ),
                }
            )
