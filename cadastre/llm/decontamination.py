"""Detect benchmark contamination in a training corpus using its positional index.

A benchmark has the columns ``item_id`` and ``text``. Every sequence of ``window_words`` consecutive words in an
item is a *window*. A shorter item forms a single window, and an item with no words or null text has none.
Duplicate items count once. An item with a null id still produces hits but is omitted from ``item_ids``.
See :mod:`cadastre.llm.documents` for the corpus input contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let
from cadastre.llm.documents import DOC, annotate, exclude_documents
from cadastre.llm.expressions import (
    total_span_length,
    slice_array,
    merge_spans,
    spans_or_empty,
    index_range,
    span,
)
from cadastre.llm.positional_index import PositionalIndex, word_count, extract_words
from cadastre.operators.skew import join_aggregate
from cadastre.sinks.scratch import materialize

WINDOW_WORDS = 10


def extract_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per ``item_id`` and distinct window, with the window as ``phrase``."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def sliding_windows(words: Column) -> Column:
        window_count = F.greatest(
            F.size(words) - window_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            index_range(window_count),
            lambda start: slice_array(words, start, start + window_words),
        )

    return benchmark.select(
        "item_id",
        F.explode(let(extract_words("text"), sliding_windows)).alias("phrase"),
    ).distinct()


def detect_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Annotate every row of the indexed corpus with its benchmark overlap.

    ``hits`` holds the merged spans of word positions inside any window match. They cover
    ``n_hit`` of the text's ``n_words``, and ``item_ids`` lists the matching items in sorted order.

    Args:
        slop: maximum number of extra words allowed between a window's words in a match.
    """
    matches = _find_benchmark_matches(
        index, extract_benchmark_windows(benchmark, window_words), slop
    )
    hits = spans_or_empty("hits")
    item_ids = F.coalesce("item_ids", F.array())
    return annotate(
        index.docs,
        matches,
        lambda text: {
            "n_words": word_count(text),
            "n_hit": total_span_length(hits),
            "hits": hits,
            "item_ids": item_ids,
        },
    )


def drop_contaminated(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows of the indexed corpus that match no benchmark window, unchanged."""
    matches = index.search(extract_benchmark_windows(benchmark, window_words), slop)
    return exclude_documents(index.docs, materialize(matches.select(DOC).distinct()))


def _find_benchmark_matches(
    index: PositionalIndex, windows: DataFrame, slop: int
) -> DataFrame:
    """Return each ``doc`` that matches a window, with its ``hits`` and ``item_ids``.

    Items built from the same template share windows, so matches are never joined directly to items. Each window's
    item set is represented by a hash, and each distinct combination of sets found in a document is expanded once.
    """

    def hash_column(column_name: str) -> Column:
        return F.unhex(F.md5(F.to_json(column_name)))

    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    phrases = materialize(
        windows.groupBy("phrase")
        .agg(item_ids)
        .withColumn("item_set", hash_column("item_ids"))
    )
    matched_docs = materialize(
        index.search(phrases, slop)
        .join(phrases.select("phrase", "item_set"), "phrase")
        .groupBy(DOC)
        .agg(
            merge_spans(F.collect_set(span(F.col("start"), F.col("end")))).alias(
                "hits"
            ),
            F.sort_array(F.collect_set("item_set")).alias("item_sets"),
        )
        .withColumn("combination", hash_column("item_sets"))
    )
    combination_sets = matched_docs.select(
        "combination", F.explode("item_sets").alias("item_set")
    ).distinct()
    set_items = join_aggregate(
        combination_sets,
        phrases.select("item_set", "item_ids").distinct(),
        ["item_set"],
    )
    combination_items = (
        set_items.select("combination", F.explode("item_ids").alias("item_id"))
        .groupBy("combination")
        .agg(item_ids)
    )
    return materialize(
        join_aggregate(matched_docs, combination_items, ["combination"], "left").select(
            DOC, "hits", "item_ids"
        )
    )
