"""Quality filtering with adaptive thresholds per language and source, using only native Spark expressions.

German words are longer than Spanish ones, and a code source has more symbols than a news source, so
no signal has a fixed cutoff. Its quantiles are estimated from a sketch of the document's own language
and source, and a document fails if it lies several *spreads* beyond a quartile. Unlike trimming fixed
percentiles, this drops nothing from a source that is entirely clean.

A spread is the distance from that quartile to the opposite tail, so the outliers themselves cannot inflate it.
The measurement resolution is added to it: the sketch's error, plus the change in the ratio from one more event in
a text of the group's median size. For a signal that is zero in most of a group's texts, only this term remains.

The input requires ``doc_id``, ``text``, ``lang`` and ``source``; a null language or source is treated as a
regular grouping value. Words are split on ASCII whitespace, and a null text has no words. Every row is
measured, counted in the sketches and assessed, including duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let
from cadastre.llm import quantiles
from cadastre.llm.documents import DOC, doc_key, pack_rows, unpack_rows
from cadastre.llm.expressions import total_span_length, merge_spans, index_range, span
from cadastre.operators.skew import join_aggregate, bloom_filter_join
from cadastre.sinks.scratch import materialize


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as the ratio of two text metrics.

    Attributes:
        grain: how much one event adds to the numerator.
        too_low, too_high: whether low and high outliers are rejected, respectively.
    """

    name: str
    numerator: str
    denominator: str
    grain: int = 1
    too_low: bool = False
    too_high: bool = True

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


# Base rules: texts that are too short to measure or highly repetitive fail regardless of group.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

SIGNALS = (
    Signal("word_length", "word_chars", "n_words", too_low=True),
    Signal("symbols", "n_symbols", "n_words"),
    Signal("non_letters", "n_non_letters", "word_chars"),
    Signal("capitals", "n_capitals", "word_chars"),
    Signal("duplicate_lines", "n_dup_lines", "n_lines"),
    Signal("repeated_words", "n_repeat_words", "n_words", grain=2 * REPEAT_WINDOW),
    Signal("stutter", "n_stutter_words", "n_words"),
)
SIZE_COLUMNS = ("n_words", "word_chars", "n_lines")
GROUP_KEYS = ("lang", "source")
QUANTILE_LEVELS = {
    "low_tail": 0.05,
    "lower": 0.25,
    "median": 0.5,
    "upper": 0.75,
    "high_tail": 0.95,
}

# Number of spreads between a quartile and its threshold, analogous to Tukey's outer fences.
SPREAD_MULTIPLIER = 3.0

# Prior weight, in documents, for smoothing each group's sketch toward its language, and that toward the corpus.
PRIOR_DOCS = 25


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc``, ``lang``, ``source`` and the text metrics for every row, without a shuffle.

    ``word_chars`` counts the code points in words; ``n_symbols``, ``n_non_letters`` and ``n_capitals``
    count subsets of them. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. Of the ``n_words``, ``n_repeat_words`` belong to a 5-gram that occurs more than once in
    the text, and ``n_stutter_words`` equal the preceding word.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    characters = F.col("characters")

    def count_chars(char_class: str) -> Column:
        return F.length(characters) - F.length(
            F.regexp_replace(characters, f"{char_class}+", "")
        )

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(characters),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_stutter_words": let(
            words,
            lambda arr: F.size(
                F.filter(arr, lambda word, i: word == F.get(arr, i - 1))
            ),
        ),
    }
    return (
        docs.select(
            doc_key(),
            *GROUP_KEYS,
            F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias(
                "lines"
            ),
        )
        .withColumn("characters", F.concat_ws("", words))
        .select(
            DOC,
            *GROUP_KEYS,
            *(value.cast("bigint").alias(name) for name, value in metrics.items()),
        )
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal``. Results can be combined with a union."""
    values = {size: F.nullifzero(size).cast("double") for size in SIZE_COLUMNS} | {
        sig.name: sig.value() for sig in SIGNALS
    }
    entries = (
        F.struct(F.lit(name).alias("signal"), value.alias("value"))
        for name, value in values.items()
    )
    return quantiles.build_sketches(
        metrics.select(*GROUP_KEYS, F.inline(F.array(*entries))),
        [*GROUP_KEYS, "signal"],
        F.col("value"),
    )


def assess_quality(
    docs: DataFrame,
    previous_sketches: DataFrame | None = None,
    spreads: float = SPREAD_MULTIPLIER,
    prior_docs: int = PRIOR_DOCS,
) -> DataFrame:
    """Return :func:`compute_text_metrics` output with ``base_failed``, ``outliers`` (signal names) and ``kept``.

    A value exactly on a threshold passes. Ratios have higher variance in short texts, so for a text below
    its group's median length the margins are scaled by ``sqrt(median / n_words)``. A text without words
    fails the base rules and has no outliers. Other input columns are ignored.

    Args:
        previous_sketches: :func:`sketch_signals` output from earlier batches, to merge with this batch's.
        prior_docs: weight of the language-level prior in a group's sketch. Its influence decreases smoothly as
            the group grows; there is no group size cutoff.
    """
    metrics = materialize(compute_text_metrics(docs))
    sketches = materialize(sketch_signals(metrics))
    if previous_sketches is not None:
        sketches = sketches.unionByName(previous_sketches)
    group_quantiles = materialize(_compute_group_quantiles(sketches, prior_docs))

    n_words = F.col("n_words")
    group_stats = F.col("norms")
    multiplier = spreads * F.sqrt(
        F.greatest(F.try_divide(group_stats["n_words"]["median"], n_words), F.lit(1.0))
    )

    def flag_outlier(signal: Signal) -> Column:
        stats = group_stats[signal.name]
        step = F.try_divide(
            F.lit(signal.grain), group_stats[signal.denominator]["median"]
        )

        def margin(quartile: Column, opposite_tail: Column) -> Column:
            return multiplier * (
                F.abs(quartile - opposite_tail)
                + quantiles.RELATIVE_ERROR * quartile
                + step
            )

        is_low = signal.value() < stats["lower"] - margin(
            stats["lower"], stats["high_tail"]
        )
        is_high = signal.value() > stats["upper"] + margin(
            stats["upper"], stats["low_tail"]
        )
        return F.when(
            (is_low & signal.too_low) | (is_high & signal.too_high), signal.name
        )

    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        metrics.withColumn("group", F.struct(*GROUP_KEYS))
        .join(group_quantiles, "group", "left")
        .withColumns(
            {
                "base_failed": base_failed,
                "outliers": F.array_compact(F.array(*map(flag_outlier, SIGNALS))),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop("group", "norms")
    )


def filter_by_quality(docs: DataFrame, assessed: DataFrame) -> DataFrame:
    """Return the rows that passed the quality assessment, unchanged."""
    rejected = materialize(
        assessed.filter("NOT kept").select(DOC, F.struct(*GROUP_KEYS).alias("group"))
    )
    rows = pack_rows(docs).withColumn(
        "group", F.struct(*(F.col("row")[name].alias(name) for name in GROUP_KEYS))
    )
    return unpack_rows(bloom_filter_join(rows, rejected, rejected.columns, "left_anti"))


def _compute_group_quantiles(sketches: DataFrame, prior_docs: int) -> DataFrame:
    """Return each ``group`` with a map from signal name to the quantiles of its smoothed sketch."""
    # Wrap the keys in structs to make the joins null-safe.
    observed = sketches.withColumns(
        {"language": F.struct("lang"), "group": F.struct(*GROUP_KEYS)}
    ).drop(*GROUP_KEYS)
    smoothed, keys = observed, ["signal"]
    for level in ("language", "group"):
        prior = quantiles.rescale_sketches(smoothed, keys, prior_docs)
        pseudo_counts = join_aggregate(
            observed.select(*keys, level).distinct(), prior, keys
        )
        smoothed = observed.select(*pseudo_counts.columns).union(pseudo_counts)
        keys = [*keys, level]
    entries = F.collect_list(F.struct("signal", F.struct(*QUANTILE_LEVELS)))
    signal_quantiles = quantiles.estimate_quantiles(
        smoothed, ["group", "signal"], QUANTILE_LEVELS
    )
    return signal_quantiles.groupBy("group").agg(
        F.map_from_entries(entries).alias("norms")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    A cheap hash check rules out most texts. For the rest, the n-grams are sorted to find exact duplicates.
    """
    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_repeats(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda x: span(x["start"], x["start"] + REPEAT_WINDOW),
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *ngram_at(i)).alias("text"), i.alias("start")
        ),
    )
    all_distinct = let(hashes, lambda arr: F.size(F.array_distinct(arr)) == F.size(arr))
    return F.when(all_distinct, 0).otherwise(
        total_span_length(merge_spans(let(F.sort_array(ngrams), find_repeats)))
    )
