"""Line deduplication over sliding windows of consecutive lines, using only Spark expressions.

Lines are split on LF and trimmed before comparison. Blank lines are skipped when building windows
and do not break them. If a window has already occurred, in an earlier document or earlier in the
same one, all lines in its span are removed. The first occurrence of every non-blank line in the
corpus is therefore preserved.
"""

from __future__ import annotations

from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let
from cadastre.llm.documents import DOC, annotate, doc_key
from cadastre.llm.expressions import (
    between,
    total_span_length,
    slice_array,
    merge_spans,
    spans_or_empty,
    index_range,
    span,
)
from cadastre.operators.skew import bloom_filter_join
from cadastre.sinks.scratch import materialize

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate line windows from ``text``, and add ``removed_lines`` (as spans) and ``n_removed_lines``.

    Texts that are null, empty or shorter than a window are unchanged. A text with all its lines removed
    becomes empty. See :mod:`cadastre.llm.documents` for ordering, duplicate rows and other columns.
    """
    removed_spans = spans_or_empty("spans")

    def build_output_columns(text: Column) -> dict[str, Column]:
        retained_segments = let(
            F.split(text, "\n"),
            lambda lines: between(
                removed_spans,
                F.size(lines),
                lambda start, end: slice_array(lines, start, end),
            ),
        )
        return {
            "text": F.when(
                F.size(removed_spans) > 0,
                F.array_join(F.flatten(retained_segments), "\n"),
            ).otherwise(text),
            "removed_lines": removed_spans,
            "n_removed_lines": total_span_length(removed_spans),
        }

    return annotate(
        docs,
        materialize(_find_duplicate_windows(docs, window_lines)),
        build_output_columns,
    )


def _find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each ``doc`` that has duplicate windows, with the merged ``spans`` of line numbers they cover.

    Only hashes are shuffled. Skew from very frequent windows is handled by map-side partial
    aggregation, and by adaptive query execution in the join.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    hash_columns = ["high", "low"]
    location = F.struct(DOC, "span")
    windows = materialize(
        docs.select(doc_key(), "text").select(
            DOC, F.inline(_hash_windows(window_lines))
        )
    )
    window_stats = windows.groupBy(*hash_columns).agg(
        F.min(location).alias("first"), F.count("*").alias("occurrences")
    )
    return (
        bloom_filter_join(
            windows, materialize(window_stats.filter("occurrences > 1")), hash_columns
        )
        .filter(location != F.col("first"))
        .groupBy(DOC)
        .agg(merge_spans(F.collect_set("span")).alias("spans"))
    )


def _hash_windows(window_lines: int) -> Column:
    """Return the text's sliding windows, each with its span and a 128-bit hash stored as two 64-bit halves."""
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, index: F.struct(
            index.alias("number"), F.btrim(line, F.lit(whitespace)).alias("content")
        ),
    )

    def hash_window(lines: Column, start: Column) -> Column:
        window = [lines[start + offset] for offset in range(window_lines)]
        contents = [line["content"] for line in window]
        return F.struct(
            F.xxhash64(F.lit("high"), *contents).alias("high"),
            F.xxhash64(F.lit("low"), *contents).alias("low"),
            span(window[0]["number"], window[-1]["number"] + 1).alias("span"),
        )

    return let(
        F.filter(numbered_lines, lambda line: line["content"] != ""),
        lambda lines: F.transform(
            index_range(F.size(lines) - window_lines + 1),
            lambda start: hash_window(lines, start),
        ),
    )
