"""Column expressions over words and spans, all running in roughly linear time in the text length.

A *span* is a struct of zero-based ``start`` (inclusive) and ``end`` (exclusive) positions.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let

SPANS_TYPE = "array<struct<start: int, end: int>>"


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def slice_array(values: Column, start: Column, end: Column) -> Column:
    """Return the array elements in ``[start, end)``. Spark's ``slice`` would copy the whole array on each call."""
    return F.transform(
        index_range(F.least(end, F.size(values)) - start),
        lambda offset: values[start + offset],
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans: Column | str) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = let(
        spans,
        lambda items: F.array(F.sort_array(items["start"]), F.sort_array(items["end"])),
    )
    return let(sorted_bounds, lambda bounds: merge_sorted_bounds(bounds[0], bounds[1]))


def total_span_length(spans: Column) -> Column:
    """Return the total length of already merged spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def between(
    spans: Column, length: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Return ``extract(start, end)`` for each gap before, between and after the merged spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(starts, ends, extract)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each of the merged spans, given as UTF-8 byte offsets into the text, with ``replacement``."""

    def extract_gaps(data: Column) -> Column:
        return between(
            spans,
            F.length(data),
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    return F.when(
        F.size(spans) > 0,
        F.array_join(let(text.cast("binary"), extract_gaps), replacement),
    ).otherwise(text)
