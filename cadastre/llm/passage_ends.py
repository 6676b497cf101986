"""Extend exact duplicate spans word by word to their true boundaries.

The units that detect a duplicate rarely align with its boundaries, so the outermost units are extended
while their adjacent words match those around their earliest occurrence.

A *match* is a struct of a unit's ``start`` and ``end`` and the location of its ``earliest`` occurrence,
itself a struct of ``doc``, ``start``, ``end`` and ``room``. ``room`` is the retained span around that
occurrence. Matching words outside it are ignored; a null bound means unbounded.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cadastre.functions.evaluation import let
from cadastre.llm.documents import DOC, doc_key
from cadastre.llm.expressions import merge_spans, span, encode_utf8
from cadastre.llm.minhash import CONTEXTS_TYPE, extract_contexts
from cadastre.operators.skew import bloom_filter_join
from cadastre.sinks.scratch import materialize, materialize_and_count

# The context size grows by this factor on each pass, for the few duplicates that still need extending.
REACH_FACTOR = 8


def clamp_removal_start(start: Column) -> Column:
    """Clamp the removal start so that the ``earliest`` occurrence stays intact when a duplicate overlaps it."""
    return F.greatest(
        start, F.when(F.col(DOC) == F.col("earliest.doc"), F.col("earliest.end"))
    )


def select_outermost_matches(matches: Column) -> Column:
    """Return the first and last match of each group of overlapping matches."""

    def select_at_gaps(by_start: Column, by_end: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return F.coalesce(
                F.get(by_start, index + 1)["start"] > F.get(by_end, index)["end"],
                F.lit(True),
            )

        first = F.filter(by_start, lambda _, i: has_gap_after(i - 1))
        last = F.filter(by_end, lambda _, i: has_gap_after(i))
        return F.concat(first, last["match"])

    def sort_by_end(by_start: Column) -> Column:
        return F.sort_array(
            F.transform(
                by_start, lambda m: F.struct(m["end"].alias("end"), m.alias("match"))
            )
        )

    return let(
        F.sort_array(matches),
        lambda starts: let(
            sort_by_end(starts), lambda ends: select_at_gaps(starts, ends)
        ),
    )


def extend_spans(docs: DataFrame, duplicates: DataFrame, reach: int) -> DataFrame:
    """Return each ``doc`` with its ``spans`` extended until a word differs or they reach another span.

    Args:
        duplicates: a materialized DataFrame of each ``doc`` with its merged ``spans`` and their outermost ``matches``.
        reach: number of context words to compare on each side in the first pass.
    """
    completed = []
    pending_count = 1
    is_pending = F.size("matches") > 0
    while pending_count:
        duplicates, pending_count = materialize_and_count(
            _extend_spans_once(docs, duplicates, reach), is_pending
        )
        completed.append(duplicates.where(~is_pending).select(DOC, "spans"))
        duplicates = duplicates.where(is_pending)
        reach = reach * REACH_FACTOR
    return reduce(DataFrame.union, completed)


def _extend_spans_once(docs: DataFrame, duplicates: DataFrame, reach: int) -> DataFrame:
    """Extend spans by up to ``reach`` words on each side, keeping the ``matches`` that may extend further."""
    contexts = _with_contexts(docs, duplicates.select(DOC, F.inline("matches")), reach)
    is_earliest = F.struct(DOC, "start", "end") == F.col("earliest").dropFields("room")
    originals = contexts.where(is_earliest).select(
        "earliest", _bounded_contexts().alias("original")
    )

    matched_before = F.col("agreeing_before")
    matched_after = F.col("agreeing_after")
    start = clamp_removal_start(F.col("starts")[matched_before])
    end = F.col("ends")[matched_after]
    open_ends = span(
        F.when(matched_before == reach, start), F.when(matched_after == reach, end)
    )
    open_ends = open_ends.withField("match", F.struct("start", "end", "earliest"))
    exhausted = F.when(F.greatest(matched_before, matched_after) == reach, open_ends)
    return (
        contexts.where(~is_earliest)
        .join(originals, "earliest")
        .withColumns(
            {
                f"agreeing_{side}": _count_matching_words(side)
                for side in ("before", "after")
            }
        )
        .select(
            DOC, F.array(span(start, end)).alias("spans"), exhausted.alias("exhausted")
        )
        .unionByName(duplicates.select(DOC, "spans"), allowMissingColumns=True)
        .groupBy(DOC)
        .agg(
            merge_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.collect_list("exhausted").alias("exhausted"),
        )
        .select(
            DOC,
            "spans",
            F.filter("exhausted", _is_span_boundary)["match"].alias("matches"),
        )
    )


def _is_span_boundary(open_ends: Column) -> Column:
    return F.array_contains("spans.start", open_ends["start"]) | F.array_contains(
        "spans.end", open_ends["end"]
    )


def _bounded_contexts() -> Column:
    """Return the word hashes ``before`` and ``after`` an earliest occurrence, limited to its ``room`` span."""
    bounds = F.col("earliest.room")
    before = F.filter(
        "before",
        lambda _, i: F.coalesce(F.col("starts")[i + 1] >= bounds["start"], F.lit(True)),
    )
    after = F.filter(
        "after",
        lambda _, i: F.coalesce(F.col("ends")[i + 1] <= bounds["end"], F.lit(True)),
    )
    return F.struct(before.alias("before"), after.alias("after"))


def _count_matching_words(side: str) -> Column:
    """Count the context words on the given side that match the original's, up to the first mismatch."""
    is_equal = F.zip_with(
        side,
        f"original.{side}",
        lambda left, right: F.coalesce(left == right, F.lit(False)),
    )
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _with_contexts(docs: DataFrame, matches: DataFrame, reach: int) -> DataFrame:
    """Add the surrounding context to all matches, including each earliest occurrence once as a self-match."""
    return_type = DataType.fromDDL(CONTEXTS_TYPE)
    arrow_type = to_arrow_type(return_type)

    def extract_batch_contexts(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [extract_contexts(text.as_py(), s, e, reach) for text, s, e in rows],
            arrow_type,
        )

    matches_by_doc = materialize(
        matches.select(DOC, "start", "end", "earliest")
        .union(
            matches.select("earliest.doc", "earliest.start", "earliest.end", "earliest")
        )
        .groupBy(DOC)
        .agg(F.collect_set(F.struct("start", "end", "earliest")).alias("wanted"))
    )
    contexts = F.arrow_udf(extract_batch_contexts, return_type)(
        encode_utf8("text"), F.col("wanted.start"), F.col("wanted.end")
    )
    return materialize(
        bloom_filter_join(docs.select(doc_key(), "text"), matches_by_doc, [DOC])
        .dropDuplicates([DOC])
        .select(DOC, "wanted", contexts.alias("found"))
        .select(DOC, F.inline(F.arrays_zip("wanted", "found")))
        .select(DOC, "wanted.*", "found.*")
    )
