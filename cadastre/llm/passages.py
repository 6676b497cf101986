"""Substring deduplication using MinHash LSH over paragraphs.

A *paragraph* is a line of at least ``min_words`` words, split on ASCII whitespace and ASCII-lowercased.
Identical paragraphs share one graph node. Distinct paragraphs that collide in an LSH band get an edge
if their exact Jaccard similarity meets the threshold, and the connected components form clusters.
The earliest occurrence in each cluster is kept, and all others are removed from their texts.

Paragraph similarity misses a passage copied into the middle of a long paragraph, so overlapping
*minimizers* (n-grams of ``min_words`` words at content-defined positions) are also extracted.
Identical minimizers form clusters too. Each exact duplicate is then extended in both directions
while it matches its earliest occurrence, so the entire copied passage is removed.

Paragraphs are deduplicated first. A near-duplicate is removed along with any unique content, so nothing in a
removed paragraph counts as the earliest occurrence of a passage: one copy of each removed passage always remains.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let
from cadastre.llm.batches import make_block_udf, make_value_udf
from cadastre.llm.documents import DOC, annotate, doc_key
from cadastre.llm.expressions import (
    total_span_length,
    merge_spans,
    spans_or_empty,
    replace_spans,
    span,
    encode_utf8,
)
from cadastre.llm.jaccard_links import find_verified_edges
from cadastre.llm.minhash import (
    UNITS_SCHEMA,
    PassageDedupConfig,
    cut_units,
    shingle_set,
)
from cadastre.llm.passage_ends import (
    clamp_removal_start,
    extend_spans,
    select_outermost_matches,
)
from cadastre.operators.graphs import connected_components
from cadastre.operators.skew import (
    MAY_MATCH,
    join_aggregate,
    bloom_filter_join,
    with_bloom_filter_flag,
)
from cadastre.sinks.scratch import materialize


def remove_repeated_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages from each row's ``text`` that occurred earlier in the same or another document.

    ``removed`` holds the removed spans as UTF-8 byte offsets into the original text, ``n_removed_bytes`` is their
    total length, and ``kept_in`` lists the ids of the documents containing their earliest occurrences.
    Whitespace around a span is preserved. Null, empty and short texts are unchanged. See
    :mod:`cadastre.llm.documents` for how ordering, duplicate rows and other columns are handled.
    """
    units = _extract_units(docs, rules)
    clustered = _assign_clusters(units, _cluster_similar_paragraphs(docs, units, rules))
    duplicate_paragraphs = materialize(_find_duplicate_paragraphs(clustered))
    exact_duplicates = materialize(
        _find_exact_duplicates(clustered, duplicate_paragraphs)
    )
    # Every window of ``sure_words`` words contains a minimizer, so a duplicate rarely extends further than this.
    extended_spans = extend_spans(
        docs, exact_duplicates, rules.sure_words - rules.min_words + 1
    )
    removals = materialize(
        exact_duplicates.drop("matches")
        .union(
            duplicate_paragraphs.select(
                DOC,
                F.array(span(F.col("start"), F.col("end"))),
                F.array("earliest.doc.doc_id"),
            )
        )
        .union(extended_spans.withColumn("kept_in", F.lit(None)))
        .groupBy(DOC)
        .agg(
            merge_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.sort_array(
                F.array_compact(F.array_distinct(F.flatten(F.collect_list("kept_in"))))
            ).alias("kept_in"),
        )
    )
    removed_spans = spans_or_empty("spans")

    def build_output_columns(text: Column) -> dict[str, Column]:
        return {
            "text": replace_spans(text, removed_spans),
            "removed": removed_spans,
            "n_removed_bytes": total_span_length(removed_spans),
            "kept_in": F.coalesce("kept_in", F.array()),
        }

    return annotate(docs, removals, build_output_columns)


def _unit_location() -> Column:
    return F.struct(DOC, "start", "end")


def _extract_units(docs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Return ``doc``, ``start``, ``end`` and ``digest`` per paragraph or minimizer, plus ``bands`` for paragraphs."""
    units_udf = make_block_udf(lambda: partial(cut_units, rules=rules), UNITS_SCHEMA)
    unit_arrays = docs.select(
        doc_key(), units_udf(encode_utf8("text")).alias("units")
    ).select(DOC, "units.*")
    return materialize(
        unit_arrays.select(
            DOC, F.inline(F.arrays_zip("start", "end", "digest", "bands"))
        )
    )


def _cluster_similar_paragraphs(
    docs: DataFrame, units: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Map each paragraph ``digest`` to the smallest digest in its ``cluster``, omitting self-mappings."""
    paragraphs = units.filter("bands IS NOT NULL").withColumnRenamed("digest", "node")
    bucket_entries = (
        paragraphs.select("node", "bands")
        .distinct()
        .select("node", F.explode("bands").alias("bucket"))
    )
    collisions = materialize(
        bucket_entries.groupBy("bucket").count().filter("count > 1")
    )
    occurrences = paragraphs.select("node", F.explode("bands").alias("bucket"))
    candidates = (
        with_bloom_filter_flag(occurrences, collisions, ["bucket"])
        .filter(MAY_MATCH)
        .select("node", "bucket")
        .distinct()
    )
    bucket_members = materialize(candidates.join(collisions, "bucket"))

    # Re-read only the paragraphs with an LSH collision, using one occurrence of each.
    candidates_by_doc = materialize(
        with_bloom_filter_flag(paragraphs, bucket_members, ["node"])
        .filter(MAY_MATCH)
        .groupBy("node")
        .agg(F.min(_unit_location()).alias("place"))
        .groupBy("place.doc")
        .agg(
            F.collect_list(F.struct("node", "place.start", "place.end")).alias("wanted")
        )
    )

    def add_excerpt(text: Column, unit: Column) -> Column:
        return unit.withField(
            "text", text.substr(unit["start"] + 1, unit["end"] - unit["start"])
        )

    excerpts = let(
        encode_utf8("text"),
        lambda text: F.transform("wanted", lambda unit: add_excerpt(text, unit)),
    )
    shingles_udf = make_value_udf(
        lambda: partial(shingle_set, shingle_words=rules.shingle_words), "array<bigint>"
    )
    shingle_sets = materialize(
        bloom_filter_join(docs.select(doc_key(), "text"), candidates_by_doc, [DOC])
        .dropDuplicates([DOC])
        .select(F.inline(excerpts))
        .select("node", shingles_udf(F.col("text")).alias("shingles"))
    )
    return connected_components(
        find_verified_edges(bucket_members, shingle_sets, rules.similarity)
    ).toDF("digest", "cluster")


def _assign_clusters(units: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the units that have an exact or near duplicate, with their ``cluster`` and an ``is_paragraph`` flag."""
    # Nearly all units are unique. Count by a short hash first so that full rows are shuffled only for duplicates.
    hashed_units = units.withColumns(
        {"code": F.xxhash64("digest"), "is_paragraph": F.isnotnull("bands")}
    ).drop("bands")
    cluster_hashes = clusters.select(
        F.explode(F.array(F.xxhash64("digest"), F.xxhash64("cluster"))).alias("code")
    )
    duplicate_hashes = materialize(
        hashed_units.select("code")
        .union(cluster_hashes)
        .groupBy("code")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    return materialize(
        bloom_filter_join(hashed_units, duplicate_hashes, ["code"], "left_semi")
        .join(clusters, "digest", "left")
        .select(
            DOC,
            "start",
            "end",
            "digest",
            "is_paragraph",
            F.coalesce("cluster", "digest").alias("cluster"),
        )
    )


def _find_duplicate_paragraphs(clustered: DataFrame) -> DataFrame:
    """Return the ``doc``, ``start`` and ``end`` of each paragraph that is not the ``earliest`` in its cluster."""
    paragraphs = clustered.filter("is_paragraph")
    earliest = paragraphs.groupBy("cluster").agg(
        F.min(_unit_location()).alias("earliest")
    )
    duplicates = join_aggregate(paragraphs, earliest, ["cluster"]).filter(
        _unit_location() > F.col("earliest")
    )
    return duplicates.select(DOC, "start", "end", "earliest")


def _find_exact_duplicates(
    clustered: DataFrame, removed_paragraphs: DataFrame
) -> DataFrame:
    """Return, per ``doc``, the merged ``spans`` of units identical to an earlier unit outside the removed paragraphs.

    ``matches`` holds the outermost of those units.
    """
    # Sort units by end and removed paragraphs by start, so a unit follows every paragraph that starts before it ends.
    is_unit = F.isnotnull("digest")
    sort_key = F.when(is_unit, 2 * F.col("end").cast("bigint")).otherwise(
        2 * F.col("start").cast("bigint") + 1
    )
    running_window = Window.partitionBy(DOC).rowsBetween(Window.unboundedPreceding, 0)
    retained_span = F.struct(
        F.max(F.when(~is_unit, F.col("end")))
        .over(running_window.orderBy(sort_key))
        .alias("start"),
        F.min(F.when(~is_unit, F.col("start")))
        .over(running_window.orderBy(sort_key.desc()))
        .alias("end"),
    )
    units = clustered.select(DOC, "start", "end", "digest")
    earliest = (
        units.unionByName(removed_paragraphs.drop("earliest"), allowMissingColumns=True)
        .withColumn("room", retained_span)
        .filter(is_unit & (F.zeroifnull("room.start") <= F.col("start")))
        .groupBy("digest")
        .agg(F.min(F.struct(DOC, "start", "end", "room")).alias("earliest"))
    )
    start = clamp_removal_start(F.col("start"))
    return (
        join_aggregate(units, earliest, ["digest"])
        .filter((F.col(DOC) >= F.col("earliest.doc")) & (start < F.col("end")))
        .groupBy(DOC)
        .agg(
            merge_spans(F.collect_set(span(start, F.col("end")))).alias("spans"),
            F.collect_set("earliest.doc.doc_id").alias("kept_in"),
            select_outermost_matches(
                F.collect_set(F.struct("start", "end", "earliest"))
            ).alias("matches"),
        )
    )
