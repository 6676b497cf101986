"""A positional inverted index with exact phrase and proximity search, using only Spark expressions.

As in search engines, the index is sharded by document: each task sorts the postings of its own
documents by term. This avoids shuffling postings and spreads the posting list of a very frequent
term across all shards. Posting list lengths are also stored, so a search can pick its rarest
terms up front and scan the postings once.

A word is a sequence of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased.
A null text has no words. Positions are zero-based word indices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let
from cadastre.llm.documents import DOC, doc_key
from cadastre.llm.expressions import ascii_lower, slice_array
from cadastre.operators.skew import (
    MAY_MATCH,
    join_aggregate,
    broadcast_if_small,
    bloom_filter_join,
    with_bloom_filter_flag,
)
from cadastre.sinks import filesystem, scratch
from cadastre.sinks.scratch import materialize, materialize_and_count

WORD_PATTERN = r"[\p{Alnum}\x{80}-\x{10FFFF}]+"

# Number of rarest terms per phrase whose posting lists are intersected. The other words are too common
# to be selective, and are verified in the few remaining candidate documents.
NUM_RAREST_TERMS = 3

# Maximum number of terms pushed down to the scan as a filter, letting it skip the pages of other terms.
MAX_PUSHDOWN_TERMS = 1000

POSTINGS, LENGTHS = "postings", "lengths"


def extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def word_count(text: Column | str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )


@dataclass(frozen=True)
class PositionalIndex:
    """The indexed ``docs`` and their ``postings``: one row of ``term``, ``doc_id`` and ``position`` per word.

    A term is the hash of a word. Hash collisions and ids shared by several texts can only add false
    positives, which the final verification removes. ``lengths`` holds the number of ``postings`` per ``term``.
    """

    docs: DataFrame
    postings: DataFrame
    lengths: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index all words and write the postings to a new directory, in scratch space by default."""
        path = path or scratch.new_scratch_path(docs.sparkSession, "postings")
        postings = (
            docs.select(
                "doc_id", F.posexplode(extract_words("text")).alias("position", "word")
            )
            .select(F.xxhash64("word").alias("term"), "doc_id", "position")
            .sortWithinPartitions("term")
        )
        with filesystem.publishing(docs.sparkSession, path) as staging_path:
            postings.write.parquet(
                filesystem.join(staging_path, POSTINGS), compression="zstd"
            )
            by_term = docs.sparkSession.read.parquet(
                filesystem.join(staging_path, POSTINGS)
            ).groupBy("term")
            by_term.agg(F.count("*").alias("postings")).write.parquet(
                filesystem.join(staging_path, LENGTHS)
            )
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Load an index previously built from these documents."""
        return cls(
            docs,
            *(
                docs.sparkSession.read.parquet(filesystem.join(path, name))
                for name in (POSTINGS, LENGTHS)
            ),
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return one row per occurrence of each ``phrase`` (an array of words): ``doc``, ``phrase``, ``start``, ``end``.

        A phrase matches where its words appear in order with at most ``slop`` other words among
        them. The shortest match is returned for each start, and ``end`` is exclusive. Null and
        empty phrases never match.
        """
        if slop < 0:
            raise ValueError("the slop must not be negative")
        distinct_phrases = (
            phrases.select("phrase").filter(F.size("phrase") > 0).distinct()
        )
        phrases_with_id = materialize(
            distinct_phrases.withColumn("phrase_no", F.monotonically_increasing_id())
        )
        candidates = materialize(
            self._intersect(phrases_with_id, slop)
            .join(phrases_with_id, "phrase_no")
            .groupBy("owner")
            .agg(F.collect_set(F.struct("phrase", "start")).alias("candidates"))
        )
        texts = self.docs.select(_null_safe_doc_key(), doc_key(), "text")
        matches = let(
            extract_words("text"),
            lambda words: F.transform(
                "candidates",
                lambda c: c.withField("end", _end_of_match(words, c, slop)),
            ),
        )
        return (
            bloom_filter_join(texts, candidates, ["owner"])
            .select(DOC, F.inline(matches))
            .filter("end IS NOT NULL")
            .distinct()
        )

    def _intersect(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Intersect the rarest terms' posting lists to get candidate ``owner`` and ``start`` pairs per ``phrase_no``."""
        query_terms, num_phrases = materialize_and_count(self._rarest_terms(phrases))
        postings = self._fetched(
            query_terms.select(F.explode("rarest.term").alias("term")),
            num_phrases * NUM_RAREST_TERMS,
        )
        shift = F.explode(F.sequence(F.lit(0), F.lit(slop)))

        def get_term(rank: int) -> Column:
            """Return the term entry at this rarity rank, or the last entry if the phrase has too few words."""
            return F.element_at("rarest", F.least(F.lit(rank + 1), F.size("rarest")))

        def get_postings(rank: int) -> DataFrame:
            terms = query_terms.select(get_term(rank)["term"].alias("term"))
            return (
                with_bloom_filter_flag(postings, terms, ["term"])
                .filter(MAY_MATCH)
                .select("term", _null_safe_doc_key(), "position")
            )

        candidates = (
            get_postings(0)
            .join(
                broadcast_if_small(
                    query_terms.withColumn("term", get_term(0)["term"]), num_phrases
                ),
                "term",
            )
            .withColumn("shift", shift)
            .withColumn(
                "start", F.col("position") - get_term(0)["offset"] - F.col("shift")
            )
            .filter("start >= 0")
        )
        for rank in range(1, NUM_RAREST_TERMS):
            position = F.col("start") + get_term(rank)["offset"] + F.col("shift")
            candidates = candidates.withColumn("shift", shift).withColumns(
                {"term": get_term(rank)["term"], "position": position}
            )
            candidates = candidates.join(
                get_postings(rank), ["term", "position", "owner"], "left_semi"
            )
        return candidates.select("phrase_no", "owner", "start")

    def _rarest_terms(self, phrases: DataFrame) -> DataFrame:
        """Return the ``rarest`` terms and their offsets for each ``phrase_no`` whose words all occur in the corpus."""
        terms = phrases.select(
            "phrase_no", F.posexplode("phrase").alias("offset", "word")
        )
        terms = terms.withColumn("term", F.xxhash64("word"))
        lengths = with_bloom_filter_flag(self.lengths, terms, ["term"]).filter(
            MAY_MATCH
        )
        by_frequency = F.sort_array(
            F.collect_list(F.struct("postings", "offset", "term"))
        )
        return (
            join_aggregate(terms, lengths, ["term"], "left")
            .groupBy("phrase_no")
            .agg(F.slice(by_frequency, 1, NUM_RAREST_TERMS).alias("rarest"))
            .filter(F.col("rarest")[0]["postings"].isNotNull())
        )

    def _fetched(self, terms: DataFrame, max_terms: int) -> DataFrame:
        """Fetch all postings for the terms in a single scan. The result may include Bloom filter false positives."""
        if max_terms <= MAX_PUSHDOWN_TERMS:
            return materialize(
                self.postings.filter(
                    F.col("term").isin([term for (term,) in terms.collect()])
                )
            )
        return materialize(
            with_bloom_filter_flag(self.postings, terms, ["term"])
            .filter(MAY_MATCH)
            .drop(MAY_MATCH)
        )


def _null_safe_doc_key() -> Column:
    """Wrap ``doc_id`` in a struct to make it a null-safe join key."""
    return F.struct("doc_id").alias("owner")


def _end_of_match(words: Column, candidate: Column, slop: int) -> Column:
    """Return the end position of the candidate's phrase, or null if it does not match at the candidate's start."""
    phrase = candidate["phrase"]
    start = candidate["start"]

    def make_state(matched: Column, end: Column) -> Column:
        return F.struct(matched.alias("matched"), end.alias("end"))

    def advance(state: Column, word: Column) -> Column:
        expected = F.get(phrase, state["matched"])
        next_state = make_state(
            state["matched"] + (word == expected).cast("int"), state["end"] + 1
        )
        return F.when(expected.isNull(), state).otherwise(next_state)

    def finish(state: Column) -> Column:
        return F.when(
            (state["matched"] == F.size(phrase)) & (F.get(words, start) == phrase[0]),
            state["end"],
        )

    return F.aggregate(
        slice_array(words, start, start + F.size(phrase) + slop),
        make_state(F.lit(0), start),
        advance,
        finish,
    )
