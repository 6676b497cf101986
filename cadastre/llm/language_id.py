"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram *binds* its letters by rotating each
vector by the letter's position and multiplying them. A text *bundles* its n-grams by summing them,
and a language's prototype is the bundle of all its labelled texts. A text is assigned the language whose
prototype has the highest cosine similarity. See Joshi, Halseth and Kanerva, "Language Geometry Using Random
Indexing" (2016).

Text is lowercased, and each run of characters other than letters and combining marks collapses to one space.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.llm.batches import iter_blocks, make_value_udf
from cadastre.llm.documents import pack_rows, unpack_rows
from cadastre.llm.expressions import encode_utf8
from cadastre.sinks.scratch import materialize_and_count

UNDETERMINED = "und"
DIMENSIONS = 4096

# Prototypes are broadcast to every task, so inputs with more distinct labels than this are rejected.
MAX_LANGUAGES = 2000

# Unrelated vectors have a cosine similarity of about 1 / sqrt(dimensions). A match must reach this multiple of it.
MIN_SIGNIFICANCE = 4

# Three 21-bit code points are packed into one 64-bit n-gram.
NGRAM_SIZE = 3
LETTER_BITS = 21

# Number of n-grams bound per batch, and the vector count up to which unpacking is cheaper than packed addition.
NGRAM_BATCH_SIZE = 4096
SMALL_BATCH_THRESHOLD = 32

OTHER, MARK, LETTER = range(3)
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted language classifier: the sorted ``languages`` and one row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageProfiles:
        """Train on the ``text`` and ``lang`` of all labelled rows that contain a letter, including duplicates.

        Bundling is a sum, so each task pre-aggregates to one vector per language regardless of label skew.
        """
        if dimensions < 8 or dimensions % 8:
            raise ValueError("the dimensions must be a positive multiple of 8")
        sums, count = materialize_and_count(
            docs.filter(F.col("lang").isNotNull())
            .select(
                F.col("lang").cast("string").alias("lang"),
                encode_utf8("text").alias("text"),
            )
            .mapInArrow(
                lambda batches: _sum_vectors_by_language(batches, dimensions),
                "lang string, vector array<bigint>",
            )
            .select("lang", F.posexplode("vector").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(
                F.sort_array(F.collect_list(F.struct("dimension", "value")))[
                    "value"
                ].alias("vector")
            )
        )
        if count > MAX_LANGUAGES:
            raise ValueError(
                f"{count} different labels are more than the {MAX_LANGUAGES} languages supported"
            )
        vectors = dict(sorted(sums.collect()))
        return cls(
            tuple(vectors),
            np.array(list(vectors.values()), np.int64).reshape(count, dimensions),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its ``score``, the cosine similarity floored at 0.

        Uses only the text and requires no shuffle. Null texts and texts without letters get "und" with
        score 0, as do all texts if the model has no languages. Ties resolve to the first language in
        order. Existing columns with these two names are overwritten.
        """
        return unpack_rows(
            self._guesses(docs),
            {"lang_pred": F.col("guess.lang"), "score": F.col("guess.score")},
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float | None = None
    ) -> DataFrame:
        """Return the rows that match a known language, unchanged. By default, the score must be well above chance.

        If the model has no languages to match against, all texts that contain a letter are kept.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        if min_score is None:
            min_score = MIN_SIGNIFICANCE / self.prototypes.shape[1] ** 0.5
        pred = F.col("guess")
        return unpack_rows(
            self._guesses(docs).filter(
                (pred["lang"] != UNDETERMINED) & (pred["score"] >= min_score)
            )
        )

    def _guesses(self, docs: DataFrame) -> DataFrame:
        languages = self.languages
        dimensions = self.prototypes.shape[1]
        norms = np.linalg.norm(self.prototypes, axis=1, keepdims=True)
        unit_prototypes = docs.sparkSession.sparkContext.broadcast(
            self.prototypes / np.maximum(norms, 1)
        )

        def make_predictor() -> Callable[[bytes], tuple[str, float]]:
            space = VectorSpace(dimensions)

            def predict(text: bytes) -> tuple[str, float]:
                ngrams = space.grams(text)
                if not (languages and len(ngrams)):
                    return UNDETERMINED, 0.0
                vector = space.bundle(ngrams).astype(np.float64)
                similarities = (
                    unit_prototypes.value @ vector / max(np.linalg.norm(vector), 1)
                )
                return languages[similarities.argmax()], min(
                    max(similarities.max(), 0.0), 1.0
                )

            return predict

        return pack_rows(docs).withColumn(
            "guess",
            make_value_udf(make_predictor, "lang string, score double")(
                encode_utf8("row.text")
            ),
        )


class VectorSpace:
    """Letter vectors with bind and bundle operations. A set bit represents -1, so multiplication is XOR.

    Each letter's vector is a hash of its code point, so all tasks derive the same vector without coordination.
    """

    def __init__(self, dimensions: int) -> None:
        self.dimensions = dimensions
        characters = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "replace")
        )
        self._kinds = np.full(len(characters), OTHER, np.uint8)
        for category, pattern in ((MARK, r"\p{M}+"), (LETTER, r"\p{L}+")):
            for match in regex.finditer(pattern, characters):
                self._kinds[match.start() : match.end()] = category
        self._row_of = np.full(len(characters), -1, np.int32)
        self._rotated = np.empty((NGRAM_SIZE, 0, dimensions // 8), np.uint8)

    def letter_bits(self, code_point: int) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(
                shake_128(b"%d" % code_point).digest(self.dimensions // 8), np.uint8
            )
        )

    def grams(self, text: bytes) -> np.ndarray:
        """Return all n-grams of the space-padded text, or an empty array if it has no letters."""
        code_points = np.frombuffer(
            f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
        )
        categories = self._kinds.take(code_points)
        if categories.max() < LETTER:
            return np.empty(0, np.int64)
        in_word = categories != OTHER
        letters = np.where(in_word, code_points, SPACE)[
            in_word | np.append(True, in_word[:-1])
        ].astype(np.int64)
        count = len(letters) - NGRAM_SIZE + 1
        return sum(
            letters[position : position + count] << (LETTER_BITS * position)
            for position in range(NGRAM_SIZE)
        )

    def bundle(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact sum of the n-gram vectors. Each distinct n-gram is bound only once."""
        distinct, counts = np.unique(ngrams, return_counts=True)
        rows = self._rows(
            (distinct >> (LETTER_BITS * np.arange(NGRAM_SIZE))[:, None])
            & (2**LETTER_BITS - 1)
        )
        batches = (
            slice(start, start + NGRAM_BATCH_SIZE)
            for start in range(0, len(distinct), NGRAM_BATCH_SIZE)
        )
        return len(ngrams) - 2 * sum(
            _count_bits(self._bind(rows[:, batch]), counts[batch]) for batch in batches
        )

    def _bind(self, rows: np.ndarray) -> np.ndarray:
        bound = self._rotated[0].take(rows[0], axis=0)
        for position in range(1, NGRAM_SIZE):
            bound ^= self._rotated[position].take(rows[position], axis=0)
        return bound

    def _rows(self, letters: np.ndarray) -> np.ndarray:
        """Return each letter's row index in the rotated-vector cache, populating the cache on first use."""
        uncached = np.unique(letters[self._row_of[letters] < 0])
        if len(uncached):
            bits = np.array([self.letter_bits(letter) for letter in uncached])
            rotated = [
                np.packbits(np.roll(bits, position, axis=1), axis=1)
                for position in range(NGRAM_SIZE)
            ]
            self._row_of[uncached] = self._rotated.shape[1] + np.arange(len(uncached))
            self._rotated = np.concatenate([self._rotated, rotated], axis=1)
        return self._row_of[letters]


def _count_bits(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted count of set bits per dimension across the packed vectors.

    Columns are summed one bit of the weights at a time. A carry-save adder reduces three packed
    vectors to a sum and a carry, so only a few vectors per weight bit need to be unpacked.
    """
    totals = np.zeros(8 * vectors.shape[1], np.int64)
    carries = []
    bit_index = 0
    weight_bits = int(weights.max()).bit_length()
    while carries or bit_index < weight_bits:
        summands = np.concatenate(
            [vectors.compress(weights >> bit_index & 1, axis=0), *carries]
        )
        carries = []
        while len(summands) > SMALL_BATCH_THRESHOLD:
            third = len(summands) // 3
            a = summands[:third]
            b = summands[third : 2 * third]
            c = summands[2 * third : 3 * third]
            carry = a & b
            a ^= b
            carry |= a & c
            c ^= a
            carries.append(carry)
            summands = summands[2 * third :]
        totals += (
            np.unpackbits(summands, axis=1).sum(axis=0, dtype=np.uint8).astype(np.int64)
            << bit_index
        )
        bit_index += 1
    return totals


def _sum_vectors_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    space = VectorSpace(dimensions)
    sums = defaultdict(int)
    for batch in batches:
        for offset, texts in iter_blocks(batch["text"]):
            ngrams_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].slice(offset, len(texts)).to_pylist(), texts.to_pylist()
            ):
                if len(ngrams := space.grams(text)):
                    ngrams_by_language[language].append(ngrams)
            for language, ngrams in ngrams_by_language.items():
                sums[language] += space.bundle(np.concatenate(ngrams))
    if sums:
        yield pa.RecordBatch.from_pydict(
            {"lang": list(sums), "vector": list(sums.values())}
        )
