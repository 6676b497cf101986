"""Test hyperdimensional language profiles against a NumPy reference implementation and on held-out texts."""

import zlib
from statistics import mean

import numpy as np
import regex

from cadastre.llm import queries
from cadastre.llm.language_id import LanguageProfiles, VectorSpace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
)
from tests.support import assert_rows, stored_rows, collect_tuples

VECTOR_SPACE = VectorSpace(256)
LABELLED_ROWS = [
    ("en", "The cat and the hat."),
    ("de", "Über Dächern"),
    ("de", "der Stadt"),
    (None, "xyz"),
    ("xx", "12"),
]


def profile(text):
    letters = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
    letter_vectors = {
        letter: 1 - 2 * VECTOR_SPACE.letter_bits(ord(letter)).astype(np.int8)
        for letter in set(letters)
    }
    vectors = np.array([letter_vectors[letter] for letter in letters])
    return (
        vectors[:-2]
        * np.roll(vectors[1:-1], 1, axis=1)
        * np.roll(vectors[2:], 2, axis=1)
    ).sum(axis=0, dtype=int)


def fit(spark, labelled_rows, dimensions=256):
    docs = make_corpus(
        spark,
        [(0, text) for _, text in labelled_rows],
        lang=[lang for lang, _ in labelled_rows],
    )
    return LanguageProfiles.fit(docs, dimensions)


def test_bundle_equals_sum_of_trigram_vectors():
    high_cardinality_text = "".join(
        map(chr, np.random.default_rng(1).zipf(1.3, 40_000) % 3000 + 0x4E00)
    )
    for text in ("a", "Ça va? हिन्दी 12", "ab " * 70_000, high_cardinality_text):
        assert (
            VECTOR_SPACE.bundle(VECTOR_SPACE.grams(text.encode())) == profile(text)
        ).all()


def test_predicts_nearest_prototype_for_edge_case_rows(spark):
    prototypes = {
        "de": profile(LABELLED_ROWS[1][1]) + profile(LABELLED_ROWS[2][1]),
        "en": profile(LABELLED_ROWS[0][1]),
    }

    def expected_prediction(text):
        if not regex.search(r"\p{L}", text or ""):
            return "und", 0
        unit_vector = profile(text) / np.linalg.norm(profile(text))
        similarities = {
            lang: prototype @ unit_vector / np.linalg.norm(prototype)
            for lang, prototype in prototypes.items()
        }
        return max(similarities, key=similarities.get), round(
            max(*similarities.values(), 0), 9
        )

    rows = [*EDGE_CASE_ROWS, (1, "the hat"), (2, "DER STADT"), (3, "3.14 ́ 😀")]
    result = (
        fit(spark, [*LABELLED_ROWS, ("fr", None)])
        .identify(make_corpus(spark, rows, score=["stale"] * len(rows)))
        .toArrow()
    )

    actual = [
        (*row[:-1], round(row[-1], 9))
        for row in collect_tuples(result, "doc_id", "text", "lang_pred", "score")
    ]
    assert sorted(actual, key=lambda row: repr(row[:2])) == [
        (*row, *expected_prediction(row[1])) for row in sorted(rows, key=repr)
    ]
    assert_conflicting_columns_preserved(result)


def test_rejects_unknown_languages_and_breaks_ties_alphabetically(spark):
    profiles = fit(spark, [("b", "the same"), ("a", "the same")], dimensions=4096)
    docs = make_corpus(spark, [(1, "same"), (2, "совсем другое"), (3, None)])

    assert_rows(profiles.keep_identified(docs), [(1,)], "doc_id")
    assert_rows(profiles.identify(docs).filter("doc_id = 1"), [("a",)], "lang_pred")


def test_empty_training_set_and_empty_corpus(spark):
    profiles = fit(spark, [])
    assert_rows(
        profiles.identify(make_corpus(spark, [(1, "text")])),
        [("und", 0)],
        "lang_pred",
        "score",
    )
    assert_rows(
        profiles.keep_identified(
            make_corpus(spark, [(1, "text"), (2, "12"), (3, None)])
        ),
        [(1,)],
        "doc_id",
    )
    assert profiles.identify(make_corpus(spark, [])).isEmpty()


def test_accuracy_on_held_out_documents(spark, estate):
    labels = {
        row["doc_id"]: row["lang"]
        for row in stored_rows(estate, "documents")
        if row["lang"] and row["text"]
    }
    result = queries.document_languages(spark, estate).collect()
    assert (
        mean(
            row.lang_pred == labels[row.doc_id]
            for row in result
            if row.held_out and row.doc_id in labels
        )
        > 0.98
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
