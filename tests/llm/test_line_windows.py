"""Test line deduplication against a sequential reference implementation."""

import random
from string import whitespace

import pytest

from cadastre.llm import queries
from cadastre.llm.line_windows import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
    rank,
)
from tests.support import assert_rows, stored_rows


def expected_deduplicated_rows(rows, window_size=3):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=rank):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_lines = [
            (index, line.strip(whitespace))
            for index, line in enumerate(lines)
            if line.strip(whitespace)
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(*non_blank_lines[start : start + window_size])
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated_text,
            len(removed_indices),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_on_random_and_edge_case_rows(spark, size):
    rng = random.Random(1)
    lines = ["a", " a\r", "b", "c", "é", "d", "", "  "]
    rows = [
        (rng.randrange(30), "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for _ in range(60)
    ]
    result = remove_repeated_lines(
        make_corpus(spark, rows + EDGE_CASE_ROWS), size
    ).toArrow()

    assert_rows(
        result,
        expected_deduplicated_rows(rows + EDGE_CASE_ROWS, size),
        "doc_id",
        "text",
        "n_removed_lines",
    )
    assert_conflicting_columns_preserved(result)


def test_document_with_many_duplicate_windows(spark):
    text = "\n".join(f"a\nb\nc\n{i}" for i in range(50_000))
    result = remove_repeated_lines(make_corpus(spark, [(1, text)]))
    assert_rows(
        result,
        expected_deduplicated_rows([(1, text)]),
        "doc_id",
        "text",
        "n_removed_lines",
    )


def test_empty_corpus(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, estate):
    expected = expected_deduplicated_rows(
        [(row["doc_id"], row["text"]) for row in stored_rows(estate, "documents")]
    )
    assert any(n_removed for *_, n_removed in expected)
    assert_rows(
        queries.deduplicated_lines(spark, estate),
        expected,
        "doc_id",
        "text",
        "n_removed_lines",
    )
