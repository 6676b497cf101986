"""Tests for SimHash and the trie join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadastre.llm import queries, trie_join
from cadastre.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.brute_force.graphs import components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_words,
    rank,
)
from tests.support import assert_rows, stored_rows


def signed(bits):
    return (bits ^ 2**63) - 2**63


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def groups(rows):
    """Map each document to its fingerprint and the earliest document in its near-duplicate group."""
    hashes = {row: fingerprint(row[1]) for row in rows}
    clusters = components(
        {
            (a, b)
            for a, b in combinations(hashes, 2)
            if (hashes[a] ^ hashes[b]).bit_count() <= 2
        }
    )
    return {
        row: (bits, min(clusters.get(row, [row]), key=rank))
        for row, bits in hashes.items()
    }


def clustered_fingerprints(count):
    rng = random.Random(1)
    hashes = [0, 2**64 - 1, 2**63, 0x5A5A5A5A5A5A5A5A]
    while len(hashes) < count:
        hashes.append(
            rng.choice(hashes)
            ^ 1 << rng.randrange(64)
            ^ rng.choice([0, 1 << rng.randrange(64)])
        )
    return sorted(set(hashes))


@pytest.mark.parametrize("budget", range(5))
def test_walk_subtries_finds_each_pair_within_distance_once(monkeypatch, budget):
    monkeypatch.setattr(trie_join, "PAIRS_AT_ONCE", 500)
    leaves = clustered_fingerprints(600)
    batches = trie_join.walk_subtries(
        *[np.array(leaves, np.uint64)] * 2, depth=0, budget=budget
    )
    actual = [
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual) == [
        (a, b) for a, b in combinations(leaves, 2) if (a ^ b).bit_count() <= budget
    ]


def test_find_hamming_pairs_handles_oversized_subtries(spark):
    rng = random.Random(2)
    leaves = {
        rng.choice([0, 1, 0x80, 0xF0]) << 56 ^ rng.getrandbits(6) << 50
        for _ in range(200)
    }
    leaves |= {bits ^ 1 << rng.randrange(64) for bits in leaves}
    fingerprints_df = spark.createDataFrame(
        [(signed(bits),) for bits in leaves], "fingerprint bigint"
    )
    pairs_df = trie_join.find_hamming_pairs(
        fingerprints_df, max_distance=2, subtrie_size=30
    )

    expected = [
        sorted(map(signed, (a, b)))
        for a, b in combinations(leaves, 2)
        if (a ^ b).bit_count() <= 2
    ]
    assert_rows(
        pairs_df.select(F.least("src", "dst"), F.greatest("src", "dst")), expected
    )


def test_deduplicates_edited_copies_and_edge_case_rows(spark):
    words, rows = generate_words("edited", 1500), [
        *EDGE_CASE_ROWS,
        (1, "Two words"),
        (2, "two\n WORDS"),
        (3, "a tie of four"),
    ]
    rows += [(4, "stays once")] * 2
    for doc_id in range(10, 30):
        words[doc_id * 50] = "changed"
        rows.append((doc_id, " ".join(words)))
    expected = groups(rows)

    assert len({bits for bits, _ in expected.values()}) > len(
        {canonical for _, canonical in expected.values()}
    )
    assert_rows(
        find_near_duplicate_groups(make_corpus(spark, rows)),
        [(row[0], signed(expected[row][0]), expected[row][1][0]) for row in rows],
    )
    deduplicated = drop_near_duplicates(make_corpus(spark, rows)).toArrow()
    assert_rows(
        deduplicated,
        {canonical for _, canonical in expected.values()},
        "doc_id",
        "text",
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, small_estate):
    expected = groups(
        [(row["doc_id"], row["text"]) for row in stored_rows(small_estate, "documents")]
    )
    assert_rows(
        queries.simhash_groups(spark, small_estate),
        [
            (row[0], f"{bits:016x}", canonical[0])
            for row, (bits, canonical) in expected.items()
        ],
    )
