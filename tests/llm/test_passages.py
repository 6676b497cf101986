"""Test substring deduplication against brute-force paragraph comparison and on injected duplicate passages."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadastre.llm import queries
from cadastre.llm.documents import doc_key
from cadastre.llm.jaccard_links import find_verified_edges
from cadastre.llm.minhash import LshBanding, PassageDedupConfig, cut_units
from cadastre.llm.passage_ends import extend_spans
from cadastre.llm.passages import remove_repeated_passages
from tests.brute_force.graphs import components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_conflicting_columns_preserved,
    make_corpus,
    join_into_lines,
    generate_words,
)
from tests.support import assert_rows, stored_rows, collect_tuples


def replace_words(words, *positions):
    return [
        f"edit{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_lsh_banding_achieves_target_recall():
    config = PassageDedupConfig()
    assert (
        config.banding().collision_chance(0.8)
        >= 0.999
        > LshBanding(config.banding().bands - 1, 4).collision_chance(0.8)
    )
    with pytest.raises(ValueError, match="cannot give"):
        PassageDedupConfig(max_hashes=2)

    def get_band_hashes(words):
        return set(
            cut_units(pa.array([" ".join(words).encode()]), config)[0]["bands"][
                0
            ].as_py()
        )

    # One edit among 49 words leaves 40 of 50 shingles in common (Jaccard similarity 0.8).
    paragraphs = [generate_words(seed, 49) for seed in range(2000)]
    assert (
        sum(
            bool(get_band_hashes(words) & get_band_hashes(replace_words(words, 20)))
            for words in paragraphs
        )
        >= 1990
    )


def test_units_are_independent_of_other_texts_in_batch():
    texts = [
        join_into_lines(generate_words(count, count), 25 + count % 3)
        for count in range(80)
    ] + ["loop " * 90] * 2
    texts = pa.array(
        [(text or "").encode() for text in texts + [text for _, text in EDGE_CASE_ROWS]]
    )
    unbatched_units = [
        cut_units(texts[i : i + 1], PassageDedupConfig())[0].as_py()
        for i in range(len(texts))
    ]
    assert cut_units(texts, PassageDedupConfig()).to_pylist() == unbatched_units


@pytest.mark.parametrize("group_size", [256, 4], ids=["one group", "oversized bucket"])
def test_verified_edges_match_brute_force_connected_components(spark, group_size):
    rng, sets = random.Random(1), {}
    for node in range(150):
        cluster_shingles = range(node % 3 * 20, node % 3 * 20 + 30)
        sampled_shingles = rng.sample(cluster_shingles, rng.randint(22, 30))
        sets[node] = {
            *sampled_shingles,
            *rng.sample(range(100, 140), rng.randint(0, 4)),
        }
    sets |= {200: set(range(500, 509)), 201: set(range(501, 510))}
    shingles_df = spark.createDataFrame(
        [(node, list(shingles)) for node, shingles in sets.items()],
        "node int, shingles array<bigint>",
    )
    members_df = shingles_df.select(
        "node", F.lit(0).alias("bucket"), F.lit(len(sets)).alias("count")
    )
    edges = collect_tuples(
        find_verified_edges(members_df, shingles_df, 0.8, group_size)
    )

    similar_pairs = {
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert components({(a, b) for a, b in edges if a != b}) == components(similar_pairs)
    assert 40 < len(components(similar_pairs)) < len(sets)


def test_removes_injected_duplicates_and_preserves_clean_and_edge_case_rows(spark):
    paragraph = generate_words("paragraph", 49)
    injected = generate_words("pasted", 51)
    repeated_line = generate_words("echo", 30)
    texts_with_passage = {
        doc_id: " ".join(
            [
                *generate_words(doc_id, 100 + doc_id),
                *injected,
                *generate_words(100 + doc_id, 80),
            ]
        )
        for doc_id in range(10, 30)
    }
    cases = {
        1: (f"é\n {' '.join(paragraph)} \nend", None),
        2: (
            f"ü\n {' '.join(replace_words(paragraph, 24)).upper()} \nend",
            "ü\n  \nend",
        ),
        # Below the similarity threshold for the first paragraph, but a near-duplicate of the second.
        3: (" ".join(replace_words(paragraph, 24, 10)), ""),
        4: (" ".join(replace_words(paragraph, 15, 35)), None),
        5: (
            f"{' '.join(repeated_line)}\nbetween\n{' '.join(repeated_line)}",
            f"{' '.join(repeated_line)}\nbetween\n",
        ),
        6: (" ".join(injected[:24]), None),
    }
    rows = [
        *EDGE_CASE_ROWS,
        *texts_with_passage.items(),
        (7, "loop " * 400),
        *((doc_id, text) for doc_id, (text, _) in cases.items()),
    ]
    result = remove_repeated_passages(make_corpus(spark, rows)).toArrow()
    results_by_id = {row["doc_id"]: row for row in result.to_pylist()}

    for doc_id, (text, expected) in cases.items():
        assert results_by_id[doc_id]["text"] == (text if expected is None else expected)
    assert results_by_id[10]["text"] == texts_with_passage[10]
    for doc_id in range(11, 30):
        removed_words = " ".join(
            texts_with_passage[doc_id][span["start"] : span["end"]]
            for span in results_by_id[doc_id]["removed"]
        ).split()
        assert removed_words == injected and results_by_id[doc_id]["kept_in"] == [10]
    assert 25 <= len(results_by_id[7]["text"].split()) < 75
    expected_edge_cases = [
        (doc_id, "" if (doc_id, text) == (903, SHARED_TEXT) else text and text.strip())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual_edge_cases = [
        (doc_id, text and text.strip())
        for doc_id, text in collect_tuples(result, "doc_id", "text")
        if doc_id in dict(expected_edge_cases)
    ]
    assert sorted(actual_edge_cases, key=repr) == sorted(expected_edge_cases, key=repr)
    assert_conflicting_columns_preserved(result)


def test_removes_duplicate_passage_at_exact_word_boundaries(spark):
    rows, expected = [], []
    for length in (50, 51, 64, 77, 130, 2000):
        passage = [f"é{word}" for word in generate_words(f"passage {length}", length)]
        original = " ".join(passage)
        reformatted = join_into_lines(passage, 7).replace("w", "W").replace(" ", " \t")
        fillers = (
            " ".join(generate_words(f"filler {length} {i}", 40)) for i in range(9)
        )
        texts = [
            f"{next(fillers)} {original} {next(fillers)}",
            f"{next(fillers)} @ {next(fillers)}",
        ]
        texts += [
            f"@ {next(fillers)}",
            f"{next(fillers)} @",
            "@",
            f"{next(fillers)} @ {next(fillers)} @",
        ]
        for doc_id, text in enumerate(texts, start=10 * length):
            rows.append((doc_id, text.replace("@", reformatted)))
            expected.append((doc_id, text.replace("@", "")))
    repeated_passage = " ".join(generate_words("twice", 60))
    rows.append((1, f"one {repeated_passage} two {repeated_passage} three"))
    expected.append((1, f"one {repeated_passage} two  three"))

    result = remove_repeated_passages(make_corpus(spark, rows + rows[:2]))
    assert_rows(result, expected + expected[:2], "doc_id", "text")


def test_keeps_next_occurrence_when_first_is_removed_with_near_duplicate(spark):
    long_paragraph, passage, continuation = (
        " ".join(generate_words(seed, count))
        for seed, count in (("long", 600), ("new", 60), ("on", 60))
    )
    fillers = [" ".join(generate_words(seed, 200)) for seed in range(3)]
    rows = [
        (1, long_paragraph),
        (2, f"{long_paragraph} {passage}\n{continuation} {fillers[0]}"),
    ]
    rows += [
        (3, f"{fillers[1]} {passage} {continuation}"),
        (4, f"{passage} {fillers[2]}"),
    ]
    result = remove_repeated_passages(make_corpus(spark, rows)).withColumn(
        "kept_in", F.array_join("kept_in", ",")
    )

    expected_texts = [
        long_paragraph,
        f"\n{continuation} {fillers[0]}",
        f"{fillers[1]} {passage} ",
        f" {fillers[2]}",
    ]
    assert_rows(
        result,
        zip(range(1, 5), expected_texts, ["", "1", "2", "3"]),
        "doc_id",
        "text",
        "kept_in",
    )


def test_extends_span_until_words_mismatch(spark):
    shared_text = " ".join(generate_words("far", 700))
    docs = make_corpus(spark, [(1, f"a {shared_text} b"), (2, f"c {shared_text} d")])
    first_key, second_key = (
        row.doc for row in docs.select(doc_key()).orderBy("doc").collect()
    )
    start = shared_text.index(" ", 500) + 3
    word_span = start, shared_text.index(" ", start) + 2
    doc_type = "struct<doc_id: bigint, text_hash: bigint>"
    span_fields = "start int, end int"
    match_type = f"struct<{span_fields}, earliest struct<doc {doc_type}, {span_fields}, room struct<{span_fields}>>>"
    schema = f"doc {doc_type}, spans array<struct<{span_fields}>>, matches array<{match_type}>"
    duplicates_df = spark.createDataFrame(
        [
            (
                second_key,
                [word_span],
                [(*word_span, (first_key, *word_span, (None, None)))],
            )
        ],
        schema,
    )

    assert_rows(
        extend_spans(docs, duplicates_df, reach=20).select(F.inline("spans")),
        [(2, len(shared_text) + 2)],
    )


def test_query_against_brute_force_paragraph_and_ngram_comparison(spark, estate):
    config = PassageDedupConfig()
    texts = {
        row["doc_id"]: row["text"] or "" for row in stored_rows(estate, "documents")
    }
    removed_spans = dict(
        collect_tuples(
            queries.deduplicated_passages(spark, estate), "doc_id", "removed"
        )
    )
    words, removed_positions, paragraphs = [], set(), []
    for doc_id in sorted(texts):
        for line in re.finditer(rb"[^\n]+", texts[doc_id].encode().lower()):
            paragraph_start = len(words)
            for word in re.finditer(rb"\S+", line[0]):
                if any(
                    span["start"] <= line.start() + word.start() < span["end"]
                    for span in removed_spans[doc_id]
                ):
                    removed_positions.add(len(words))
                words.append(word[0])
            paragraphs += [range(paragraph_start, len(words))] * (
                len(words) - paragraph_start >= config.min_words
            )
        words.append(doc_id)

    def iter_ngrams(positions, length):
        return (
            (tuple(words[start : start + length]), start)
            for start in positions[: len(positions) - length + 1]
        )

    sets = [
        {ngram for ngram, _ in iter_ngrams(paragraph, config.shingle_words)}
        for paragraph in paragraphs
    ]
    inverted_index = defaultdict(list)
    for paragraph_id, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(paragraph_id)
    candidate_pairs = {
        pair
        for paragraph_ids in inverted_index.values()
        for pair in combinations(paragraph_ids, 2)
    }
    similar_pairs = {
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    near_dup_positions = {
        position
        for node, component in components(similar_pairs).items()
        if node > min(component)
        for position in paragraphs[node]
    }

    def find_repeated_positions(length):
        """Return the word positions in n-grams of this length that occurred earlier outside near-duplicate paragraphs."""
        seen, repeated_positions = set(), set()
        for ngram, start in iter_ngrams(range(len(words)), length):
            if hash(ngram) in seen:
                repeated_positions.update(range(start, start + length))
            elif near_dup_positions.isdisjoint(range(start, start + length)):
                seen.add(hash(ngram))
        return repeated_positions

    assert any(
        sets[a] != sets[b] for a, b in similar_pairs
    ) and near_dup_positions <= removed_positions <= near_dup_positions | find_repeated_positions(
        config.min_words
    )
    assert len(
        removed_positions & find_repeated_positions(config.sure_words)
    ) >= 0.98 * len(find_repeated_positions(config.sure_words))


def test_empty_corpus(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()
