"""Test context-tree weighting and the unigram model against reference implementations."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from math import log10, prod
from statistics import mean

import pyarrow as pa
import pytest

from cadastre.llm import queries, sql
from cadastre.llm.context_tree import ContextTree
from cadastre.llm.unigram import UnigramModel
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, fetch_sql_rows
from tests.support import stored_rows, collect_tuples

TRAINING_ROWS = list(
    enumerate(["abracadabra ABRA", "cadabra é", "cadabra é", "", None, "a" * 40])
)


def extract_bit_contexts(text, depth):
    """Yield (bit prefix, context, bit) for each bit of the text and its end marker.

    The prefix holds the earlier bits of the current byte. The context holds the preceding bytes, most recent first.
    """
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], int(
                bits[bit_index]
            )


def weighted_probability(events):
    """Return a node's exact weighted probability, given its (remaining context, bit) events."""
    counts = [0, 0]
    kt_estimate = Fraction(1)
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


def log_probability(text, depth):
    events_by_prefix = defaultdict(list)
    for _, training_text in TRAINING_ROWS:
        for prefix, context, bit in extract_bit_contexts(training_text, depth):
            events_by_prefix[prefix].append((context, bit))
    return sum(
        log10(
            weighted_probability([*events_by_prefix[prefix], event])
            / weighted_probability(events_by_prefix[prefix])
        )
        for prefix, *event in extract_bit_contexts(text, depth)
    )


@pytest.mark.parametrize(("depth", "frequent_units"), [(0, 0), (4, 12)])
def test_context_tree_scores_match_weighted_probability_ratios(
    spark, tmp_path, depth, frequent_units
):
    ContextTree.fit(make_corpus(spark, TRAINING_ROWS), depth, frequent_units).save(
        str(tmp_path / "model")
    )
    rows = [*TRAINING_ROWS, (10, "abrac"), (11, "never seen 😀"), (12, "rabra dac")]
    scores = (
        ContextTree.load(spark, str(tmp_path / "model"))
        .score(make_corpus(spark, rows))
        .collect()
    )

    assert {row.doc.doc_id: row.score for row in scores} == pytest.approx(
        {doc_id: log_probability(text, depth) for doc_id, text in rows}, rel=1e-9
    )


def test_untrained_context_tree_scores_eight_bits_per_byte_on_edge_case_rows(spark):
    model = ContextTree.fit(make_corpus(spark, []), depth=1)
    scores = model.score(make_corpus(spark, EDGE_CASE_ROWS)).collect()

    assert Counter((row.doc.doc_id, row.n_bytes) for row in scores) == Counter(
        (doc_id, len((text or "").encode())) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.bits_per_byte for row in scores] == pytest.approx([8] * len(scores))
    assert model.score(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS[:-1], []], ids=["odd", "empty"])
def test_unigram_scores_match_reference_on_edge_case_rows(spark, training):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in training for token in tokenize(text))

    def expected_metrics(text):
        score = sum(
            log10((counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for token in tokenize(text)
        )
        return (
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            round(score, 4),
        )

    scores = (
        UnigramModel.fit(make_corpus(spark, training))
        .score(make_corpus(spark, EDGE_CASE_ROWS), frequent_units=50)
        .collect()
    )
    assert Counter(
        (row.doc.doc_id, row.n_tokens, row.n_known, round(row.score, 4))
        for row in scores
    ) == Counter((doc_id, *expected_metrics(text)) for doc_id, text in EDGE_CASE_ROWS)


def test_query_matches_sql_and_predicts_held_out_text(spark, small_estate):
    doc_ids = [row["doc_id"] for row in stored_rows(small_estate, "documents")]
    training_ids = [doc_id for doc_id in doc_ids if zlib.crc32(b"%d" % doc_id) % 10]
    expected = fetch_sql_rows(
        small_estate, sql.UNIGRAM_SCORES, training=pa.table({"doc_id": training_ids})
    )
    result = queries.language_model_scores(spark, small_estate).toArrow()

    assert sorted(collect_tuples(result, *expected.schema.names)) == [
        pytest.approx(row) for row in sorted(collect_tuples(expected))
    ]
    held_out = [row for row in result.to_pylist() if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == set(doc_ids) - set(training_ids)
    assert mean(row["bits_per_byte"] for row in held_out) < 3
