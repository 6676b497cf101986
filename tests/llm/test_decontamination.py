"""Compare phrase and proximity search with a brute-force scan of every document."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from cadastre.llm import queries, sql
from cadastre.llm.decontamination import detect_contamination, drop_contaminated
from cadastre.llm.positional_index import PositionalIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_words,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, settings, collect_tuples


def tokenize_words(text):
    return [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]


def find_phrase_matches(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
        ends = [
            next((end for end, word in window if word == term), None) for term in phrase
        ]
        if None not in ends:
            yield start, ends[-1]


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_scan(spark, tmp_path, slop):
    rng = random.Random(slop)
    rows = [(i % 25, " ".join(generate_words(i, 40, vocabulary=4))) for i in range(30)]
    phrases = {
        tuple(generate_words(100 + i, rng.randint(1, 7), vocabulary=5))
        for i in range(1, 40)
    }
    docs_df = make_corpus(spark, rows + rows[:3])
    PositionalIndex.build(docs_df, str(tmp_path / "index"))
    phrases_df = spark.createDataFrame(
        [(phrase,) for phrase in [*phrases, *phrases, (), None]], "phrase array<string>"
    )
    matches_df = PositionalIndex.open(docs_df, str(tmp_path / "index")).search(
        phrases_df, slop
    )

    assert_rows(
        matches_df.selectExpr("doc.doc_id", "array_join(phrase, ' ')", "start", "end"),
        [
            (doc_id, " ".join(phrase), *span)
            for doc_id, text in rows
            for phrase in phrases
            for span in find_phrase_matches(tokenize_words(text), phrase, slop)
        ],
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    shared_words = SHARED_TEXT.split()
    excerpt = " ".join(shared_words[25:37]).upper().replace(" ", ", ")
    benchmark = [
        *[(10, excerpt)] * 2,
        (9, " ".join(shared_words[30:40])),
        (8, " ".join(shared_words[60:69] + ["different"])),
        (7, "ÉCOLE İ"),
        (6, "école i"),
        (None, "another text"),
        (5, None),
        (4, "?!"),
    ]
    index = PositionalIndex.build(
        make_corpus(spark, EDGE_CASE_ROWS, n_hit=["stale"] * len(EDGE_CASE_ROWS))
    )
    report = detect_contamination(index, items(spark, benchmark)).toArrow()

    hits_by_text = {SHARED_TEXT: (15, [9, 10]), EDGE_CASE_ROWS[-2][1]: (3, [7])}
    expected = [
        (*row, len(tokenize_words(row[1])), *hits_by_text.get(row[1], (0, [])))
        for row in EDGE_CASE_ROWS
    ]
    actual = collect_tuples(report, "doc_id", "text", "n_words", "n_hit", "item_ids")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_conflicting_columns_preserved(report)
    clean_df = drop_contaminated(index, items(spark, benchmark))
    assert_rows(
        clean_df,
        [row for row in EDGE_CASE_ROWS if row[1] not in hits_by_text],
        "doc_id",
        "text",
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet."""
    dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return dfs


def plans(dfs):
    return [df._jdf.queryExecution().executedPlan().toString() for df in dfs]


@pytest.mark.parametrize(("count", "is_pushed"), [(2, True), (400, False)])
def test_search_scans_postings_once(spark, tmp_path, written, count, is_pushed):
    words = generate_words("searched", 500)
    index = PositionalIndex.build(
        make_corpus(spark, [(1, " ".join(words))]), str(tmp_path / "index")
    )
    phrases_df = spark.createDataFrame(
        [(words[start : start + 4],) for start in range(count)], "phrase array<string>"
    )
    written.clear()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        matches_df = index.search(phrases_df)
        (scan,) = (
            line
            for plan in plans([*written, matches_df])
            for line in plan.splitlines()
            if "index/postings" in line
        )

    assert ("PushedFilters: [In(term" in scan) == is_pushed
    assert_rows(matches_df, [(start,) for start in range(count)], "start")


def test_shared_template_does_not_cause_join_explosion(spark):
    template = " ".join(generate_words("template", 200))
    n_items = 1000
    docs_df = make_corpus(
        spark, [(doc_id, f"{template} d{doc_id}") for doc_id in range(n_items // 10)]
    )
    benchmark_df = items(
        spark, [(item_id, f"{template} i{item_id}") for item_id in range(n_items)]
    )
    status_store = spark._jsparkSession.sharedState().statusStore()
    index = PositionalIndex.build(docs_df)
    baseline_id = status_store.executionsList().last().executionId()

    assert_rows(
        detect_contamination(index, benchmark_df).selectExpr("n_hit", "size(item_ids)"),
        [(200, n_items)] * (n_items // 10),
    )
    execution_ids = range(
        baseline_id + 1, status_store.executionsList().last().executionId()
    )
    metrics = " ".join(
        status_store.executionMetrics(i).values().mkString("|", "||", "|")
        for i in execution_ids
    )
    # Joining the 19,100 occurrences to all 1,000 items would produce 19 million rows.
    assert (
        100_000
        < max(
            int(n_rows.replace(",", ""))
            for n_rows in re.findall(r"\|([\d,]+)\|", metrics)
        )
        < 1_000_000
    )


def test_empty_tables(spark):
    assert detect_contamination(
        PositionalIndex.build(make_corpus(spark, [])), items(spark, [(1, "a")])
    ).isEmpty()
    report_df = detect_contamination(
        PositionalIndex.build(make_corpus(spark, [(1, "a")])), items(spark, [])
    )
    assert_rows(report_df, [(1, 1, 0)], "doc_id", "n_words", "n_hit")


def test_query_matches_reference_sql(spark, estate):
    result = queries.benchmark_contamination(spark, estate).toArrow()
    expected = fetch_sql_rows(estate, sql.BENCHMARK_CONTAMINATION)

    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert any(expected["contaminated"].to_pylist())
    assert_rows(result, collect_tuples(expected))
