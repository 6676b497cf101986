"""Test the pipeline on a synthetic corpus with one case for each stage."""

import random

import pytest

import corpus_pipeline
from cadastre.sinks.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    assert_conflicting_columns_preserved,
    join_into_lines,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def random_words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(["ta", "ri", "mon", "el", "su", "ka", "de"], k=3))
        for _ in range(count)
    ]


def write_tables(spark, output_dir, texts):
    rows = [
        (doc_id, text, "xx" if doc_id in (1, 2) else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).write.parquet(str(output_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(random_words("item", 20)))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    clean_text = join_into_lines(random_words("clean", 200), 20)
    long_line_words = random_words("one line", 20_000)
    texts = [
        (None, " ".join(random_words("no id", 30))),
        *[(1, clean_text)] * 2,
        (2, " ".join(long_line_words)),
        *enumerate([None, "", "12 + 34", "совсем другой язык"], start=10),
        (20, clean_text),
        (21, "monel rika\n" + clean_text),
        (30, " ".join(long_line_words[1:])),
        (40, " ".join(random_words("before", 30) + random_words("item", 10))),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_removes_only_its_target_rows(spark, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids_by_stage = [
        [1, 1, 2, 20, 21, 30, 40],
        [1, 1, 2, 21, 30, 40],
        [1, 2, 21, 40],
        [1, 2, 21],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        assert_rows(docs, [(doc_id,) for doc_id in [None, *expected_ids]], "doc_id")
    assert (21, "monel rika", 10) in collect_tuples(docs, "doc_id", "text", "n_chars")
    assert_conflicting_columns_preserved(docs.toArrow())

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder).filter(
        "round_trips AND n_tokens = size(ids)"
    )
    assert_rows(tokens_df, [(None,), (1,), (2,), (21,)], "doc_id")


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [(None, None), (-5, ""), (901, None), EDGE_CASE_ROWS[4]]),
        ("line_dedup", [(903, SHARED_TEXT)]),
        (
            "simhash_near_dedup",
            [(-5, ""), (901, None), EDGE_CASE_ROWS[4], (903, SHARED_TEXT)],
        ),
        ("decontamination", []),
        ("byte_bpe", []),
    ],
)
def test_each_stage_in_isolation_on_edge_case_rows(spark, folder, name, dropped):
    rows = [
        (doc_id, text, text and text[:3], None, None) for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder).toArrow()
    retained_rows = set(EDGE_CASE_ROWS) - set(dropped)

    if name == "byte_bpe":
        assert_rows(
            result,
            [(doc_id, True) for doc_id, _ in EDGE_CASE_ROWS],
            "doc_id",
            "round_trips",
        )
    else:
        assert_rows(
            result,
            [row for row in EDGE_CASE_ROWS if row in retained_rows],
            "doc_id",
            "text",
        )
        assert_conflicting_columns_preserved(result)


def test_pipeline_handles_empty_corpus_and_restores_session_config(spark, tmp_path):
    spark.conf.unset(corpus_pipeline.ARROW_BATCH_SETTING)
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING, None) is None
