"""Compare fill-in-the-middle examples with a pure Python reference implementation."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadastre.llm import queries, sql
from cadastre.llm.fill_in_middle import (
    FimConfig,
    restore_documents,
    round_trip,
    transform,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
    fetch_sql_rows,
)
from tests.support import assert_rows, settings, collect_tuples

PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}
SUMMARY_COLUMNS = (
    "doc_id",
    "n_units",
    "form",
    "prefix_chars",
    "middle_chars",
    "output_sha256",
)
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def build_expected_example(doc_id, text, rules):
    """Return the expected ``SUMMARY_COLUMNS`` values followed by the output text."""
    text, digest = text or "", sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}"
    )
    units = re.findall(PATTERNS[rules.unit], text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in rules.sentinels)
        or draws[2] % 100 >= rules.percent
    ):
        return doc_id, len(units), "plain", None, None, sha256(text), text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = [
        "".join(part)
        for part in (
            units[:middle_start],
            units[middle_start:middle_end],
            units[middle_end:],
        )
    ]
    form, order = (
        ("spm", (2, 0, 1)) if draws[3] % 100 < rules.spm_percent else ("psm", (0, 2, 1))
    )
    output = "".join(rules.sentinels[i] + parts[i] for i in order)
    return (
        doc_id,
        len(units),
        form,
        len(parts[0]),
        len(parts[1]),
        sha256(output),
        output,
    )


def make_sentinel_rows():
    """Build rows with sentinels and sentinel fragments. Fragments must not form a sentinel across a split point."""
    rng = random.Random(2)
    fragments = ["\n", "\n", "\r\n", "é😀 ", "<", "P>", "<S", ">", "<M\n>", "a b", " "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(150)
    ]
    return [*rows, (200, "a\n<M>\nb"), (201, "\n")]


@pytest.mark.parametrize(
    "rules",
    [
        FimConfig(piece_units=2),
        FimConfig(
            seed=1,
            percent=60,
            spm_percent=20,
            unit="word",
            sentinels=("«pre»", "«mid»", "«suf»"),
        ),
        FimConfig(unit="character", piece_units=500),
    ],
)
def test_examples_are_assembled_and_restored_across_batches(spark, rules):
    rows = make_sentinel_rows() + EDGE_CASE_ROWS
    with settings(spark, SMALL_BATCH_CONF):
        examples_df = transform(make_corpus(spark, rows), rules)
        transformed = examples_df.toArrow()
        restored = restore_documents(examples_df, rules).toArrow()
        digests = round_trip(make_corpus(spark, rows), rules).toArrow()

    assert set(collect_tuples(transformed, "form")) == {("plain",), ("psm",), ("spm",)}
    assert_rows(
        transformed,
        [build_expected_example(*row, rules) for row in rows],
        *SUMMARY_COLUMNS,
        "text",
    )
    originals = [(doc_id, text or "", sha256(text or "")) for doc_id, text in rows]
    assert_rows(restored, originals, "doc_id", "text", "restored_sha256")
    assert_rows(
        digests,
        collect_tuples(restored, *SUMMARY_COLUMNS, "restored_sha256"),
        *SUMMARY_COLUMNS,
        "restored_sha256",
    )
    for result in (transformed, restored, digests):
        assert_conflicting_columns_preserved(result)


def test_round_trip_handles_document_with_many_lines(spark):
    row = (3, "".join(f"{i}\n" for i in range(300_000)))
    expected = (*build_expected_example(*row, FimConfig())[:-1], sha256(row[1]))
    assert_rows(
        round_trip(make_corpus(spark, [row])),
        [expected],
        *SUMMARY_COLUMNS,
        "restored_sha256",
    )


def test_restore_depends_only_on_text_and_form(spark):
    texts = ["<S>c<P>a<M>b", "<S>c<P>a<M>b", "<S>c<P>a<M>b", "a<S>c<M>b", None]
    examples_df = make_corpus(
        spark, list(enumerate(texts)), form=["spm", "plain", None, "psm", "psm"]
    )
    assert_rows(
        restore_documents(examples_df),
        enumerate(["abc", texts[1], texts[2], "abc", ""]),
        "doc_id",
        "text",
    )


def test_rows_differing_only_in_form_are_restored_separately(spark):
    output = "<S>c<P>a<M>b"
    examples_df = make_corpus(spark, [(1, output)] * 2, form=["spm", "plain"]).coalesce(
        1
    )
    assert_rows(
        restore_documents(examples_df),
        [("spm", "abc"), ("plain", output)],
        "form",
        "text",
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    row = (None, "one\ntwo\nthree\n")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        examples_df = transform(make_corpus(spark, [row] * 3200).repartition(32))
        result = examples_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert_rows(
        result,
        [build_expected_example(*row, FimConfig())] * 3200,
        *SUMMARY_COLUMNS,
        "text",
    )
    assert max(Counter(collect_tuples(result, "task")).values()) < 3200 / 3


def test_empty_corpus(spark):
    examples_df = transform(make_corpus(spark, []))
    assert (
        examples_df.isEmpty()
        and restore_documents(examples_df).isEmpty()
        and round_trip(make_corpus(spark, [])).isEmpty()
    )


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<S>"), ("|P|", "<M>", "<S>"), ("", "<M>", "<S>"), "a\nb"],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="found again"):
        FimConfig(sentinels=tuple(sentinels))


def test_round_trip_uses_one_shuffle_and_two_sorts(spark, small_estate):
    plan = (
        queries.fill_in_middle_round_trip(spark, small_estate)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert [
        plan.count(op)
        for op in ("Exchange", "Sort [", "FileScan", "regexp_extract_all")
    ] == [1, 2, 1, 1]


def test_query_matches_reference_sql(spark, estate):
    result_df = queries.fill_in_middle_round_trip(spark, estate)
    expected = fetch_sql_rows(estate, sql.FILL_IN_MIDDLE_DIGESTS)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_tuples(expected))
