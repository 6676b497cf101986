"""Test text quality metrics against reference implementations, and the adaptive thresholds derived from them."""

import random
from collections import Counter, defaultdict
from math import ceil, sqrt
from statistics import mean

import pytest
from pyspark.sql import functions as F

from cadastre.llm import quality, quantiles, queries, sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_words,
    fetch_sql_rows,
)
from tests.support import assert_rows, stored_rows, collect_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    characters = "".join(words)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(characters.count, "#*$%&|<>"))
    return (
        len(words),
        len(characters),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_grouped_corpus(spark, rows):
    """Build a corpus DataFrame from (lang, source, text) tuples."""
    doc_rows = [(doc_id, row[2]) for doc_id, row in enumerate(rows)]
    return make_corpus(
        spark, doc_rows, lang=[row[0] for row in rows], source=[row[1] for row in rows]
    )


def random_text(seed, length=5, mark=""):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefgh", k=length - len(mark))) + mark for _ in range(40)
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a <b>\na <b>\n \n \na <b> \n"), (2, "x " * 6)]
    rows += [
        (doc_id, " ".join(generate_words(doc_id, 50, vocabulary=3)))
        for doc_id in range(3, 30)
    ]
    assessed_df = quality.assess_quality(
        make_corpus(spark, rows, lang=[None] * len(rows), source=[None] * len(rows))
    )

    expected = [
        (
            doc_id,
            *(metrics := counts(text)),
            metrics[0] < 10 or 5 * metrics[4] > metrics[0],
        )
        for doc_id, text in rows
    ]
    assert_rows(
        assessed_df.select("doc.doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert assessed_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_merged_sketches_stay_within_relative_error(spark):
    rng = random.Random(1)
    values = sorted([0.0] * 150 + [rng.lognormvariate(0, 4) for _ in range(850)])
    df = spark.createDataFrame(
        [(rng.randrange(7), value) for value in [*values, None]],
        "part int, value double",
    )
    levels = {"low": 0.1, "median": 0.5, "high": 0.99}
    estimates = quantiles.estimate_quantiles(
        quantiles.build_sketches(df, ["part"], F.col("value")), [], levels
    ).first()

    exact_quantiles = [values[ceil(level * 1000) - 1] for level in levels.values()]
    assert list(estimates) == pytest.approx(
        [1000, *exact_quantiles], rel=quantiles.RELATIVE_ERROR
    )


def test_thresholds_depend_on_language_and_source(spark):
    baseline_rows = [("en", "news", random_text(seed)) for seed in range(200)]
    baseline_rows += [("en", None, random_text(seed, mark="#")) for seed in range(50)]
    baseline_rows += [
        ("de", "news", random_text(seed, length=12)) for seed in range(50)
    ]
    cases = {
        ("en", "news", random_text(1, mark="#")): False,
        ("en", None, random_text(1)): True,
        ("en", "news", random_text(1, length=12)): False,
        ("de", "news", random_text(1)): False,
        ("de", "rare", random_text(1, length=12)): True,
        (None, "rare", random_text(1, length=12)): False,
    }
    docs = make_grouped_corpus(spark, [*baseline_rows, *cases])
    result = quality.filter_by_quality(docs, quality.assess_quality(docs)).toArrow()
    passing_rows = [row for row, should_pass in cases.items() if should_pass]

    assert_rows(result, baseline_rows + passing_rows, "lang", "source", "text")
    assert_conflicting_columns_preserved(result)

    batch_df = make_grouped_corpus(spark, list(cases))
    baseline_sketches = quality.sketch_signals(
        quality.compute_text_metrics(make_grouped_corpus(spark, baseline_rows))
    )
    assert_rows(
        quality.filter_by_quality(
            batch_df, quality.assess_quality(batch_df, baseline_sketches)
        ),
        passing_rows,
        "lang",
        "source",
        "text",
    )


def make_text_with_symbols(seed, n_symbols):
    """Generate a 40-word text whose first ``n_symbols`` words end in a symbol."""
    return " ".join(
        random_text(seed, mark="#").split()[:n_symbols]
        + random_text(seed).split()[n_symbols:]
    )


def test_thresholds_use_per_group_spread_without_group_size_cutoff(spark):
    rows = [("en", "plain", make_text_with_symbols(seed, 0)) for seed in range(300)]
    rows += [("en", "steady", make_text_with_symbols(seed, 10)) for seed in range(500)]
    rows += [
        ("en", "varied", make_text_with_symbols(seed, min(6 + seed % 8, 10)))
        for seed in range(500)
    ]
    rows += [
        ("en", f"{size} alike", random_text(seed, length=12))
        for size in (49, 50)
        for seed in range(size)
    ]
    rows += [
        ("en", source, make_text_with_symbols(0, 20))
        for source in ("plain", "steady", "varied")
    ]
    rejected_df = quality.assess_quality(make_grouped_corpus(spark, rows)).filter(
        "NOT kept"
    )
    assert_rows(rejected_df, [("plain", 20), ("steady", 20)], "source", "n_symbols")


def test_value_equal_to_threshold_passes(spark):
    rows = [
        ("en", "news", make_text_with_symbols(seed, n_symbols))
        for seed, n_symbols in enumerate([0] * 9 + [1])
    ]
    assessed_df = quality.assess_quality(make_grouped_corpus(spark, rows), spreads=0)
    assert_rows(
        assessed_df.filter("array_contains(outliers, 'symbols')"), [(1,)], "n_symbols"
    )


def test_outlier_flags_match_exact_quantiles_outside_sketch_error_margin(spark, estate):
    rows = [
        row
        for row in quality.assess_quality(
            queries.read_table(spark, estate, "documents")
        ).collect()
        if row.n_words
    ]
    values_by_scope = defaultdict(list)
    for row in rows:
        ratios = {
            signal.name: row[signal.numerator] / row[signal.denominator]
            for signal in quality.SIGNALS
        }
        for name, value in (
            ratios | {column: row[column] for column in quality.SIZE_COLUMNS}
        ).items():
            for scope in ((), (row.lang,), (row.lang, row.source)):
                values_by_scope[name, *scope].append(value)

    def compute_exact_quantiles(scope, *levels):
        prior_levels = [
            (i + 0.5) / quality.PRIOR_DOCS for i in range(quality.PRIOR_DOCS)
        ]
        values_with_prior = sorted(
            values_by_scope[scope]
            + (compute_exact_quantiles(scope[:-1], *prior_levels) if scope[1:] else [])
        )
        return [
            values_with_prior[ceil(level * len(values_with_prior) - 1e-9) - 1]
            for level in levels
        ]

    exact_quantiles = {
        scope: compute_exact_quantiles(scope, *quality.QUANTILE_LEVELS.values())
        for scope in values_by_scope
    }
    flag_pairs = []
    for row, signal in ((row, signal) for row in rows for signal in quality.SIGNALS):
        low_tail, lower, _, upper, high_tail = exact_quantiles[
            signal.name, row.lang, row.source
        ]
        multiplier = quality.SPREAD_MULTIPLIER * sqrt(
            max(exact_quantiles["n_words", row.lang, row.source][2] / row.n_words, 1)
        )
        step = (
            signal.grain / exact_quantiles[signal.denominator, row.lang, row.source][2]
        )
        error = quantiles.RELATIVE_ERROR
        value = row[signal.numerator] / row[signal.denominator]
        upper_excess = (
            value - upper - multiplier * (upper * (1 + error) - low_tail + step)
        )
        lower_excess = (
            lower - value - multiplier * (high_tail - lower * (1 - error) + step)
        )
        excess = max(upper_excess, lower_excess) if signal.too_low else upper_excess
        if abs(excess) > 3 * error * multiplier * (
            (high_tail if signal.too_low else upper) + step
        ):
            flag_pairs.append((excess > 0, signal.name in row.outliers))

    assert set(flag_pairs) == {(True, True), (False, False)} and len(
        flag_pairs
    ) > 0.99 * len(rows) * len(quality.SIGNALS)
    assert all(row.kept == (not row.base_failed and not row.outliers) for row in rows)


def test_empty_corpus(spark):
    assert quality.assess_quality(make_grouped_corpus(spark, [])).isEmpty()


def test_query_matches_sql_and_quality_labels(spark, estate):
    result = queries.quality_verdicts(spark, estate).toArrow()
    assert_rows(
        result,
        collect_tuples(fetch_sql_rows(estate, sql.QUALITY_COUNTS)),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
    )

    predictions = {
        row["doc_id"]: row["kept"]
        for row in result.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row for row in stored_rows(estate, "labels") if row["doc_id"] in predictions
    ]
    assert (
        mean(predictions[row["doc_id"]] for row in labels if row["quality"] == 1) > 0.98
    )
    assert (
        mean(predictions[row["doc_id"]] for row in labels if row["quality"] == 0) < 0.1
    )
