"""Tests that estimates and predictions are accurate on held-out data and free of data leakage."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from cadastre.operators.catalog.scope import Catalog
from cadastre.operators.etl.executions import duration_percentiles
from cadastre.operators.models.executions import predict_durations, predict_failures
from cadastre.operators.models.relations import suggest_foreign_keys
from cadastre.sources.snapshot import Snapshot
from tests import samples
from tests.samples import make_poll
from tests.support import (
    assert_rows,
    snapshot,
    run_sql_query,
    stored_rows,
    table,
    collect_tuples,
    parse_utc,
)

CUTOFF = parse_utc("2025-03-01")


@pytest.fixture(scope="module")
def tables(spark, estate):
    return Snapshot.open(spark, estate)


@pytest.fixture(scope="module")
def runs(estate):
    return run_sql_query(estate, "latest_polls").to_pylist()


def test_percentiles_are_observed_durations_within_rank_tolerance(tables, runs):
    durations = defaultdict(list)
    for run in runs:
        if (
            run["status"] == 7
            and run["duration_seconds"] is not None
            and run["duration_seconds"] >= 0
        ):
            durations[run["instance_id"]].append(run["duration_seconds"])

    for instance_id, count, *percentiles in collect_tuples(
        duration_percentiles(tables.execution_polls)
    ):
        sorted_durations = sorted(durations.pop(instance_id))
        assert count == len(sorted_durations)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(
                bisect_left(sorted_durations, value) + 1,
                bisect_right(sorted_durations, value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= count / 1000 + 1 for rank in ranks
            )
    assert not durations


def test_failures_score_above_successes(tables, runs):
    rows = collect_tuples(predict_failures(tables.execution_polls, CUTOFF))

    held_out = [
        run
        for run in runs
        if run["status"] in (4, 6, 7)
        and run["start_time"]
        and run["start_time"] >= CUTOFF
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (run["instance_id"], run["execution_id"], run["status"] != 7)
        for run in held_out
    )
    failure_scores, success_scores = (
        sorted(score for *_, failed, score in rows if failed == label)
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(success_scores, score) + bisect_right(success_scores, score)
            for score in failure_scores
        )
        / 2
    )
    assert u_statistic >= 0.8 * len(failure_scores) * len(success_scores)
    assert sum(failure_scores + success_scores) == pytest.approx(
        len(failure_scores), rel=0.25
    )
    assert_rows(predict_failures(tables.execution_polls.repartition(5), CUTOFF), rows)


def test_failure_score_does_not_leak_own_or_unfinished_run_outcomes(spark):
    def predict_score(own_status, own_end_time, other_status):
        rows = [
            make_poll(1, own_status, "2025-03-05", own_end_time),
            make_poll(2, other_status, "2025-03-04", "2025-03-05"),
        ]
        return (
            predict_failures(table(spark, "etl_executions", rows), CUTOFF)
            .filter("execution_id = 1")
            .first()[-1]
        )

    assert 0 < predict_score(4, "2025-03-02", 4) == predict_score(7, None, 7) < 1


def test_duration_predictions_are_accurate_and_ignore_held_out_end_times(tables, runs):
    polls_df = tables.execution_polls
    rows = collect_tuples(predict_durations(polls_df, CUTOFF))

    held_out = [
        run
        for run in runs
        if run["status"] == 7
        and (run["duration_seconds"] or 0) >= 1
        and run["start_time"] >= CUTOFF
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (run["instance_id"], run["execution_id"], run["duration_seconds"])
        for run in held_out
    )
    assert (
        median(
            max(actual / predicted, predicted / actual)
            for *_, actual, predicted in rows
        )
        <= 1.3
    )

    is_held_out = (F.col("start_time") >= CUTOFF) & (
        F.unix_seconds("end_time") > F.unix_seconds("start_time")
    )
    delayed_df = polls_df.withColumn(
        "end_time", F.timestamp_add("HOUR", is_held_out.cast("int"), "end_time")
    ).repartition(5)
    assert_rows(
        predict_durations(delayed_df, CUTOFF).drop("duration_seconds"),
        [(*row[:2], row[3]) for row in rows],
    )


def test_unseen_packages_fall_back_to_project_history_or_default(spark):
    unseen_poll = make_poll(
        9, 7, "2025-03-04", "2025-03-04 00:00:01", package_name="new"
    )
    history = [
        make_poll(day, 7, f"2025-01-0{day}", f"2025-01-0{day} 01:00")
        for day in range(1, 8)
    ]
    for rows, expected_seconds in (
        ([unseen_poll, *history], 3600),
        ([unseen_poll], 60),
    ):
        (row,) = predict_durations(
            table(spark, "etl_executions", rows), CUTOFF
        ).collect()
        assert row.predicted_seconds == pytest.approx(expected_seconds, rel=0.01)


def test_suggestions_recover_held_out_foreign_keys(estate, tables):
    in_scope = set(
        collect_tuples(
            run_sql_query(estate, "scoped_objects"),
            "instance_id",
            "database_id",
            "object_id",
        )
    )
    declared_fks = {
        (
            row["instance_id"],
            row["database_id"],
            row["parent_object_id"],
            fk_columns[0]["parent_column_id"],
            row["referenced_object_id"],
        )
        for row in stored_rows(estate, "db_objects")
        if len(fk_columns := row["fk_columns"] or []) == 1
    }
    expected_fks = {fk for fk in declared_fks if {fk[:3], (*fk[:2], fk[4])} <= in_scope}
    rows = collect_tuples(suggest_foreign_keys(Catalog.of(tables)))

    assert len({row[:4] for row in rows}) == len(rows) <= 1.8 * len(expected_fks)
    assert all(
        0 <= score <= 1 and is_declared == (tuple(fk) in expected_fks)
        for *fk, score, is_declared in rows
    )
    assert sum(row[-1] for row in rows) >= 0.9 * len(expected_fks)

    masked_tables = tables.replacing(
        db_objects=tables.objects.filter("instance_id != 1 OR fk_columns IS NULL")
    )
    assert_rows(
        suggest_foreign_keys(Catalog.of(masked_tables)).filter("instance_id = 1"),
        [(*row[:-1], False) for row in rows if row[0] == 1],
    )


def test_suggests_foreign_keys_by_naming_convention_without_training_examples(spark):
    # Audit.OrderId is not suggested because Orders has a composite key.
    assert_rows(
        suggest_foreign_keys(Catalog.of(snapshot(spark, **samples.SAMPLE_TABLES))),
        [(samples.ORDERS, 3, samples.CUSTOMERS)],
        *("object_id", "column_id", "referenced_object_id"),
    )


def test_matches_table_name_within_column_name_and_prefers_same_schema(spark):
    schemas = {1: samples.DBO, 2: samples.STAGING, 3: samples.DBO, 4: samples.STAGING}
    estate = samples.SAMPLE_TABLES | {
        "db_objects": [
            samples.make_db_object(
                n, "Customers" if n < 3 else "Sales", "U", schemas[n]
            )
            for n in schemas
        ],
        "db_indexes": [
            samples.index(n, 1, "Key", [1], is_primary_key=True) for n in (1, 2)
        ],
        "db_columns": [
            samples.make_column(n, 1, "Id" if n < 3 else "ShipToCustomerId")
            for n in schemas
        ],
    }
    suggestions_df = suggest_foreign_keys(Catalog.of(snapshot(spark, **estate)))
    assert_rows(suggestions_df, [(3, 1), (4, 2)], "object_id", "referenced_object_id")
