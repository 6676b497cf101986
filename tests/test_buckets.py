"""Bucketed snapshots produce the same reports without shuffling the large tables."""

import re

import pytest
from cadastre.operators.catalog import schema_reports
from cadastre.operators.catalog.database_reports import object_profiles
from cadastre.operators.catalog.scope import Catalog
from cadastre.plans import snapshots
from cadastre.queries import catalog, collection
from cadastre.sources.snapshot import Snapshot
from tests.samples import SAMPLE_TABLES
from tests.support import (
    assert_rows,
    settings,
    run_sql_query,
    table,
    collect_tuples,
    write_snapshot,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}
OBJECT_KEYED_QUERIES = (
    catalog.data_dictionary,
    catalog.primary_keys,
    catalog.tables_without_pk,
    catalog.foreign_keys,
    catalog.index_definitions,
    catalog.table_sizes,
    catalog.extended_properties,
    catalog.object_dependencies,
)


@pytest.fixture(scope="module")
def bucketed(spark, estate, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("bucketed") / "it's a año")
    collection.bucket_snapshot(spark, estate, output_dir)
    return output_dir


def get_scan_operators(spark, build_df):
    """Return each scanned table with its downstream physical operators, ordered from the scan to the plan root."""
    with settings(spark, NO_BROADCAST_CONF):
        plan = build_df()._jdf.queryExecution().executedPlan().toString()
    ancestors, scans = [], []
    for indent, operator, details in re.findall(r"(?m)^([ :+-]*)(\w+)(.*)", plan):
        ancestors = [(depth, name) for depth, name in ancestors if depth < len(indent)]
        if operator == "FileScan":
            scans.append(
                (
                    re.search(r"/(\w+)\.parquet\]", details)[1],
                    [name for _, name in reversed(ancestors)],
                )
            )
        ancestors.append((len(indent), operator))
    return scans


def operators_before_join(operators):
    return operators[
        : next(
            index
            for index, operator in enumerate(operators)
            if operator.endswith("Join")
        )
    ]


@pytest.mark.parametrize("query", OBJECT_KEYED_QUERIES)
def test_bucketed_report_matches_sql_and_joins_columns_and_indexes_without_shuffle(
    spark, estate, bucketed, query
):
    assert_rows(
        query(spark, bucketed), collect_tuples(run_sql_query(estate, query.__name__))
    )
    for name, operators in get_scan_operators(spark, lambda: query(spark, bucketed)):
        assert name not in (
            "db_columns",
            "db_indexes",
        ) or "Exchange" not in operators_before_join(operators)


def test_bucketed_data_dictionary_scans_columns_once_without_shuffle(spark, bucketed):
    scans = get_scan_operators(spark, lambda: catalog.data_dictionary(spark, bucketed))
    (operators,) = (operators for name, operators in scans if name == "db_columns")
    assert "Exchange" not in operators


def test_unbucketed_data_dictionary_scans_columns_once_without_shuffling_by_type(
    spark, small_estate
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = (
            catalog.data_dictionary(spark, small_estate)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("db_columns.parquet") == 1
    assert not re.search("Exchange .*user_type_id", plan)


def test_dependencies_resolve_names_from_object_names_lookup(spark, bucketed):
    scanned = {
        name
        for name, _ in get_scan_operators(
            spark, lambda: catalog.object_dependencies(spark, bucketed)
        )
    }
    assert scanned == {"db_dependencies", "object_names", "sql_databases"}


def test_object_profiles_avoid_shuffle_and_leave_no_catalog_tables(spark, bucketed):
    scans = get_scan_operators(
        spark, lambda: object_profiles(Snapshot.open(spark, bucketed))
    )
    assert len(scans) == 4 and not any(
        "Exchange" in operators for _, operators in scans
    )
    assert spark.sql("SHOW TABLES LIKE 'cadastre_*'").isEmpty()


def test_replacing_a_table_invalidates_precomputed_lookups(spark, bucketed):
    replaced = Snapshot.open(spark, bucketed).replacing(
        db_objects=table(spark, "db_objects", [])
    )
    assert replaced.object_names.isEmpty()
    assert replaced.columns_with_defaults.filter("default_value IS NOT NULL").isEmpty()


def test_shared_lookups_preserve_results_and_are_not_reshuffled(
    spark, estate, monkeypatch
):
    unbucketed = Snapshot.open(spark, estate)
    monkeypatch.setattr(
        snapshots, "COLUMNS_PER_BUCKET", unbucketed.columns.count() // 3
    )
    shared_catalog = Catalog.of(
        snapshots.with_shared_lookups(unbucketed, lambda *_: None)
    ).pinned()

    for name in (
        "data_dictionary",
        "primary_keys",
        "foreign_keys",
        "index_definitions",
        "object_dependencies",
    ):
        assert_rows(
            getattr(schema_reports, name)(shared_catalog),
            collect_tuples(run_sql_query(estate, name)),
        )
    with settings(spark, NO_BROADCAST_CONF):
        plan = (
            schema_reports.primary_keys(shared_catalog)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    # Of the three tables joined on object_id, only the key entries are shuffled.
    assert len(re.findall("Exchange .*object_id", plan)) == 1


def test_failed_lookup_is_logged_and_skipped(spark, tmp_path):
    source = write_snapshot(tmp_path, **SAMPLE_TABLES)
    messages = []
    (tmp_path / "db_columns.parquet").write_bytes(
        b"deliberately corrupted for the test"
    )
    tables = snapshots.with_shared_lookups(
        Snapshot.open(spark, source), lambda _, message: messages.append(message)
    )

    assert any(
        message.startswith("Lookup of db_columns: failed") for message in messages
    )
    assert tables.object_names.count() == len(SAMPLE_TABLES["db_objects"])
