"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from cadastre.cli import get_query_registry
from cadastre.operators.warehouse import FACT_KEY, unloaded_facts
from cadastre.queries import catalog, etl, warehouse
from tests.support import settings, write_snapshot

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}


def get_physical_plan(spark, query, *args):
    with settings(spark, NO_BROADCAST_CONF):
        return query(spark, *args)._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def empty_estate(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", get_query_registry())
def test_query_handles_empty_input_and_avoids_expensive_operators(
    spark, empty_estate, name
):
    with settings(spark, NO_BROADCAST_CONF):
        result_df = get_query_registry()[name](spark, empty_estate)
        plan = result_df._jdf.queryExecution().executedPlan().toString()

    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert result_df.count() == (2 if name == "load_staging_buffer" else 0)


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (catalog.tables_without_pk, ["definition", "allocation_units", "principals"]),
        (catalog.foreign_keys, ["definition", "properties"]),
        (catalog.object_summary, ["definition"]),
        (etl.package_inventory, ["archive", "parameters"]),
        (etl.etl_presence, ["content"]),
        (etl.duration_percentiles, ["package_name"]),
    ],
)
def test_unused_large_columns_are_pruned(spark, small_estate, query, unread):
    read_schemas = " ".join(
        re.findall("ReadSchema: (.*)", get_physical_plan(spark, query, small_estate))
    )
    assert read_schemas
    assert not [column for column in unread if f"{column}:" in read_schemas]


def test_filters_are_pushed_down_to_scans(spark, small_estate):
    assert "GreaterThan(database_id,4)" in get_physical_plan(
        spark, catalog.data_dictionary, small_estate
    )
    assert "In(l_orderkey, [1,2])" in get_physical_plan(
        spark, warehouse.customer_order_lines, small_estate, None, "1,2"
    )


def test_skewed_fact_key_uses_skew_join_without_extra_shuffle(spark):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", *(f"nullif(id % 2 * id, 1) AS {key}" for key in FACT_KEY)
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        new_facts_df = unloaded_facts(facts_df, facts_df.filter("id < 59990"))
        assert len(new_facts_df.collect()) == 5
        plan = (
            new_facts_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("Initial Plan")[0]
        )
    assert "skew=true" in plan and plan.count("Exchange") == 3


def test_execution_history_applies_window_group_limit_before_each_shuffle(
    spark, small_estate
):
    assert (
        len(
            re.findall(
                "WindowGroupLimit .* Partial",
                get_physical_plan(spark, etl.execution_history, small_estate),
            )
        )
        == 2
    )


def test_index_column_lists_share_one_aggregation(spark, small_estate):
    plan = get_physical_plan(spark, catalog.index_definitions, small_estate)
    assert len(re.findall("partial_(?:listagg|collect_list)", plan)) == 1


def test_dependency_references_are_resolved_once(spark, small_estate):
    assert "db_dependencies" not in get_physical_plan(
        spark, catalog.resolve_dependencies, small_estate
    )


def test_listing_packages_does_not_shuffle_content(spark, small_estate):
    assert "first(content" not in get_physical_plan(
        spark, etl.unused_packages, small_estate
    )
