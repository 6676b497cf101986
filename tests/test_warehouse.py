"""Tests for the sales warehouse. All customer and order data is synthetic."""

import json
import random
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadastre.operators.warehouse import (
    customer_candidates,
    has_status,
    validate_customers,
)
from cadastre.plans.warehouse import (
    BufferLoader,
    CustomerDimension,
    CustomerLoader,
    SalesFacts,
)
from cadastre.queries import warehouse
from cadastre.sinks import key_index
from cadastre.sinks.scratch import materialize
from cadastre.sources import sales
from cadastre.sources.snapshot import Snapshot
from tests.samples import make_staging_row
from tests.support import (
    assert_rows,
    files_read,
    ranges_read,
    run_sql_query,
    table,
    collect_tuples,
    write_snapshot,
)

EARLY = datetime(1997, 12, 31, 23, 59)
LATE = datetime(1998, 1, 1)


def make_customer_json(email, first="Ana", **fields):
    return json.dumps(
        {
            "customerId": 1,
            "firstName": first,
            "lastName": "Ruiz",
            "email": email,
            **fields,
        }
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    def make_rows(columns, *values):
        return [dict(zip(columns.split(), row)) for row in values]

    return write_snapshot(
        tmp_path_factory.mktemp("shop"),
        customer=make_rows("c_custkey c_name", (1, "Ana"), (2, "Ana")),
        part=make_rows("p_partkey p_name", (7, 'Screen 27"'), (8, "Cable")),
        orders=make_rows(
            "o_orderkey o_custkey o_totalprice o_orderdate",
            (1, 1, 1.005, EARLY),
            (2, 1, 1.005, None),
            (3, 9, 5, LATE),
            (4, 1, 1e30, LATE),
        ),
        lineitem=make_rows(
            "l_orderkey l_partkey l_quantity l_extendedprice l_shipdate",
            *[(1, 7, 2.9, 0.125, EARLY)] * 2,
            (1, 7, 1, 1, LATE),
            (2, None, 1, None, EARLY),
            (2, None, 1, 1, None),
            (3, 8, 1, 1, EARLY),
            (4, 8, 1e12, 1, LATE),
        ),
    )


def test_spend_is_rounded_before_aggregation(spark, shop):
    assert_rows(
        warehouse.order_summary(spark, shop),
        [(1, "Ana", 3, Decimal("2.02"), Decimal("2.02")), (2, "Ana", 0, None, 0)],
    )


def test_order_lines_are_sorted_newest_first(spark, shop):
    lines_df = warehouse.customer_order_lines(spark, shop, customers="1, 2")
    assert collect_tuples(lines_df, "order_id") == [(4,), (1,), (1,), (1,)]
    assert_rows(
        lines_df, [(None,), (Decimal("0.26"),), (Decimal("0.26"),), (1,)], "line_total"
    )
    assert_rows(
        warehouse.customer_order_lines(spark, shop, orders="3"),
        [(9, "Cable")],
        "customer_id",
        "product_name",
    )


def test_dashboard_excludes_undated_facts(spark, shop):
    expected = [(date(1997, 12, 31), 1997, "December")] * 3 + [
        (date(1998, 1, 1), 1998, "January")
    ]
    assert_rows(
        warehouse.sales_dashboard(spark, shop),
        expected,
        "full_date",
        "year",
        "month_name",
    )


def test_facts_are_loaded_once_per_key(spark, shop, tmp_path):
    expected = [
        *[(1, 19971231, 1, 7, 2, Decimal("0.26"))] * 2,
        (1, None, 1, None, 1, None),
        (2, 19980101, 1, 8, None, None),
    ]
    for backfill_before in ("1998-01-01", "1998-01-01", "1999-01-01"):
        assert_rows(
            warehouse.refresh_fact_sales(spark, shop, str(tmp_path), backfill_before),
            expected,
        )


def test_facts_reference_current_customer_version(spark, shop, tmp_path):
    source = Snapshot.open(spark, shop)
    facts = SalesFacts(spark, str(tmp_path))
    versions_df = spark.createDataFrame(
        [(10, 1, "Old", False), (11, 1, "New", True)], sales.customers(source).schema
    )
    facts.load(sales.load_orders(source), sales.load_order_lines(source), versions_df)
    assert_rows(facts.facts(), [(11,)] * 6, "customer_key")


def test_buffer_loader_logs_empty_loads_and_preserves_all_rows(spark, tmp_path):
    statuses = ["New", "NEW ", "processed", "Held", None]
    buffer_df = table(
        spark,
        "staging_buffer",
        [make_staging_row(i, None, status) for i, status in enumerate(statuses)],
    )
    loader = BufferLoader(spark, str(tmp_path))
    loader.load(buffer_df)
    updated_df = loader.load(loader.load(buffer_df))

    assert_rows(
        loader.import_log(),
        [(1, "StagingBuffer", 2, 3, 2), (2, "StagingBuffer", 0, 3, 2)],
    )
    assert_rows(
        updated_df,
        enumerate(["Processed", "Processed", "processed", "Held", None]),
        "buffer_id",
        "status",
    )


def test_customer_records_are_validated_once(spark, tmp_path):
    cases = [
        ("[]", "bad_json"),
        (make_customer_json("a@mail.example", first=5), "missing_name"),
        (make_customer_json("a@mail.example", first="😀" * 101), "too_long"),
        (make_customer_json("a@mail.example", first="😀" * 100), None),
        (make_customer_json("A@mail.example "), "duplicate_email"),
        (make_customer_json("old@mail.example"), "duplicate_email"),
        (make_customer_json(None, first=""), None),
        (make_customer_json(None), None),
    ]
    rows = [
        make_staging_row(buffer_id, raw_json)
        for buffer_id, (raw_json, _) in enumerate(cases)
    ]
    rows += [
        make_staging_row(
            50, make_customer_json("OLD@mail.example", first=None), "processed"
        ),
        make_staging_row(51, "{}", feed="meter"),
    ]
    buffer_df = table(spark, "staging_buffer", rows)
    loader = CustomerLoader(spark, str(tmp_path))
    expected = [(buffer_id, reason) for buffer_id, (_, reason) in enumerate(cases)]

    updated_df = loader.load(buffer_df)
    assert_rows(updated_df.filter("status = 'New'"), [(51,)], "buffer_id")
    loader.load(updated_df)
    loader.load(buffer_df.filter("buffer_id != 51"))
    assert_rows(loader.screened(), expected, "buffer_id", "reject_reason")

    loader.load(
        table(
            spark,
            "staging_buffer",
            [make_staging_row(60, make_customer_json("a@mail.example"))],
        )
    )
    assert_rows(loader.customers(), [(3,), (6,), (7,)], "buffer_id")


def test_late_arriving_record_splits_dimension_version(spark, tmp_path):
    dimension = CustomerDimension(spark, str(tmp_path))
    dimension.merge(
        table(
            spark,
            "staging_buffer",
            [
                make_staging_row(1, make_customer_json(None), day=1),
                make_staging_row(2, make_customer_json(None), day=5),
            ],
        )
    )
    assert dimension.versions().count() == 1

    for undated_id in (4, 5):
        late_rows = [
            make_staging_row(3, make_customer_json("x"), day=3),
            make_staging_row(undated_id, make_customer_json("y"), day=None),
        ]
        dimension.merge(table(spark, "staging_buffer", late_rows))
        expected = [
            (1, None, datetime(2025, 1, 3), False),
            (2, "x", datetime(2025, 1, 5), False),
            (3, None, None, True),
        ]
        assert_rows(
            dimension.versions(),
            expected,
            "version_no",
            "email",
            "valid_to",
            "is_current",
        )


def test_incremental_merges_match_single_full_merge(spark, tmp_path):
    rng = random.Random(4)
    records = (
        make_customer_json(
            rng.choice([None, "a", "A"]), customerId=rng.choice([1, 1, 2, 3, "4"])
        )
        for _ in range(300)
    )
    statuses = ["New", "Processed", "Held"]
    rows = [
        make_staging_row(buffer_id, record, rng.choice(statuses), day=rng.randint(1, 9))
        for buffer_id, record in enumerate(records)
    ]
    source = write_snapshot(tmp_path, staging_buffer=rows)
    assert_rows(
        warehouse.customer_dimension_merge(spark, source),
        collect_tuples(run_sql_query(source, "customer_dimension_merge")),
    )


def write_monthly_sales_snapshot(output_dir, months):
    """Write a sales snapshot with one order and one staged customer per month."""
    order_dates = {n: datetime(2000 + n // 12, n % 12 + 1, 1) for n in months}
    return write_snapshot(
        output_dir,
        customer=[{"c_custkey": 1}],
        orders=[
            {"o_orderkey": n, "o_custkey": 1, "o_orderdate": order_dates[n]}
            for n in months
        ],
        lineitem=[{"l_orderkey": n, "l_partkey": 7} for n in months],
        staging_buffer=[
            make_staging_row(n, make_customer_json(None, customerId=n)) for n in months
        ],
    )


@pytest.mark.parametrize(
    ("query", "sizes"),
    [
        (warehouse.refresh_fact_sales, [1, 5, 5]),
        (warehouse.process_raw_customers, [1, 5, 5]),
        (warehouse.customer_dimension_merge, [1, 5, 5]),
        (warehouse.load_staging_buffer, [2, 4, 4]),
    ],
)
def test_rerun_loads_new_input_and_skips_unchanged_input(spark, tmp_path, query, sizes):
    sources = (
        write_monthly_sales_snapshot(tmp_path / "source", range(num_months))
        for num_months in (1, 5, 5)
    )
    assert [
        query(spark, source, str(tmp_path / "output")).count() for source in sources
    ] == sizes


def test_incremental_fact_load_reads_only_affected_month(spark, tmp_path):
    source = Snapshot.open(spark, write_monthly_sales_snapshot(tmp_path, range(20)))
    facts = SalesFacts(spark, str(tmp_path / "facts"))
    orders_df = sales.load_orders(source)
    other_inputs = (sales.load_order_lines(source), sales.customers(source))
    facts.load(orders_df, *other_inputs)

    with ranges_read(facts.store) as ranges:
        facts.load(orders_df.filter("order_id = 14"), *other_inputs)
    assert (ranges, facts.facts().count()) == ({200103}, 20)


def count_partitions_per_run(files):
    """Count the distinct key partitions read for each (commit, table) pair."""
    partitions = {
        re.search(r"commit=([^/]+)/table=(\w+)/key_part=(\d+)", file).groups()
        for file in files
    }
    return Counter(partition[:2] for partition in partitions)


def test_small_load_reads_only_matching_key_partitions_after_twenty_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_index, "PART_ROWS", 25)
    loader = CustomerLoader(spark, str(tmp_path))
    for first in range(0, 800, 40):
        loader.load(
            table(
                spark,
                "staging_buffer",
                (
                    make_staging_row(n, make_customer_json(f"{n}@x"))
                    for n in range(first, first + 40)
                ),
            )
        )

    last_batch = [
        make_staging_row(1000, make_customer_json("3@X ")),
        make_staging_row(1001, make_customer_json("799@x")),
        make_staging_row(5, make_customer_json(None)),
    ]
    with files_read(loader.store) as files:
        updated_df = loader.load(table(spark, "staging_buffer", last_batch))

    partition_counts = count_partitions_per_run(files - set(updated_df.inputFiles()))
    assert all("commit=000000000021/" in file for file in updated_df.inputFiles())
    assert {table_name for _, table_name in partition_counts} == {
        "addresses",
        "screened_ids",
    }
    assert (
        1 <= partition_counts["000000000016-merged", "addresses"] <= 2
        and partition_counts["000000000016-merged", "screened_ids"] <= 3
    )
    assert (
        len(list(tmp_path.glob("commit=*16-merged/table=addresses/key_part=*"))) == 32
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in files if "addresses" in file)
        < 800 / 3
    )
    assert_rows(
        loader.screened().filter("reject_reason IS NOT NULL"),
        [(1000,), (1001,)],
        "buffer_id",
    )
    assert loader.customers().count() == 800


def test_incremental_loads_match_single_full_load(spark, estate, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "PART_ROWS", 25)
    buffer_df = Snapshot.open(spark, estate).staging_buffer
    loader = CustomerLoader(spark, str(tmp_path))
    expected = collect_tuples(run_sql_query(estate, "process_raw_customers"))
    ids = sorted(row[0] for row in expected)
    for batch in (ids[len(ids) * i // 3 : len(ids) * (i + 1) // 3] for i in range(3)):
        loader.load(
            buffer_df.filter(
                ~has_status("New") | F.col("buffer_id").between(batch[0], batch[-1])
            )
        )
    assert_rows(loader.screened(), expected)


def test_records_with_null_email_bypass_join(spark):
    candidates_df = materialize(
        customer_candidates(
            table(
                spark, "staging_buffer", [make_staging_row(1, make_customer_json(None))]
            )
        )
    )
    plan = (
        validate_customers(candidates_df, candidates_df)
        ._jdf.queryExecution()
        .optimizedPlan()
    )

    join_plan, bypass_plan = (
        plan.children().apply(branch).toString() for branch in (0, 1)
    )
    assert (
        "isnotnull(address" in join_plan.partition("Join")[2].partition("Relation")[0]
    )
    assert "Join" not in bypass_plan and "isnull(address" in bypass_plan


def test_merge_reads_only_affected_customer_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "PART_ROWS", 25)
    dimension = CustomerDimension(spark, str(tmp_path))
    for day in (1, 3):
        records = (
            make_staging_row(
                1000 * day + n, make_customer_json("old", customerId=n), day=day
            )
            for n in range(100 * day)
        )
        dimension.merge(table(spark, "staging_buffer", records))

    with files_read(dimension.store) as files:
        dimension.merge(
            table(
                spark,
                "staging_buffer",
                [make_staging_row(1, make_customer_json("new", customerId=7), day=2)],
            )
        )

    assert count_partitions_per_run(files) == {
        (f"{batch_id:012d}", "changes"): 1 for batch_id in (1, 2)
    }
    versions_df = dimension.versions()
    assert_rows(
        versions_df.filter("customer_id = 7"),
        [(1, "old"), (2, "new"), (3, "old")],
        "version_no",
        "email",
    )
    assert versions_df.count() == 302
