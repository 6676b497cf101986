"""Views and load jobs for the sales warehouse.

If ``output`` already exists, the warehouse in it is loaded incrementally. Rerunning a load with the same
input only finishes work that was interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.operators import warehouse
from cadastre.operators.catalog.scope import split_list
from cadastre.plans.warehouse import (
    BufferLoader,
    CustomerDimension,
    CustomerLoader,
    SalesFacts,
)
from cadastre.queries.common import output_folder
from cadastre.sources import sales
from cadastre.sources.snapshot import Snapshot


def order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the order count and total spend for each customer."""
    snapshot = Snapshot.open(spark, source)
    return warehouse.order_summary(
        sales.customers(snapshot), sales.load_orders(snapshot)
    )


def sales_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Return every sale with its calendar date and customer name."""
    snapshot = Snapshot.open(spark, source)
    facts = warehouse.sales_facts(
        sales.load_orders(snapshot),
        sales.load_order_lines(snapshot),
        sales.customers(snapshot),
    )
    return warehouse.sales_dashboard(facts)


def customer_order_lines(
    spark: SparkSession,
    source: str,
    customers: str | None = None,
    orders: str | None = None,
) -> DataFrame:
    """Return order lines with prices, optionally filtered by comma-separated customer or order IDs."""
    snapshot = Snapshot.open(spark, source)
    tables = (
        sales.load_orders(snapshot),
        sales.load_order_lines(snapshot),
        sales.load_products(snapshot),
    )
    id_filters = (
        [int(entry) for entry in split_list(ids)] if ids else None
        for ids in (customers, orders)
    )
    return warehouse.customer_order_lines(*tables, *id_filters)


def refresh_fact_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    backfill_before: str = "1998-01-01",
) -> DataFrame:
    """Backfill the fact table with order lines shipped before a cutoff date, then load any missing lines."""
    snapshot = Snapshot.open(spark, source)
    order_lines = sales.load_order_lines(snapshot)
    backfill = order_lines.filter(
        F.col("ship_date") < F.lit(backfill_before).cast("timestamp_ntz")
    )
    fact_table = SalesFacts(spark, output_folder(spark, output))
    for batch in (backfill, order_lines):
        fact_table.load(sales.load_orders(snapshot), batch, sales.customers(snapshot))
    return fact_table.facts()


def process_raw_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load new staging records as customers, and report any rejection reasons."""
    loader = CustomerLoader(spark, output_folder(spark, output))
    loader.load(Snapshot.open(spark, source).staging_buffer)
    return loader.screened()


def load_staging_buffer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the staging buffer, confirm with a second load that it is drained, and return the import log."""
    loader = BufferLoader(spark, output_folder(spark, output))
    loader.load(
        loader.load(Snapshot.open(spark, source).staging_buffer),
        occasion="confirmation",
    )
    return loader.import_log()


def customer_dimension_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the versioned customer dimension from the processed records, then merge the new ones."""
    staging_df = Snapshot.open(spark, source).staging_buffer
    dimension = CustomerDimension(spark, output_folder(spark, output))
    for status in (warehouse.PROCESSED, warehouse.NEW):
        dimension.merge(staging_df.filter(warehouse.has_status(status)))
    return dimension.versions()
