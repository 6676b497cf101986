"""Load a snapshot's order-entry tables with the warehouse's column names and types.

Monetary amounts are cast to ``decimal(18,2)`` before any arithmetic. Values that overflow become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.numbers import two_places
from cadastre.sources.snapshot import Snapshot


def customers(snapshot: Snapshot) -> DataFrame:
    """Load the customer dimension. The source keeps no history, so every row is marked as current."""
    return snapshot.table("customer").select(
        F.col("c_custkey").alias("customer_key"),
        F.col("c_custkey").alias("customer_id"),
        F.col("c_name").alias("full_name"),
        F.lit(True).alias("is_current"),
    )


def load_products(snapshot: Snapshot) -> DataFrame:
    return snapshot.table("part").select(
        F.col("p_partkey").alias("product_id"), F.col("p_name").alias("product_name")
    )


def load_orders(snapshot: Snapshot) -> DataFrame:
    return snapshot.table("orders").select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").alias("order_date"),
        two_places("o_totalprice").alias("total_amount"),
        F.col("o_orderstatus").alias("status"),
    )


def load_order_lines(snapshot: Snapshot) -> DataFrame:
    return snapshot.table("lineitem").select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_partkey").alias("product_id"),
        F.col("l_quantity").try_cast("int").alias("quantity"),
        two_places("l_extendedprice").alias("unit_price"),
        F.col("l_shipdate").alias("ship_date"),
    )
