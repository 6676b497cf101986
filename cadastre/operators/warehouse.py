"""Views and load transformations for the sales warehouse. Writes are handled by ``plans.warehouse``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.evaluation import evaluate_once
from cadastre.functions.json_records import (
    integer_field,
    parse_json_record,
    string_field,
    string_list_field,
)
from cadastre.functions.numbers import two_places
from cadastre.functions.text import folded, is_one_of
from cadastre.operators.skew import OrderedGroups, left_join_where

# Feed names and statuses used in the staging buffer.
CUSTOMER_FEED = "customer"
ORDER_UPDATE_FEED = "order_update"
NEW = "New"
PROCESSED = "Processed"

# Customer table columns and their maximum lengths.
CUSTOMER_FIELDS = ["buffer_id", "first_name", "last_name", "email"]
NAME_LENGTH = 100
EMAIL_LENGTH = 255

AUDITED_COLUMN = "Status"
AUDIT_ACTION = "Order Status Changed"

MONTHS = "January February March April May June July August September October November December".split()

FACT_KEY = ["date_key", "customer_key", "product_id"]


def order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order count and total spend for each current customer.

    For customers with no orders, ``total_spent`` is null and ``total_spent_or_zero`` is zero.
    """
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("spent")
    )
    return (
        customers.filter("is_current")
        .join(totals, "customer_id", "left")
        .select(
            "customer_id",
            F.col("full_name").alias("customer_name"),
            F.coalesce("orders", F.lit(0)).alias("total_orders"),
            F.col("spent").cast("decimal(38,2)").alias("total_spent"),
            two_places(F.coalesce("spent", F.lit(0))).alias("total_spent_or_zero"),
        )
    )


def customer_order_lines(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    customer_ids: Sequence[int] | None = None,
    order_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return order lines with product names and totals, sorted by customer with the newest order first.

    Prices come from the order line, not the product. The optional ID filters are pushed down to the scans.
    """
    if customer_ids is not None:
        orders = orders.filter(F.col("customer_id").isin(list(customer_ids)))
    if order_ids is not None:
        orders = orders.filter(F.col("order_id").isin(list(order_ids)))
    return (
        lines.join(orders, "order_id")
        .join(products, "product_id")
        .select(
            "customer_id",
            "order_id",
            "order_date",
            "total_amount",
            "status",
            "product_id",
            "product_name",
            "quantity",
            "unit_price",
            _line_total().cast("decimal(38,2)").alias("line_total"),
        )
        .orderBy("customer_id", F.desc("order_date"), F.desc("order_id"), "product_id")
    )


def sales_facts(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one fact row per order line, using the key and name of the customer's current version."""
    date_key = (
        F.year("order_date").cast("bigint") * 10_000
        + F.month("order_date") * 100
        + F.day("order_date")
    )
    enriched = orders.join(customers.filter("is_current"), "customer_id").withColumn(
        "date_key", date_key.try_cast("int")
    )
    return lines.join(enriched, "order_id").select(
        *FACT_KEY, "quantity", two_places(_line_total()).alias("amount"), "full_name"
    )


def unloaded_facts(facts: DataFrame, loaded_facts: DataFrame) -> DataFrame:
    """Return facts whose (date, customer, product) key is not loaded yet, using null-safe equality.

    Incoming facts are not deduplicated, so rows that share a new key within one load are all kept.
    """
    # A null-safe join uses derived join keys, so it is never fused with the distinct and its partitions stay splittable.
    keys = loaded_facts.select(
        *(F.col(key).alias(f"loaded_{key}") for key in FACT_KEY)
    ).distinct()
    return facts.join(
        keys,
        [F.col(key).eqNullSafe(F.col(f"loaded_{key}")) for key in FACT_KEY],
        "left_anti",
    )


def sales_dashboard(facts: DataFrame) -> DataFrame:
    """Return facts with a non-null ``date_key``, deriving calendar attributes from it without a join."""
    year = F.expr("date_key div 10000").cast("int")
    month = F.expr("date_key div 100 % 100").cast("int")
    return facts.filter(F.col("date_key").isNotNull()).select(
        F.make_date(year, month, F.col("date_key") % 100).alias("full_date"),
        year.alias("year"),
        F.element_at(F.lit(MONTHS), month).alias("month_name"),
        F.col("full_name").alias("customer"),
        "quantity",
        "amount",
    )


def has_status(*statuses: str) -> Column:
    """Return whether a buffer row has one of the given statuses. The result is never null."""
    return is_one_of("status", statuses).eqNullSafe(True)


def mark_processed(buffer: DataFrame, feed: str | None = None) -> DataFrame:
    """Mark new buffer rows as processed for the given feed, or for all feeds if none is given."""
    in_batch = (
        has_status(NEW) if feed is None else has_status(NEW) & is_one_of("feed", [feed])
    )
    return buffer.withColumn(
        "status", F.when(in_batch, PROCESSED).otherwise(F.col("status"))
    )


def customer_candidates(buffer: DataFrame) -> DataFrame:
    """Return new (``is_new``) and processed customer records, with the normalized email as ``address``.

    ``flaw`` is the first validation error out of "bad_json", "missing_name" and "too_long", or null if valid.
    """
    too_long = (
        F.greatest(F.length("first_name"), F.length("last_name")) > NAME_LENGTH
    ) | (F.length("email") > EMAIL_LENGTH)
    error = (
        F.when(F.col("record").isNull(), "bad_json")
        .when(
            F.col("first_name").isNull() | F.col("last_name").isNull(), "missing_name"
        )
        .when(too_long, "too_long")
    )
    return _parse_customer_records(buffer.filter(has_status(NEW, PROCESSED))).select(
        *CUSTOMER_FIELDS,
        has_status(NEW).alias("is_new"),
        folded("email").alias("address"),
        error.alias("flaw"),
    )


def is_email_candidate() -> Column:
    """Return whether a candidate needs the duplicate email check. The result is never null."""
    return F.col("is_new") & F.isnull("flaw") & F.isnotnull("address")


def validate_customers(candidates: DataFrame, existing_emails: DataFrame) -> DataFrame:
    """Return new candidates with a ``reject_reason``: their ``flaw``, "duplicate_email", or null if valid.

    An ``address`` is a duplicate if it appears in ``existing_emails``, a processed record or an earlier valid new
    record. Records that do not need this check, such as the many without an email, bypass the join.
    """
    email_records = candidates.filter(
        is_email_candidate() | (~F.col("is_new") & F.isnotnull("address"))
    )
    lookup = (
        email_records.select(
            "address", (~F.col("is_new")).alias("is_taken"), "buffer_id"
        )
        .union(existing_emails.select("address", F.lit(True), F.lit(None)))
        .groupBy("address")
        .agg(
            F.bool_or("is_taken").alias("is_taken"),
            F.min("buffer_id").alias("first_claim"),
        )
    )
    is_duplicate = F.col("is_taken") | (F.col("first_claim") < F.col("buffer_id"))
    reason = F.coalesce("flaw", F.when(is_duplicate, "duplicate_email"))
    joined = left_join_where(
        candidates.filter("is_new"),
        is_email_candidate(),
        lookup.hint("rebalance"),
        ["address"],
    )
    return joined.select(*CUSTOMER_FIELDS, reason.alias("reject_reason"))


def customer_changes(buffer: DataFrame) -> DataFrame:
    """Return customer records that have the ID, load date and full name required by the dimension."""
    full_name = F.concat("first_name", F.lit(" "), "last_name").alias("full_name")
    changes = _parse_customer_records(buffer).select(
        "buffer_id", "customer_id", "load_date", full_name, "email"
    )
    return changes.dropna(subset=["customer_id", "load_date", "full_name"])


def customer_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer versions, collapsing consecutive records with the same name and email."""
    history = OrderedGroups(["customer_id"], ["load_date", "buffer_id"])
    attributes = F.struct("full_name", "email")
    changed = history.scan(changes, previous={"before": attributes}).filter(
        ~attributes.eqNullSafe(F.col("before"))
    )
    versions = history.scan(
        changed,
        totals={"version_no": F.lit(1)},
        following={"valid_to": F.col("load_date")},
    )
    return versions.select(
        "customer_id",
        F.col("version_no").cast("int"),
        "full_name",
        "email",
        F.col("load_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def audit_order_updates(buffer: DataFrame) -> DataFrame:
    """Return an audit entry for each update that sets an order's status, even if the value is unchanged.

    Updates that are not valid JSON objects are flagged with ``is_broken`` and keep their ``raw_json``.
    Also accepts a streaming DataFrame.
    """
    record = F.col("record")
    assigns_status = F.exists(
        string_list_field(record, "updatedColumns"),
        lambda column: is_one_of(column, [AUDITED_COLUMN]),
    )
    details = F.concat(
        F.lit("OrderID="),
        integer_field(record, "orderId"),
        F.lit(" NewStatus="),
        string_field(record, "status"),
    )
    return (
        _parse_feed_records(buffer, ORDER_UPDATE_FEED)
        .filter(record.isNull() | assigns_status)
        .select(
            "buffer_id",
            F.col("load_date").alias("log_date"),
            string_field(record, "user").alias("user_name"),
            F.lit(AUDIT_ACTION).alias("action"),
            details.alias("details"),
            F.when(record.isNull(), F.col("raw_json")).alias("raw_json"),
            record.isNull().alias("is_broken"),
        )
    )


def _line_total() -> Column:
    return F.col("quantity") * F.col("unit_price")


def _parse_feed_records(buffer: DataFrame, feed: str) -> DataFrame:
    return buffer.filter(is_one_of("feed", [feed])).withColumn(
        "record", evaluate_once(parse_json_record("raw_json"))
    )


def _parse_customer_records(buffer: DataFrame) -> DataFrame:
    record = F.col("record")
    return _parse_feed_records(buffer, CUSTOMER_FEED).withColumns(
        {
            "customer_id": integer_field(record, "customerId"),
            "first_name": string_field(record, "firstName"),
            "last_name": string_field(record, "lastName"),
            "email": string_field(record, "email"),
        }
    )
