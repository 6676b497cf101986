"""Tests for catalog reports and assessments, using the hand-written sample tables."""

import hashlib
from decimal import Decimal
from fractions import Fraction

import pytest

from cadastre.operators.catalog import (
    assessments,
    database_reports,
    instance_reports,
    schema_reports,
)
from cadastre.operators.catalog.scope import (
    Catalog,
    Scope,
    find_missing_databases,
    scope_listing,
)
from tests import samples
from tests.support import assert_rows, snapshot, table


@pytest.fixture(scope="module")
def tables(spark):
    return snapshot(spark, **samples.SAMPLE_TABLES)


@pytest.fixture(scope="module")
def catalog(tables):
    return Catalog.of(tables)


@pytest.mark.parametrize(
    ("databases", "schemas", "expected"),
    [
        (
            None,
            None,
            [("Shop", "dbo"), ("Shop", "Staging"), ("ssisdb", ""), ("SHOP", "dbo")],
        ),
        (" MSDB ,asleep,,nowhere", None, [("msdb", "dbo"), ("Asleep", "dbo")]),
        (
            None,
            "GUEST,guest",
            [("Shop", "GUEST"), ("ssisdb", "GUEST"), ("SHOP", "GUEST")],
        ),
        ("msdb", "dbo, absent", [("msdb", "dbo"), ("msdb", "absent")]),
    ],
)
def test_explicit_scope_overrides_discovery(tables, databases, schemas, expected):
    listing = scope_listing(Catalog.of(tables, Scope.parse(databases, schemas)))
    assert_rows(listing, expected, "database_name", "schema_name")


def test_explicit_schema_is_reported_with_requested_casing(tables):
    report = schema_reports.tables_without_pk(
        Catalog.of(tables, Scope.parse(schemas="GUEST"))
    )
    assert_rows(report, [("GUEST", "Visitors")], "schema_name", "table_name")


def test_finds_missing_databases(tables):
    assert_rows(find_missing_databases(tables, Scope.parse("shop,MSDB")), [(2, "MSDB")])


def test_version_census(spark):
    versions = ["11.0.1", "17.1.2.3", "16.0", "99999999999.0.0", None]
    rows = [
        samples.make_instance(index, product_version=version)
        for index, version in enumerate(versions)
    ]
    rows[-1]["full_version"] = "Server 2017 - 14.0.1000.169"

    assert_rows(
        instance_reports.version_census(table(spark, "sql_instances", rows)),
        [
            (11, "2012", False),
            (17, "Unknown", True),
            (10, "Unknown", False),
            (10, "Unknown", False),
            (14, "2017", True),
        ],
        *("major", "release", "has_string_agg"),
    )


def test_instance_reports(tables):
    config = instance_reports.server_config(tables.instances, tables.databases)
    assert_rows(
        config, [(1, 3, 1), (2, 1, 3)], "instance_id", "user_db_count", "memory_mb"
    )
    assert_rows(instance_reports.linked_servers(tables.instances), [("FAR",)], "name")
    assert_rows(instance_reports.server_logins(tables.instances), [("app",)], "name")
    summary = instance_reports.database_summary(tables.databases)
    assert_rows(summary, [(0.015625, None), *[(None, None)] * 3], "data_mb", "log_mb")


def test_old_versions_have_no_authentication_type(catalog):
    principals = database_reports.database_principals(catalog)
    assert_rows(
        principals.filter("instance_id = 1"),
        [("clerk",), ("team",), ("db_owner",)],
        "name",
    )
    assert_rows(
        principals.filter("name = 'clerk'"),
        [("INSTANCE",), ("N/A",)],
        "authentication_type_desc",
    )


def test_direct_and_effective_role_memberships(catalog):
    direct = [("clerk", "team", 1), ("team", "db_owner", 1), ("DBO ", "db_owner", 1)]
    members = database_reports.role_members(catalog)
    assert_rows(members, [row[:2] for row in direct] * 2, "member_name", "role_name")
    effective_roles = database_reports.effective_roles(catalog)
    assert_rows(
        effective_roles,
        [*direct, ("clerk", "db_owner", 2)] * 2,
        "member_name",
        "role_name",
        "depth",
    )


def test_permissions_keep_duplicates_and_principals_without_permissions(catalog):
    assert_rows(
        database_reports.principal_permissions(catalog).filter("instance_id = 1"),
        [
            ("clerk", "guest", "Visitors"),
            *[("clerk", None, None)] * 2,
            ("team", None, None),
            ("db_owner", None, None),
        ],
        *("principal", "obj_schema", "obj_name"),
    )


def test_object_summary_covers_built_in_and_unknown_schemas(catalog):
    summary = database_reports.object_summary(catalog).filter(
        "instance_id = 1 AND type_desc IN ('U', 'C')"
    )
    expected = [
        ("dbo", "U", 3),
        ("Staging", "U", 1),
        ("guest", "U", 1),
        ("dbo", "C", 1),
        ("", "C", 1),
    ]
    assert_rows(summary, expected, "schema_name", "type_desc", "quantity")


def test_data_dictionary_repeats_columns_per_partition_and_drops_unknown_types(catalog):
    assert_rows(
        schema_reports.data_dictionary(catalog).filter(
            "instance_id = 1 AND table_name != 'Orders'"
        ),
        [
            ("Id", "int", 1, 3, None, None),
            ("Email", "nvarchar", 1, 3, "('')", "Where to write"),
            ("OrderId", "int", 1, 10, None, None),
            ("OrderId", "int", 2, 10, None, None),
            ("Body", "Code", 0, None, None, None),
        ],
        *(
            "column_name",
            "data_type",
            "partition_number",
            "row_count",
            "default_value",
            "column_description",
        ),
    )


def test_primary_and_foreign_key_reports(catalog):
    keys = [("PK_Customers", "Id", 1), ("PK_Orders", "Year", 1), ("PK_Orders", "Id", 2)]
    assert_rows(
        schema_reports.primary_keys(catalog), keys, "pk_name", "column_name", "position"
    )
    without_pk = [
        ("Audit", 1, 10),
        ("Audit", 2, 10),
        ("Raw", 0, None),
        ("CUSTOMERS", 0, None),
    ]
    assert_rows(
        schema_reports.tables_without_pk(catalog),
        without_pk,
        "table_name",
        "partition_number",
        "row_count",
    )
    foreign_keys = [
        ("Orders", "CustomerId", "Customers", "Id"),
        ("Audit", "OrderId", "Orders", "Id"),
    ]
    assert_rows(
        schema_reports.foreign_keys(catalog),
        foreign_keys,
        "child_table",
        "fk_column",
        "parent_table",
        "parent_column",
    )


def test_index_columns_are_listed_in_key_order(catalog):
    assert_rows(
        schema_reports.index_definitions(catalog).filter("table_name = 'Orders'"),
        [("PK_Orders", "Year, Id", None), ("IX_Orders", "CustomerId", "Year, Id")],
        *("index_name", "key_columns", "included_columns"),
    )


def test_code_reports(catalog):
    modules = [
        ("view_code", "Recent"),
        ("procedure_code", "Load"),
        ("function_code", "Sealed"),
    ]
    assert_rows(schema_reports.module_code(catalog), modules, "report", "object_name")
    assert_rows(
        schema_reports.trigger_code(catalog),
        [("dbo", "OnOrders")],
        "schema_name",
        "trigger_name",
    )
    assert_rows(
        schema_reports.check_constraints(catalog),
        [("Orders", "Positive")],
        "table_name",
        "constraint_name",
    )


def test_table_sizes_merge_partitions_with_equal_row_counts(catalog):
    small_mb = Decimal("0.13")
    large_mb = Decimal("0.25")
    expected = [
        ("Customers", 3, small_mb, None),
        ("Orders", 5, large_mb, None),
        ("Orders", 7, small_mb, None),
        ("Audit", 10, large_mb, None),
    ]
    assert_rows(
        schema_reports.table_sizes(catalog),
        expected,
        "table_name",
        "row_count",
        "total_mb",
        "data_mb",
    )


def test_extended_properties_and_user_types(catalog):
    properties = [("x" * 4000, None), ("Where to write", "Email")]
    assert_rows(
        schema_reports.extended_properties(catalog),
        properties,
        "property_value",
        "column_name",
    )
    assert_rows(
        schema_reports.user_types(catalog),
        [("Code", "nvarchar"), ("Ids", None)] * 2,
        "type_name",
        "base_type",
    )


def test_cross_schema_dependency_is_reported_under_both_schemas(catalog):
    assert_rows(
        schema_reports.object_dependencies(catalog).filter(
            "lower(referenced_schema) = 'dbo'"
        ),
        [
            ("dbo", "Recent", "dbo", "Orders"),
            ("dbo", "Load", "DBO", "recent"),
            ("Staging", "Load", "DBO", "recent"),
        ],
        *(
            "schema_name",
            "referencing_object",
            "referenced_schema",
            "referenced_object",
        ),
    )


def test_cdc_readiness(catalog):
    expected = [
        ("Shop", 4, 2, 1, 35, 20, 20 / 35),
        ("ssisdb", 0, 0, 0, 0, 0, None),
        ("SHOP", 1, 1, 0, 0, 0, None),
    ]
    assert_rows(
        assessments.cdc_readiness(catalog).drop("instance_id", "database_id"), expected
    )


def test_partially_indexed_foreign_key_is_reported_as_unindexed(catalog):
    assert_rows(
        assessments.unindexed_foreign_keys(catalog),
        [("ToOrders", 2, 20)],
        "fk_name",
        "key_columns",
        "child_rows",
    )


def test_schema_drift_ignores_case_and_ids(catalog):
    expected = [
        (2, "id", 1, "changed"),
        (2, "email", 1, "missing"),
        (2, "phone", 1, "added"),
    ]
    assert_rows(
        assessments.schema_drift(catalog),
        expected,
        "instance_id",
        "column_name",
        "baseline_instance_id",
        "change",
    )


def test_common_column_name_threshold_is_inclusive(tables):
    assert_rows(
        assessments.common_column_names(tables.columns, Fraction(4, 11)), [("id", 4, 2)]
    )


def test_near_duplicate_modules_are_compared_by_ascii_tokens(spark):
    kelvin_sign = "\u212a"
    texts = [
        "a b c d e f",
        f"A,B\r\nC{kelvin_sign}d é e;f",
        "a b c d e f g",
        "a b c d e x",
        "a b",
        "A  B",
        "",
        None,
    ]
    rows = [
        samples.make_db_object(object_id, "m", "P", definition=text)
        for object_id, text in enumerate(texts)
    ]
    rows.append(samples.make_db_object(99, "not a module", "C", definition=texts[2]))

    short, long = (
        (hashlib.sha256(text.encode()).hexdigest(), count)
        for text, count in ((texts[0], 2), (texts[2], 1))
    )
    fingerprints, counts = zip(*sorted([short, long]))
    assert_rows(
        assessments.near_duplicate_modules(table(spark, "db_objects", rows)),
        [(*fingerprints, 0.8, *counts)],
    )
