"""Security and content reports for collected databases. The schema filter does not apply to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.text import is_one_of, empty_if_null
from cadastre.operators import graphs
from cadastre.operators.catalog.instance_reports import (
    AUTHENTICATION_TYPE_SINCE,
    major_version,
)
from cadastre.operators.catalog.scope import DATABASE_ID_COLUMNS, Catalog, schema_names
from cadastre.sources.schemas import DATABASE_KEY, OBJECT_KEY, SCHEMA_KEY
from cadastre.sources.snapshot import Snapshot

# SQL users, Windows users, Windows groups and roles, and the principals built into every database.
PRINCIPAL_TYPES = ("S", "U", "G", "R")
BUILT_IN_PRINCIPALS = ("dbo", "guest", "INFORMATION_SCHEMA", "sys", "public")


def database_principals(catalog: Catalog) -> DataFrame:
    """Return users, groups and roles. The authentication type is "N/A" on versions that lack it."""
    versions = catalog.snapshot.instances.select(
        "instance_id", major_version().alias("major")
    )
    databases = catalog.databases.join(versions, "instance_id", "left")
    authentication_type = F.when(
        F.col("major") >= AUTHENTICATION_TYPE_SINCE, F.col("authentication_type_desc")
    )
    return _reported_principals(databases, "major").select(
        *DATABASE_ID_COLUMNS,
        "principal_id",
        "name",
        "type_desc",
        "default_schema_name",
        "create_date",
        "modify_date",
        authentication_type.otherwise("N/A").alias("authentication_type_desc"),
    )


def role_members(catalog: Catalog) -> DataFrame:
    """Return direct role memberships between known principals, including built-in ones."""
    memberships = catalog.databases.select(*DATABASE_KEY, F.inline("role_members"))
    return _with_principal_names(memberships, catalog).select(
        *DATABASE_ID_COLUMNS,
        "role_principal_id",
        "member_principal_id",
        "role_name",
        "member_name",
        "member_type",
    )


def effective_roles(catalog: Catalog) -> DataFrame:
    """Return every role that a principal belongs to, directly (``depth`` 1) or through nested roles."""
    edges = role_members(catalog).select(
        *DATABASE_KEY,
        F.col("member_principal_id").alias("src"),
        F.col("role_principal_id").alias("dst"),
    )
    memberships = graphs.shortest_paths(edges, DATABASE_KEY)
    memberships = memberships.withColumnsRenamed(
        {"src": "member_principal_id", "dst": "role_principal_id"}
    )
    return _with_principal_names(memberships, catalog).select(
        *DATABASE_ID_COLUMNS,
        "member_principal_id",
        "role_principal_id",
        "member_name",
        "role_name",
        "depth",
    )


def principal_permissions(catalog: Catalog) -> DataFrame:
    """Return each principal's grants and denials, or one row with null permission columns if it has none.

    ``major_id`` is resolved as an object id regardless of the permission's class, so interpret ``obj_name``
    together with ``class_desc``.
    """
    principals = _reported_principals(catalog.databases)
    permissions = catalog.databases.select(*DATABASE_KEY, F.inline("permissions"))
    permissions = catalog.with_object_name(
        permissions, "major_id", "obj_schema", "obj_name"
    )
    permissions = permissions.withColumnRenamed("grantee_principal_id", "principal_id")
    return principals.join(permissions, [*DATABASE_KEY, "principal_id"], "left").select(
        *DATABASE_ID_COLUMNS,
        F.col("name").alias("principal"),
        F.col("type_desc").alias("principal_type"),
        "permission_name",
        F.col("state_desc").alias("permission_state"),
        "class_desc",
        "obj_schema",
        "obj_name",
    )


def object_summary(catalog: Catalog) -> DataFrame:
    """Return the count and last modification date of user objects per schema and type, across all schemas."""
    stats_by_schema_id = (
        catalog.snapshot.objects.filter(~F.col("is_ms_shipped"))
        .groupBy(*SCHEMA_KEY, "type_desc")
        .agg(
            F.count("*").alias("quantity"), F.max("modify_date").alias("last_modified")
        )
    )
    # All unknown schema ids map to the empty name, which requires a second, much smaller aggregation.
    return (
        stats_by_schema_id.join(schema_names(catalog.databases), SCHEMA_KEY, "left")
        .join(catalog.databases.select(*DATABASE_ID_COLUMNS), DATABASE_KEY)
        .groupBy(
            *DATABASE_ID_COLUMNS,
            empty_if_null("schema_name").alias("schema_name"),
            "type_desc",
        )
        .agg(
            F.sum("quantity").alias("quantity"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def _reported_principals(databases: DataFrame, *extra_columns: str) -> DataFrame:
    principals = databases.select(
        *DATABASE_ID_COLUMNS, *extra_columns, F.inline("principals")
    )
    return principals.filter(
        is_one_of("type", PRINCIPAL_TYPES) & ~is_one_of("name", BUILT_IN_PRINCIPALS)
    )


def _with_principal_names(memberships: DataFrame, catalog: Catalog) -> DataFrame:
    principals = catalog.databases.select(*DATABASE_ID_COLUMNS, F.inline("principals"))
    members = principals.select(
        *DATABASE_ID_COLUMNS,
        F.col("principal_id").alias("member_principal_id"),
        F.col("name").alias("member_name"),
        F.col("type_desc").alias("member_type"),
    )
    roles = principals.select(
        *DATABASE_KEY,
        F.col("principal_id").alias("role_principal_id"),
        F.col("name").alias("role_name"),
    )
    with_roles = memberships.join(roles, [*DATABASE_KEY, "role_principal_id"])
    return with_roles.join(members, [*DATABASE_KEY, "member_principal_id"])


def object_profiles(snapshot: Snapshot) -> DataFrame:
    """Count the columns, indexes and recorded dependencies of every object in a bucketed snapshot.

    All four tables are grouped and joined bucket by bucket, so the plan has no exchange.
    """
    detail_tables = {
        "columns": snapshot.columns,
        "indexes": snapshot.indexes,
        "dependencies": snapshot.dependencies.withColumnRenamed(
            "referencing_id", "object_id"
        ),
    }
    profiles = snapshot.object_names.select(
        *OBJECT_KEY, "schema_name", F.col("name").alias("object_name"), "type"
    )
    for name, df in detail_tables.items():
        profiles = profiles.join(
            df.groupBy(*OBJECT_KEY).agg(F.count("*").alias(name)), OBJECT_KEY, "left"
        )
    return profiles.fillna(0, list(detail_tables))
