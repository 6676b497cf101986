"""Effective user permissions on each object, accounting for roles, schema-level permissions and denials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.text import folded, is_one_of
from cadastre.operators.catalog.database_reports import effective_roles
from cadastre.operators.catalog.scope import PROCEDURE, TABLE, VIEW, Catalog
from cadastre.operators.skew import join_aggregate
from cadastre.sources.schemas import DATABASE_KEY

# SQL users, Windows users and Windows groups, and the role that all of them belong to.
USER_TYPES = ("S", "U", "G")
PUBLIC_ROLE = "public"

# Queryable and executable object types, and the permissions that apply to each.
ROW_SOURCES = (TABLE, VIEW, "IF", "TF")
ROW_PERMISSIONS = ["select", "insert", "update", "delete"]
ROUTINES = (PROCEDURE, "FN")
ROUTINE_PERMISSIONS = ["execute"]
GRANTS = ("GRANT", "GRANT_WITH_GRANT_OPTION")
DENIAL = "DENY"

# Securable classes that a permission can apply to.
OBJECT = "object_or_column"
SCHEMA = "schema"
DATABASE = "database"

# One permission entry can cover a whole database, so salt the join key to avoid skew.
NUM_SALTS = 32


def effective_permissions(catalog: Catalog) -> DataFrame:
    """Return one row per user, in-scope object and permission covered by the user's permission entries.

    A user has their own entries and inherits those of all their roles and of "public". An entry covers
    an object, a schema or the whole database. ``allowed`` is false if any matching entry is a DENY, and
    ``is_direct`` is true if any is assigned directly to the user. Permissions implied by fixed roles or
    ownership are not recorded in the catalog and are not included.
    """
    permission_key = [*DATABASE_KEY, "securable", "securable_id", "permission_name"]
    access_aggs = F.bool_and("allowed").alias("allowed"), F.bool_or("is_direct").alias(
        "is_direct"
    )
    user_permissions = (
        _user_grantees(catalog)
        .join(_entries(catalog), [*DATABASE_KEY, "grantee_principal_id"])
        .withColumn("is_direct", F.col("principal_id") == F.col("grantee_principal_id"))
        .groupBy(*permission_key, "principal_id", "principal_name")
        .agg(*access_aggs)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), _salt_count() - 1)))
    )
    securables = F.create_map(
        F.lit(OBJECT),
        "object_id",
        F.lit(SCHEMA),
        "schema_id",
        F.lit(DATABASE),
        "database_id",
    )
    applicable = F.when(
        is_one_of("type", ROUTINES), F.lit(ROUTINE_PERMISSIONS)
    ).otherwise(F.lit(ROW_PERMISSIONS))
    objects = (
        catalog.objects(*ROW_SOURCES, *ROUTINES)
        .select("*", F.explode(securables).alias("securable", "securable_id"))
        .withColumn("permission_name", F.explode(applicable))
        .withColumns(
            {
                "salt": F.pmod(F.hash("object_id"), _salt_count()),
                "object_name": F.col("name"),
            }
        )
    )
    name_columns = ["principal_name", "schema_name", "object_name"]
    joined = join_aggregate(objects, user_permissions, [*permission_key, "salt"])
    return joined.groupBy(
        *DATABASE_KEY, "principal_id", "object_id", "permission_name", *name_columns
    ).agg(*access_aggs)


def _salt_count() -> Column:
    return F.when(F.col("securable") == OBJECT, 1).otherwise(NUM_SALTS)


def _user_grantees(catalog: Catalog) -> DataFrame:
    """Map each user to every grantee whose permissions apply to them."""
    user_key = [*DATABASE_KEY, "principal_id"]
    public_ids = F.filter(
        "principals", lambda principal: is_one_of(principal["name"], [PUBLIC_ROLE])
    )["principal_id"]
    users = (
        catalog.databases.select(
            *DATABASE_KEY, "principals", public_ids.alias("public_ids")
        )
        .select(*DATABASE_KEY, "public_ids", F.inline("principals"))
        .filter(is_one_of("type", USER_TYPES))
        .withColumnRenamed("name", "principal_name")
    )
    roles = effective_roles(catalog).select(
        *DATABASE_KEY, "member_principal_id", "role_principal_id"
    )
    role_grantees = users.select(*user_key, "principal_name").join(
        roles.toDF(*user_key, "grantee_principal_id"), user_key
    )
    self_and_public = users.select(
        *user_key,
        "principal_name",
        F.explode(F.array_append("public_ids", F.col("principal_id"))),
    )
    return role_grantees.union(self_and_public)


def _entries(catalog: Catalog) -> DataFrame:
    securable = folded("class_desc")
    return (
        catalog.databases.select(*DATABASE_KEY, F.inline("permissions"))
        .filter(is_one_of("state_desc", [*GRANTS, DENIAL]))
        .filter(is_one_of("permission_name", ROW_PERMISSIONS + ROUTINE_PERMISSIONS))
        .select(
            *DATABASE_KEY,
            "grantee_principal_id",
            securable.alias("securable"),
            F.when(securable == DATABASE, F.col("database_id"))
            .otherwise(F.col("major_id"))
            .alias("securable_id"),
            folded("permission_name").alias("permission_name"),
            is_one_of("state_desc", GRANTS).alias("allowed"),
        )
    )
