"""Reports and assessments over the system catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastre.operators.catalog import (
    access,
    assessments,
    database_reports,
    dependencies,
    instance_reports,
    schema_reports,
)
from cadastre.operators.catalog.scope import Scope, scope_listing
from cadastre.operators.models import relations
from cadastre.queries.common import open_catalog
from cadastre.sources.snapshot import Snapshot


def discover_scope(
    spark: SparkSession,
    source: str,
    databases: str | None = None,
    schemas: str | None = None,
) -> DataFrame:
    """List the databases and schemas in a collection's scope, either discovered or given as comma-separated lists."""
    return scope_listing(open_catalog(spark, source, Scope.parse(databases, schemas)))


def version_census(spark: SparkSession, source: str) -> DataFrame:
    """Return the version, release and version-dependent features of each instance."""
    return instance_reports.version_census(Snapshot.open(spark, source).instances)


def server_config(spark: SparkSession, source: str) -> DataFrame:
    """Return the identity, edition and hardware of each instance."""
    snapshot = Snapshot.open(spark, source)
    return instance_reports.server_config(snapshot.instances, snapshot.databases)


def linked_servers(spark: SparkSession, source: str) -> DataFrame:
    """List the linked servers of each instance."""
    return instance_reports.linked_servers(Snapshot.open(spark, source).instances)


def server_logins(spark: SparkSession, source: str) -> DataFrame:
    """List the logins of each instance, excluding built-in accounts."""
    return instance_reports.server_logins(Snapshot.open(spark, source).instances)


def database_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the settings and file sizes of all user databases."""
    return instance_reports.database_summary(Snapshot.open(spark, source).databases)


def database_principals(spark: SparkSession, source: str) -> DataFrame:
    """List the users, groups and roles of each database."""
    return database_reports.database_principals(open_catalog(spark, source))


def role_members(spark: SparkSession, source: str) -> DataFrame:
    """List the direct members of each database role."""
    return database_reports.role_members(open_catalog(spark, source))


def effective_roles(spark: SparkSession, source: str) -> DataFrame:
    """List each principal's roles, including those inherited through nested membership."""
    return database_reports.effective_roles(open_catalog(spark, source))


def principal_permissions(spark: SparkSession, source: str) -> DataFrame:
    """List the permissions granted or denied to each principal, with their target objects."""
    return database_reports.principal_permissions(open_catalog(spark, source))


def effective_permissions(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each user's effective permissions per object, accounting for roles, schemas and denials."""
    return access.effective_permissions(open_catalog(spark, source))


def object_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return object counts and last modification times by schema and object type."""
    return database_reports.object_summary(open_catalog(spark, source))


def data_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """List every table column with its type, default, description and table row count."""
    return schema_reports.data_dictionary(open_catalog(spark, source))


def primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the columns of all primary keys."""
    return schema_reports.primary_keys(open_catalog(spark, source))


def tables_without_pk(spark: SparkSession, source: str) -> DataFrame:
    """List the tables that change data capture cannot track because they have no primary key."""
    return schema_reports.tables_without_pk(open_catalog(spark, source))


def foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the child and parent columns of all foreign keys."""
    return schema_reports.foreign_keys(open_catalog(spark, source))


def index_definitions(spark: SparkSession, source: str) -> DataFrame:
    """List all named indexes with their key and included columns."""
    return schema_reports.index_definitions(open_catalog(spark, source))


def check_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Return the definitions of all check constraints."""
    return schema_reports.check_constraints(open_catalog(spark, source))


def module_code(spark: SparkSession, source: str) -> DataFrame:
    """Return the unredacted source code of all procedures, functions and views."""
    return schema_reports.module_code(open_catalog(spark, source))


def trigger_code(spark: SparkSession, source: str) -> DataFrame:
    """Return the unredacted source code and state of all table triggers."""
    return schema_reports.trigger_code(open_catalog(spark, source))


def table_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Return the reserved and used storage of each table."""
    return schema_reports.table_sizes(open_catalog(spark, source))


def extended_properties(spark: SparkSession, source: str) -> DataFrame:
    """List the descriptions and other extended properties of objects and columns."""
    return schema_reports.extended_properties(open_catalog(spark, source))


def object_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """List the direct inbound and outbound references of each schema."""
    return schema_reports.object_dependencies(open_catalog(spark, source))


def user_types(spark: SparkSession, source: str) -> DataFrame:
    """List all alias and table types."""
    return schema_reports.user_types(open_catalog(spark, source))


def cdc_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much of each database lacks the primary keys required for change data capture."""
    return assessments.cdc_readiness(open_catalog(spark, source))


def unindexed_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign keys with no supporting index, which force deletes and joins to scan the child table."""
    return assessments.unindexed_foreign_keys(open_catalog(spark, source))


def schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find columns that differ between deployments of the same database."""
    return assessments.schema_drift(open_catalog(spark, source))


def common_column_names(spark: SparkSession, source: str) -> DataFrame:
    """List the most widely used column names as a starting point for a glossary."""
    return assessments.common_column_names(Snapshot.open(spark, source).columns)


def near_duplicate_modules(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of near-duplicate module definitions."""
    return assessments.near_duplicate_modules(Snapshot.open(spark, source).objects)


def suggest_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Infer foreign key relationships from column names, whether or not they are declared."""
    return relations.suggest_foreign_keys(open_catalog(spark, source))


def resolve_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each recorded reference across databases and servers, or report where resolution fails."""
    return dependencies.resolve_dependencies(Snapshot.open(spark, source))


def change_impact(spark: SparkSession, source: str) -> DataFrame:
    """Count the downstream objects that a change to each object can affect."""
    snapshot = Snapshot.open(spark, source)
    return dependencies.change_impact(snapshot.dependencies, snapshot.objects)


def dependency_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Find groups of objects with circular dependencies, which must be migrated together."""
    snapshot = Snapshot.open(spark, source)
    return dependencies.dependency_cycles(snapshot.dependencies, snapshot.objects)


def table_load_order(spark: SparkSession, source: str) -> DataFrame:
    """Group tables into ordered batches that can be loaded with foreign keys enabled."""
    return dependencies.table_load_order(open_catalog(spark, source))


def migration_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group databases that are connected by cross-database references."""
    return dependencies.migration_groups(open_catalog(spark, source))
