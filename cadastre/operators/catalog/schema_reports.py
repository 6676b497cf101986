"""Reports on the tables, keys, code and types of collected schemas.

Each report is a single query plan over all instances, with instance, database and schema as columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.numbers import pages_to_mb, two_places
from cadastre.functions.redaction import truncate_setting
from cadastre.functions.text import folded, is_one_of
from cadastre.operators.catalog.scope import (
    CHECK,
    FOREIGN_KEY,
    FUNCTIONS,
    SCHEMA_ID_COLUMNS,
    PROCEDURE,
    TRIGGER,
    VIEW,
    Catalog,
    filter_by_type,
)
from cadastre.sources.schemas import DATABASE_KEY, OBJECT_KEY, SCHEMA_KEY

TABLE_ID_COLUMNS = [*SCHEMA_ID_COLUMNS, "object_id", "table_name"]

# Alert for tables that change data capture cannot track because they have no primary key.
NO_PRIMARY_KEY_ALERT = "SIN PK - RIESGO CDC"

# The extended property class for objects and columns, and the property that stores their description.
OBJECT_OR_COLUMN = 1
DESCRIPTION_PROPERTY = "MS_Description"

# Object ids up to and including this value belong to system base tables.
LAST_SYSTEM_OBJECT_ID = 100


def is_heap_or_clustered_index() -> Column:
    """Check whether an index is the table's heap (id 0) or clustered index (id 1)."""
    return F.col("index_id").isin(0, 1)


def data_dictionary(catalog: Catalog) -> DataFrame:
    """Return every table column with its type, default and description, once per table partition.

    Types and descriptions are attached to each table row as arrays. The columns table, by far the largest input, is
    therefore scanned once and avoids a skewed join on type. With a bucketed snapshot it is not shuffled at all.
    """
    types = catalog.databases.select(
        *DATABASE_KEY,
        F.col("types.user_type_id").alias("type_ids"),
        F.col("types.name").alias("type_names"),
    )
    catalog_with_types = replace(
        catalog, candidate_schemas=catalog.candidate_schemas.join(types, DATABASE_KEY)
    )
    descriptions = F.filter(
        "properties",
        lambda prop: (prop["class"] == OBJECT_OR_COLUMN)
        & is_one_of(prop["name"], [DESCRIPTION_PROPERTY]),
    )
    tables = (
        catalog_with_types.tables(
            "create_date", "modify_date", "properties", "type_ids", "type_names"
        )
        .withColumn("properties", descriptions)
        .join(_table_partitions(catalog.snapshot.indexes), OBJECT_KEY, "left")
    )
    lookup_positions = {
        "type_place": F.array_position("type_ids", F.col("user_type_id")).cast("int")
        - 1,
        "description_place": F.array_position(
            "properties.minor_id", F.col("column_id")
        ).cast("int")
        - 1,
    }
    columns = catalog.snapshot.columns_with_defaults.join(
        tables, OBJECT_KEY
    ).withColumns(lookup_positions)
    return columns.filter(F.col("type_place") >= 0).select(
        *TABLE_ID_COLUMNS,
        "create_date",
        "modify_date",
        F.coalesce("partition_number", F.lit(0)).alias("partition_number"),
        "row_count",
        "column_id",
        F.col("name").alias("column_name"),
        F.get("type_names", F.col("type_place")).alias("data_type"),
        "max_length",
        "precision",
        "scale",
        "is_nullable",
        "is_identity",
        "default_value",
        F.get("properties.value", F.col("description_place")).alias(
            "column_description"
        ),
    )


def primary_keys(catalog: Catalog) -> DataFrame:
    """Return one row per primary key column, with its key ordinal as ``position``."""
    pk_columns = catalog.snapshot.indexes.filter("is_primary_key").select(
        *OBJECT_KEY, F.col("name").alias("pk_name"), F.inline("index_columns")
    )
    return catalog.with_owner(catalog.with_column_name(pk_columns)).select(
        *TABLE_ID_COLUMNS,
        "pk_name",
        "index_column_id",
        "column_name",
        F.col("key_ordinal").alias("position"),
    )


def tables_without_pk(catalog: Catalog) -> DataFrame:
    """Return tables without a primary key, once per partition. A unique index does not count as a primary key."""
    indexes = catalog.snapshot.indexes
    return (
        catalog.tables()
        .join(indexes.filter("is_primary_key"), OBJECT_KEY, "left_anti")
        .join(_table_partitions(indexes), OBJECT_KEY, "left")
        .select(
            *TABLE_ID_COLUMNS,
            F.coalesce("partition_number", F.lit(0)).alias("partition_number"),
            "row_count",
            F.lit(NO_PRIMARY_KEY_ALERT).alias("alert"),
        )
    )


def foreign_keys(catalog: Catalog) -> DataFrame:
    """Return one row per child/parent column pair of a foreign key. Only the child table must be in scope."""
    pairs = (
        filter_by_type(catalog.snapshot.objects, FOREIGN_KEY)
        .drop("schema_id")
        .select("*", F.inline("fk_columns"))
    )
    pairs = catalog.with_column_name(
        pairs, "referenced_object_id", "referenced_column_id", "parent_column"
    )
    pairs = catalog.with_object_name(
        pairs, "referenced_object_id", "parent_schema", "parent_table"
    )
    pairs = catalog.with_column_name(
        pairs, "parent_object_id", "parent_column_id", "fk_column"
    )
    return catalog.with_owner(pairs, "parent_object_id").select(
        *SCHEMA_ID_COLUMNS,
        F.col("table_name").alias("child_table"),
        "object_id",
        F.col("name").alias("fk_name"),
        F.col("constraint_column_id").alias("position"),
        "fk_column",
        "parent_schema",
        "parent_table",
        "parent_column",
        "delete_action",
        "update_action",
        "is_disabled",
    )


def index_definitions(catalog: Catalog) -> DataFrame:
    """Return every named index with its key columns and included columns as ordered, comma-separated lists."""

    def format_column_list(field: str) -> Column:
        names = F.col("entries")[field]
        return F.when(F.isnotnull(F.array_max(names)), F.array_join(names, ", ")).alias(
            field
        )

    # Build both lists from one array. An ordered ``listagg`` for each would buffer and sort every entry twice.
    column_filters = {
        "key_columns": ~F.col("is_included_column"),
        "included_columns": F.col("is_included_column"),
    }
    name_fields = (
        F.when(condition, F.col("column_name")).alias(field)
        for field, condition in column_filters.items()
    )
    column_struct = F.struct("key_ordinal", "index_column_id", *name_fields)

    index_fields = [
        "index_id",
        "index_name",
        "type_desc",
        "is_unique",
        "is_primary_key",
        "filter_definition",
    ]
    index_columns = (
        catalog.snapshot.indexes.withColumnRenamed("name", "index_name")
        .filter(
            F.col("index_name").isNotNull()
            & (F.col("object_id") > LAST_SYSTEM_OBJECT_ID)
        )
        .select(*OBJECT_KEY, *index_fields, F.inline_outer("index_columns"))
    )
    indexes = (
        catalog.with_column_name(index_columns, how="left")
        .groupBy(*OBJECT_KEY, *index_fields)
        .agg(F.sort_array(F.collect_list(column_struct)).alias("entries"))
    )
    return catalog.with_owner(indexes).select(
        *TABLE_ID_COLUMNS, *index_fields, *map(format_column_list, column_filters)
    )


def check_constraints(catalog: Catalog) -> DataFrame:
    """Return every check constraint with its table and definition. The definition is not evaluated."""
    return get_child_objects(catalog, CHECK).select(
        *SCHEMA_ID_COLUMNS,
        "table_name",
        "object_id",
        F.col("name").alias("constraint_name"),
        "definition",
        "is_disabled",
    )


def module_code(
    catalog: Catalog, types: Sequence[str] = (PROCEDURE, *FUNCTIONS, VIEW)
) -> DataFrame:
    """Return the full source code of procedures, functions and views. Encrypted definitions are null."""
    report_name = (
        F.when(is_one_of("type", [PROCEDURE]), "procedure_code")
        .when(is_one_of("type", [VIEW]), "view_code")
        .otherwise("function_code")
    )
    return catalog.objects(*types).select(
        *SCHEMA_ID_COLUMNS,
        "object_id",
        report_name.alias("report"),
        F.col("name").alias("object_name"),
        "type_desc",
        "create_date",
        "modify_date",
        "definition",
    )


def trigger_code(catalog: Catalog) -> DataFrame:
    """Return the full source code and state of every table trigger, listed under its table's schema."""
    triggers = get_child_objects(catalog, TRIGGER).filter(F.col("parent_object_id") > 0)
    return triggers.select(
        *SCHEMA_ID_COLUMNS,
        "table_name",
        "object_id",
        F.col("name").alias("trigger_name"),
        "is_disabled",
        "is_instead_of_trigger",
        "definition",
    )


def table_sizes(catalog: Catalog) -> DataFrame:
    """Return each table's reserved, used and data size in megabytes across all its indexes.

    The row count is part of the grain: partitions with equal counts are aggregated together, even across
    indexes, while different counts produce multiple rows per table. Do not sum ``row_count``.
    """
    sizes = {
        "total_mb": "total_pages",
        "used_mb": "used_pages",
        "data_mb": "data_pages",
    }
    return (
        catalog.snapshot.indexes.select(*OBJECT_KEY, F.inline("partitions"))
        .select(
            *OBJECT_KEY, F.col("rows").alias("row_count"), F.inline("allocation_units")
        )
        .groupBy(*OBJECT_KEY, "row_count")
        .agg(
            *(
                two_places(pages_to_mb(F.try_sum(pages))).alias(size)
                for size, pages in sizes.items()
            )
        )
        .join(catalog.tables(), OBJECT_KEY)
        .select(*TABLE_ID_COLUMNS, "row_count", *sizes)
    )


def extended_properties(catalog: Catalog) -> DataFrame:
    """Return descriptions and other extended properties of objects (``minor_id`` 0) and their columns."""
    properties = (
        catalog.objects()
        .select(
            *SCHEMA_ID_COLUMNS,
            "object_id",
            F.col("name").alias("object_name"),
            F.inline("properties"),
        )
        .filter(F.col("class") == OBJECT_OR_COLUMN)
    )
    return catalog.with_column_name(
        properties, id_column="minor_id", how="left"
    ).select(
        *SCHEMA_ID_COLUMNS,
        "object_id",
        "object_name",
        "minor_id",
        F.col("name").alias("property_name"),
        truncate_setting("value").alias("property_value"),
        F.when(F.col("minor_id") > 0, F.col("column_name")).alias("column_name"),
    )


def object_dependencies(catalog: Catalog) -> DataFrame:
    """Return each schema's distinct direct references, both inbound and outbound.

    A cross-schema reference appears under both schemas. Inbound references are matched by recorded schema name,
    regardless of the referenced server or database. Recorded names take precedence over names resolved by id.
    """
    dependencies = catalog.snapshot.dependencies
    lacks_name = (
        F.col("referenced_schema_name").isNull()
        | F.col("referenced_entity_name").isNull()
    )
    resolved = catalog.with_object_name(
        dependencies.filter(lacks_name),
        "referenced_id",
        "target_schema",
        "target_object",
    )
    references = resolved.unionByName(
        dependencies.filter(~lacks_name), allowMissingColumns=True
    )
    references = catalog.with_object_name(
        references, "referencing_id", "referencing_schema", "referencing_object"
    )

    endpoint_schemas = F.array_distinct(
        F.array(folded("referencing_schema"), folded("referenced_schema_name"))
    )
    schemas = catalog.schemas.withColumn("folded_schema", folded("schema_name"))
    return (
        references.withColumn("folded_schema", F.explode(endpoint_schemas))
        .join(schemas, [*DATABASE_KEY, "folded_schema"])
        .select(
            *SCHEMA_ID_COLUMNS,
            "referencing_schema",
            "referencing_object",
            "referencing_minor_id",
            F.coalesce("referenced_schema_name", "target_schema").alias(
                "referenced_schema"
            ),
            F.coalesce("referenced_entity_name", "target_object").alias(
                "referenced_object"
            ),
            "referenced_server_name",
            "referenced_database_name",
        )
        .distinct()
    )


def user_types(catalog: Catalog) -> DataFrame:
    """Return alias and table types with their base type name, which is null for table types."""
    return (
        catalog.databases.select(*DATABASE_KEY, F.inline("types"))
        .filter("is_user_defined")
        .join(catalog.schemas, SCHEMA_KEY)
        .join(
            catalog.type_names("system_type_id", "base_type"),
            [*DATABASE_KEY, "system_type_id"],
            "left",
        )
        .select(
            *SCHEMA_ID_COLUMNS,
            "user_type_id",
            F.col("name").alias("type_name"),
            "base_type",
            "max_length",
            "precision",
            "scale",
            "is_nullable",
            "is_table_type",
        )
    )


def get_child_objects(catalog: Catalog, child_type: str) -> DataFrame:
    """Return constraints or triggers whose parent is in scope, with the parent's schema and ``table_name``."""
    children = filter_by_type(catalog.snapshot.objects, child_type).drop("schema_id")
    return catalog.with_owner(children, "parent_object_id")


def _table_partitions(indexes: DataFrame) -> DataFrame:
    partitions = indexes.filter(is_heap_or_clustered_index()).select(
        *OBJECT_KEY,
        F.col("partitions.partition_number").alias("partition_number"),
        F.col("partitions.rows").alias("row_count"),
    )
    return partitions.select(
        *OBJECT_KEY, F.inline(F.arrays_zip("partition_number", "row_count"))
    )
