"""Migration assessments that identify risks, gaps and differences in the catalogs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.evaluation import evaluate_once
from cadastre.functions.numbers import array_sum
from cadastre.functions.text import folded
from cadastre.operators.catalog.schema_reports import (
    get_child_objects,
    is_heap_or_clustered_index,
)
from cadastre.operators.catalog.scope import (
    FOREIGN_KEY,
    DATABASE_ID_COLUMNS,
    MODULES,
    Catalog,
    filter_by_type,
)
from cadastre.operators.similarity import find_similar_pairs
from cadastre.operators.skew import join_aggregate, salted_join
from cadastre.sinks.scratch import materialize
from cadastre.sources.schemas import DATABASE_KEY, OBJECT_KEY

SHINGLE_WORDS = 3


def cdc_readiness(catalog: Catalog) -> DataFrame:
    """Count, per database, the tables and rows that change data capture cannot track by primary key.

    A table has a *substitute* key if an unfiltered unique index could identify its rows instead.
    """
    table_stats = catalog.snapshot.indexes.groupBy(*OBJECT_KEY).agg(
        F.bool_or("is_primary_key").alias("has_key"),
        F.bool_or(F.col("is_unique") & F.col("filter_definition").isNull()).alias(
            "has_substitute"
        ),
        _table_row_count().alias("rows"),
    )
    lacks_pk = ~F.col("has_key").eqNullSafe(True)
    metrics = {
        "tables": F.count("*"),
        "tables_without_pk": F.count_if(lacks_pk),
        "tables_with_substitute": F.count_if(lacks_pk & F.col("has_substitute")),
        "total_rows": F.sum("rows"),
        "rows_at_risk": F.sum(F.when(lacks_pk, F.col("rows"))),
    }
    database_stats = (
        catalog.tables()
        .join(table_stats, OBJECT_KEY, "left")
        .groupBy(*DATABASE_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        catalog.databases.select(*DATABASE_ID_COLUMNS)
        .join(database_stats, DATABASE_KEY, "left")
        .fillna(0, list(metrics))
        .withColumn("risk_share", F.try_divide("rows_at_risk", "total_rows"))
    )


def unindexed_foreign_keys(catalog: Catalog) -> DataFrame:
    """Find foreign keys whose columns, in any order, are not a prefix of an unfiltered index on the child table."""
    indexes = catalog.snapshot.indexes.withColumnRenamed(
        "object_id", "parent_object_id"
    )
    child_key = [*DATABASE_KEY, "parent_object_id"]
    foreign_keys = (
        get_child_objects(catalog, FOREIGN_KEY)
        .withColumn("column_ids", F.sort_array("fk_columns.parent_column_id"))
        .withColumn("key_columns", F.array_size("column_ids"))
        .filter(F.col("key_columns") > 0)
    )
    # Explode to one row per index and prefix length so that prefix matching becomes an equi-join.
    prefix = F.filter(
        "index_columns",
        lambda column: column["key_ordinal"].between(1, F.col("key_columns")),
    )
    index_prefixes = (
        indexes.filter(
            F.col("filter_definition").isNull() & (F.array_size("index_columns") > 0)
        )
        .withColumn(
            "key_columns",
            F.explode(F.sequence(F.lit(1), F.array_size("index_columns"))),
        )
        .select(
            *child_key,
            "key_columns",
            F.sort_array(prefix["column_id"]).alias("column_ids"),
        )
    )
    row_counts = (
        indexes.filter(is_heap_or_clustered_index())
        .groupBy(*child_key)
        .agg(_table_row_count().alias("child_rows"))
    )
    unindexed = foreign_keys.join(
        index_prefixes, [*child_key, "key_columns", "column_ids"], "left_anti"
    )
    return join_aggregate(unindexed, row_counts, child_key, "left").select(
        *OBJECT_KEY,
        F.col("name").alias("fk_name"),
        "schema_name",
        F.col("table_name").alias("child_table"),
        "key_columns",
        "child_rows",
    )


def schema_drift(catalog: Catalog) -> DataFrame:
    """Find added, missing and changed columns across copies of a table.

    Tables with the same case-folded database, schema and table names are copies. Each copy is compared
    with one baseline, the copy with the lowest ids, so the cost is linear in the number of copies.
    """
    name_columns = ["database_name", "schema_name", "table_name"]
    tables = catalog.tables().select(
        *OBJECT_KEY, *(folded(name).alias(name) for name in name_columns)
    )
    baselines = (
        tables.groupBy(*name_columns)
        .agg(
            F.min(F.struct(*OBJECT_KEY)).alias("baseline"), F.count("*").alias("copies")
        )
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    copies = materialize(join_aggregate(tables, baselines, name_columns))
    is_baseline = F.col("baseline") == F.struct(*OBJECT_KEY)
    non_baseline_copies = copies.filter(~is_baseline)

    def get_column_definitions(
        table_copies: DataFrame, definition_alias: str
    ) -> DataFrame:
        definition = F.struct(
            "max_length",
            "precision",
            "scale",
            "is_nullable",
            folded("data_type").alias("type"),
        )
        return (
            catalog.snapshot.columns.join(table_copies, OBJECT_KEY)
            .join(catalog.type_names(), [*DATABASE_KEY, "user_type_id"], "left")
            .select(
                *copies.columns,
                folded("name").alias("column_name"),
                definition.alias(definition_alias),
            )
        )

    expected = get_column_definitions(copies.filter(is_baseline), "wanted").select(
        "baseline", "column_name", "wanted"
    )
    compared = get_column_definitions(non_baseline_copies, "found").join(
        salted_join(non_baseline_copies, expected, ["baseline"]),
        [*copies.columns, "column_name"],
        "full",
    )
    change_type = (
        F.when(F.col("wanted").isNull(), "added")
        .when(F.col("found").isNull(), "missing")
        .otherwise("changed")
    )
    return compared.filter(~F.col("found").eqNullSafe(F.col("wanted"))).select(
        *OBJECT_KEY,
        *name_columns,
        "column_name",
        F.col("baseline.instance_id").alias("baseline_instance_id"),
        change_type.alias("change"),
    )


def common_column_names(
    columns: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return case-folded names used by at least ``min_share`` of all columns, with usage and database counts.

    Both counts are exact. A two-stage aggregation is cheaper than maintaining a sketch for each name
    in the long tail.
    """
    total_columns = columns.agg(F.count("*")).scalar()
    return (
        columns.groupBy(folded("name").alias("column_name"), *DATABASE_KEY)
        .count()
        .groupBy("column_name")
        .agg(F.sum("count").alias("uses"), F.count("*").alias("databases"))
        .filter(
            F.col("uses") * min_share.denominator >= total_columns * min_share.numerator
        )
    )


def near_duplicate_modules(
    objects: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find pairs of near-duplicate module definitions across all instances.

    Modules are deduplicated by normalized text and identified by its SHA-256 hash. Similarity is
    the Jaccard index of two texts' three-word shingles. No qualifying pair is missed.
    """
    # Tokens are ASCII. Lowercase last, because some non-ASCII letters have an ASCII lowercase form.
    normalized_text = F.lower(F.trim(F.regexp_replace("definition", r"\W+", " ")))
    distinct_texts = (
        filter_by_type(objects, *MODULES)
        .filter(F.col("definition").isNotNull())
        .select(evaluate_once(normalized_text).alias("words"))
        .groupBy("words")
        .agg(F.count("*").alias("modules"))
    )
    shingle_pattern = rf"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{SHINGLE_WORDS - 1}}}))"
    shingle_sets = distinct_texts.select(
        F.struct(F.sha2("words", 256).alias("fingerprint"), "modules").alias("item"),
        F.array_distinct(F.regexp_extract_all("words", F.lit(shingle_pattern))).alias(
            "members"
        ),
    )
    return find_similar_pairs(shingle_sets, threshold).select(
        F.col("item_a.fingerprint").alias("fingerprint_a"),
        F.col("item_b.fingerprint").alias("fingerprint_b"),
        "similarity",
        F.col("item_a.modules").alias("modules_a"),
        F.col("item_b.modules").alias("modules_b"),
    )


def _table_row_count() -> Column:
    """Aggregate a table's indexes into its row count, or null if it has no partitions."""
    return F.sum(
        F.when(is_heap_or_clustered_index(), array_sum(F.col("partitions.rows")))
    )
