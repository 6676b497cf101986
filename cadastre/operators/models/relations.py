"""Suggest foreign keys based on the naming patterns of declared ones.

A column is a *candidate* for a table when any token n-gram in its name matches one of the table's
aliases: ``ShipToCustomerId`` matches ``Customers`` with the pattern ``shipto*id``. Matching uses an
equi-join, which avoids a cross join of columns and tables. A candidate's score is the fraction of
candidates with the same features that are declared foreign keys on *other* instances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastre.functions.evaluation import evaluate_once
from cadastre.operators.catalog.scope import FOREIGN_KEY, Catalog, filter_by_type
from cadastre.operators.skew import (
    MAY_MATCH,
    join_aggregate,
    with_bloom_filter_flag,
    ensure_min_partitions,
)
from cadastre.sinks.scratch import materialize
from cadastre.sources.schemas import COLUMN_KEY, DATABASE_KEY, OBJECT_KEY

WORD_PATTERN = r"\p{Lu}+(?!\p{Ll})|\p{Lu}?[\p{L}&&[^\p{Lu}]]+|\d+"

# A version suffix such as _2024 or _v2 identifies a group of tables that reference each other.
VERSION_SUFFIX_PATTERN = r"_[^_]*\d[^_]*\z"

# Scopes to search for a referenced table, narrowest first: the column's table, schema and database.
SCOPE_COLUMNS = ["object_id", "schema_id", "database_id"]

# Prior scores for key-like and other naming patterns, and the prior's weight as a candidate count.
KEY_PATTERN = r"\*(?:id|key|ref|fk)#?\z|\A(?:id|fk)\*"
PRIOR_KEY_SCORE = 0.5
PRIOR_NON_KEY_SCORE = 0.02
PRIOR_CANDIDATE_COUNT = 2

FEATURES = [
    "distance",
    "handle_kind",
    "pattern",
    "is_ambiguous",
    "is_same_type",
    "is_own_key",
    "is_same_edition",
]
LINK_KEY = [*COLUMN_KEY, "referenced_object_id"]


def suggest_foreign_keys(catalog: Catalog, min_score: float = 0.25) -> DataFrame:
    """Return the best matching table and a ``score`` from 0 to 1 for each likely foreign key column.

    Only tables with a single-column primary key are suggested. Rows where ``is_declared`` is false
    are new suggestions. An instance's own foreign keys are held out of its scores, so the declared
    rows measure how well the model would perform on an instance with no declared foreign keys.
    """
    tables = materialize(_table_features(catalog))
    declared_keys = (
        filter_by_type(catalog.snapshot.objects, FOREIGN_KEY)
        .filter(F.array_size("fk_columns") == 1)
        .select(
            *DATABASE_KEY,
            "parent_object_id",
            F.get("fk_columns.parent_column_id", 0),
            "referenced_object_id",
        )
        .toDF(*LINK_KEY)
        .distinct()
    )
    candidates = materialize(
        _generate_candidates(catalog.snapshot.columns, tables)
        .join(declared_keys.withColumn("is_declared", F.lit(True)), LINK_KEY, "left")
        .fillna(False, ["is_declared"])
    )
    return (
        join_aggregate(
            candidates,
            _compute_scores(candidates).filter(F.col("score") >= min_score),
            ["instance_id", *FEATURES],
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            F.max(
                F.struct(
                    "score", -F.col("distance"), "referenced_object_id", "is_declared"
                )
            ).alias("best")
        )
        .select(
            *COLUMN_KEY, "best.referenced_object_id", "best.score", "best.is_declared"
        )
    )


def _compute_scores(candidates: DataFrame) -> DataFrame:
    """Score each instance's feature combinations by their smoothed declared-key rate on all other instances."""
    count_exprs = F.count("*").alias("seen"), F.count_if("is_declared").alias("hits")
    instance_counts = candidates.groupBy("instance_id", *FEATURES).agg(*count_exprs)
    global_counts = instance_counts.groupBy(*FEATURES).agg(
        F.sum("seen").alias("all_seen"), F.sum("hits").alias("all_hits")
    )
    candidate_count = F.col("all_seen") - F.col("seen")
    declared_count = F.col("all_hits") - F.col("hits")

    looks_like_key = F.col("pattern").rlike(KEY_PATTERN) & ~(
        (F.col("distance") == 0) & F.col("is_own_key")
    )
    prior = F.when(looks_like_key, PRIOR_KEY_SCORE).otherwise(PRIOR_NON_KEY_SCORE)
    score = (declared_count + PRIOR_CANDIDATE_COUNT * prior) / (
        candidate_count + PRIOR_CANDIDATE_COUNT
    )
    return join_aggregate(instance_counts, global_counts, FEATURES).select(
        "instance_id", *FEATURES, score.alias("score")
    )


def _tokenize_name(name: Column) -> Column:
    return F.split(
        F.lower(F.array_join(F.regexp_extract_all(name, F.lit(WORD_PATTERN), 0), " ")),
        " ",
    )


def _table_features(catalog: Catalog) -> DataFrame:
    """Return in-scope tables with name tokens (``words``), version suffix (``edition``) and any single-column primary key."""
    primary_keys = (
        catalog.snapshot.indexes.filter(
            F.col("is_primary_key") & (F.array_size("index_columns") == 1)
        )
        .select(*OBJECT_KEY, F.get("index_columns.column_id", 0).alias("column_id"))
        .join(catalog.snapshot.columns, COLUMN_KEY, "left")
        .select(
            *OBJECT_KEY,
            F.col("column_id").alias("key_column_id"),
            F.col("user_type_id").alias("key_type_id"),
        )
    )
    tables = catalog.tables("schema_id").select(
        *OBJECT_KEY,
        F.array(*SCOPE_COLUMNS).alias("places"),
        _tokenize_name(
            F.regexp_replace("table_name", VERSION_SUFFIX_PATTERN, "")
        ).alias("words"),
        F.lower(F.regexp_extract("table_name", VERSION_SUFFIX_PATTERN, 0)).alias(
            "edition"
        ),
    )
    return tables.join(primary_keys, OBJECT_KEY, "left")


def _table_aliases(tables: DataFrame) -> DataFrame:
    """Return the aliases of keyed tables per scope (``place``), with each table's scope IDs (``target_places``).

    Thousands of tables can share an alias, so joining them all to every matching column would be
    quadratic. Tables with identical features get the same score, so only the first and last of each
    group are kept. If any table in the group is outside a column's table or schema, one of these two is.
    """
    name = F.array_join("words", "")
    ranked_aliases = F.array(
        name,
        F.regexp_replace(
            F.regexp_replace(name, r"ies\z", "y"), r"(?<=ss|x|ch|sh)es\z|(?<!s)s\z", ""
        ),
        F.array_join(
            F.filter("words", lambda _, index: index < F.array_size("words") - 1), ""
        ),
        F.get("words", 0),
    )
    lookup_key = [*DATABASE_KEY, "target_edition", "handle", "distance", "place"]
    table_path = F.reverse("places")
    alias_window = Window.partitionBy(*lookup_key)
    return (
        tables.filter(F.col("key_column_id").isNotNull())
        .select("*", F.posexplode(ranked_aliases).alias("handle_kind", "handle"))
        .filter(
            (F.col("handle") != "")
            & (
                F.array_position(ranked_aliases, F.col("handle"))
                == F.col("handle_kind") + 1
            )
        )
        .select(
            "*",
            F.posexplode("places").alias("distance", "place"),
            F.col("edition").alias("target_edition"),
        )
        .groupBy(*lookup_key, "handle_kind", "key_type_id")
        .agg(
            F.count("*").alias("tables"),
            F.array_distinct(F.array(F.min(table_path), F.max(table_path))).alias(
                "listed"
            ),
        )
        .withColumn("is_ambiguous", F.sum("tables").over(alias_window) > 1)
        .withColumn("target_places", F.explode(F.transform("listed", F.reverse)))
        .drop("tables", "listed")
    )


def _generate_candidates(columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Match columns to candidate tables by name and compute the features of each pair."""

    def concat_tokens(start: Column, end: Column) -> Column:
        return F.array_join(F.slice("words", start + 1, end - start), "")

    token_count = F.array_size("words")
    start = F.col("start")
    end = F.col("end")
    aliases = materialize(_table_aliases(tables))
    ngrams = (
        ensure_min_partitions(columns)
        .withColumn("words", evaluate_once(_tokenize_name(F.col("name"))))
        .withColumn("start", F.explode(F.sequence(F.lit(0), token_count - 1)))
        .withColumn("end", F.explode(F.sequence(start + 1, token_count)))
        .withColumn("handle", concat_tokens(start, end))
    )
    nearest_shared_scope = (
        F.array_position(
            F.zip_with("places", "target_places", lambda left, right: left == right),
            True,
        )
        - 1
    )
    return (
        with_bloom_filter_flag(ngrams, aliases, [*DATABASE_KEY, "handle"])
        .filter(MAY_MATCH)
        .withColumn(
            "pattern",
            F.regexp_replace(
                F.concat_ws(
                    "*", concat_tokens(F.lit(0), start), concat_tokens(end, token_count)
                ),
                r"\d+",
                "#",
            ),
        )
        .join(
            tables.select(*OBJECT_KEY, "places", "edition", "key_column_id"), OBJECT_KEY
        )
        .withColumn(
            "target_edition", F.explode(F.array_distinct(F.array("edition", F.lit(""))))
        )
        .select("*", F.posexplode("places").alias("distance", "place"))
        .join(aliases, [*DATABASE_KEY, "target_edition", "handle", "distance", "place"])
        .filter(F.col("distance") == nearest_shared_scope)
        .withColumns(
            {
                "referenced_object_id": F.col("target_places")[0],
                "is_same_type": F.col("user_type_id").eqNullSafe(F.col("key_type_id")),
                "is_own_key": F.col("column_id").eqNullSafe(F.col("key_column_id")),
                "is_same_edition": F.col("edition") == F.col("target_edition"),
            }
        )
        .select(*LINK_KEY, *FEATURES)
    )
