"""Detect duplicate packages and cluster structurally similar packages into families."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.evaluation import evaluate_once
from cadastre.functions.redaction import redacted
from cadastre.operators.packages import mining
from cadastre.operators.secrets import fingerprint
from cadastre.operators.skew import join_aggregate
from cadastre.sinks.scratch import materialize
from cadastre.sources.schemas import ARTIFACT_KEY

# Features a migration template must support, as (name, field, regex). The field selects whether the
# regex is matched against a package's classes, statements or file names. A package's features are
# encoded as a bitmask in the ``profile`` column.
FEATURES = (
    ("reads a database", "classes", "(OLEDB|ADONET|ODBC)Source"),
    ("reads files", "classes", "(FlatFile|Excel|XML)Source|BulkInsert"),
    ("writes a database", "classes", "(OLEDB|ADONET|ODBC|Sql)Dest|BulkInsert"),
    ("writes files", "classes", "(FlatFile|Excel)Dest"),
    ("derives columns", "classes", "DerivedColumn|DataConversion"),
    ("splits rows", "classes", "ConditionalSplit"),
    ("combines inputs", "classes", "Lookup|Merge|UnionAll"),
    ("sorts or aggregates", "classes", "Sort|Aggregate|Pivot"),
    ("scripts rows", "classes", "ScriptComp"),
    ("loops", "classes", "ForEachLoop|ForLoop|RecordsetDest"),
    ("calls packages or programs", "classes", "ExecutePackage|ExecuteProcess"),
    ("moves files or mail", "classes", "FileSystemTask|FtpTask|SendMail"),
    ("queries in SQL", "statements", r"\bSELECT\b"),
    ("changes rows in SQL", "statements", r"\b(INSERT|UPDATE|DELETE|MERGE|TRUNCATE)\b"),
    ("changes schemas", "statements", r"\b(CREATE|ALTER|DROP)\b"),
    ("calls procedures", "statements", r"\bEXEC(UTE)?\b"),
    ("runs C#", "file_names", r"\.cs$"),
    ("runs Visual Basic", "file_names", r"\.vb$"),
)

# Number of unmatched bitmasks to consider as templates per batch, most frequent first.
TEMPLATE_CANDIDATES = 4096


def duplicate_packages(packages: DataFrame) -> DataFrame:
    """Return packages with identical redacted text, ignoring differences in encoding and secrets.

    Duplicates are counted without generating pairs. ``is_first`` marks the one with the smallest key.
    """
    fingerprints = materialize(
        packages.select(
            *ARTIFACT_KEY, fingerprint(redacted("text")).alias("fingerprint")
        )
    )
    groups = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("copies"),
        F.count_distinct("instance_id").alias("instances"),
        F.min(F.struct(*ARTIFACT_KEY)).alias("first"),
    )
    return join_aggregate(
        fingerprints, groups.filter(F.col("copies") > 1), ["fingerprint"]
    ).select(
        *fingerprints.columns,
        "copies",
        "instances",
        (F.col("first") == F.struct(*ARTIFACT_KEY)).alias("is_first"),
    )


def package_families(packages: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Assign each parsed package to the family with the most similar template.

    Similarity is the Jaccard index over features: the types of tasks, components, statements and
    scripts. The most frequent bitmasks are greedily selected as templates until every package matches
    one with at least ``min_similarity``. Unlike single-linkage clustering, this cannot chain dissimilar
    packages. ``family_id`` is the template's bitmask, and ``is_template`` marks one package that has it.
    """
    package_bitmasks = materialize(_with_feature_bitmask(packages))
    bitmask_counts = materialize(
        package_bitmasks.groupBy("profile").agg(F.count("*").alias("packages"))
    )

    # Templates are mutually dissimilar, so their count is bounded by the feature set, not the data size.
    templates: list[int] = []
    while True:
        unmatched = bitmask_counts.filter(
            ~(_nearest_template(templates)["similarity"] >= min_similarity).eqNullSafe(
                True
            )
        )
        candidates = unmatched.orderBy(F.desc("packages"), "profile").take(
            TEMPLATE_CANDIDATES
        )
        templates += _select_dissimilar_bitmasks(
            (row.profile for row in candidates), min_similarity
        )
        if len(candidates) < TEMPLATE_CANDIDATES:
            break

    assignments = bitmask_counts.select(
        "profile", "packages", F.inline(F.array(_nearest_template(templates)))
    )
    members = materialize(
        package_bitmasks.join(assignments.drop("packages"), "profile")
    )
    template_key = F.when(
        F.col("profile") == F.col("family_id"), F.struct(*ARTIFACT_KEY)
    )
    families = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"), F.min(template_key).alias("template")
    )
    return join_aggregate(members, families, ["family_id"]).select(
        *ARTIFACT_KEY,
        "family_id",
        "family_size",
        (F.col("template") == F.struct(*ARTIFACT_KEY)).alias("is_template"),
        "similarity",
        _feature_names(F.col("family_id")).alias("family_traits"),
        _feature_names(F.col("profile").bitwiseAND(F.bitwise_not("family_id"))).alias(
            "extra_traits"
        ),
    )


def _with_feature_bitmask(packages: DataFrame) -> DataFrame:
    """Compute each package's feature bitmask, ignoring attribute prefixes so all designer versions are comparable."""

    def get_attribute_values(name_pattern: str) -> Column:
        matching = F.filter(
            "attributes",
            lambda entry: entry["key"].rlike(rf"(?:\A|:)(?:{name_pattern})\z"),
        )
        return F.array_distinct(matching["value"])

    attributes = F.flatten(F.transform("elements.attributes", F.map_entries))
    values_by_field = {
        "classes": get_attribute_values("CreationName|ExecutableType|componentClassID"),
        "statements": F.concat(
            get_attribute_values("SqlStatementSource|SqlCommand"),
            mining.cdata_sql()["sql"],
        ),
        "file_names": get_attribute_values("FileName|Name"),
    }
    texts = F.struct(
        *(
            F.array_join(values, "\n").alias(field)
            for field, values in values_by_field.items()
        )
    )
    feature_flags = [
        F.col("texts")[field].rlike(f"(?im){pattern}").cast("bigint")
        for _, field, pattern in FEATURES
    ]
    bitmask = sum(F.shiftleft(flag, bit) for bit, flag in enumerate(feature_flags))
    return (
        packages.withColumn("attributes", evaluate_once(attributes))
        .withColumn("texts", evaluate_once(texts))
        .select(*ARTIFACT_KEY, bitmask.alias("profile"))
    )


def _nearest_template(templates: list[int]) -> Column:
    """Return the ``similarity`` and ``family_id`` of the template most similar to the row's bitmask."""

    def score_template(template: Column) -> Column:
        intersection_size = F.bit_count(template.bitwiseAND(F.col("profile")))
        union_size = F.bit_count(template.bitwiseOR(F.col("profile")))
        similarity = F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))
        return F.struct(similarity.alias("similarity"), template.alias("family_id"))

    return F.array_max(
        F.transform(F.lit(templates).cast("array<bigint>"), score_template)
    )


def _select_dissimilar_bitmasks(
    bitmasks: Iterable[int], min_similarity: float
) -> list[int]:
    """Greedily select bitmasks whose Jaccard similarity to every earlier selection is below ``min_similarity``."""
    selected: list[int] = []
    for bitmask in bitmasks:
        if all(
            (bitmask & other).bit_count() / (bitmask | other).bit_count()
            < min_similarity
            for other in selected
        ):
            selected.append(bitmask)
    return selected


def _feature_names(bitmask: Column) -> Column:
    names = F.lit([name for name, _, _ in FEATURES])
    return F.array_join(
        F.filter(names, lambda _, bit: F.bit_get(bitmask, bit) == 1), ", "
    )
