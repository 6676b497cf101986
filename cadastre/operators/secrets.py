"""Redact tables and artifacts, and audit where plaintext secrets are stored."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadastre.functions.evaluation import let
from cadastre.functions.redaction import (
    SECRET_KEY_PATTERN,
    REDACTED,
    STANDARD_RULES,
    STRICT_RULES,
    RedactionRule,
    redacted,
)
from cadastre.functions.text import ColumnOrName
from cadastre.functions.xml_documents import tokenize_xml
from cadastre.operators.catalog.scope import MODULES, filter_by_type
from cadastre.operators.etl.jobs import job_steps
from cadastre.sources.artifacts import load_artifacts
from cadastre.sources.schemas import ARTIFACT_KEY
from cadastre.sources.snapshot import Snapshot

# Column metadata key that exempts already redacted text from the plain-text rules, which could corrupt it.
IS_REDACTED = "is_redacted"

XML_DECLARATION = '<?xml version="1.0" encoding="utf-8"?>\n'

# Characters that an XML parser would misinterpret or normalise if left unescaped.
TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#xD;"}
ATTRIBUTE_ESCAPES = TEXT_ESCAPES | {'"': "&quot;", "\n": "&#xA;", "\t": "&#x9;"}


def redact_columns(
    df: DataFrame,
    columns: Iterable[str],
    rules: tuple[RedactionRule, ...] = STANDARD_RULES,
) -> DataFrame:
    """Apply the redaction rules to the given string columns."""
    return df.withColumns({column: redacted(column, rules) for column in columns})


def unredacted_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns that are not marked as redacted."""
    string_fields = (
        field for field in df.schema if isinstance(field.dataType, StringType)
    )
    return [
        field.name for field in string_fields if not field.metadata.get(IS_REDACTED)
    ]


def fingerprint(redacted_text: ColumnOrName) -> Column:
    """Return the SHA-256 hash of redacted text, which identifies a file regardless of encoding or secrets."""
    return F.sha2(redacted_text, 256)


def redact_artifacts(artifacts: DataFrame) -> DataFrame:
    """Apply the standard rules to each artifact's ``text`` and count the replacements per rule.

    The rules are not XML-aware and can produce malformed XML; :func:`redact_packages_safely` avoids this.
    """
    for rule in STANDARD_RULES:
        redacted_text = F.when(F.col(rule.name) > 0, rule.apply("text")).otherwise(
            F.col("text")
        )
        artifacts = artifacts.withColumn(rule.name, rule.matches("text")).withColumn(
            "text", redacted_text
        )
    return artifacts.select(
        *ARTIFACT_KEY, "text", *(rule.name for rule in STANDARD_RULES)
    )


def redact_packages_safely(packages: DataFrame) -> DataFrame:
    """Redact each package's values, text nodes and comments individually, keeping its ``xml`` well-formed.

    If an attribute's name indicates a secret, its entire value is redacted. ``xml``, ``elements`` and
    ``changed_attributes`` are null for a package that fails to parse.
    """

    def rewrite_token(token: Column) -> Column:
        return let(
            _redact_xml_token(token),
            lambda value: F.struct(
                _serialize_xml_token(token, value).alias("xml"),
                ((token["kind"] == "attribute") & (value != token["value"])).alias(
                    "changed"
                ),
            ),
        )

    def count_true(flags: Column) -> Column:
        return F.array_size(F.array_remove(flags, False)).cast("bigint")

    xml = F.concat(F.lit(XML_DECLARATION), F.array_join("rewritten.xml", ""))
    return (
        packages.select(*ARTIFACT_KEY, tokenize_xml("text").alias("pieces"))
        .withColumn("rewritten", F.transform("pieces", rewrite_token))
        .select(
            *ARTIFACT_KEY,
            xml.alias("xml", metadata={IS_REDACTED: True}),
            count_true(
                F.transform("pieces.kind", lambda kind: kind == "element")
            ).alias("elements"),
            count_true(F.col("rewritten.changed")).alias("changed_attributes"),
        )
    )


def scan_texts_for_secrets(snapshot: Snapshot) -> DataFrame:
    """Return the location of each text that could contain a secret, and whether redaction would change it.

    Scans module source, job commands, settings not flagged as sensitive, and artifacts.
    The text itself is excluded from the result.
    """

    def select_texts(
        source: str, df: DataFrame, text_column: str, *location_columns: str
    ) -> DataFrame:
        # Artifacts always have text, and a null check would decode them twice.
        non_null = (
            df if source == "artifact" else df.filter(F.col(text_column).isNotNull())
        )
        return non_null.select(
            "instance_id",
            F.lit(source).alias("source"),
            F.to_json(F.struct(*location_columns)).alias("location"),
            F.col(text_column).alias("text"),
        )

    not_sensitive = ~F.col("sensitive").eqNullSafe(True)
    environments = snapshot.instances.select("instance_id", F.inline("environments"))
    variables = environments.withColumnRenamed("name", "environment").select(
        "*", F.inline("variables")
    )
    parameters = snapshot.projects.select(
        "instance_id", "project_id", F.inline("parameters")
    )
    sources = (
        select_texts(
            "module",
            filter_by_type(snapshot.objects, *MODULES),
            "definition",
            "database_id",
            "object_id",
            "name",
        ),
        select_texts(
            "job_step", job_steps(snapshot.jobs), "command", "job_id", "step_id"
        ),
        select_texts(
            "variable",
            variables.filter(not_sensitive),
            "value",
            "folder_name",
            "environment",
            "name",
        ),
        select_texts(
            "parameter",
            parameters.filter(not_sensitive),
            "design_default_value",
            "project_id",
            "parameter_name",
        ),
        select_texts("artifact", load_artifacts(snapshot), "text", "origin", "path"),
    )
    all_texts = reduce(DataFrame.unionByName, sources)
    return all_texts.withColumn("is_exposed", redacted("text") != F.col("text")).drop(
        "text"
    )


def secret_exposure(scan_results: DataFrame) -> DataFrame:
    """Count total and exposed texts per instance and source in the output of :func:`scan_texts_for_secrets`."""
    return scan_results.groupBy("instance_id", "source").agg(
        F.count("*").alias("texts"), F.count_if("is_exposed").alias("exposed_texts")
    )


def _redact_xml_token(token: Column) -> Column:
    is_structural = token["kind"].isin("element", "markup") | token["name"].rlike(
        r"\Axmlns(:|\z)"
    )
    return (
        F.when(is_structural, token["value"])
        .when(token["name"].rlike(rf"(?i)(?:{SECRET_KEY_PATTERN})\z"), REDACTED)
        .when(token["value"].contains("="), redacted(token["value"], STRICT_RULES))
        .otherwise(token["value"])
    )


def _serialize_xml_token(token: Column, value: Column) -> Column:
    def escape_value(escapes: dict[str, str]) -> Column:
        return reduce(
            lambda text, pair: F.replace(text, *map(F.lit, pair)),
            escapes.items(),
            value,
        )

    def wrap(prefix: Column | str, content: Column, suffix: str) -> Column:
        return F.concat(F.lit(prefix), content, F.lit(suffix))

    kind = token["kind"]
    return (
        F.when(kind.isin("element", "markup"), value)
        .when(
            kind == "attribute",
            wrap(wrap(" ", token["name"], '="'), escape_value(ATTRIBUTE_ESCAPES), '"'),
        )
        .when(kind == "comment", wrap("<!--", value, "-->"))
        .when(
            (kind == "cdata") & ~value.rlike(r"\r|\]\]>"),
            wrap("<![CDATA[", value, "]]>"),
        )
        .otherwise(escape_value(TEXT_ESCAPES))
    )
