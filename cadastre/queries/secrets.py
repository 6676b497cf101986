"""Artifact redaction and auditing for plaintext secrets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.operators import secrets
from cadastre.queries.common import delivering
from cadastre.sinks.scratch import materialize
from cadastre.sources.artifacts import load_artifacts, load_packages
from cadastre.sources.schemas import ARTIFACT_KEY

PATH_COLUMNS = ("origin", "path")


def redact_artifacts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write every artifact with the standard redaction rules applied, and count the replacements."""
    with delivering(spark, "redact_artifacts", source, output) as job_output:
        artifacts = secrets.redact_artifacts(
            load_artifacts(job_output.open_snapshot(source))
        )
        return job_output.table("artifacts", artifacts, PATH_COLUMNS)


def redact_packages_safely(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Redact and write every package, keeping its XML well-formed, and record those that fail to parse."""
    with delivering(spark, "redact_packages_safely", source, output) as job_output:
        packages = secrets.redact_packages_safely(
            load_packages(job_output.open_snapshot(source))
        )
        written_df = job_output.table("packages", packages, PATH_COLUMNS)
        job_output.warnings(
            "unparsed_packages",
            written_df.filter(F.col("elements").isNull()).select(*ARTIFACT_KEY),
        )
        return written_df.filter(F.col("elements").isNotNull())


def secret_exposure(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the locations of plaintext secrets, and return counts per instance and source type."""
    with delivering(spark, "secret_exposure", source, output) as job_output:
        scanned_df = materialize(
            secrets.scan_texts_for_secrets(job_output.open_snapshot(source))
        )
        job_output.table(
            "exposed_texts",
            scanned_df.filter("is_exposed").drop("is_exposed"),
            ["source", "location"],
        )
    return secrets.secret_exposure(scanned_df)
