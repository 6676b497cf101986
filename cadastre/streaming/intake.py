"""Append-only ingestion streams for package files and order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.redaction import redacted
from cadastre.functions.xml_documents import count_xml_elements
from cadastre.operators.secrets import fingerprint
from cadastre.operators.warehouse import audit_order_updates
from cadastre.sources.artifacts import (
    UNREADABLE,
    is_package,
    missing_text_reason,
    stored_files,
    with_text,
)
from cadastre.sources.schemas import ARTIFACT_KEY
from cadastre.streaming.base import AppendStream


class PackageIngestionStream(AppendStream):
    """Decodes, validates, redacts and stores each incoming file once.

    Files are deduplicated before parsing using Spark's state store, which holds one key per file across
    all instances and no file content. ``status`` is "unreadable", "empty", "other" (not a package),
    "malformed" or "parsed".
    """

    source_table = "package_files"
    schema = (
        "instance_id bigint, origin string, path string, fingerprint string, elements bigint, text string, "
        "status string"
    )
    split_by = "status"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        files_df = with_text(stored_files(stream_df))
        parse_status = (
            F.when(~is_package(), "other")
            .when(F.col("elements").isNull(), "malformed")
            .otherwise("parsed")
        )
        status = F.coalesce(missing_text_reason(), parse_status)
        return (
            files_df.withColumn(
                "elements", count_xml_elements(F.when(is_package(), F.col("text")))
            )
            .withColumn("text", redacted("text"))
            .select(
                *ARTIFACT_KEY,
                fingerprint("text").alias("fingerprint"),
                "elements",
                "text",
                status.alias("status"),
            )
        )

    def result(self) -> DataFrame:
        return self.appended().select(
            *ARTIFACT_KEY, "status", "fingerprint", "elements"
        )

    def artifacts(self) -> DataFrame:
        """Return the redacted copies of accepted files."""
        accepted_df = self.appended().filter(F.col("status").isin("parsed", "other"))
        return accepted_df.select(*ARTIFACT_KEY, "fingerprint", "text")

    def quarantine(self) -> DataFrame:
        """Return quarantined files with the rejection ``reason`` and their redacted text, if any."""
        rejected_df = self.appended().filter(
            F.col("status").isin(UNREADABLE, "malformed")
        )
        return rejected_df.select(
            *ARTIFACT_KEY, F.col("status").alias("reason"), "text"
        )


class OrderAuditStream(AppendStream):
    """A stateless stream that writes an audit log of order updates that set a status."""

    source_table = "staging_buffer"
    schema = (
        "buffer_id bigint, log_date timestamp_ntz, user_name string, action string, details string, "
        "raw_json string, is_broken boolean"
    )
    split_by = "is_broken"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return audit_order_updates(stream_df)

    def result(self) -> DataFrame:
        return self.appended().filter(~F.col("is_broken")).drop("raw_json", "is_broken")

    def broken_records(self) -> DataFrame:
        """The updates that were set aside because they are no JSON object."""
        return (
            self.appended()
            .filter("is_broken")
            .select("buffer_id", "log_date", "raw_json")
        )
