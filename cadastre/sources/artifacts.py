"""Load the estate's ETL files from all three stores into a single table of text artifacts.

An artifact is a file with non-empty text, identified by ``instance_id``, ``origin`` and ``path``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.decoding import decoded, has_text
from cadastre.functions.paths import SEPARATOR
from cadastre.functions.text import folded, empty_if_null
from cadastre.functions.xml_documents import parse_xml_elements
from cadastre.operators.skew import drop_sparse_duplicates
from cadastre.sources.archives import unpack_projects
from cadastre.sources.schemas import ARTIFACT_KEY
from cadastre.sources.snapshot import Snapshot

ORIGIN_CATALOG = "catalog"
ORIGIN_LEGACY = "legacy"
ORIGIN_DISK = "disk"

UNREADABLE = "unreadable"
EMPTY = "empty"


def is_package() -> Column:
    """Check whether an artifact's origin or extension marks it as a package. Legacy names have no extension."""
    return (F.col("origin") == ORIGIN_LEGACY) | folded("path").endswith(".dtsx")


def stored_files(package_files: DataFrame, origin: str | None = None) -> DataFrame:
    """Return the deduplicated files from disk and the legacy store, including those without content.

    Only duplicate files are shuffled. ``size_bytes`` and ``has_text`` are computed before the shuffle, so a plan
    that does not need the text shuffles no content. Also accepts a streaming DataFrame.
    """
    files = package_files.withColumnRenamed("store", "origin").withColumns(
        {
            "path": F.concat(empty_if_null("folder"), F.lit(SEPARATOR), "name"),
            "size_bytes": F.octet_length("content").cast("bigint"),
            "has_text": has_text("content"),
        }
    )
    if origin is not None:
        files = files.filter(F.col("origin") == origin)
    return (
        files.dropDuplicates(ARTIFACT_KEY)
        if files.isStreaming
        else drop_sparse_duplicates(files, ARTIFACT_KEY)
    )


def select_catalog_files(unpacked: DataFrame) -> DataFrame:
    """Select the deployed members of unpacked archives, with columns compatible with :func:`stored_files`."""
    members = unpacked.filter(F.col("status").isNull()).withColumnRenamed(
        "unpacked_bytes", "size_bytes"
    )
    members = members.select("instance_id", "path", "content", "size_bytes")
    return members.withColumns(
        {"origin": F.lit(ORIGIN_CATALOG), "has_text": has_text("content")}
    )


def with_text(files: DataFrame) -> DataFrame:
    """Return each file's key, stored ``size_bytes`` and unredacted ``text`` (null if it has no text)."""
    return files.select(
        *ARTIFACT_KEY,
        "size_bytes",
        F.when(F.col("has_text"), decoded("content")).alias("text"),
    )


def missing_text_reason() -> Column:
    """Return "unreadable" or "empty" for a file from :func:`with_text` that has no text, otherwise null."""
    return F.when(F.col("size_bytes").isNull(), UNREADABLE).when(
        F.col("text").isNull(), EMPTY
    )


def as_artifacts(files: DataFrame) -> DataFrame:
    return with_text(files.filter("has_text"))


def load_artifacts(snapshot: Snapshot) -> DataFrame:
    stored = stored_files(snapshot.package_files)
    deployed = select_catalog_files(unpack_projects(snapshot.projects))
    return as_artifacts(stored.select(*deployed.columns).unionByName(deployed))


def load_packages(snapshot: Snapshot) -> DataFrame:
    return load_artifacts(snapshot).filter(is_package())


def get_package_sizes(snapshot: Snapshot) -> DataFrame:
    """Return the key and ``size_bytes`` of every package, including deployed ones too large to fit in a row."""
    stored = stored_files(snapshot.package_files).filter("has_text")
    deployed = select_catalog_files(unpack_projects(snapshot.projects)).filter(
        F.isnull("content") | F.col("has_text")
    )
    columns = [*ARTIFACT_KEY, "size_bytes"]
    return stored.select(*columns).union(deployed.select(*columns)).filter(is_package())


def with_xml_elements(artifacts: DataFrame) -> DataFrame:
    """Add each package's parsed XML ``elements``. The column is null for other files and for parse failures."""
    return artifacts.withColumn(
        "elements", parse_xml_elements(F.when(is_package(), F.col("text")))
    )


def parsed_packages(snapshot: Snapshot) -> DataFrame:
    """Load the packages that parse successfully, with their ``text`` and ``elements``."""
    return with_xml_elements(load_packages(snapshot)).filter(
        F.col("elements").isNotNull()
    )
