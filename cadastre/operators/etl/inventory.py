"""Inventory and configuration of the ETL catalog and the legacy package store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.paths import legacy_file_name
from cadastre.functions.redaction import mask_if_sensitive
from cadastre.functions.text import is_one_of
from cadastre.sources.archives import EXPORTED, STATUS_COLUMNS, with_archive_status
from cadastre.sources.artifacts import ORIGIN_LEGACY, stored_files
from cadastre.sources.schemas import PROJECT_KEY
from cadastre.sources.snapshot import Snapshot

# The database that holds the ETL catalog, and the catalog's code for project-level parameters.
CATALOG_DATABASE = "SSISDB"
PROJECT_LEVEL = 20

PROJECT_ID_COLUMNS = [*PROJECT_KEY, "folder_name", "project_name"]


def etl_presence(snapshot: Snapshot) -> DataFrame:
    """Report whether each instance has an ETL catalog, along with its legacy package count."""
    catalogs = snapshot.databases.filter(is_one_of("name", [CATALOG_DATABASE]))
    legacy_counts = (
        stored_files(snapshot.package_files, ORIGIN_LEGACY)
        .groupBy("instance_id")
        .count()
    )
    return (
        snapshot.instances.select("instance_id")
        .join(catalogs.select("instance_id", "database_id"), "instance_id", "left")
        .join(legacy_counts, "instance_id", "left")
        .select(
            "instance_id",
            F.col("database_id").isNotNull().alias("has_etl_catalog"),
            F.coalesce("count", F.lit(0)).alias("legacy_package_count"),
        )
    )


def environment_variables(instances: DataFrame) -> DataFrame:
    """Return the variables of every environment, with sensitive values masked."""
    return (
        instances.select("instance_id", F.inline("environments"))
        .select(
            "instance_id",
            "folder_name",
            F.col("name").alias("environment_name"),
            F.inline("variables"),
        )
        .select(
            "instance_id",
            "folder_name",
            "environment_name",
            F.col("name").alias("variable_name"),
            F.col("type").alias("data_type"),
            mask_if_sensitive("value", "sensitive").alias("value"),
            "description",
        )
    )


def project_parameters(projects: DataFrame) -> DataFrame:
    """Return the project-level parameters, with sensitive defaults masked."""
    return (
        _with_project_name(projects)
        .select(*PROJECT_ID_COLUMNS, F.inline("parameters"))
        .filter(F.col("object_type") == PROJECT_LEVEL)
        .select(
            *PROJECT_ID_COLUMNS,
            "parameter_name",
            "data_type",
            mask_if_sensitive("design_default_value", "sensitive").alias(
                "default_value"
            ),
            "description",
            "required",
        )
    )


def package_inventory(projects: DataFrame) -> DataFrame:
    """Return every package in the catalog, with its project's deployment details."""
    return _with_project_name(projects).select(
        *PROJECT_ID_COLUMNS,
        F.explode("packages.name").alias("package_name"),
        "deployed_by_name",
        "last_deployed_time",
        F.col("description").alias("project_desc"),
    )


def project_list(projects: DataFrame) -> DataFrame:
    """Return every project, including empty ones, with its archive status and size."""
    return with_archive_status(
        _with_project_name(projects).select(*PROJECT_ID_COLUMNS, "archive")
    )


def unpacked_projects(projects: DataFrame, unpacked_archives: DataFrame) -> DataFrame:
    """Like :func:`project_list`, for archives that have already been unpacked."""
    statuses = unpacked_archives.filter(F.col("status").isNotNull())
    return (
        _with_project_name(projects)
        .select(*PROJECT_ID_COLUMNS)
        .join(statuses, PROJECT_KEY)
        .select(*PROJECT_ID_COLUMNS, *STATUS_COLUMNS)
    )


def listed_packages(projects: DataFrame) -> DataFrame:
    """Return the catalog metadata for each package, without opening the project archives."""
    return (
        _with_project_name(projects)
        .select(*PROJECT_ID_COLUMNS, F.inline("packages"))
        .select(
            *PROJECT_ID_COLUMNS,
            F.col("name").alias("package_name"),
            "package_format_version",
            "version_build",
            "description",
        )
    )


def unexported_packages(projects: DataFrame) -> DataFrame:
    """Return the catalog metadata for packages whose project archive is missing or unreadable."""
    return listed_packages(
        with_archive_status(projects).filter(F.col("status") != EXPORTED)
    )


def legacy_inventory(files: DataFrame) -> DataFrame:
    """Return the legacy packages in ``files``, with their version, size and export file name."""
    return files.filter(F.col("origin") == ORIGIN_LEGACY).select(
        "instance_id",
        F.col("path").alias("package_path"),
        F.col("name").alias("package_name"),
        "folder",
        "description",
        "createdate",
        "vermajor",
        "verminor",
        F.expr("size_bytes div 1024").alias("size_kb"),
        legacy_file_name("path").alias("file_name"),
    )


def _with_project_name(projects: DataFrame) -> DataFrame:
    return projects.withColumnRenamed("name", "project_name")
