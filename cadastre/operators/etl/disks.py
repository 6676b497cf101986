"""Find the ETL files on each instance's disks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.evaluation import evaluate_once
from cadastre.functions.paths import ancestor_folders, extension, parent_folder
from cadastre.functions.text import contains_any, folded, trimmed
from cadastre.operators.etl.jobs import job_package_paths
from cadastre.operators.skew import join_aggregate
from cadastre.sources.artifacts import ORIGIN_DISK, stored_files, with_text
from cadastre.sources.schemas import ARTIFACT_KEY

# Root folders scanned on every instance, and the file extensions to collect.
DEFAULT_SCAN_ROOTS = (
    r"C:\SSIS",
    r"D:\SSIS",
    r"E:\SSIS",
    r"C:\ETL",
    r"D:\ETL",
    r"C:\SSISPackages",
    r"D:\SSISPackages",
)
SCANNED_EXTENSIONS = ("dtsx", "dtsconfig", "params")

# Standard config file locations and extensions, and the keywords that mark a file as ETL-related.
CONFIG_FOLDERS = r"(?i)\AC:\\(?:ProgramData\\SSIS|Program Files\\Microsoft SQL Server\\[^\\]+\\DTS)\\"
CONFIG_EXTENSIONS = ("dtsconfig", "config")
CONFIG_KEYWORDS = ("SSIS", "DTS", "ConnectionString")


def scan_roots(
    instances: DataFrame,
    jobs: DataFrame,
    configured_paths: Sequence[str] = DEFAULT_SCAN_ROOTS,
) -> DataFrame:
    """Return the root folders to scan per instance: the configured paths plus those its jobs reference."""
    configured_roots = instances.select(
        "instance_id",
        F.explode(F.array(*map(F.lit, configured_paths)).cast("array<string>")).alias(
            "root"
        ),
        F.lit(True).alias("is_configured"),
    )
    job_roots = (
        job_package_paths(jobs)
        .select(
            "instance_id",
            parent_folder(trimmed("dtsx_path")).alias("root"),
            F.lit(False).alias("is_configured"),
        )
        .filter(F.col("root").isNotNull())
        .join(instances, "instance_id", "left_semi")
    )
    return (
        configured_roots.unionByName(job_roots)
        .groupBy("instance_id", folded("root").alias("folded_root"))
        .agg(
            F.min("root").alias("root"),
            F.bool_or("is_configured").alias("is_configured"),
        )
        .drop("folded_root")
    )


def find_files_under_roots(package_files: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the package, config and parameter files at any depth under their instance's scan roots.

    Paths are equi-joined to the roots on their ancestor folders, so the cost does not grow with
    the number of roots. That join carries only paths; file content is shuffled once.
    """
    files = stored_files(package_files, ORIGIN_DISK).filter(
        extension("path").isin(*SCANNED_EXTENSIONS)
    )
    folders = files.select(
        *ARTIFACT_KEY, F.explode(ancestor_folders("path")).alias("root")
    )
    matched_paths = join_aggregate(
        folders.withColumn("root", folded("root")),
        roots.select("instance_id", folded("root").alias("root")),
        ["instance_id", "root"],
        "left_semi",
    )
    return files.join(matched_paths, ARTIFACT_KEY, "left_semi")


def etl_configs(package_files: DataFrame) -> DataFrame:
    """Return the config files in standard locations whose ``text`` contains an ETL keyword or is null."""
    is_standard_config = F.col("path").rlike(CONFIG_FOLDERS) & extension("path").isin(
        *CONFIG_EXTENSIONS
    )
    configs = with_text(
        stored_files(package_files, ORIGIN_DISK).filter(is_standard_config)
    ).withColumn("text", evaluate_once("text"))
    return configs.filter(
        F.col("text").isNull() | contains_any("text", CONFIG_KEYWORDS)
    )
