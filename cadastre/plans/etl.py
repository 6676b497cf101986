"""ETL export: redacts and analyzes packages from the catalog, the legacy store and disks.

Each phase can also run as a standalone job. It writes one *files* table containing a redacted copy of
every artifact and the documents generated for every parsed package. A phase uses a single plan for
all instances; an instance that lacks the phase's source contributes no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.paths import (
    SEPARATOR,
    extension,
    file_name,
    parent_folder,
    without_drive,
)
from cadastre.functions.redaction import redacted
from cadastre.operators.etl import disks, inventory, jobs
from cadastre.operators.etl.executions import execution_history
from cadastre.operators.packages import mining
from cadastre.operators.packages.documents import COPY, exported_files
from cadastre.operators.skew import bloom_filter_join
from cadastre.sinks.delivery import Delivery
from cadastre.sinks.reports import write_scripts
from cadastre.sinks.scratch import materialize, materialize_and_count
from cadastre.sources import archives
from cadastre.sources.artifacts import (
    ORIGIN_CATALOG,
    EMPTY,
    ORIGIN_LEGACY,
    UNREADABLE,
    select_catalog_files,
    missing_text_reason,
    stored_files,
    with_text,
)
from cadastre.sources.schemas import ARTIFACT_KEY, PROJECT_KEY
from cadastre.sources.snapshot import Snapshot, empty_table
from cadastre.sources.streamed_files import member_chunks, member_fragments

# The ``kind`` value for configuration files in standard locations, alongside the copy and document kinds.
CONFIG = "config"

# Tables written instead of documents for oversized packages, each with its extractor and sort column.
FINDING_TABLES = {
    "catalog_connections": (mining.package_connections, "node_id"),
    "catalog_embedded_sql": (mining.package_embedded_sql, "node_id"),
    "catalog_cdata_sql": (mining.package_cdata_sql, "ordinal"),
    "catalog_scripts": (mining.package_scripts, "ordinal"),
    "catalog_dataflows": (mining.package_dataflows, "node_id"),
}


class ExportResult(NamedTuple):
    """The ``files`` written by a phase and a ``listing`` of the results for each input."""

    files: DataFrame
    listing: DataFrame


def export_etl(
    snapshot: Snapshot, delivery: Delivery, extra_roots: Sequence[str] = ()
) -> DataFrame:
    """Run all phases and return artifact, package and document counts per instance.

    ``files`` and ``text_bytes`` are totals over the written copies and documents. A failed phase is logged
    and excluded from the counts; the other phases still run.
    """
    file_phases = {
        "catalog": lambda: export_catalog_projects(snapshot, delivery).files,
        "legacy": lambda: export_legacy_packages(snapshot, delivery).files,
        "disk": lambda: export_disk_files(snapshot, delivery, extra_roots).files,
        "configs": lambda: export_configs(snapshot, delivery).files,
    }
    other_phases = {
        "jobs": partial(export_job_steps, snapshot, delivery),
        "settings": partial(export_settings, snapshot, delivery),
        "execution_history": lambda: delivery.report(
            "execution_history",
            execution_history(snapshot.execution_polls),
            ["-start_time", "-execution_id"],
        ),
        "etl_presence": lambda: delivery.report(
            "etl_presence", inventory.etl_presence(snapshot)
        ),
    }
    results = delivery.run(file_phases | other_phases)
    file_tables = [results[phase] for phase in file_phases if phase in results]
    return delivery.record("summary", _summarize_exports(snapshot, file_tables))


def export_settings(snapshot: Snapshot, delivery: Delivery) -> None:
    """Write the ETL catalog's environments, parameters and package inventory."""
    delivery.report(
        "environment_variables",
        inventory.environment_variables(snapshot.instances),
        order=["folder_name", "environment_name", "variable_name"],
        free_text=["value", "description"],
    )
    delivery.report(
        "project_parameters",
        inventory.project_parameters(snapshot.projects),
        order=["folder_name", "project_name", "parameter_name"],
        free_text=["default_value", "description"],
    )
    delivery.report(
        "package_inventory",
        inventory.package_inventory(snapshot.projects),
        order=["folder_name", "project_name", "package_name"],
        free_text=["project_desc"],
    )


def export_catalog_projects(snapshot: Snapshot, delivery: Delivery) -> ExportResult:
    """Export the members of readable project archives and list the packages of the remaining projects.

    The listing has one row per project, with counts from the archive rather than the catalog's package list.
    A member too large for a single column value gets a copy row with no text, and no documents. Its text is
    written in chunks and its findings go to ``FINDING_TABLES``.
    """
    is_oversized = F.isnull("status") & F.isnull("content")
    unpacked, oversized_count = materialize_and_count(
        archives.unpack_projects(snapshot.projects), is_oversized
    )
    files = exported_files(with_text(select_catalog_files(unpacked).filter("has_text")))
    if oversized_count:
        large_projects = bloom_filter_join(
            snapshot.projects, unpacked.filter(is_oversized), PROJECT_KEY, "left_semi"
        )
        first_chunks = export_member_chunks(
            large_projects, delivery, archives.MAX_VALUE_BYTES
        ).filter("chunk_no = 0")
        export_member_findings(large_projects, delivery, archives.MAX_VALUE_BYTES)
        copies = first_chunks.drop("chunk_no", "text").withColumns(
            {"kind": F.lit(COPY), "file_name": file_name("path")}
        )
        files = files.unionByName(copies, allowMissingColumns=True)
    files = _write_files(delivery, "catalog_files", files)
    file_counts = (
        _filter_copies(files)
        .groupBy("instance_id", parent_folder("path").alias("path"))
        .agg(
            F.count("parsed").alias("packages"),
            F.count_if(F.col("parsed").isNull()).alias("params_files"),
            F.count_if("parsed").alias("parsed_packages"),
        )
    )
    project_path = F.concat_ws(SEPARATOR, "folder_name", "project_name")
    projects = inventory.unpacked_projects(snapshot.projects, unpacked).withColumn(
        "path", project_path
    )
    projects = (
        projects.join(file_counts, ["instance_id", "path"], "left")
        .drop("path")
        .fillna(0)
    )
    projects = delivery.report("projects", projects, ["folder_name", "project_name"])

    failed = projects.filter(F.col("status") != archives.EXPORTED)
    delivery.report(
        "unexported_packages",
        inventory.listed_packages(
            snapshot.projects.join(failed, PROJECT_KEY, "left_semi")
        ),
        order=["project_id", "package_name"],
        free_text=["description"],
    )
    bad_archives = failed.select(
        "instance_id",
        F.lit(ORIGIN_CATALOG),
        project_path,
        F.concat("status", F.lit(" archive")),
    )
    delivery.warnings("catalog_problems", _problems(files).union(bad_archives))
    return ExportResult(files, projects)


def export_member_chunks(
    projects: DataFrame, delivery: Delivery, threshold_bytes: int = 0
) -> DataFrame:
    """Write and return the redacted text of archive members larger than ``threshold_bytes`` as numbered chunks."""
    chunks = member_chunks(projects, threshold_bytes).withColumn(
        "text", redacted("text")
    )
    # Chunks are already ordered within each partition and are too large to shuffle.
    return delivery.spark.read.schema(chunks.schema).parquet(
        delivery.publish("catalog_chunks", chunks.write.parquet)
    )


def export_member_findings(
    projects: DataFrame, delivery: Delivery, threshold_bytes: int = 0
) -> None:
    """Write the ``FINDING_TABLES`` for deployed packages larger than ``threshold_bytes``.

    Each package is split into fragments once, and the fragments are processed in parallel.
    """
    fragments = materialize(member_fragments(projects, threshold_bytes))
    for name, (extract, sort_column) in FINDING_TABLES.items():
        delivery.table(name, extract(fragments), ["path", sort_column])


def export_legacy_packages(snapshot: Snapshot, delivery: Delivery) -> ExportResult:
    """Export the legacy store. The listing is its inventory with each package's redacted ``xml``."""
    legacy_files = stored_files(snapshot.package_files, ORIGIN_LEGACY)
    files = _write_files(
        delivery, "legacy_files", exported_files(with_text(legacy_files))
    )
    delivery.warnings("legacy_problems", _problems(files))

    # Take sizes from the written files so the inventory does not have to read file contents.
    inputs = files.filter(F.col("kind").isin(COPY, UNREADABLE, EMPTY))
    sizes = inputs.select(*ARTIFACT_KEY, "size_bytes")
    packages = inventory.legacy_inventory(
        legacy_files.drop("size_bytes").join(sizes, ARTIFACT_KEY)
    )
    delivery.report(
        "legacy_inventory",
        packages,
        ["folder", "package_name"],
        free_text=["description"],
    )

    join_keys = ["instance_id", "package_path"]
    package_xml = inputs.select("instance_id", "path", "text", "parsed").toDF(
        *join_keys, "xml", "parsed"
    )
    return ExportResult(files, packages.join(package_xml, join_keys))


def export_disk_files(
    snapshot: Snapshot, delivery: Delivery, extra_roots: Sequence[str] = ()
) -> ExportResult:
    """Export files under the default scan roots, ``extra_roots`` and folders referenced by jobs.

    To scan real directory trees, add them to the snapshot with ``sources.folders.with_mounted_files``.
    """
    configured_roots = [
        *disks.DEFAULT_SCAN_ROOTS,
        *(root.rstrip(SEPARATOR) for root in extra_roots),
    ]
    # Roots extracted from shell commands may contain secrets, so scan roots are not written to the output.
    roots = disks.scan_roots(snapshot.instances, snapshot.jobs, configured_roots)
    matched_files = disks.find_files_under_roots(snapshot.package_files, roots)
    files = exported_files(with_text(matched_files)).withColumn(
        "rel_path", without_drive("path")
    )
    files = _write_files(delivery, "disk_files", files)
    delivery.warnings("disk_problems", _problems(files))
    listing = _filter_copies(files).select(
        "instance_id",
        "path",
        "rel_path",
        extension("path").alias("extension"),
        "size_bytes",
        "text",
        "parsed",
    )
    return ExportResult(files, listing)


def export_configs(snapshot: Snapshot, delivery: Delivery) -> ExportResult:
    """Export ETL-related configuration files from the standard locations."""
    copies = disks.etl_configs(snapshot.package_files).withColumns(
        {
            "kind": F.coalesce(missing_text_reason(), F.lit(CONFIG)),
            "file_name": file_name("path"),
            "parsed": F.lit(None).cast("boolean"),
            "text": redacted("text"),
        }
    )
    files = _write_files(delivery, "config_files", copies)
    delivery.warnings("config_problems", _problems(files))
    configs = files.filter(F.col("kind") == CONFIG)
    return ExportResult(
        files, configs.select("instance_id", "path", "file_name", "size_bytes", "text")
    )


def export_job_steps(snapshot: Snapshot, delivery: Delivery) -> DataFrame:
    """Write the job step reports (all, package and shell) and the SQL scripts, with commands redacted.

    Returns the classified steps with their original, unredacted commands.
    """
    steps = jobs.classified_steps(snapshot.jobs)
    reports = {
        "all_job_steps": (
            jobs.job_step_schedules(snapshot.jobs),
            ["job_description", "step_command"],
        ),
        "package_job_steps": (steps.filter(F.col("report") == "package"), ["command"]),
        "shell_job_steps": (steps.filter(F.col("report") == "shell"), ["command"]),
    }
    order = ["job_name", "job_id", "step_id"]
    writes = {
        name: partial(delivery.report, name, df, order, text_cols)
        for name, (df, text_cols) in reports.items()
    }
    delivery.run(
        writes | {"sql_scripts": partial(export_sql_scripts, snapshot, delivery)}
    )
    return steps


def export_sql_scripts(snapshot: Snapshot, delivery: Delivery) -> DataFrame:
    """Write one script per instance from the SQL in its job steps, and return the script blocks."""
    blocks = jobs.script_blocks(snapshot.jobs)
    delivery.publish("sql_scripts", partial(write_scripts, blocks))
    return blocks


def _write_files(delivery: Delivery, name: str, files: DataFrame) -> DataFrame:
    return delivery.files(name, files.withColumn("text_bytes", F.octet_length("text")))


def _summarize_exports(
    snapshot: Snapshot, file_tables: Sequence[DataFrame]
) -> DataFrame:
    files = empty_table(
        snapshot.spark,
        "instance_id bigint, kind string, parsed boolean, text_bytes int",
    )
    files = reduce(
        DataFrame.union, (table.select(*files.columns) for table in file_tables), files
    )
    is_copy = F.col("kind") == COPY
    metrics = {
        "artifacts": F.count_if(is_copy),
        "packages": F.count_if(is_copy & F.col("parsed").isNotNull()),
        "unparsed_packages": F.count_if(is_copy & ~F.col("parsed")),
        "sql_files": F.count_if(F.col("kind") == "sql"),
        "connection_files": F.count_if(F.col("kind") == "connections"),
        "dataflow_files": F.count_if(F.col("kind") == "dataflows"),
        "script_files": F.count_if(F.col("kind") == "scripts"),
        "config_files": F.count_if(F.col("kind") == CONFIG),
        "files": F.count("text_bytes"),
        "text_bytes": F.sum("text_bytes"),
    }
    instance_metrics = files.groupBy("instance_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        snapshot.instances.select("instance_id")
        .join(instance_metrics, "instance_id", "left")
        .fillna(0)
    )


def _filter_copies(files: DataFrame) -> DataFrame:
    return files.filter(F.col("kind") == COPY)


def _problems(files: DataFrame) -> DataFrame:
    is_malformed = (F.col("kind") == COPY) & ~F.col("parsed")
    problem = (
        F.when(is_malformed, "malformed package")
        .when(
            F.col("parsed") & F.isnull("text_bytes"), "package too large for documents"
        )
        .when(F.col("kind").isin(UNREADABLE, EMPTY), F.concat("kind", F.lit(" file")))
    )
    return files.select(*ARTIFACT_KEY, problem.alias("problem")).filter(
        F.isnotnull("problem")
    )
