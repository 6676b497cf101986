"""Collection jobs and reports on their runs.

With ``browsable``, a job also writes partitioned CSV and standalone files. With ``denial_lines``, the separate
permission-denied lines that some collectors log are treated as failures. A metadata job writes its log to the
``runs/<number>`` directory of the attempt that started the run. That directory can be used, even while the job is
running, as the ``source`` of log queries and streams, or as the ``log_source`` of a restart.

*Catalog responses* are read from the ``catalog_replies`` table. If an ``odbc_file`` of connection attributes is
given, the snapshot's instances are queried live instead.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.operators import runs
from cadastre.operators.catalog.changes import COMPARED_FIELDS
from cadastre.operators.catalog.database_reports import object_profiles
from cadastre.operators.catalog.scope import (
    SCHEMA_ID_COLUMNS,
    MODULES,
    Catalog,
    Scope,
    split_list,
)
from cadastre.operators.secrets import redact_columns
from cadastre.plans import estate, etl, metadata
from cadastre.plans.landing import LandingZone
from cadastre.plans.readings import ViewLandingZone, log_changes
from cadastre.plans.snapshots import save_snapshot
from cadastre.queries.common import delivering, output_folder
from cadastre.sinks import reports
from cadastre.sinks.delivery import Delivery
from cadastre.sinks.steps import StepsFailedError
from cadastre.sources.live import odbc_from, read_live
from cadastre.sources.logs import with_denials_as_failures
from cadastre.sources.replies import Replies
from cadastre.sources.snapshot import Snapshot
from cadastre.sources.system_views import DISCOVERY_VIEWS, VIEWS

METADATA_JOB = "collect_metadata"

# Databases and schemas used by the sales warehouse and its loads. Names missing from an instance are logged.
WAREHOUSE_DATABASE_FILTER = "Warehouse, landing ,msdb,Nowhere"
WAREHOUSE_SCHEMA_FILTER = "dbo, ETL,staging ,guest"


def collect_estate(
    spark: SparkSession, source: str, output: str | None = None, browsable: bool = False
) -> DataFrame:
    """Collect metadata and export ETL artifacts from every instance, and return a summary per instance."""
    with delivering(spark, "collect_estate", source, output, browsable) as job_output:
        return estate.collect_estate(job_output.open_snapshot(source), job_output)


def collect_metadata(
    spark: SparkSession, source: str, output: str | None = None, browsable: bool = False
) -> DataFrame:
    """Write all 23 catalog reports for the discovered scope, and return row counts per extract."""
    return collect_metadata_custom(spark, source, output, browsable=browsable)


def collect_metadata_custom(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    databases: str | None = None,
    schemas: str | None = None,
    browsable: bool = False,
) -> DataFrame:
    """Write all 23 catalog reports, filtered by comma-separated lists of databases, schemas or both."""
    filters = {"databases": databases, "schemas": schemas}
    with delivering(
        spark, METADATA_JOB, source, output, browsable, **filters
    ) as job_output:
        manifest = metadata.collect_metadata(
            job_output.open_snapshot(source), job_output, Scope.parse(**filters)
        )
        return manifest.select(*metadata.EXTRACT, "row_count")


def collect_warehouse_metadata(
    spark: SparkSession, source: str, output: str | None = None, browsable: bool = False
) -> DataFrame:
    """Write all 23 catalog reports for the databases and schemas of the sales warehouse."""
    return collect_metadata_custom(
        spark,
        source,
        output,
        WAREHOUSE_DATABASE_FILTER,
        WAREHOUSE_SCHEMA_FILTER,
        browsable,
    )


def audit_own_collection(
    spark: SparkSession, source: str, output: str | None = None, browsable: bool = False
) -> DataFrame:
    """Write the catalog reports as CSV, log each extract's row count and size, and validate the collection."""
    # Failed reports are listed in the result, so they do not raise here.
    request = {"job": "audit_own_collection", "source": source}
    with Delivery(
        spark, output_folder(spark, output), request, browsable=browsable, csv=True
    ) as job_output:
        return metadata.audit_collection(job_output.open_snapshot(source), job_output)


def recover_collection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    databases: str | None = None,
    schemas: str | None = None,
    browsable: bool = False,
) -> DataFrame:
    """Recover a killed metadata collection from its own log, and return each extract's prior progress."""
    filters = {"databases": databases, "schemas": schemas}
    with delivering(
        spark, METADATA_JOB, source, output, browsable, **filters
    ) as job_output:
        return metadata.recover_collection(
            job_output.open_snapshot(source), job_output, Scope.parse(**filters)
        )


def resume_collection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    log_source: str | None = None,
    denial_lines: bool = False,
    browsable: bool = False,
) -> DataFrame:
    """Write only the extracts that each instance's latest run left unfinished, and list them."""
    with delivering(
        spark, "resume_collection", source, output, browsable
    ) as job_output:
        # Each restart writes to its own subdirectory, so the input is allowed to change between restarts.
        snapshot = Snapshot.open(spark, source).replacing(
            run_log=_load_run_log(spark, log_source or source, denial_lines)
        )
        return metadata.resume_collection(snapshot, job_output)


def export_etl(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    scan_roots: str | None = None,
    browsable: bool = False,
) -> DataFrame:
    """Export settings, jobs and packages from all three stores, and return counts per instance."""
    with delivering(
        spark, "export_etl", source, output, browsable, scan_roots=scan_roots
    ) as job_output:
        summary = etl.export_etl(
            job_output.open_snapshot(source), job_output, split_list(scan_roots)
        )
        return summary.drop("files", "text_bytes")


def export_catalog_projects(
    spark: SparkSession, source: str, output: str | None = None, browsable: bool = False
) -> DataFrame:
    """Export the deployed projects, and list the contents of each archive."""
    with delivering(
        spark, "export_catalog_projects", source, output, browsable
    ) as job_output:
        return etl.export_catalog_projects(
            job_output.open_snapshot(source), job_output
        ).listing


def export_project_chunks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export deployed archive members of any size as redacted text chunks."""
    with delivering(spark, "export_project_chunks", source, output) as job_output:
        return etl.export_member_chunks(
            job_output.open_snapshot(source).projects, job_output
        )


def export_legacy_packages(
    spark: SparkSession, source: str, output: str | None = None, browsable: bool = False
) -> DataFrame:
    """Export packages from the legacy store as redacted XML."""
    with delivering(
        spark, "export_legacy_packages", source, output, browsable
    ) as job_output:
        return etl.export_legacy_packages(
            job_output.open_snapshot(source), job_output
        ).listing


def export_disk_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    scan_roots: str | None = None,
    browsable: bool = False,
) -> DataFrame:
    """Export ETL files from disk, optionally scanning a comma-separated list of additional directories."""
    with delivering(
        spark, "export_disk_files", source, output, browsable, scan_roots=scan_roots
    ) as job_output:
        return etl.export_disk_files(
            job_output.open_snapshot(source), job_output, split_list(scan_roots)
        ).listing


def scan_configs(
    spark: SparkSession, source: str, output: str | None = None, browsable: bool = False
) -> DataFrame:
    """Export the ETL configuration files from their standard locations."""
    with delivering(spark, "scan_configs", source, output, browsable) as job_output:
        return etl.export_configs(job_output.open_snapshot(source), job_output).listing


def export_job_steps(
    spark: SparkSession, source: str, output: str | None = None, browsable: bool = False
) -> DataFrame:
    """Export job steps, classified as package calls, embedded SQL or shell commands."""
    with delivering(spark, "export_job_steps", source, output, browsable) as job_output:
        return etl.export_job_steps(job_output.open_snapshot(source), job_output)


def tsql_job_script(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one script per instance from the SQL in its job steps."""
    with delivering(spark, "tsql_job_script", source, output) as job_output:
        return etl.export_sql_scripts(job_output.open_snapshot(source), job_output)


def land_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load raw catalog extracts into a landing zone, and return accepted and quarantined counts."""
    result = LandingZone(spark, output_folder(spark, output)).land(
        Snapshot.open(spark, source)
    )
    if result.failures:
        raise StepsFailedError(result.failures)
    return result.counts


def land_live_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    odbc_file: str | None = None,
) -> DataFrame:
    """Load catalog responses into one typed table per view, log failures, and return each read's status."""
    return ViewLandingZone(spark, output_folder(spark, output)).land(
        _load_responses(Snapshot.open(spark, source), odbc_file)
    )


def land_catalog_replies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a nested snapshot from catalog responses, and return each read's status and duration."""
    with delivering(spark, "land_catalog_replies", source, output) as job_output:
        responses = Replies.of(
            job_output.open_snapshot(source).table("catalog_replies")
        )
        save_snapshot(responses.snapshot(), job_output)
        return job_output.table(
            "reads", responses.reads.drop("message"), ["database_id", "view_name"]
        )


def catalog_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    odbc_file: str | None = None,
) -> DataFrame:
    """Log the objects, code and columns that differ between the catalog responses and the snapshot."""
    with delivering(
        spark, "catalog_changes", source, output, odbc_file=odbc_file
    ) as job_output:
        snapshot = job_output.open_snapshot(source)
        return log_changes(
            snapshot, _load_responses(snapshot, odbc_file, COMPARED_FIELDS), job_output
        )


def bucket_snapshot(
    spark: SparkSession, source: str, output: str | None = None, buckets: int = 0
) -> DataFrame:
    """Copy a snapshot, bucketed by object (default: one bucket per shuffle partition), and profile each object."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with delivering(
        spark, "bucket_snapshot", source, output, buckets=buckets
    ) as job_output:
        save_snapshot(job_output.open_snapshot(source), job_output, buckets)
    return object_profiles(Snapshot.open(spark, job_output.root))


def report_csv_roundtrip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the redacted definitions of all modules as CSV, then read them back."""
    with delivering(spark, "report_csv_roundtrip", source, output) as job_output:
        modules = (
            Catalog.of(job_output.open_snapshot(source))
            .objects(*MODULES)
            .withColumnRenamed("name", "object_name")
        )
        modules = modules.select(
            *SCHEMA_ID_COLUMNS,
            "object_id",
            "object_name",
            "modify_date",
            "is_ms_shipped",
            "definition",
        )
        sort_columns = ["database_name", "schema_name", "object_name"]
        write_fn = partial(
            reports.write_csv,
            redact_columns(modules, ["definition"]),
            order=sort_columns,
        )
        return reports.read_csv(
            spark, job_output.publish("modules", write_fn), modules.schema
        )


def write_delimited_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = "db_dependencies",
) -> DataFrame:
    """Write an unredacted table as unquoted comma- and tab-separated text, then read the lines back."""
    with delivering(
        spark, "write_delimited_report", source, output, table=table
    ) as job_output:
        df = job_output.open_snapshot(source).table(table)
        paths_by_format = {
            name: job_output.publish(
                name, partial(reports.write_delimited, df, separator=separator)
            )
            for name, separator in reports.SEPARATORS.items()
        }
    line_dfs = (
        spark.read.text(path).select(F.lit(name), "value")
        for name, path in paths_by_format.items()
    )
    return reduce(DataFrame.union, line_dfs).toDF("format", "line")


def verify_collection(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate every logged run against its expected outputs, and write a table of missing items."""
    with delivering(spark, "verify_collection", source, output) as job_output:
        verification = runs.verify_runs(Catalog.of(job_output.open_snapshot(source)))
        job_output.table(
            "missing_items", verification.missing_items, ["run_id", "severity"]
        )
    return verification.verdicts


def extract_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count, size and duration of every completed extract in the run log."""
    return runs.extract_metrics(Snapshot.open(spark, source).run_log)


def classify_failures(
    spark: SparkSession, source: str, denial_lines: bool = False
) -> DataFrame:
    """Classify logged failures as missing permissions or actual errors."""
    return runs.classify_failures(_load_run_log(spark, source, denial_lines))


def output_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the file count and megabytes written by each logged run, per directory and in total."""
    return runs.output_summary(Snapshot.open(spark, source).run_log)


def _load_responses(
    snapshot: Snapshot, odbc_file: str | None, views: Collection[str] = VIEWS
) -> Replies:
    if odbc_file:
        return read_live(snapshot.instances, odbc_from(odbc_file), views=views)
    return Replies.of(
        snapshot.table("catalog_replies").filter(
            F.col("view_name").isin(*DISCOVERY_VIEWS, *views)
        )
    )


def _load_run_log(spark: SparkSession, source: str, denial_lines: bool) -> DataFrame:
    run_log = Snapshot.open(spark, source).run_log
    return with_denials_as_failures(run_log) if denial_lines else run_log
