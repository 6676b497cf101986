"""Full collection pipeline: runs the metadata job and then the ETL export into a single output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.operators.catalog.scope import DEFAULT_SCOPE, Scope
from cadastre.plans.etl import export_etl
from cadastre.plans.metadata import collect_metadata
from cadastre.sinks.delivery import Delivery
from cadastre.sources.snapshot import Snapshot

METADATA, ETL = "metadata", "etl"
JOBS = (METADATA, ETL)

FIGURES = ("databases", "schemas", "reports", "report_rows", "artifacts", "packages")


def collect_estate(
    snapshot: Snapshot,
    delivery: Delivery,
    jobs: Sequence[str] = JOBS,
    scope: Scope = DEFAULT_SCOPE,
    extra_roots: Sequence[str] = (),
) -> DataFrame:
    """Run the jobs sequentially, each writing to its own subfolder, and return per-instance metrics.

    ``scope`` applies only to the metadata job and ``extra_roots`` only to the ETL export. If a job fails,
    the error is logged and recorded in ``delivery.failures``, and the other job still runs.
    """

    def run_metadata_job(job_output: Delivery) -> DataFrame:
        # Each report appears exactly once per database or schema, depending on the report's level.
        return (
            collect_metadata(snapshot, job_output, scope)
            .groupBy("instance_id")
            .agg(
                F.count_if(F.col("report") == "object_summary").alias("databases"),
                F.count_if(F.col("report") == "data_dictionary").alias("schemas"),
                F.count("row_count").alias("reports"),
                F.sum("row_count").alias("report_rows"),
            )
        )

    def run_etl_job(job_output: Delivery) -> DataFrame:
        return export_etl(snapshot, job_output, extra_roots).select(
            "instance_id", "artifacts", "packages"
        )

    def run_job(name: str, job: Callable[[Delivery], DataFrame]) -> DataFrame:
        with delivery.part(name) as job_output:
            return job(job_output)

    job_runners = {METADATA: run_metadata_job, ETL: run_etl_job}
    summary = snapshot.instances.select("instance_id", "server_name")
    for name in jobs:
        for metrics in delivery.run(
            {name: partial(run_job, name, job_runners[name])}
        ).values():
            summary = summary.join(metrics, "instance_id", "left")
    zero = F.lit(0).cast("bigint")
    metrics = (
        (F.coalesce(name, zero) if name in summary.columns else zero).alias(name)
        for name in FIGURES
    )
    return delivery.record(
        "summary", summary.select("instance_id", "server_name", *metrics)
    )
