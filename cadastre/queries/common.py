"""Input and output helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cadastre.operators.catalog.scope import DEFAULT_SCOPE, Catalog, Scope
from cadastre.sinks import scratch
from cadastre.sinks.delivery import Delivery
from cadastre.sources.snapshot import Snapshot


def open_catalog(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> Catalog:
    return Catalog.of(Snapshot.open(spark, source), scope)


def output_folder(spark: SparkSession, output: str | None) -> str:
    return output or scratch.new_scratch_path(spark, "output")


@contextmanager
def delivering(
    spark: SparkSession,
    job: str,
    source: str,
    output: str | None,
    browsable: bool = False,
    csv: bool = False,
    **options: object,
) -> Iterator[Delivery]:
    """Yield a ``Delivery`` for one job run, and raise on exit if any step failed."""
    request = {"job": job, "source": source, **options}
    with Delivery(
        spark, output_folder(spark, output), request, browsable=browsable, csv=csv
    ) as job_output:
        yield job_output
    job_output.require_complete()
