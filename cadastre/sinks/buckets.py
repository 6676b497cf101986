"""Bucketed Parquet tables that do not require a metastore.

Spark only reads bucketing metadata from its catalog. This module stores that metadata in the table directory,
and registers the directory as an external table just long enough to write it or plan a scan.
Other readers see plain Parquet.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cadastre.sinks import filesystem

LAYOUT_FILE = "_buckets.json"


def write_bucketed(
    rows: DataFrame, path: str, key: Sequence[str], buckets: int
) -> None:
    """Write a table to a new directory with one file per bucket, sorted by the bucket key."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(buckets, *key)
        .write.format("parquet")
        .option("path", filesystem.qualified(spark, path))
    )
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(buckets, *key).sortBy(*key).saveAsTable(table_name)
    layout = {
        "key": list(key),
        "buckets": buckets,
        "schema": rows.schema.toNullable().toDDL(),
    }
    filesystem.write_text(
        spark, filesystem.join(path, LAYOUT_FILE), json.dumps(layout, indent=2)
    )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a table for shuffle-free joins and aggregations on its bucket key, or return None if not bucketed."""
    layout_path = filesystem.join(path, LAYOUT_FILE)
    if not (
        filesystem.is_folder(spark, path) and filesystem.exists(spark, layout_path)
    ):
        return None
    layout = json.loads(filesystem.read_text(spark, layout_path))
    key = ", ".join(layout["key"])
    location = json.dumps(filesystem.qualified(spark, path), ensure_ascii=False)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['schema']}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout['buckets']} BUCKETS LOCATION {location}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table preserves its files."""
    table_name = f"cadastre_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
