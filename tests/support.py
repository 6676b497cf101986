"""Test helpers for building small inputs and comparing results."""

import io
import re
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cadastre.queries import sql
from cadastre.sources.schemas import TABLES
from cadastre.sources.snapshot import Snapshot


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the snapshot table's schema. Missing columns and nested fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[name]))
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def snapshot(spark, **tables):
    return Snapshot.of(
        spark, **{name: table(spark, name, rows) for name, rows in tables.items()}
    )


def write_snapshot(folder, **tables):
    """Write a snapshot as Parquet files and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@cache
def stored_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql_query(folder, query):
    """Run a query's SQL statement against a snapshot folder in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql.build_statement(query)).to_arrow_table()


def make_zip(members):
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return archive.getvalue()


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_tuples(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, optionally selecting only `columns`."""
    if not isinstance(result, pa.Table):
        result = (result.select(*columns) if columns else result).toArrow()
    return list(
        zip(
            *(
                column.to_pylist()
                for column in (result.select(columns) if columns else result).columns
            )
        )
    )


def assert_rows(result, expected, *columns):
    """Assert that the result matches the expected rows, ignoring order but counting duplicates."""
    actual_counts = Counter(collect_tuples(result, *columns))
    expected_counts = Counter(map(tuple, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:3], missing[:3]) == ([], [])


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def files_read(store):
    """Track the files from earlier batches that the store scans."""
    files, original_scan = set(), store._scan

    def scan_spy(table, base, paths):
        df = original_scan(table, base, paths)
        if base == store.root:
            files.update(df.inputFiles())
        return df

    with patch.object(store, "_scan", scan_spy):
        yield files


@contextmanager
def ranges_read(store):
    """Track the `range_from` partitions of the files recorded by `files_read`. The set is populated on exit."""
    ranges = set()
    with files_read(store) as files:
        yield ranges
    ranges.update(int(re.search(r"range_from=(-?\d+)", file)[1]) for file in files)
