"""Report storage in Parquet, CSV and plain text formats.

One file per report and schema would produce millions of small files for a large estate. Reports are
instead partitioned into ranges of 256 instances and sorted by scope (instance, database, schema), so
reading one scope scans a single partition. The CSV writer can optionally write the full directory tree.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastre.functions.numbers import floor_to
from cadastre.functions.text import CRLF, replace_line_breaks, empty_if_null
from cadastre.sinks import filesystem
from cadastre.sinks.loose_files import write_concatenated_files

INSTANCES_PER_FOLDER = 256
PARTITION_COLUMN = "instances_from"

# Column holding each row's size in bytes, for reports that track sizes.
RECORD_BYTES_COLUMN = "record_bytes"

# RFC 4180 quoting, preserving every character of a field and full timestamp precision.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Size of a string field plus its separator, without CSV-encoding it. Quoting adds two bytes, plus one per embedded quote.
TEXT_CELL_BYTES_SQL = r"""
    1L + zeroifnull(CASE
        WHEN contains({text}, '"') THEN 2L * octet_length({text}) - octet_length(replace({text}, '"')) + 2
        WHEN {text} = '' OR contains({text}, ',') OR contains({text}, '\n') OR contains({text}, '\r')
            THEN octet_length({text}) + 2L
        ELSE octet_length({text}) END)
"""

BLOCKS_PER_PART = 100_000
BLOCK_END = CRLF * 2

# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

SEPARATORS = {"comma": ",", "tab": "\t"}


def parse_sort_keys(order: Sequence[str]) -> list[Column]:
    """Convert column names to sort expressions; a leading minus sign means descending."""
    return [F.desc(name[1:]) if name.startswith("-") else F.asc(name) for name in order]


def write_table(
    rows: DataFrame, path: str, order: Sequence[str] = (), split_by: Sequence[str] = ()
) -> None:
    """Write Parquet to a new directory, partitioned by instance range if there is an ``instance_id`` column.

    Rebalancing coalesces small partitions into one task and splits skewed partitions across tasks.

    Args:
        order: sort order of each instance's rows within a file.
        split_by: low-cardinality columns to partition the output by.
    """
    if "instance_id" in rows.columns:
        split_by = [*split_by, PARTITION_COLUMN]
        rows = _with_partition_column(rows).hint("rebalance", *split_by)
        rows = rows.sortWithinPartitions(
            *split_by, "instance_id", *parse_sort_keys(order)
        )
    elif split_by:
        rows = rows.hint("rebalance", *split_by)
    rows.write.partitionBy(*split_by).parquet(path)


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None, **place: object
) -> DataFrame:
    """Read the output of :func:`write_table`, filtered by the given values of columns such as ``instance_id``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = _filter_by_scope(reader.parquet(path), place)
    return df.drop(RECORD_BYTES_COLUMN) if schema is None else df.select(*schema.names)


def write_csv(
    rows: DataFrame, path: str, order: Sequence[str] = (), tree: Sequence[str] = ()
) -> None:
    """Write CSV with a header to a new directory. Rows are sorted across the files of each partition.

    Null is written as an empty field and the empty string as ``""``.

    Args:
        tree: columns to partition by instead of the instance range. Their values must not be
            empty. Characters that are unsafe in paths are escaped.
    """
    partition_cols = list(tree)
    if not tree and "instance_id" in rows.columns:
        rows = _with_partition_column(rows)
        partition_cols = [PARTITION_COLUMN]
        order = ["instance_id", *order]
    if sort_keys := [*partition_cols, *parse_sort_keys(order)]:
        rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    rows.write.partitionBy(*partition_cols).options(**CSV_OPTIONS).csv(path)


def copy_as_csv(source_df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Like :func:`write_csv`, but optimized for the already partitioned output of :func:`write_table`.

    Only partitions large enough to be read by multiple tasks are shuffled.
    """
    if "instance_id" not in source_df.columns:
        write_csv(source_df, path, order)
        return
    df = _with_partition_column(source_df)
    sort_keys = [PARTITION_COLUMN, "instance_id", *parse_sort_keys(order)]
    task_counts_df = (
        df.select(PARTITION_COLUMN, F.spark_partition_id())
        .distinct()
        .groupBy(PARTITION_COLUMN)
        .count()
    )
    if split_partitions := [
        row[PARTITION_COLUMN] for row in task_counts_df.filter("count > 1").collect()
    ]:
        needs_shuffle = F.coalesce(
            F.col(PARTITION_COLUMN).isin(split_partitions), F.isnull(PARTITION_COLUMN)
        )
        df = df.filter(~needs_shuffle).union(
            df.filter(needs_shuffle).repartitionByRange(*sort_keys)
        )
    df.sortWithinPartitions(*sort_keys).write.partitionBy(PARTITION_COLUMN).options(
        **CSV_OPTIONS
    ).csv(path)


def csv_record_bytes(rows: DataFrame) -> Column:
    """Compute each row's :func:`write_csv` size in bytes, including the newline. Assumes a leading ID column."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    non_string_struct = F.struct(
        *(name for name in rows.columns if name not in string_cols)
    )
    non_string_csv = F.to_csv(
        non_string_struct, {name: str(value) for name, value in CSV_OPTIONS.items()}
    )
    string_sizes = (
        F.expr(TEXT_CELL_BYTES_SQL.format(text=f"`{name}`")) for name in string_cols
    )
    return sum(
        string_sizes,
        F.octet_length(non_string_csv).cast("bigint") + len(CSV_OPTIONS["lineSep"]),
    )


def compute_report_stats(measured: DataFrame, place: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``size_bytes`` per scope. Reads only the scope and size columns of a stored report."""
    return measured.groupBy(*place).agg(
        F.count("*").alias("row_count"), F.sum(RECORD_BYTES_COLUMN).alias("size_bytes")
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **place: object
) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly, filtered by the given scope column values."""
    # By default Spark also reads "" as null. Setting nullValue to a value that no field can contain
    # ensures that only unquoted empty fields are null.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return _filter_by_scope(reader.csv(path), place).select(*schema.names)


def write_delimited(rows: DataFrame, path: str, separator: str) -> None:
    """Write one line of text per row, without header or quoting, for tools that split on a delimiter.

    Nulls become empty strings and line breaks become spaces. Separators inside values are not escaped,
    so unlike CSV this format is lossy.
    """
    fields = (empty_if_null(F.col(name).cast("string")) for name in rows.columns)
    rows.select(replace_line_breaks(F.concat_ws(separator, *fields))).write.text(path)


def write_scripts(blocks: DataFrame, path: str) -> None:
    """Write the ``block`` text, partitioned by instance and ordered by ``position``.

    Very long scripts are split across tasks into part files whose names sort in reading order.
    """
    spark = blocks.sparkSession
    header = F.concat(
        F.lit("-- SQL job steps of instance "), "instance_id", F.lit(CRLF)
    )
    text = F.concat_ws(CRLF, F.when(F.col("position") == 1, header), "block")
    # File creation rather than data volume dominates the cost, so partitions must not be coalesced.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_start = floor_to("position", BLOCKS_PER_PART)
    sorted_df = blocks.repartitionByRange(
        num_partitions, "instance_id", part_start
    ).sortWithinPartitions("instance_id", "position")
    if filesystem.qualified(spark, path).startswith("file:"):
        # On a mounted disk, Spark's writer may spawn a process per file and directory just to set permissions.
        partition_value = F.coalesce(
            F.col("instance_id").cast("string"), F.lit(NULL_PARTITION)
        )
        relative_path = F.format_string(
            "instance_id=%s/part-%019d.txt", partition_value, part_start.cast("bigint")
        )
        write_concatenated_files(
            sorted_df, path, relative_path, F.concat(text, F.lit(BLOCK_END))
        )
    else:
        sorted_df.select("instance_id", text).write.partitionBy("instance_id").text(
            path, lineSep=BLOCK_END
        )


def instance_partition() -> Column:
    """Return a row's partition value, which is the first instance ID in its range."""
    return floor_to("instance_id", INSTANCES_PER_FOLDER)


def _with_partition_column(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PARTITION_COLUMN, instance_partition())


def _filter_by_scope(rows: DataFrame, place: dict[str, object]) -> DataFrame:
    if "instance_id" in place and PARTITION_COLUMN in rows.columns:
        rows = rows.filter(
            F.col(PARTITION_COLUMN)
            == floor_to(F.lit(place["instance_id"]), INSTANCES_PER_FOLDER)
        )
    for column, value in place.items():
        rows = rows.filter(F.col(column) == value)
    return rows.drop(PARTITION_COLUMN)
