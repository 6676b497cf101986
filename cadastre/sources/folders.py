"""Read directory trees, such as mounted or copied server disks, into ``package_files`` rows.

Spark's ``binaryFile`` source skips names that start with an underscore and does not report which
files it failed to read. Tasks therefore list and read through ``pyarrow.fs``, traversing the
trees breadth-first so that no single task has to walk a whole tree.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.functions.paths import SEPARATOR, extension, file_name, parent_folder
from cadastre.sinks import filesystem
from cadastre.sinks.scratch import materialize_and_count
from cadastre.sources.artifacts import ORIGIN_DISK
from cadastre.sources.schemas import TABLES
from cadastre.sources.snapshot import Snapshot, empty_table

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

ETL_EXTENSIONS = ("dtsx", "dtsconfig", "params", "config")
ENTRY_SCHEMA = "instance_id bigint, uri string, windows_path string, relative_path string, kind string"


class Mount(NamedTuple):
    r"""Maps a ``location`` that all executors can read to the Windows folder (e.g. ``D:\ETL``) it mirrors."""

    instance_id: int
    windows_path: str
    location: str


def with_mounted_files(snapshot: Snapshot, mounts: Iterable[Mount]) -> Snapshot:
    """Return the snapshot with the files under the mounts appended to ``package_files``."""
    return snapshot.replacing(
        package_files=snapshot.package_files.unionByName(
            read_mounted_files(snapshot.spark, mounts)
        )
    )


def read_mounted_files(spark: SparkSession, mounts: Iterable[Mount]) -> DataFrame:
    """Recursively read the ETL files under the mounts. Unreadable files have null content.

    Missing mounts and folders that cannot be listed are logged and skipped.
    """
    roots = []
    for mount in mounts:
        if filesystem.is_folder(spark, mount.location):
            uri = filesystem.to_arrow_uri(spark, mount.location)
            roots.append(
                (
                    mount.instance_id,
                    uri,
                    mount.windows_path.rstrip(SEPARATOR),
                    "",
                    "folder",
                )
            )
        else:
            logger.warning("Skipping %s: no such folder", mount.location)

    # Rows are small but expensive to process, so base the partition count on cores rather than data size.
    num_partitions = spark.sparkContext.defaultParallelism
    is_folder = F.col("kind") == "folder"
    levels = [spark.createDataFrame(roots, ENTRY_SCHEMA)]
    num_pending_folders = len(roots)
    while num_pending_folders:
        listing = (
            levels[-1]
            .filter(is_folder)
            .repartition(num_partitions)
            .mapInArrow(_list_folders, ENTRY_SCHEMA)
        )
        level, num_pending_folders = materialize_and_count(listing, is_folder)
        levels.append(level)
    entries = reduce(DataFrame.unionByName, levels)
    if num_unlistable := entries.filter(F.col("kind") == "unlistable").count():
        logger.warning("Skipping %d folders that cannot be listed", num_unlistable)

    path = F.concat("windows_path", F.translate("relative_path", "/", SEPARATOR))
    files = (
        entries.filter(
            (F.col("kind") == "file") & extension(path).isin(*ETL_EXTENSIONS)
        )
        .repartition(num_partitions)
        .mapInArrow(_read_files, f"{ENTRY_SCHEMA}, content binary")
        .select(
            "instance_id",
            F.lit(ORIGIN_DISK).alias("store"),
            parent_folder(path).alias("folder"),
            file_name(path).alias("name"),
            "content",
        )
    )
    return empty_table(spark, TABLES["package_files"]).unionByName(
        files, allowMissingColumns=True
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.to_pylist():
            fs, root = FileSystem.from_uri(folder["uri"])
            try:
                entries = [
                    dict(
                        folder,
                        relative_path=f"{folder['relative_path']}/{entry.base_name}",
                        kind="folder" if entry.type == FileType.Directory else "file",
                    )
                    for entry in fs.get_file_info(
                        FileSelector(root + folder["relative_path"])
                    )
                ]
            except OSError:
                entries = [dict(folder, kind="unlistable")]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        filesystems_by_uri = {
            uri: FileSystem.from_uri(uri) for uri in batch["uri"].unique().to_pylist()
        }
        for row_index, file in enumerate(batch.to_pylist()):
            fs, root = filesystems_by_uri[file["uri"]]
            try:
                with fs.open_input_stream(
                    root + file["relative_path"], compression=None
                ) as stream:
                    content = stream.read()
            except OSError:
                content = None
            yield batch.slice(row_index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )
