"""Write exported artifacts and their documents as plain files for users and desktop tools.

Spark's writers do not support custom file names, so tasks write these files through ``pyarrow.fs``.
Writes are idempotent: a retried task writes the same bytes to the same paths.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.paths import file_name, parent_folder
from cadastre.functions.text import empty_if_null
from cadastre.sinks import filesystem

# File systems allow 255 bytes per name.
MAX_NAME_BYTES = 240
TRUNCATED_NAME_CHARS = 50


def write_artifact_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``text`` as UTF-8 to ``instance/origin/folders/stored name/file_name``.

    Each artifact gets its own directory, so files with the same name never overwrite each other.
    """
    root_uri = filesystem.to_arrow_uri(files_df.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            for row in batch.to_pylist():
                path = posixpath.join(root, row["relative_path"])
                fs.create_dir(posixpath.dirname(path))
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(row["text"].encode())
        yield from ()

    parent_segments = F.split(empty_if_null(parent_folder("path")), r"\\")
    path_segments = F.concat(parent_segments, F.array(file_name("path"), "file_name"))
    relative_path = F.concat_ws(
        "/", "instance_id", "origin", F.transform(path_segments, _sanitize_name)
    )
    filesystem.make_folder(files_df.sparkSession, output_dir)
    contents_df = files_df.filter(F.col("text").isNotNull()).select(
        relative_path.alias("relative_path"), "text"
    )
    contents_df.mapInArrow(write_files, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def write_concatenated_files(
    df: DataFrame, output_dir: str, relative_path: Column, text: Column
) -> None:
    """Concatenate the text of all rows that share a path into one UTF-8 file.

    A file's rows must be contiguous within a single partition. Each file is written under a temporary name
    and renamed when complete, so an interrupted task cannot truncate another attempt's output.
    """
    root_uri = filesystem.to_arrow_uri(df.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        for name, file_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
        ):
            path = posixpath.join(root, name)
            staging_path = posixpath.join(
                posixpath.dirname(path), f".pending-{uuid.uuid4().hex}"
            )
            fs.create_dir(posixpath.dirname(path))
            with fs.open_output_stream(staging_path, compression=None) as stream:
                for file_row in file_rows:
                    stream.write(file_row["content"])
            fs.move(staging_path, path)
        yield from ()

    filesystem.make_folder(df.sparkSession, output_dir)
    contents_df = df.select(
        relative_path.alias("path"), text.cast("binary").alias("content")
    )
    contents_df.mapInArrow(write_files, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def _sanitize_name(name: Column) -> Column:
    """Return the name unchanged if it is portable, otherwise a sanitized version with a unique hash prefix.

    Names come from the data, so values such as ``..`` must not allow path traversal.
    """
    unsafe_pattern = r'[\x00-\x1f/:*?"<>|~]|[. ]\z'
    is_safe = ~name.rlike(unsafe_pattern) & (F.octet_length(name) <= MAX_NAME_BYTES)
    sanitized_name = F.right(
        F.regexp_replace(name, unsafe_pattern, "_"), F.lit(TRUNCATED_NAME_CHARS)
    )
    unique_name = F.concat(
        F.substring(F.sha2(name, 256), 1, 12), F.lit("~"), sanitized_name
    )
    return F.when(name == "", "~").when(is_safe, name).otherwise(unique_name)
