"""Directory and file operations on any Spark-supported file system, using the Hadoop FileSystem API."""

from __future__ import annotations

import hashlib
import posixpath
import re
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

ARROW_SCHEMES = {"s3a": "s3"}

join = posixpath.join


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, target = _resolve_filesystem(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(f"{new_path} exists already and is not replaced")
    if not fs.rename(_hadoop_path(spark, path), target):
        raise OSError(f"could not rename {path} to {new_path}")


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to an absolute URI that ``pyarrow.fs`` can resolve."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    scheme, _, rest = (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().partition(":")
    )
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob pattern."""
    fs, hadoop_path = _resolve_filesystem(
        spark, join(re.sub(r"[*?\[\]{}]", r"\\\g<0>", folder), pattern)
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def state(spark: SparkSession, path: str) -> str | None:
    """Hash the names, sizes and modification times of all files at or under a path; return None if it is missing."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    file_iterator = fs.listFiles(hadoop_path, True)
    file_metadata = []
    while file_iterator.hasNext():
        status = file_iterator.next()
        file_metadata.append(
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
        )
    return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, such as a log. An existing file is never overwritten."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_filesystem(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


@contextmanager
def growing_text(spark: SparkSession, path: str) -> Iterator[Callable[[str], None]]:
    """Create a UTF-8 file and yield an append function whose writes are visible immediately and survive a crash."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    # Bypass the local file system's checksum layer, which would buffer the trailing bytes.
    stream = (fs.getRawFileSystem() if "getRawFileSystem" in dir(fs) else fs).create(
        hadoop_path, False
    )
    lock = threading.Lock()

    def append_text(text: str) -> None:
        with lock:
            stream.write(text.encode())
            stream.hflush()

    try:
        yield append_text
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def own_path(spark: SparkSession, folder: str, purpose: str) -> Iterator[str]:
    """Yield a unique temporary path in a directory and delete it recursively on exit.

    This is the only place where the library deletes anything.
    """
    path = join(folder, f"{purpose}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_filesystem(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(
    spark: SparkSession, path: str, staging: str | None = None
) -> Iterator[str]:
    """Yield a staging path, next to ``path`` or in ``staging``, and rename it to ``path`` on success.

    Readers never see partial output, and existing data is never overwritten.
    """
    with own_path(
        spark, staging or _hadoop_path(spark, path).getParent().toString(), "pending"
    ) as staging_path:
        yield staging_path
        rename(spark, staging_path, path)
