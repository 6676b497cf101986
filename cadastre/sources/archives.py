"""Read project archives: ZIP files stored in a binary column and decompressed in memory on executors.

An archive is *readable* only if it is complete and all its members decompress. A truncated, corrupt or
encrypted archive yields no members and does not affect other projects. Members are never written to disk.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from cadastre.functions.paths import SEPARATOR
from cadastre.sources.schemas import PROJECT_KEY

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPORTED = "exported"
MISSING = "missing"
UNREADABLE = "unreadable"

# Deployed members are the packages and parameter files at the top level of the archive.
DEPLOYED_MEMBER_PATTERN = re.compile(r"[^/\\]*\.(dtsx|params) *", re.IGNORECASE)

# Spark's size limit for a single value. Larger deployed members are listed with null content and read in chunks
# by :mod:`cadastre.sources.streamed_files`.
MAX_VALUE_BYTES = 2**31 - 2**16

BATCH_BYTES = 16 * 2**20

UNPACKED_SCHEMA = (
    "instance_id bigint, project_id bigint, path string, content binary, "
    "status string, members bigint, unpacked_bytes bigint"
)
STATUS_COLUMNS = ["status", "members", "unpacked_bytes"]


def with_archive_status(projects_df: DataFrame) -> DataFrame:
    """Replace the ``archive`` column with ``status``, ``members`` and ``unpacked_bytes``.

    The status is "exported" for a readable archive. Otherwise it is "missing" or "unreadable" and both counts are zero.
    """
    status_schema = StructType(
        [
            field
            for field in StructType.fromDDL(UNPACKED_SCHEMA)
            if field.name in STATUS_COLUMNS
        ]
    )
    arrow_type = to_arrow_type(status_schema)

    def inspect_archives(archives: pa.Array) -> pa.Array:
        return pa.array(
            [
                _decompress_archive(archive.as_py(), keep_bytes=0).state
                for archive in archives
            ],
            arrow_type,
        )

    # Marked nondeterministic only so that filtering on the status does not decompress each archive twice.
    status_udf = F.arrow_udf(inspect_archives, status_schema).asNondeterministic()
    return (
        projects_df.withColumn("state", status_udf("archive"))
        .select("*", "state.*")
        .drop("archive", "state")
    )


def unpack_projects(projects_df: DataFrame) -> DataFrame:
    r"""Unpack the archives in a single pass, returning one row per project and one per deployed member.

    Project rows have the columns of :func:`with_archive_status`. Member rows have a null ``status``,
    a ``path`` of the form ``folder\project\member``, and the member's ``unpacked_bytes`` and ``content``.
    """
    schema = StructType.fromDDL(UNPACKED_SCHEMA)
    archives_df = projects_df.select(
        *PROJECT_KEY,
        F.concat_ws(SEPARATOR, "folder_name", "name").alias("path"),
        "archive",
    )
    return archives_df.mapInArrow(
        partial(_unpack_archives, to_arrow_schema(schema)), schema
    )


def iter_deployed_members(
    archive: bytes | None,
) -> Iterable[tuple[str, int, Callable[[], BinaryIO]]]:
    """Return the name, size and stream opener of each deployed member of a readable archive."""
    return _decompress_archive(archive, keep_bytes=BATCH_BYTES).streams


class _DecompressedArchive(NamedTuple):
    """An archive's status fields (``state``) and its deployed members (``streams``)."""

    state: dict[str, str | int]
    streams: Iterable[tuple[str, int, Callable[[], BinaryIO]]] = ()

    @property
    def members(self) -> Iterator[tuple[str, bytes | None]]:
        """The name and content of each deployed member. Content is None above ``MAX_VALUE_BYTES``."""
        return (
            (name, opener().read() if size <= MAX_VALUE_BYTES else None)
            for name, size, opener in self.streams
        )


def _decompress_archive(archive: bytes | None, keep_bytes: int) -> _DecompressedArchive:
    """Stream every member, regardless of size, to verify its checksum.

    No member is returned until all have been validated. Up to ``keep_bytes`` of deployed members are
    cached during validation; the rest are decompressed again on demand.
    """
    if archive is None:
        return _DecompressedArchive(dict(zip(STATUS_COLUMNS, (MISSING, 0, 0))))
    content_cache = {}
    try:
        zip_file = ZipFile(io.BytesIO(archive))
        for member in zip_file.infolist():
            with zip_file.open(member) as stream:
                if (
                    DEPLOYED_MEMBER_PATTERN.fullmatch(member.filename)
                    and member.file_size <= keep_bytes
                ):
                    content_cache[member.filename] = stream.read(member.file_size)
                    keep_bytes -= member.file_size
                while stream.read(BATCH_BYTES):
                    pass
    except MemoryError:
        raise
    except Exception:
        # A corrupt archive can raise many different exception types, depending on where the corruption is.
        return _DecompressedArchive(dict(zip(STATUS_COLUMNS, (UNREADABLE, 0, 0))))

    def open_member(member: ZipInfo) -> BinaryIO:
        return (
            io.BytesIO(content_cache[member.filename])
            if member.filename in content_cache
            else zip_file.open(member)
        )

    files = [member for member in zip_file.infolist() if not member.is_dir()]
    state = dict(
        zip(
            STATUS_COLUMNS,
            (EXPORTED, len(files), sum(member.file_size for member in files)),
        )
    )
    deployed_members = (
        member for member in files if DEPLOYED_MEMBER_PATTERN.fullmatch(member.filename)
    )
    return _DecompressedArchive(
        state,
        [
            (info.filename, info.file_size, partial(open_member, info))
            for info in deployed_members
        ],
    )


def _unpack_archives(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield project and member rows in bounded batches, regardless of an archive's uncompressed size."""
    for batch in batches:
        rows, buffered_bytes = [], 0
        for project in batch.to_pylist():
            decompressed = _decompress_archive(
                project.pop("archive"), keep_bytes=BATCH_BYTES
            )
            rows.append(project | decompressed.state)
            for (name, content), (_, size, _) in zip(
                decompressed.members, decompressed.streams
            ):
                path = project["path"] + SEPARATOR + name
                rows.append(
                    project | {"path": path, "content": content, "unpacked_bytes": size}
                )
                buffered_bytes += len(content or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)
