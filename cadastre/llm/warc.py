"""Read and write web archives (WARC) as a table of chunked records.

Payloads can be far too large for a single row, so each record is split across rows. Neither the
writer nor the reader holds more than one batch of rows in memory:

- ``record_id`` and the zero-based ``chunk_no`` identify a row, and ``is_last`` marks a record's final chunk;
- ``headers`` is a map of the record's WARC fields, and ``http_head`` is the HTTP header preceding its payload;
- ``data`` is a chunk of the payload. A record with no payload has one empty chunk.

The reader adds ``bytes_so_far`` and ``digest_so_far``, the cumulative length and SHA-256 of the payload
including the current chunk. The last chunk therefore describes the whole record without an aggregation.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cadastre.functions.evaluation import let
from cadastre.llm.expressions import index_range, encode_utf8
from cadastre.llm.warc_format import DamagedArchive, read_chunks, write_record
from cadastre.operators.skew import join_aggregate, bloom_filter_join
from cadastre.sinks import filesystem
from cadastre.sinks.filesystem import ARROW_SCHEMES
from cadastre.sinks.scratch import materialize

CHUNKS = "record_id string, chunk_no bigint, is_last boolean, headers map<string,string>, http_head binary, data binary"
READ_CHUNKS = (
    f"{CHUNKS}, bytes_so_far bigint, digest_so_far string, file string, error string"
)
SEGMENTS = "file string, start bigint, length bigint"
SEGMENT_TABLE = "segments"

CHUNK_BYTES = 2**16
BATCH_BYTES = 2**22
BATCH_ROWS = 2048

# Files, and the segments within them, roll over after the first record that takes them past these sizes.
FILE_BYTES = 2**30
SEGMENT_BYTES = 2**25
COMPRESSION_LEVEL = 3

MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def get_header_field(name: str) -> Column:
    """Look up a WARC field in ``headers`` by case-insensitive name."""
    return F.get(
        F.map_values(
            F.map_filter("headers", lambda key, _: F.lower(key) == name.lower())
        ),
        0,
    )


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one record per row of ``page_id``, ``url`` and ``html``, with its chunks contiguous and in order.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes
    a response, and the others become revisits that refer to it and store no payload. Null ids sort
    first, and the record id breaks ties. Null html is treated as empty, a null URL becomes
    "about:blank", and spaces and control characters in URLs are percent-encoded. Rows with identical
    values in all three columns produce duplicate records. Other columns are ignored.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk must hold at least one byte")
    captures = (
        pages.select(
            "page_id", _target_uri().alias("uri"), encode_utf8("html").alias("payload")
        )
        .withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload")})
        .withColumn("record_id", _record_id())
    )
    # Shuffle only digests to find the originals, then only the pages that may be revisits.
    candidates = materialize(
        captures.where(F.col("size") >= min_revisit_bytes).drop("payload")
    )
    originals = candidates.groupBy("digest").agg(
        F.min(F.struct("page_id", "record_id", "uri")).alias("original")
    )
    revisits = join_aggregate(candidates, originals, ["digest"]).where(
        "record_id != original.record_id"
    )
    revisits = materialize(revisits.select("record_id", "original").distinct())
    records = bloom_filter_join(captures, revisits, ["record_id"], "left")

    is_revisit = F.col("original").isNotNull()
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_head = F.format_string(HTTP_HEAD, "size").cast("binary")
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head).cast("bigint") + F.length(stored_payload),
    }
    headers = F.map_from_arrays(
        F.lit(list(fields)),
        F.array(*(value.cast("string") for value in fields.values())),
    )
    return records.select(
        "record_id",
        F.map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        http_head.alias("http_head"),
        stored_payload.alias("stored"),
    ).select(
        "record_id",
        "headers",
        "http_head",
        F.inline(let(F.col("stored"), lambda data: _split_payload(data, chunk_bytes))),
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    in_order: bool = False,
    file_bytes: int = FILE_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Write a chunk table to ``.warc.gz`` files in a new folder and return their index (:func:`read_segment_index`).

    Each task attempt writes its own files. Only files from attempts that Spark commits are published,
    also on the executors, so losing an executor leaves no partial files or duplicate records. A record
    with a missing chunk fails the job, and the output folder is not created.

    Args:
        in_order: whether each record's chunks are already contiguous and ordered within a partition.
            If false, chunks are repartitioned, sorted and deduplicated before writing.
    """
    spark = chunks.sparkSession
    chunks = chunks.select(*StructType.fromDDL(CHUNKS).names)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    with filesystem.publishing(spark, folder) as staging, filesystem.own_path(
        spark, staging, "attempts"
    ) as attempts:
        filesystem.make_folder(spark, attempts)
        write = partial(
            _write_files,
            filesystem.to_arrow_uri(spark, attempts),
            not in_order,
            file_bytes,
            segment_bytes,
        )
        chunks.mapInArrow(write, SEGMENTS).write.parquet(
            filesystem.join(staging, SEGMENT_TABLE)
        )
        committed = (
            spark.read.schema(SEGMENTS)
            .parquet(filesystem.join(staging, SEGMENT_TABLE))
            .where("start = 0")
        )
        publish = partial(_publish_files, filesystem.to_arrow_uri(spark, attempts))
        committed.repartition(spark.sparkContext.defaultParallelism, "file").mapInArrow(
            publish, SEGMENTS
        ).count()
    return read_segment_index(spark, folder)


def read_segment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segment index written by :func:`write_archives`.

    Each segment is a byte range of complete records: ``file``, ``start``, ``length``.
    """
    segments = spark.read.schema(SEGMENTS).parquet(
        filesystem.join(folder, SEGMENT_TABLE)
    )
    return segments.withColumn(
        "file", F.concat_ws("/", F.lit(filesystem.to_arrow_uri(spark, folder)), "file")
    )


def list_archive_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` files in any folder, with one segment per file."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select(
        F.col("path").alias("file"), F.lit(0).cast("bigint").alias("start"), "length"
    )


def read_archives(
    segments: DataFrame, chunk_bytes: int = CHUNK_BYTES, skip_damage: bool = False
) -> DataFrame:
    """Read segments in parallel into a chunk table that includes each row's source ``file``.

    A corrupt segment fails the job. With ``skip_damage``, it instead yields the chunks before the
    corruption, followed by a row with only ``file`` and ``error`` set.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk must hold at least one byte")
    schema = StructType.fromDDL(READ_CHUNKS)
    total_bytes = segments.agg(F.zeroifnull(F.sum("length"))).first()[0]
    num_partitions = max(
        total_bytes // SEGMENT_BYTES,
        segments.sparkSession.sparkContext.defaultParallelism,
    )
    read = partial(_read_files, to_arrow_schema(schema), chunk_bytes, skip_damage)
    return segments.repartition(num_partitions).mapInArrow(read, schema)


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per complete record, resolving revisits to their originals.

    The columns are ``record_id``, ``record_type``, ``headers``, ``payload_bytes`` and ``payload_digest``.
    A revisit takes its payload length and digest from the original record, whose headers are added as
    ``original_headers``. All three are null if the original is not in ``chunks``.
    """
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            get_header_field("WARC-Type").alias("record_type"),
            "headers",
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).select(
        "record_id",
        "record_type",
        "headers",
        get_header_field("WARC-Refers-To").alias("original_id"),
    )
    candidates = records.where(~is_revisit).drop("record_type")
    candidates = candidates.withColumnsRenamed(
        {"record_id": "original_id", "headers": "original_headers"}
    )
    originals = bloom_filter_join(
        candidates, revisits, ["original_id"], "left_semi"
    ).dropDuplicates(["original_id"])
    resolved = join_aggregate(revisits, originals, ["original_id"], "left").drop(
        "original_id"
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _target_uri() -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    encoded = F.transform(
        F.split(url, ""),
        lambda ch: F.when(
            ch.rlike(unsafe_pattern), F.concat(F.lit("%"), F.hex(ch))
        ).otherwise(ch),
    )
    return F.when(url.rlike(unsafe_pattern), F.array_join(encoded, "")).otherwise(url)


def _record_id() -> Column:
    """Build a name-based UUID so that a page's record id is deterministic across task attempts and runs."""
    name_hash = F.md5(F.to_json(F.struct("page_id", "uri", "digest")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _split_payload(payload: Column, chunk_bytes: int) -> Column:
    num_chunks = F.greatest(F.ceil(F.length(payload) / chunk_bytes), F.lit(1)).cast(
        "int"
    )
    return F.transform(
        index_range(num_chunks),
        lambda chunk_no: F.struct(
            chunk_no.cast("bigint").alias("chunk_no"),
            (chunk_no == num_chunks - 1).alias("is_last"),
            F.substring(payload, chunk_no * chunk_bytes + 1, F.lit(chunk_bytes)).alias(
                "data"
            ),
        ),
    )


def _write_files(
    folder_uri: str,
    skip_repeats: bool,
    file_bytes: int,
    segment_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    slice_rows = BATCH_BYTES // CHUNK_BYTES
    slices = (
        batch.slice(start, slice_rows)
        for batch in batches
        for start in range(0, len(batch), slice_rows)
    )
    chunks = (chunk for rows in slices for chunk in rows.to_pylist())
    if skip_repeats:
        chunks = (
            next(duplicates)
            for _, duplicates in groupby(chunks, itemgetter("record_id", "chunk_no"))
        )
    first_chunk = next(chunks, None)
    while first_chunk:
        name, segments, start = f"{uuid.uuid4().hex}.warc.gz", [], 0
        with fs.open_output_stream(
            posixpath.join(folder, name), compression=None, buffer_size=2**20
        ) as out:
            while first_chunk and start < file_bytes:
                write_record(first_chunk, chunks, out, COMPRESSION_LEVEL)
                first_chunk, end = next(chunks, None), out.tell()
                if not first_chunk or end >= min(start + segment_bytes, file_bytes):
                    segments.append(
                        {"file": name, "start": start, "length": end - start}
                    )
                    start = end
        yield pa.RecordBatch.from_pylist(segments)


def _publish_files(
    attempts_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move files from the attempts folder to its parent. Idempotent: a retried task skips files already moved."""
    fs, attempts_path = FileSystem.from_uri(attempts_uri)
    for batch in batches:
        for name in batch["file"].to_pylist():
            target = posixpath.join(posixpath.dirname(attempts_path), name)
            try:
                fs.move(posixpath.join(attempts_path, name), target)
            except OSError:
                if fs.get_file_info(target).type != FileType.File:
                    raise
        yield batch


def _read_files(
    schema: pa.Schema,
    chunk_bytes: int,
    skip_damage: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for segment in (segment for batch in batches for segment in batch.to_pylist()):
        scheme, _, rest = segment["file"].partition(":")
        fs, path = FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
        with fs.open_input_file(path) as file:
            for chunk in read_chunks(
                file.get_stream(segment["start"], segment["length"]), chunk_bytes
            ):
                if "error" in chunk and not skip_damage:
                    raise DamagedArchive(f"{segment['file']}: {chunk['error']}")
                rows.append(chunk | {"file": segment["file"]})
                buffered_bytes += len(chunk.get("data", b""))
                if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
