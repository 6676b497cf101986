"""Tests for writing and reading WARC archives. All pages and corrupt files are synthetic."""

import gzip
import io
import tracemalloc
from datetime import UTC, datetime
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cadastre.llm import queries, sql, warc
from cadastre.llm.warc_format import read_chunks, write_record
from tests.llm.corpora import fetch_sql_rows, with_conflicting_columns
from tests.support import assert_rows, collect_tuples

CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)
EDGE_CASE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 5
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\nNote: one\r\n two\r\ncontent-length: 3\r\n\r\n"
    b"abc\r\n\r\n"
)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    rows = [
        (None, "http://a.example/", "y" * 100, "response", None),
        (0, "http://a.example/", "y" * 100, "revisit", None),
        *[(1, None, EDGE_CASE_PAYLOAD, "response", None)] * 2,
        *[(2, "http://a.example/a b\r\nWARC-Type: x", EDGE_CASE_PAYLOAD, "revisit", 1)]
        * 2,
        *(
            (page_id, "", html, "response", None)
            for page_id, html in enumerate([None, "", "x" * 99, "x" * 99], 3)
        ),
        (7, "http://a.example/ü", "😀" * 500_000, "response", None),
    ]
    make_pages_df(spark, [row[:3] for row in rows]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result_df = queries.warc_round_trip(
        spark, str(tmp_path), str(tmp_path / "the archives")
    )

    payloads = [(row[2] or "").encode() for row in rows]
    assert_rows(
        result_df,
        [
            (row[0], len(data), sha256(data).hexdigest(), *row[3:])
            for row, data in zip(rows, payloads)
        ],
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("the archives/*.warc.gz")
    )
    assert warc_bytes.count(EDGE_CASE_PAYLOAD.encode()) == 2
    assert (
        b"WARC-Target-URI: http://a.example/a%20b%0D%0AWARC-Type:%20x\r\n" in warc_bytes
    )


def test_out_of_order_chunks_round_trip_with_running_digests(spark, tmp_path):
    texts = {page_id: f"page {page_id} " * 9 for page_id in range(12)}
    chunks_df = warc.build_page_chunks(
        make_pages_df(
            spark, [(page_id, None, text) for page_id, text in texts.items()]
        ),
        CAPTURED_AT,
        7,
    )
    unordered_df = chunks_df.union(chunks_df.filter("chunk_no = 1")).orderBy(
        F.xxhash64("record_id", "chunk_no")
    )
    segments_df = warc.write_archives(
        unordered_df, str(tmp_path / "archives"), file_bytes=1200, segment_bytes=500
    )
    result_df = warc.read_archives(segments_df, chunk_bytes=40)

    assert segments_df.count() > segments_df.select("file").distinct().count() > 1
    assert_rows(
        result_df.select(
            warc.get_header_field("page-id").cast("int"),
            "chunk_no",
            "is_last",
            "data",
            "digest_so_far",
        ),
        [
            (
                page_id,
                chunk_no,
                chunk_no == 1,
                text[end - 40 : end].encode(),
                sha256(text[:end].encode()).hexdigest(),
            )
            for page_id, text in texts.items()
            for chunk_no, end in enumerate([40, 80])
        ],
    )


def test_missing_chunk_fails_without_publishing_files(spark, tmp_path):
    chunks_df = warc.build_page_chunks(
        make_pages_df(spark, [(1, None, "abcdef")]), CAPTURED_AT, 2
    )
    with pytest.raises(PythonException, match="lacks its chunk 1"):
        warc.write_archives(
            chunks_df.filter("chunk_no != 1"), str(tmp_path / "archives")
        )
    assert not list(tmp_path.iterdir())


def test_publish_is_idempotent_and_moves_only_committed_files(tmp_path):
    (tmp_path / "attempts").mkdir()
    for name in ("committed", "abandoned"):
        (tmp_path / "attempts" / name).write_text(name)

    def publish(name):
        return list(
            warc._publish_files(
                (tmp_path / "attempts").as_uri(), [pa.record_batch({"file": [name]})]
            )
        )

    assert publish("committed") == publish("committed")
    assert sorted(path.name for path in tmp_path.iterdir()) == ["attempts", "committed"]
    with pytest.raises(FileNotFoundError):
        publish("lost")


def test_many_revisits_match_brute_force(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", "é" * (page_id * 7 % 13 + 44))
        for page_id in range(90, -10, -1)
    ]
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = html.encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), sha256(payload).hexdigest(), *record))
    assert_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_read_archives_handles_third_party_and_corrupt_files(spark, tmp_path):
    compressed = gzip.compress(THIRD_PARTY_WARC)
    files = {
        "plain.warc": THIRD_PARTY_WARC,
        "cut.warc.gz": compressed + compressed[:30],
        "no.warc": b"?",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    segments_df = warc.list_archive_segments(spark, str(tmp_path))
    with pytest.raises(PythonException, match="DamagedArchive"):
        warc.read_archives(segments_df).collect()
    chunks_df = warc.read_archives(segments_df, skip_damage=True)

    records_df = warc.resolve_records(chunks_df).select(
        "record_type", warc.get_header_field("note"), "payload_digest"
    )
    assert_rows(records_df, [("resource", "one two", sha256(b"abc").hexdigest())] * 2)
    corrupt_df = chunks_df.filter("error IS NOT NULL").select(
        F.substring_index("file", "/", -1)
    )
    assert_rows(corrupt_df, [("cut.warc.gz",), ("no.warc",)])


def test_large_record_is_streamed_with_bounded_memory():
    data = bytes(2**16)
    count = 1024
    archive = io.BytesIO()
    record = {
        "record_id": "<urn:a>",
        "headers": {"Content-Length": str(count * len(data))},
        "http_head": None,
    }
    chunks = (
        record | {"chunk_no": i, "is_last": i == count - 1, "data": data}
        for i in range(count)
    )
    tracemalloc.start()
    try:
        write_record(next(chunks), chunks, archive, level=1)
        archive.seek(0)
        (last_chunk,) = (
            chunk for chunk in read_chunks(archive, 2**16) if chunk["is_last"]
        )
        assert tracemalloc.get_traced_memory()[1] < 2**22
    finally:
        tracemalloc.stop()
    assert last_chunk["digest_so_far"] == sha256(data * count).hexdigest()


def test_empty_input_returns_no_records(spark, tmp_path):
    segments_df = warc.write_archives(
        warc.build_page_chunks(make_pages_df(spark, []), CAPTURED_AT),
        str(tmp_path / "archives"),
    )
    assert warc.resolve_records(warc.read_archives(segments_df)).isEmpty()


def test_round_trip_query_matches_sql(spark, estate):
    assert_rows(
        queries.warc_round_trip(spark, estate),
        collect_tuples(fetch_sql_rows(estate, sql.ARCHIVED_PAGES)),
    )
