"""The framing of WARC 1.1 records (ISO 28500), read and written one chunk at a time inside tasks."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from itertools import count
from typing import Any, BinaryIO

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_FRAMING = 16 + zlib.MAX_WBITS

# A header block that is longer than this is taken for damage.
MAX_HEAD_BYTES = 2**24

Chunk = dict[str, Any]


class DamagedArchive(ValueError):
    """The bytes are not a sequence of whole WARC records."""


def write_record(
    first: Chunk, following: Iterator[Chunk], out: BinaryIO, level: int
) -> None:
    """Write one record as one gzip member, taking its further chunks from ``following``."""
    packer = zlib.compressobj(level, wbits=GZIP_FRAMING)
    headers = dict(first["headers"])
    http_head = first["http_head"] or b""
    fields = (
        " ".join(f"{name}: {value}".replace("\r", "\n").split("\n")).encode()
        for name, value in headers.items()
    )
    out.write(packer.compress(LINE_END.join([VERSION, *fields, b"", http_head])))
    chunk, length = first, len(http_head)
    for number in count():
        if chunk is None or (chunk["record_id"], chunk["chunk_no"]) != (
            first["record_id"],
            number,
        ):
            raise ValueError(f"record {first['record_id']} lacks its chunk {number}")
        out.write(packer.compress(chunk["data"] or b""))
        length += len(chunk["data"] or b"")
        if chunk["is_last"]:
            break
        chunk = next(following, None)
    if length != _content_length(headers):
        raise ValueError(
            f"record {first['record_id']} has {length} bytes, not those of its Content-Length"
        )
    out.write(packer.compress(2 * LINE_END) + packer.flush())


def read_chunks(raw: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """The chunks of all records in a plain or gzipped stream. Damage ends it with a row that has an ``error``."""
    stream = io.BufferedReader(raw)
    if stream.peek(2).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while version := stream.readline(MAX_HEAD_BYTES):
            if version.startswith(b"WARC/"):
                yield from _read_record(stream, chunk_bytes)
            elif version.strip():
                raise DamagedArchive("a record does not begin with its version")
    except (DamagedArchive, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    head = _read_head(stream, MAX_HEAD_BYTES)
    if not head.endswith((b"\n\r\n", b"\n\n")):
        raise DamagedArchive("the header of a record does not end")
    headers = _parse_fields(head)
    left = _content_length(headers)
    is_http = (
        _get_header_field(headers, "content-type")
        .lower()
        .startswith("application/http")
    )
    http_head = _read_head(stream, min(left, MAX_HEAD_BYTES)) if is_http else b""
    left -= len(http_head)
    record = {
        "record_id": _get_header_field(headers, "warc-record-id"),
        "headers": headers,
        "http_head": http_head,
    }
    digest, payload_bytes = hashlib.sha256(), left
    for number in count():
        data = stream.read(min(left, chunk_bytes))
        if len(data) < min(left, chunk_bytes):
            raise DamagedArchive(f"record {record['record_id']} is cut short")
        digest.update(data)
        left -= len(data)
        progress = {
            "bytes_so_far": payload_bytes - left,
            "digest_so_far": digest.hexdigest(),
        }
        yield record | progress | {
            "chunk_no": number,
            "is_last": not left,
            "data": data,
        }
        if not left:
            return


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """The lines up to and with the first empty one, or as many bytes as the limit allows."""
    head = bytearray()
    while line := stream.readline(limit - len(head)):
        head += line
        if line in (LINE_END, b"\n"):
            break
    return bytes(head)


def _parse_fields(head: bytes) -> dict[str, str]:
    """Folded lines are joined, and the values of a repeated field are separated by commas."""
    fields: dict[str, str] = {}
    unfolded = (
        head.replace(LINE_END, b"\n").replace(b"\n ", b" ").replace(b"\n\t", b" ")
    )
    for line in filter(None, unfolded.decode(errors="replace").split("\n")):
        name, _, value = (part.strip(" \t") for part in line.partition(":"))
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _get_header_field(headers: Mapping[str, str], lower_name: str) -> str:
    return next(
        (value for name, value in headers.items() if name.lower() == lower_name), ""
    )


def _content_length(headers: Mapping[str, str]) -> int:
    length = _get_header_field(headers, "content-length")
    if not (length.isdecimal() and len(length) < 19):
        raise DamagedArchive("a record has no valid Content-Length")
    return int(length)
