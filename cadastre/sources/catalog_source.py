"""A Spark data source for the catalog views of live instances.

Spark's JDBC source runs one job per read, which for thousands of instances means hundreds of thousands of
jobs, and any error fails the job. Here each statement is a partition of a single scan, so a database is read by
one task per view, or more if it is large. Each task streams its results as packets with the schema of the
``catalog_replies`` table, and also reports errors as packets.
"""

from __future__ import annotations

import base64
import json
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass
from datetime import datetime
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cadastre.sources.schemas import TABLES

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SIZE = 2000
PACKET_SCHEMA = TABLES["catalog_replies"]

# Opens a DB-API connection, given a server, a database and a statement timeout in seconds.
ConnectionFactory = Callable[[str, str, int], Any]


@dataclass
class ReadRequest(InputPartition):
    """An input partition covering a whole read, or one of the ``slices`` of a large read.

    Attributes:
        database_name: the database to connect to. Packets are keyed by ``database_id``.
        statements: the SQL statement, optionally followed by a fallback for older servers.
        fields: the names of the columns that the statements select.
    """

    instance_id: int
    server_name: str
    database_id: int
    database_name: str
    view_name: str
    statements: Sequence[str]
    fields: Sequence[str]
    slice_no: int = 0
    slices: int = 1


def scan(
    spark: SparkSession,
    requests: Sequence[ReadRequest],
    connect: ConnectionFactory,
    limit_seconds: int,
) -> DataFrame:
    """Return the response packets for the requests. Every action on the result queries the servers again."""

    # Options appear in plans and logs, so capture the connection factory and its credentials in the class instead.
    class CatalogSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "sql_server_catalog"

        def schema(self) -> str:
            return PACKET_SCHEMA

        def reader(self, schema: StructType) -> CatalogReader:
            # Pop the requests, because the source and its remaining options are serialized to every task.
            request_dicts = json.loads(self.options.pop("requests"))
            return CatalogReader(
                request_dicts, connect, limit_seconds, to_arrow_schema(schema)
            )

    spark.dataSource.register(CatalogSource)
    return spark.read.format(CatalogSource.name()).load(
        requests=json.dumps([vars(request) for request in requests])
    )


class CatalogReader(DataSourceReader):
    """Runs each request in its own task, on its own connection."""

    def __init__(
        self,
        requests: list[dict],
        connect: ConnectionFactory,
        limit_seconds: int,
        schema: pa.Schema,
    ) -> None:
        self.requests = requests
        self.connect = connect
        self.limit_seconds = limit_seconds
        self.schema = schema

    def __getstate__(self) -> dict[str, object]:
        """Omit the requests when pickling, since each task only needs the one it receives as its partition."""
        return vars(self) | {"requests": []}

    def partitions(self) -> list[ReadRequest]:
        return [ReadRequest(**request) for request in self.requests]

    def read(self, request: ReadRequest | None) -> Iterator[pa.RecordBatch]:
        """Yield at least one packet per request, stopping after the first that times out or has an error."""
        if request is None:
            return
        read_key = {
            name: getattr(request, name)
            for name in ("instance_id", "database_id", "view_name")
        }
        start_time = time.monotonic()
        packet_numbers = count(request.slice_no, request.slices)

        def build_packet(rows: list[str], error: str | None = None) -> pa.RecordBatch:
            elapsed_ms = int(1000 * (time.monotonic() - start_time)) + 1
            fields = {
                "packet_no": next(packet_numbers),
                "elapsed_ms": elapsed_ms,
                "error": error,
                "rows": rows,
            }
            return pa.RecordBatch.from_pylist([read_key | fields], self.schema)

        try:
            with closing(self._fetched(request)) as batches:
                for rows in batches:
                    yield (packet := build_packet(rows))
                    # The connection's statement timeout does not fire while rows keep arriving slowly.
                    if packet["elapsed_ms"][0].as_py() > 1000 * self.limit_seconds:
                        return
        except ImportError:
            raise
        except Exception as error:
            yield build_packet([], repr(error))

    def _fetched(self, request: ReadRequest) -> Iterator[list[str]]:
        """Yield batches of JSON-encoded rows, followed by an empty batch that marks the end of the result."""
        encode = json.JSONEncoder(default=_as_text).encode
        connection = self.connect(
            request.server_name, request.database_name, self.limit_seconds
        )
        try:
            cursor = connection.cursor()
            _execute_with_fallback(cursor, *request.statements)
            while rows := cursor.fetchmany(FETCH_SIZE):
                yield [encode(dict(zip(request.fields, row))) for row in rows]
            yield []
        finally:
            # A broken connection may also fail to close; the read already reports the original error.
            with suppress(Exception):
                connection.close()


def _execute_with_fallback(
    cursor: Any, statement: str, fallback_statement: str | None = None
) -> None:
    """Execute a statement, falling back only on an unknown column so that a timed-out query never runs twice."""
    try:
        cursor.execute(statement)
    except Exception as error:
        if fallback_statement is None or type(error).__name__ != "ProgrammingError":
            raise
        cursor.execute(fallback_statement)


def _as_text(value: object) -> str:
    if isinstance(value, bytes | bytearray):
        return base64.b64encode(value).decode()
    return (
        value.isoformat(timespec="microseconds")
        if isinstance(value, datetime)
        else str(value)
    )
