"""Read many live instances in parallel: first the instance-level views, then the database-level views.

Live and recorded responses share a format, so :mod:`cadastre.sources.replies` validates, casts and nests both.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from itertools import islice
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cadastre.operators.catalog.scope import collected_databases
from cadastre.operators.etl.inventory import CATALOG_DATABASE
from cadastre.sinks import filesystem, scratch
from cadastre.sources.catalog_source import (
    PACKET_SCHEMA,
    ConnectionFactory,
    ReadRequest,
    scan,
)
from cadastre.sources.replies import READ_TIMEOUT_SECONDS, Replies
from cadastre.sources.schemas import DATABASE_KEY
from cadastre.sources.system_views import (
    DATABASE,
    DATABASE_LIST,
    ETL_CATALOG,
    INSTANCE,
    SCHEMA_LIST,
    VIEWS,
    View,
)

# The database in which instance-level views are queried.
INSTANCE_DATABASE_ID = 1
INSTANCE_DATABASE = "master"

# Reads of object-level views are split into one slice per this many objects in the database.
OBJECTS_PER_SLICE = 50_000
SIZING = "object_count"
SIZING_STATEMENT = "SELECT COUNT_BIG(*) FROM sys.objects"

# Scan partitions are planned on the driver, so cap the number of requests it holds at once.
REQUESTS_PER_SCAN = 20_000

LOCATION_COLUMNS = ["instance_id", "server_name", "database_id", "database_name"]


def odbc(attributes: str) -> ConnectionFactory:
    """Build a connection factory from all ODBC attributes except server and database. Executors need ``pyodbc``."""

    def connect(server: str, database: str, limit_seconds: int) -> Any:
        try:
            import pyodbc
        except ImportError as error:
            raise ImportError(
                "reading live instances needs the pyodbc package on the executors"
            ) from error
        server, database = (name.replace("}", "}}") for name in (server, database))
        connection = pyodbc.connect(
            f"SERVER={{{server}}};DATABASE={{{database}}};{attributes}", autocommit=True
        )
        connection.timeout = limit_seconds
        return connection

    return connect


def odbc_from(path: str) -> ConnectionFactory:
    """Call :func:`odbc` with attributes read from a local file, to keep credentials off the command line."""
    return odbc(Path(path).read_text(encoding="utf-8").strip())


def read_live(
    servers: DataFrame,
    connect: ConnectionFactory,
    databases: Sequence[str] = (),
    limit_seconds: int = READ_TIMEOUT_SECONDS,
    views: Collection[str] = VIEWS,
) -> Replies:
    """Eagerly read the instances once and persist their responses to scratch storage.

    Lists each instance's databases, then each database's schemas and object count. The remaining views are read
    only from databases whose schemas could be listed. A read that fails or times out does not stop the others.
    Each slice of a read gets the full timeout, and one failed slice fails the whole read.

    Args:
        servers: the ``instance_id`` to assign to each instance, and the ``server_name`` to connect to.
        databases: the databases to read. Defaults to all online user databases.
        views: the names of the views to read. The database and schema lists are always read.
    """
    spark = servers.sparkSession
    addresses = servers.select("instance_id", "server_name")
    scratch_path = scratch.new_scratch_path(spark, "packets")
    filesystem.make_folder(spark, scratch_path)

    def run_requests(requests: Iterator[ReadRequest]) -> DataFrame:
        while batch := list(islice(requests, REQUESTS_PER_SCAN)):
            # Adjacent tasks run concurrently, so spread them across servers.
            batch.sort(
                key=lambda request: (
                    request.slice_no,
                    request.view_name,
                    request.database_id,
                )
            )
            scan(spark, batch, connect, limit_seconds).write.mode("append").parquet(
                scratch_path
            )
        return spark.read.schema(PACKET_SCHEMA).parquet(scratch_path)

    def parse_responses(packets: DataFrame, *view_names: str) -> Replies:
        return Replies.of(
            packets.filter(F.col("view_name").isin(*view_names)),
            databases,
            limit_seconds,
        )

    def select_views(level: str) -> list[View]:
        return [
            view
            for name, view in VIEWS.items()
            if view.level == level and name in (DATABASE_LIST, *views)
        ]

    instance_scope = {"database_id": F.lit(INSTANCE_DATABASE_ID)}
    instances = addresses.withColumns(
        {**instance_scope, "database_name": F.lit(INSTANCE_DATABASE)}
    )
    database_listing = parse_responses(
        run_requests(_build_view_requests(instances, select_views(INSTANCE))),
        DATABASE_LIST,
    )

    etl_catalogs = collected_databases(
        database_listing.rows(DATABASE_LIST), [CATALOG_DATABASE]
    ).withColumns(instance_scope)
    run_requests(
        _build_view_requests(
            etl_catalogs.join(addresses, "instance_id"), select_views(ETL_CATALOG)
        )
    )
    packets = run_requests(
        _build_discovery_requests(
            database_listing.databases.join(addresses, "instance_id")
        )
    )

    object_count = F.max(
        F.get_json_object(F.get("rows", 0), f"$.{SIZING}").try_cast("bigint")
    )
    sizes = packets.filter(F.col("view_name") == SIZING).groupBy(*DATABASE_KEY)
    sizes = sizes.agg(F.ceil(object_count / OBJECTS_PER_SLICE).alias("slices"))
    accessible_databases = parse_responses(
        packets, DATABASE_LIST, SCHEMA_LIST
    ).databases.filter("have_schemas")
    remaining_views = [
        view for view in select_views(DATABASE) if view.name != SCHEMA_LIST
    ]
    packets = run_requests(
        _build_view_requests(
            accessible_databases.join(addresses, "instance_id").join(
                sizes, DATABASE_KEY, "left"
            ),
            remaining_views,
        )
    )
    return parse_responses(packets, *VIEWS)


def _iter_locations(locations: DataFrame) -> Iterator[Row]:
    """Iterate over the locations one partition at a time, spreading each instance's databases across partitions."""
    return locations.repartition(*DATABASE_KEY).toLocalIterator()


def _build_view_requests(
    locations: DataFrame, views: Sequence[View]
) -> Iterator[ReadRequest]:
    for location in _iter_locations(locations):
        for view in views:
            yield from _build_slice_requests(location, view)


def _build_discovery_requests(databases: DataFrame) -> Iterator[ReadRequest]:
    for location in _iter_locations(databases):
        yield from _build_slice_requests(location, VIEWS[SCHEMA_LIST])
        yield ReadRequest(
            *(location[name] for name in LOCATION_COLUMNS),
            SIZING,
            [SIZING_STATEMENT],
            [SIZING],
        )


def _build_slice_requests(location: Row, view: View) -> Iterator[ReadRequest]:
    """Yield one request per slice of a view. A database of unknown size is read in a single slice."""
    num_slices = (view.sliced_by and location.asDict().get("slices")) or 1
    for slice_no in range(num_slices):
        statements = view.statements(slice_no, num_slices)
        yield ReadRequest(
            *(location[name] for name in LOCATION_COLUMNS),
            view.name,
            statements,
            view.fields().names,
            slice_no,
            num_slices,
        )
