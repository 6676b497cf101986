"""Tests for the live reader, using a fake connection with synthetic responses and errors."""

import re
import sys
from datetime import datetime

import pytest
from pyspark import TaskContext, cloudpickle

from cadastre import cli
from cadastre.plans.readings import ViewLandingZone
from cadastre.queries import collection
from cadastre.sinks.reports import read_table
from cadastre.sources.catalog_source import FETCH_SIZE
from cadastre.sources.live import (
    OBJECTS_PER_SLICE,
    SIZING,
    SIZING_STATEMENT,
    odbc,
    read_live,
)
from cadastre.sources.schemas import CATALOG_TABLES, ETL_TABLES
from cadastre.sources.snapshot import Snapshot
from cadastre.sources.system_views import VIEWS
from tests import samples
from tests.support import (
    assert_rows,
    snapshot,
    collect_tuples,
    parse_utc,
    write_snapshot,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STARTED_AT = datetime(2025, 1, 1, 8, 0, 0, 123000)

# The Shop database is sized for three slices, each with more db_columns rows than fit in one fetch.
NUM_SLICES = 3
NUM_COLUMNS = NUM_SLICES * (FETCH_SIZE + 1)
PARTITION = {"object_id": 101, "index_id": 1, "partition_number": 1}

FAKE_RESPONSES = {
    ("master", "sql_instances"): [
        {"server_name": "H", "sqlserver_start_time": STARTED_AT}
    ],
    ("master", "sql_databases"): [
        samples.database(1, db_id, name)
        for db_id, name in enumerate(["msdb", "Shop", "Locked", "SSISDB"], start=4)
    ],
    ("master", "package_files"): [
        {"store": "legacy", "name": "Old", "content": b"\xff\xfe<\x00"}
    ],
    ("Shop", SIZING): [{SIZING: NUM_SLICES * OBJECTS_PER_SLICE}],
    ("Shop", "schemas"): [{"schema_id": 1, "name": "dbo"}],
    ("Shop", "db_objects"): [
        samples.make_db_object(object_id, f"T{object_id}", "U")
        for object_id in range(-3, 4)
    ],
    ("Shop", "db_indexes"): [
        {"object_id": 101, "index_id": index_id} for index_id in (1, 2)
    ],
    ("Shop", "partitions"): [PARTITION | {"rows": 2**40}],
    ("Shop", "allocation_units"): [PARTITION | {"total_pages": 8}] * 2,
    ("Shop", "db_columns"): [
        {"object_id": object_id} for object_id in range(NUM_COLUMNS)
    ],
    ("SSISDB", "etl_executions"): [
        {"execution_id": 1, "start_time": "2025-01-01T10:00:00.1234567Z"}
    ],
}
COMMON_FIELDS = {"db_columns": samples.make_column(0, 1, "Id")}


class ProgrammingError(Exception):
    """Fake DB-API error raised for an unknown column."""


class FakeConnection:
    """Fake DB-API connection and cursor.

    Server "old" lacks a newer column, "slow" times out mid-read and "down" is unreachable.
    """

    def __init__(self, statements, server, database, limit_seconds):
        if server == "down" or database == "Locked":
            raise ConnectionError(f"cannot open {database} with PWD=made-up;")
        assert limit_seconds == 600
        self.statements = statements
        self.server = server
        self.database = database

    def cursor(self):
        return self

    def execute(self, statement):
        """Load the fake result set, recording the Spark task attempt ID in `definition` and `filter_definition`."""
        if self.server == "old" and "[physical_memory_kb]" in statement:
            raise ProgrammingError("invalid column name")
        base_sql, num_slices, slice_no = re.fullmatch(
            r"(?s)(.*?)(?: WHERE ABS\(\S+ % (\d+)\) = (\d+))?", statement
        ).groups()
        view, column_names = self.statements[base_sql]
        task_fields = dict.fromkeys(
            ("definition", "filter_definition"), str(TaskContext.get().taskAttemptId())
        )
        rows = (
            COMMON_FIELDS.get(view, {}) | row | task_fields
            for row in FAKE_RESPONSES.get((self.database, view), [])
        )
        rows = (
            row
            for row in rows
            if not num_slices
            or abs(row["object_id"]) % int(num_slices) == int(slice_no)
        )
        self.rows = [tuple(map(row.get, column_names)) for row in rows]
        self.is_long = len(self.rows) > FETCH_SIZE

    def fetchmany(self, size):
        if self.server == "slow" and self.is_long and len(self.rows) <= size:
            raise TimeoutError("query timeout expired")
        batch, self.rows = self.rows[:size], self.rows[size:]
        return batch

    def close(self):
        pass


@pytest.fixture(scope="module")
def connect(spark):
    statements = {
        sql: (name, view.fields().names)
        for name, view in VIEWS.items()
        for sql in view.statements()
    }
    return lambda *args: FakeConnection(
        statements | {SIZING_STATEMENT: (SIZING, [SIZING])}, *args
    )


@pytest.fixture(scope="module")
def replies(spark, connect):
    servers_df = spark.createDataFrame(
        [(1, "old"), (2, "slow"), (3, "down")], cli.SERVER_LIST_SCHEMA
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr("cadastre.sources.live.REQUESTS_PER_SCAN", 60)
        return read_live(servers_df, connect)


@pytest.fixture(scope="module")
def live(replies):
    return replies.snapshot()


def test_flat_views_are_nested_to_match_table_schemas(spark, live):
    for name in CATALOG_TABLES | ETL_TABLES:
        assert live.table(name).dtypes == snapshot(spark).table(name).dtypes

    allocation_units = [{"total_pages": 8, "used_pages": None, "data_pages": None}] * 2
    partitions = [
        {"partition_number": 1, "rows": 2**40, "allocation_units": allocation_units}
    ]
    indexes_df = live.indexes.filter("instance_id = 1").orderBy("index_id")
    assert indexes_df.toArrow()["partitions"].to_pylist() == [partitions, None]
    assert_rows(
        live.databases.filter("schemas[0].name = 'dbo'"),
        [(1, "Shop"), (2, "Shop")],
        "instance_id",
        "name",
    )


def test_preserves_data_types(live):
    assert_rows(
        live.instances,
        [(1, STARTED_AT), (2, STARTED_AT)],
        "instance_id",
        "sqlserver_start_time",
    )
    assert_rows(live.package_files, [(b"\xff\xfe<\x00",)] * 2, "content")
    assert_rows(
        live.execution_polls,
        [(parse_utc("2025-01-01 10:00:00.123456"),)] * 2,
        "start_time",
    )


def test_large_database_is_read_with_one_task_per_view_and_slice(replies):
    objects = collect_tuples(
        replies.rows("db_objects").filter("instance_id = 1"), "object_id", "definition"
    )
    indexes = collect_tuples(
        replies.rows("db_indexes").filter("instance_id = 1"),
        "object_id",
        "filter_definition",
    )

    assert sorted(object_id for object_id, _ in objects) == list(range(-3, 4))
    assert len({task_id for _, task_id in objects}) == NUM_SLICES
    assert len({task_id for _, task_id in objects + indexes}) == NUM_SLICES + 1


def test_failed_read_returns_no_rows_and_does_not_abort_other_reads(replies, live):
    assert_rows(live.columns.groupBy("instance_id").count(), [(1, NUM_COLUMNS)])
    format_error = "ConnectionError('cannot open {} with PWD=***REDACTED***;')".format
    assert_rows(
        replies.problems()
        .select("instance_id", "database_name", "problem", "message")
        .distinct(),
        [
            *(
                (instance_id, "Locked", "error", format_error("Locked"))
                for instance_id in (1, 2)
            ),
            *(
                (instance_id, "Locked", "database_skipped", None)
                for instance_id in (1, 2)
            ),
            (2, "Shop", "error", "TimeoutError('query timeout expired')"),
            (3, None, "error", format_error("master")),
        ],
    )


def test_other_views_are_queried_only_after_schemas_read_succeeds(replies):
    assert set(
        collect_tuples(
            replies.reads.filter("database_id IN (4, 6)"), "database_id", "view_name"
        )
    ) == {(6, "schemas")}


def test_read_exceeding_time_limit_times_out(spark, connect):
    servers_df = spark.createDataFrame([(1, "old")], cli.SERVER_LIST_SCHEMA)
    result = read_live(
        servers_df,
        lambda server, database, _: connect(server, database, 600),
        limit_seconds=0,
    )

    assert result.rows("sql_instances").isEmpty()
    assert_rows(result.reads.select("status").distinct(), [("timeout",)])


def test_cli_read_lands_views_and_logs_changes(spark, replies, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "_read_live", lambda *_: replies)
    baseline = write_snapshot(
        tmp_path / "since", db_objects=[samples.make_db_object(9, "Gone", "U")]
    )
    output = str(tmp_path / "output")

    assert (
        cli.main(
            ["read", output, "--live", "servers.csv", "odbc.txt", "--since", baseline]
        )
        == 1
    )
    assert (
        ViewLandingZone(spark, f"{output}/views")
        .rows("db_columns", instance_id=1, database_id=5)
        .count()
        == NUM_COLUMNS
    )
    changes_df = read_table(spark, f"{output}/runs/0001/comparison/changes")
    assert_rows(
        changes_df.filter("change != 'added'"), [("Gone", "dropped")], "name", "change"
    )


def test_catalog_changes_compares_snapshot_with_its_live_instances(
    spark, connect, tmp_path, monkeypatch
):
    monkeypatch.setattr(collection, "odbc_from", lambda file: connect)
    stored_objects = [
        samples.make_db_object(object_id, f"T{abs(object_id)}", "U")
        for object_id in (-1, 1)
    ]
    source = write_snapshot(
        tmp_path, sql_instances=[samples.make_instance(1)], db_objects=stored_objects
    )

    changes_df = collection.catalog_changes(spark, source, odbc_file="odbc.txt").filter(
        "change != 'added'"
    )
    expected = [("T-1", "altered", "definition,name"), ("T1", "altered", "definition")]
    assert_rows(changes_df, expected, "name", "change", "changed_fields")


def test_cli_snapshot_saves_live_instances_and_mounted_files(
    spark, connect, tmp_path, monkeypatch
):
    monkeypatch.setattr("cadastre.sources.live.odbc", lambda attributes: connect)
    (tmp_path / "disk").mkdir()
    inputs = {
        "servers.csv": "instance_id,server_name\n7,old\n",
        "odbc.txt": "",
        "disk/a.dtsx": "<a/>",
    }
    for name, text in inputs.items():
        (tmp_path / name).write_text(text)
    servers_file, odbc_file, mount_dir, output = (
        str(tmp_path / name) for name in ("servers.csv", "odbc.txt", "disk", "output")
    )

    assert (
        cli.main(
            [
                "snapshot",
                output,
                "--live",
                servers_file,
                odbc_file,
                "--mount",
                "7",
                "D:",
                mount_dir,
            ]
        )
        == 1
    )
    saved = Snapshot.open(spark, output)
    assert_rows(
        saved.package_files,
        [(7, "legacy", "Old"), (7, "disk", "a.dtsx")],
        "instance_id",
        "store",
        "name",
    )
    assert_rows(
        read_table(spark, f"{output}/failed_reads").select("database_name").distinct(),
        [("Locked",)],
    )


def test_odbc_quotes_names_and_sets_timeout(monkeypatch):
    class FakePyodbc:
        def connect(self, attributes, autocommit):
            self.attributes = attributes
            return self

    monkeypatch.setitem(sys.modules, "pyodbc", FakePyodbc())
    connection = odbc("Trusted_Connection=yes")("H\\A", "x};UID=y", 600)
    assert (
        connection.attributes
        == "SERVER={H\\A};DATABASE={x}};UID=y};Trusted_Connection=yes"
    )
    assert connection.timeout == 600
