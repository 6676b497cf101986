"""Tests for landing, nesting and comparing recorded instance responses. All responses and credentials are synthetic."""

import json
from datetime import datetime

from cadastre.plans.readings import ViewLandingZone
from cadastre.queries import collection
from cadastre.sinks.reports import read_table
from cadastre.sources.snapshot import Snapshot
from tests import samples
from tests.support import assert_rows, run_sql_query, collect_tuples, write_snapshot


def make_packet(database_id, view, *rows, number=1, **fields):
    json_rows = [
        (
            row
            if isinstance(row, str | None)
            else json.dumps(row, default=datetime.isoformat)
        )
        for row in rows
    ]
    read_key = {"instance_id": 1, "database_id": database_id, "view_name": view}
    return {**read_key, "packet_no": number, "rows": json_rows, **fields}


def make_database_rows(*database_ids, **fields):
    return [
        samples.database(1, database_id, f"D{database_id}", **fields)
        for database_id in database_ids
    ]


INDEX = {"object_id": 7, "index_id": 1}
LIVE = {"folder_name": "Ops", "environment_name": "Live"}
DATABASES = (
    *make_database_rows(4, 5, 7, 8),
    *make_database_rows(6, state_desc="OFFLINE"),
    *make_database_rows(9, create_date="soon"),
    '{"a": 7',
    "[]",
)
PACKETS = [
    make_packet(
        1,
        "sql_instances",
        {"server_name": "H1", "cpu_count": "8", "is_hadr": 1, "fulltext": True},
    ),
    make_packet(1, "environments", {"folder_name": "Ops", "name": "Live"}),
    make_packet(1, "variables", LIVE | {"name": "mode"}, {"name": "stray"}, None),
    *[make_packet(1, "sql_databases", *DATABASES, elapsed_ms=600_000)] * 2,
    *(make_packet(database_id, "schemas") for database_id in (4, 5, 6, 9)),
    make_packet(
        5,
        "db_indexes",
        INDEX | {"name": "old"},
        INDEX | {"name": "new"},
        INDEX | {"index_id": "2"},
    ),
    make_packet(5, "partitions", INDEX | {"partition_number": 1, "rows": 3}),
    make_packet(
        5, "allocation_units", INDEX | {"partition_number": 1, "total_pages": 9}
    ),
    make_packet(5, "db_objects", samples.make_db_object(7, "T", "U")),
    make_packet(5, "db_objects", number=3, elapsed_ms=700_000),
    make_packet(5, "db_objects", number=2, error="reset, pwd=made-up"),
    make_packet(
        5, "db_columns", {"object_id": 7}, elapsed_ms=600_001, error="Login failed"
    ),
    make_packet(7, "schemas", error="Login failed"),
    *(make_packet(database_id, "db_indexes", INDEX) for database_id in (6, 7, 8)),
    make_packet(1, "logins", {"name": "app"}, instance_id=2),
]
SKIPPED_READS = [
    (4, "schemas"),
    (6, "schemas"),
    (9, "schemas"),
    (6, "db_indexes"),
    (7, "db_indexes"),
    (8, "db_indexes"),
]
READS_WITH_ERRORS = [
    (1, "sql_databases", "ok", 5, 3, None),
    (1, "variables", "ok", 1, 2, None),
    (5, "db_indexes", "ok", 2, 1, None),
    (5, "db_objects", "error", 0, 0, "reset, pwd=***REDACTED***"),
    (5, "db_columns", "timeout", 0, 0, None),
    (7, "schemas", "permission_denied", 0, 0, "Login failed"),
    *((*read_key, "skipped", 0, 0, None) for read_key in SKIPPED_READS),
]
OUTCOME_COLUMNS = ("database_id", "view_name", "status", "rows_landed", "rows_rejected")


def test_lands_only_complete_reads_of_collected_databases_within_timeout(
    spark, tmp_path
):
    source = write_snapshot(tmp_path / "source", catalog_replies=PACKETS)
    reads_df = collection.land_catalog_replies(spark, source, str(tmp_path / "landed"))
    landed = Snapshot.open(spark, str(tmp_path / "landed"))

    assert_rows(
        reads_df.filter("status != 'ok' OR rows_rejected > 0"),
        READS_WITH_ERRORS,
        *OUTCOME_COLUMNS,
        "log_message",
    )
    settings_df = landed.instances.selectExpr(
        "cpu_count", "is_hadr", "fulltext", "environments[0].variables[0].name"
    )
    assert_rows(settings_df, [(None, None, True, "mode")])
    total_pages_expr = "partitions[0].allocation_units[0].total_pages"
    assert_rows(
        landed.indexes.selectExpr("database_id", "name", total_pages_expr),
        [(5, "new", 9)],
    )
    assert (
        landed.databases.count(),
        landed.objects.count(),
        landed.columns.count(),
    ) == (5, 0, 0)


def test_lands_flat_views_and_overwrites_only_reloaded_instances(spark, tmp_path):
    source = write_snapshot(tmp_path / "source", catalog_replies=PACKETS)
    output = str(tmp_path / "views")
    reads_df = collection.land_live_catalog(spark, source, output)
    views = ViewLandingZone(spark, output)

    assert_rows(reads_df, collect_tuples(run_sql_query(source, "land_live_catalog")))
    assert_rows(
        reads_df.filter("status != 'ok' OR rows_rejected > 0"),
        READS_WITH_ERRORS,
        *OUTCOME_COLUMNS,
        "message",
    )
    assert_rows(
        views.rows("db_indexes"),
        [(5, 7, "old"), (5, 7, "new")],
        "database_id",
        "object_id",
        "name",
    )
    expected_reasons = [
        ("no create_date",),
        ("no folder_name",),
        ("no index_id",),
        *[("no JSON object",)] * 3,
    ]
    assert_rows(views.rejects(instance_id=1), expected_reasons, "reason")
    expected_problems = [
        ("D5", "db_objects", "error", "reset, pwd=***REDACTED***"),
        ("D5", "db_columns", "timeout", None),
        ("D7", "schemas", "permission_denied", "Login failed"),
        *((name, None, "database_skipped", None) for name in ("D7", "D8")),
    ]
    assert_rows(
        views.problems(),
        expected_problems,
        "database_name",
        "view_name",
        "problem",
        "message",
    )

    reload_source = write_snapshot(
        tmp_path / "again",
        catalog_replies=[make_packet(1, "sql_instances", {"server_name": "New"})],
    )
    assert collection.land_live_catalog(spark, reload_source, output).count() == 1
    assert_rows(views.rows("sql_instances", instance_id=1), [("New",)], "server_name")
    assert (
        views.rows("db_indexes").count(),
        views.rejects().count(),
        views.rows("logins").count(),
    ) == (0, 0, 1)


def test_failed_or_partial_read_does_not_report_objects_as_dropped(spark, tmp_path):
    unchanged = samples.make_db_object(1, "Same", "U")
    altered = samples.make_db_object(2, "Load", "P", definition="SELECT 1")
    objects = [
        unchanged,
        altered,
        *(
            samples.make_db_object(3, "Gone", "U", database_id=database_id)
            for database_id in (5, 6, 7, 8)
        ),
    ]
    id_column = samples.make_column(1, 1, "Id")
    note_column = samples.make_column(1, 2, "Note")
    packets = [
        make_packet(1, "sql_databases", *make_database_rows(5, 6, 7)),
        *(make_packet(database_id, "schemas") for database_id in (5, 6, 7)),
        make_packet(
            5,
            "db_objects",
            unchanged | {"name": "Overruled"},
            unchanged,
            altered | {"definition": "select 1"},
            number=2,
        ),
        make_packet(5, "db_objects", altered, samples.make_db_object(4, "New", "V")),
        make_packet(
            5,
            "db_columns",
            id_column,
            note_column | {"name": "NOTE", "max_length": -1, "is_nullable": False},
        ),
        make_packet(
            6,
            "db_objects",
            samples.make_db_object(4, "New", "V"),
            '{"object_id": 3, "na',
        ),
        make_packet(7, "db_objects", error="reset"),
    ]
    source = write_snapshot(
        tmp_path / "source",
        db_objects=objects,
        db_columns=[id_column, note_column],
        catalog_replies=packets,
    )
    expected = [
        ("db_objects", 1, 5, 2, 0, "altered", "Load", "definition"),
        ("db_objects", 1, 5, 3, 0, "dropped", "Gone", ""),
        *(
            ("db_objects", 1, database_id, 4, 0, "added", "New", "")
            for database_id in (5, 6)
        ),
        ("db_columns", 1, 5, 1, 2, "altered", "NOTE", "is_nullable,max_length,name"),
    ]

    assert_rows(
        collection.catalog_changes(spark, source, str(tmp_path / "output")), expected
    )
    assert_rows(run_sql_query(source, "catalog_changes"), expected)
    assert_rows(
        read_table(
            spark, str(tmp_path / "output/changes"), instance_id=1, database_id=6
        ),
        [expected[3]],
    )
    uncompared_df = read_table(spark, str(tmp_path / "output/uncompared_reads"))
    assert_rows(
        uncompared_df, [(6, "in part"), (7, "not at all")], "database_id", "compared"
    )
