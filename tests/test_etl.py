"""Tests for ETL jobs, settings and executions. All commands and credentials are synthetic test data."""

from datetime import date

from cadastre.functions.redaction import MASKED
from cadastre.operators import secrets
from cadastre.operators.etl import disks, executions, inventory, jobs
from tests.samples import SAMPLE_TABLES, make_instance, make_job, make_poll
from tests.support import (
    assert_rows,
    settings,
    snapshot,
    table,
    collect_tuples,
    parse_utc,
)


def test_steps_are_repeated_per_schedule_and_jobs_without_steps_are_kept(spark):
    assert_rows(
        jobs.job_step_schedules(
            table(spark, "agent_jobs", SAMPLE_TABLES["agent_jobs"])
        ),
        [(0, 0, None)] * 2
        + [
            (step, *schedule)
            for step in (1, 2, 3)
            for schedule in ((1, "Daily"), (2, "2"))
        ],
        *("step_id", "schedule_id", "frequency"),
    )


def test_step_can_match_zero_or_multiple_reports(spark):
    steps = [
        ("tsql ", "1234567890  "),
        ("TSQL", "1234567890\t"),
        ("PowerShell", "x.ISPAC"),
        ("SSIS", None),
        (None, None),
    ]
    classified = jobs.classified_steps(
        table(spark, "agent_jobs", [make_job("a", *steps)])
    )
    assert_rows(
        classified,
        [(2, "tsql"), (3, "package"), (3, "shell"), (4, "package")],
        "step_id",
        "report",
    )


def test_script_blocks_are_ordered_by_normalized_job_name(spark):
    step = "TSQL", " PRINT 'a|||b'\r\nEXEC x @pwd=made-up\n"
    rows = [
        make_job("b", step, step),
        make_job("C ", step),
        make_job("A", step),
        make_job("z", step, instance_id=2),
    ]
    blocks = jobs.script_blocks(table(spark, "agent_jobs", rows))

    assert_rows(
        blocks,
        [("A", 1), ("b", 2), ("b", 3), ("C ", 4), ("z", 1)],
        "job_id",
        "position",
    )
    separator = "-- " + "=" * 44
    lines = [
        separator,
        "-- Job: C",
        "-- Step: step 1",
        separator,
        "PRINT 'a|||b'  EXEC x @pwd=***REDACTED***",
    ]
    assert_rows(blocks.filter("position = 4"), [("\r\n".join(lines),)], "block")


def test_scan_roots_include_folders_from_job_commands(spark):
    commands = [
        r"/FILE c:\etl\a.dtsx",
        r'/file " F:\x\b.dtsx"',
        r"run G:\y\c.DTSX",
        "/FILE bare.dtsx",
        r'/FILE "H:\cut.dtsx',
    ]
    jobs_df = table(
        spark,
        "agent_jobs",
        [
            make_job(
                "a",
                *(("CmdExec", command) for command in commands),
                ("TSQL", r"/FILE I:\a"),
            )
        ],
    )
    roots = disks.scan_roots(
        table(spark, "sql_instances", [make_instance(1)]), jobs_df, [r"C:\ETL"]
    )
    assert_rows(
        roots, [(1, r"C:\ETL", True), (1, r"F:\x", False), (1, r"run G:\y", False)]
    )


def test_environment_variables_etl_presence_and_secret_exposure(spark):
    tables = snapshot(spark, **SAMPLE_TABLES)
    assert_rows(
        inventory.environment_variables(tables.instances),
        [(MASKED,), ("pwd=made-up",)],
        "value",
    )
    assert_rows(inventory.etl_presence(tables), [(1, True, 0), (2, False, 2)])

    scan_results = secrets.scan_texts_for_secrets(tables)
    assert "made-up" not in str(collect_tuples(scan_results))
    exposure = [
        (1, "module", 3, 1),
        (1, "job_step", 3, 3),
        (1, "variable", 1, 1),
        (1, "artifact", 6, 6),
        (2, "artifact", 1, 1),
    ]
    assert_rows(secrets.secret_exposure(scan_results), exposure)


def test_execution_history_uses_latest_poll_and_counts_second_boundaries(spark):
    rows = [
        make_poll(1, 2, "2025-01-03 00:00:00.9", polled="2025-01-03"),
        *[make_poll(1, 7, "2025-01-03 00:00:00.9", "2025-01-03 00:00:01.1")] * 2,
        make_poll(2, 10, "2025-01-02"),
        make_poll(3, None, "2025-01-02", "2025-01-01 23:59:58"),
        make_poll(4, 1, None),
        make_poll(4, 1, None, instance_id=2),
    ]
    assert_rows(
        executions.execution_history(table(spark, "etl_executions", rows), length=2),
        [(1, 1, "Succeeded", 1), (1, 3, "Unknown", -2), (2, 4, "Created", None)],
        *("instance_id", "execution_id", "status_desc", "duration_seconds"),
    )


def test_only_a_success_ends_a_failure_streak(spark):
    statuses = [4, 7, 4, 3, 6, None, 4, 7, 4]
    rows = [
        make_poll(day, status, f"2025-01-0{day}", f"2025-01-0{day} 00:00:0{day}")
        for day, status in enumerate(statuses, 1)
    ]
    rows += [
        make_poll(20, 7, None, package_name="NIGHTLY.DTSX "),
        make_poll(21, 2, None, package_name="other"),
    ]
    assert_rows(
        executions.package_reliability(table(spark, "etl_executions", rows)).drop(
            "instance_id", "folder_name", "project_name"
        ),
        [
            ("nightly.dtsx", 10, 3, 5, 5 / 8, 3, 5.0, parse_utc("2025-01-09")),
            ("other", 1, 0, 0, None, 0, None, None),
        ],
    )


def test_concurrency_can_peak_at_midnight_regardless_of_session_time_zone(spark):
    rows = [
        make_poll(1, 7, "2025-01-01 22:00", "2025-01-03 01:00"),
        make_poll(2, 7, "2025-01-01 23:00", "2025-01-03 02:00"),
        make_poll(3, 4, "2025-01-03 01:00", "2025-01-03 03:00"),
        make_poll(4, 7, "2025-01-03 01:30", "2025-01-03 01:30"),
    ]
    expected = [
        (1, date(2025, 1, 1), 2, 2, parse_utc("2025-01-01 23:00")),
        (1, date(2025, 1, 3), 1, 2, parse_utc("2025-01-03")),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        assert_rows(
            executions.execution_concurrency(table(spark, "etl_executions", rows)),
            expected,
        )


def test_percentiles_include_only_successful_executions_with_valid_duration(spark):
    rows = [
        make_poll(second, 7, "2025-01-01", f"2025-01-01 00:00:{second:02d}")
        for second in range(10)
    ] * 2
    rows += [
        make_poll(20, 4, "2025-01-01", "2025-01-02"),
        make_poll(21, 7, "2025-01-02", "2025-01-01"),
        make_poll(22, 7, None),
    ]
    assert_rows(
        executions.duration_percentiles(table(spark, "etl_executions", rows)),
        [(1, 10, 4, 8, 9)],
    )
