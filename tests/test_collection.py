"""End-to-end tests for the collection jobs, using the hand-written sample tables."""

import csv
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadastre import cli
from cadastre.plans import metadata
from cadastre.plans.landing import LandingZone, validate_relation
from cadastre.queries import collection
from cadastre.sinks.reports import read_table
from cadastre.sources import logs
from cadastre.sources.schemas import CATALOG_TABLES
from cadastre.sources.snapshot import Snapshot
from tests import samples
from tests.samples import SAMPLE_TABLES, log, logged
from tests.support import (
    assert_rows,
    settings,
    snapshot,
    collect_tuples,
    write_snapshot,
)

SUCCESS_MESSAGE = "OK (1 filas, 0 MB, 0s)"


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("source"), **SAMPLE_TABLES)


@pytest.fixture(scope="module")
def delivered(source, tmp_path_factory):
    output = tmp_path_factory.mktemp("delivered")
    assert cli.main(["collect", source, str(output), "--browsable"]) == 0
    return output


def test_skipped_inputs_are_reported(spark, delivered):
    expected = {
        "catalog": [("Ops\\P2", "missing archive")],
        "legacy": [("\\Lost", "unreadable file")],
        "disk": [
            ("C:\\ETL\\Cut.dtsx", "malformed package"),
            ("C:\\ETL\\Blank.dtsx", "empty file"),
        ],
        "config": [("C:\\ProgramData\\SSIS\\b.config", "unreadable file")],
    }
    for phase, problems in expected.items():
        assert_rows(
            read_table(spark, str(delivered / f"etl/{phase}_problems")),
            problems,
            "path",
            "problem",
        )
    assert_rows(
        read_table(spark, str(delivered / "etl/unexported_packages")),
        [("Listed.dtsx",)],
        "package_name",
    )


def test_output_contains_no_secrets(delivered):
    files = [path for path in delivered.rglob("*") if path.is_file()]
    texts = [
        str(
            pq.read_table(path).to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        for path in files
    ]
    assert any("***REDACTED***" in text for text in texts)
    assert not [path for path, text in zip(files, texts) if "made-up" in text]


def test_browsable_output_is_partitioned_by_schema_and_includes_exported_files(
    delivered,
):
    report_dir = delivered / "metadata/browse/tables_without_pk"
    (path,) = report_dir.glob(
        "instance_id=1/database_name=Shop/schema_name=Staging/*.csv"
    )
    assert [
        row["table_name"] for row in csv.DictReader(path.read_text().splitlines())
    ] == ["Raw"]
    names = {
        path.name
        for path in (
            delivered / "etl/browse/legacy_files/2/legacy/Old/Nightly"
        ).iterdir()
    }
    suffixes = (
        ".dtsx",
        "_connections.txt",
        "_sql_tasks.sql",
        "_script_tasks.txt",
        "_dataflows.txt",
    )
    assert names == {f"Old_Nightly{suffix}" for suffix in suffixes}


def test_export_runs_after_metadata_failure_and_accepts_extra_scan_roots(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr("cadastre.plans.estate.collect_metadata", lambda *_: 1 / 0)

    assert (
        cli.main(
            [
                "collect",
                source,
                str(tmp_path),
                "--scan-roots",
                "g:\\elsewhere\\",
                "--databases",
                "none",
            ]
        )
        == 1
    )
    assert_rows(
        read_table(spark, str(tmp_path / "runs/0001/summary")),
        [(0, 5, 4), (0, 1, 1)],
        "reports",
        "artifacts",
        "packages",
    )


def test_scope_filters_apply_only_to_their_report_levels(spark, source):
    manifest = collection.collect_metadata_custom(
        spark, source, databases="shop, MSDB,none", schemas="GUEST,absent"
    )
    counts = {row[:4]: row[4] for row in collect_tuples(manifest)}

    assert len(counts) == 2 * 5 + 3 * 4 + 6 * 14
    assert counts[1, "", "", "database_summary"] == 3
    assert counts[1, "msdb", "", "object_summary"] == 1
    non_empty_schema_reports = {
        key: count for key, count in counts.items() if key[2] and count
    }
    assert non_empty_schema_reports == {(1, "Shop", "GUEST", "tables_without_pk"): 1}


def test_report_labels_match_log_labels():
    for level, labels in zip(
        metadata.ReportLevel,
        (logs.INSTANCE_REPORTS, logs.DATABASE_REPORTS, logs.SCHEMA_REPORTS),
    ):
        reports = [
            report
            for report in (metadata.VERSION, *metadata.REPORTS)
            if report.level == level
        ]
        assert tuple(report.label for report in reports) == labels


def test_resume_collects_only_extracts_pending_from_latest_run(spark, tmp_path):
    labels = [*logs.INSTANCE_REPORTS]
    labels += [
        f"[{name}] {report}"
        for name in ("shop", "SSISDB")
        for report in logs.DATABASE_REPORTS
    ]
    labels += [
        f"[shop].[{name}] {report}"
        for name in ("DBO", "staging")
        for report in logs.SCHEMA_REPORTS
    ]
    incomplete = {
        "Version": [],
        "[shop] Role Members": ["ejecutando..."],
        "[shop].[staging] No-PK Tables": ["ejecutando...", "ERROR: x"],
    }

    def make_run_log(outcomes, **run_key):
        return log(
            *(
                logged(f"[{label}] {outcome}")
                for label in labels
                for outcome in outcomes.get(label, [SUCCESS_MESSAGE])
            ),
            **run_key,
        )

    lines = (
        make_run_log({}, run_id=1)
        + make_run_log(incomplete, run_id=2)
        + make_run_log({}, instance_id=2)
    )
    source = write_snapshot(tmp_path / "source", **SAMPLE_TABLES, run_log=lines)
    output = tmp_path / "output"

    pending = [
        (1, "", "", "Version", "not_started"),
        (1, "Shop", "", "Role Members", "interrupted"),
        (1, "Shop", "Staging", "No-PK Tables", "failed"),
    ]
    assert_rows(collection.resume_collection(spark, source, str(output)), pending)
    written = {
        path.parents[1].name for path in (output / "restart-0001").rglob("*.parquet")
    }
    assert written == {"pending", "version_census", "role_members", "tables_without_pk"}
    assert_rows(
        read_table(spark, str(output / "restart-0001/tables_without_pk")),
        [("Raw",)],
        "table_name",
    )
    assert_rows(
        read_table(spark, str(output / "restart-0001/version_census")),
        [(1,)],
        "instance_id",
    )

    assert collection.resume_collection(spark, source, str(output)).isEmpty()
    assert {
        path.parent.name for path in (output / "restart-0002").rglob("*.parquet")
    } == {"pending"}


def test_landing_quarantines_orphans_and_overwrites_only_loaded_instances(
    spark, tmp_path
):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    unknown_db = {"database_id": 99}
    first_batch = {name: SAMPLE_TABLES[name] for name in CATALOG_TABLES} | {
        "db_objects": [
            *SAMPLE_TABLES["db_objects"],
            samples.make_db_object(1, "Lost", "U", **unknown_db),
        ],
        "db_columns": [
            *SAMPLE_TABLES["db_columns"],
            samples.make_column(1, 1, "Kept", **unknown_db),
            *[samples.make_column(2, 1, "Lost")] * 2,
        ],
    }
    counts = zone.land(snapshot(spark, **first_batch)).counts.filter(
        "instance_id = 1 AND landed < rows_read"
    )
    assert_rows(
        counts,
        [
            ("db_objects", 1, 18, 0, 1, 17),
            ("db_columns", 1, 12, 1, 1, 10),
            ("db_dependencies", 1, 7, 1, 0, 6),
        ],
    )
    assert_rows(
        zone.quarantine("db_columns"),
        [("Lost", "its owner is not in db_objects")],
        "name",
        "quarantine_reason",
    )

    # Reload instance 2 with no objects and an unreadable jobs table.
    source = write_snapshot(
        tmp_path / "again", sql_instances=[samples.make_instance(2, cpu_count=64)]
    )
    (tmp_path / "again/agent_jobs.parquet").unlink()
    assert list(zone.land(Snapshot.open(spark, source)).failures) == ["agent_jobs"]

    assert (
        cli.main(
            [
                "snapshot",
                str(tmp_path / "landed"),
                "--landing-zone",
                str(tmp_path / "zone"),
            ]
        )
        == 0
    )
    landed = Snapshot.open(spark, str(tmp_path / "landed"))
    assert_rows(landed.instances, [(1, None), (2, 64)], "instance_id", "cpu_count")
    assert_rows(landed.objects.groupBy("instance_id").count(), [(1, 17)])
    assert_rows(landed.jobs, [("Nightly",), ("Idle",)], "name")
    assert_rows(zone.quarantine("agent_jobs"), [("Without instance",)], "name")


def test_landing_splits_large_database_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr("cadastre.plans.landing.ROWS_PER_TASK", 100)
    objects = [
        samples.make_db_object(object_id, f"T{object_id}", "U")
        for object_id in range(3000)
    ]
    orphans = [
        samples.make_db_object(1, "Lost", "U", database_id=database_id)
        for database_id in (99, 99, None)
    ]
    extracts = snapshot(
        spark,
        sql_databases=SAMPLE_TABLES["sql_databases"],
        db_objects=[*objects, *objects[:5], *orphans],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = (
            validate_relation(extracts, "db_objects")
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )

    assert max(Counter(collect_tuples(rows, "task")).values()) < 200
    outcome_counts = Counter(collect_tuples(rows, "copies", "is_quarantined"))
    assert outcome_counts == {
        (1, False): 2995,
        (2, False): 5,
        (2, True): 1,
        (1, True): 1,
    }


def test_cli_runs_named_queries_and_redacts_results(spark, source, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "discover_scope [databases=...] [schemas=...]" in capsys.readouterr().out

    assert (
        cli.main(
            ["run", source, str(tmp_path / "scope"), "discover_scope", "databases=msdb"]
        )
        == 0
    )
    assert_rows(
        read_table(spark, str(tmp_path / "scope/runs/0001/result")),
        [(1, 4, "msdb", "dbo")],
    )
    assert cli.main(["run", source, str(tmp_path / "code"), "module_code"]) == 0
    assert "made-up" not in str(
        collect_tuples(read_table(spark, str(tmp_path / "code/runs/0001/result")))
    )
    with pytest.raises(SystemExit, match="no parameter"):
        cli.main(["run", source, str(tmp_path / "other"), "module_code", "schemas=dbo"])


def test_result_without_instance_id_is_browsable(spark, small_estate, tmp_path):
    assert (
        cli.main(
            ["run", small_estate, str(tmp_path), "load_staging_buffer", "--browsable"]
        )
        == 0
    )
    rows = [
        row
        for path in tmp_path.glob("browse/**/*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert sorted(row["load_no"] for row in rows) == ["1", "2"]


def test_schemas_are_discovered_when_only_databases_are_specified(
    spark, source, tmp_path
):
    manifest = collection.collect_metadata_custom(
        spark, source, str(tmp_path), databases="Shop", browsable=True
    )

    assert set(collect_tuples(manifest, "schema_name")) == {
        ("",),
        ("dbo",),
        ("Staging",),
    }
    assert list(
        tmp_path.glob(
            "browse/primary_keys/instance_id=1/database_name=Shop/schema_name=dbo/*.csv"
        )
    )


def test_resume_retries_extract_that_fails_again_in_later_run(spark, tmp_path):
    outcomes = {report: SUCCESS_MESSAGE for report in logs.INSTANCE_REPORTS} | {
        "Version": "ERROR: x"
    }
    for run_id in (1, 2):
        lines = log(
            *(logged(f"[{report}] {outcome}") for report, outcome in outcomes.items()),
            run_id=run_id,
        )
        source = write_snapshot(
            tmp_path / "source", sql_instances=[samples.make_instance(1)], run_log=lines
        )
        pending = collection.resume_collection(spark, source, str(tmp_path / "output"))
        assert_rows(pending, [(1, "", "", "Version", "failed")])


def test_existing_child_rows_are_preserved_when_parent_table_is_unreadable(
    spark, source, tmp_path
):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    zone.land(Snapshot.open(spark, source))
    second_source = write_snapshot(tmp_path / "again", **SAMPLE_TABLES)
    Path(second_source, "db_objects.parquet").unlink()

    failures = zone.land(Snapshot.open(spark, second_source)).failures
    assert set(failures) == {
        "db_objects",
        "db_columns",
        "db_indexes",
        "db_dependencies",
    }
    assert zone.snapshot().columns.count() == len(SAMPLE_TABLES["db_columns"])


def test_rerun_into_completed_output_rejects_changed_input(spark, tmp_path):
    files = [
        samples.make_file(f"C:\\ProgramData\\SSIS\\{name}.config", "<SSIS/>")
        for name in "abc"
    ]
    source = write_snapshot(tmp_path / "source", package_files=files[:1])
    output = str(tmp_path / "output")
    assert collection.scan_configs(spark, source, output).count() == 1
    Path(source, "run_log.parquet").unlink()
    assert collection.scan_configs(spark, source, output).count() == 1

    write_snapshot(tmp_path / "source", package_files=files)
    with pytest.raises(FileExistsError, match="package_files changed"):
        collection.scan_configs(spark, source, output)


def test_collection_is_audited_from_its_own_run_log(
    spark, source, tmp_path, monkeypatch
):
    output = tmp_path / "output"
    first_run = str(output / "runs/0001")
    second_run = str(output / "runs/0002")
    with monkeypatch.context() as patch:
        patch.setattr(
            "cadastre.operators.catalog.instance_reports.server_config",
            lambda *_: 1 / 0,
        )
        first_audit = collection.audit_own_collection(
            spark, source, str(output)
        ).collect()

    failed = [(instance_id, "Server Config") for instance_id in (1, 2)]
    assert (
        sorted(
            (row.instance_id, row.report)
            for row in first_audit
            if row.size_bytes is None
        )
        == failed
    )
    assert not any(row.passed for row in first_audit)
    assert_rows(
        collection.classify_failures(spark, first_run), failed, "instance_id", "report"
    )
    assert_rows(
        collection.resume_collection(spark, source, log_source=first_run),
        failed,
        "instance_id",
        "report",
    )

    second_audit = collection.audit_own_collection(spark, source, str(output)).collect()
    csv_data_bytes = sum(
        len(path.read_bytes().partition(b"\n")[2])
        for path in output.glob("csv/**/*.csv")
    )
    bytes_by_database = Counter()
    for row in second_audit:
        bytes_by_database[row[:2]] += row.size_bytes
    assert bytes_by_database.total() == csv_data_bytes
    assert all(
        row.passed and row.database_bytes == bytes_by_database[row[:2]]
        for row in second_audit
    )
    assert all((row.size_bytes == 0) == (row.row_count == 0) for row in second_audit)

    metrics = collection.extract_metrics(spark, second_run).fillna("")
    assert_rows(
        metrics, [row[:5] for row in second_audit], *metadata.EXTRACT, "row_count"
    )
    totals = [
        read_table(spark, f"{run}/run_totals").filter("finished").first()
        for run in (first_run, second_run)
    ]
    assert totals[0].run_id < totals[1].run_id


def test_permission_denied_lines_count_as_failures_only_when_enabled(spark, tmp_path):
    source = write_snapshot(
        tmp_path, run_log=log(logged("[[Shop] Permissions] PERMISO DENEGADO: no"))
    )

    assert collection.classify_failures(spark, source).isEmpty()
    failures = collection.classify_failures(spark, source, denial_lines=True)
    assert_rows(
        failures,
        [("Shop", "Permissions", "permission_denied")],
        "database_name",
        "report",
        "failure_class",
    )
