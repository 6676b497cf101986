"""Tests for collection log parsing and run reports. All log lines, including malformed ones, are synthetic."""

from decimal import Decimal

from cadastre.operators import runs
from cadastre.operators.catalog.scope import Catalog
from cadastre.sources.logs import parse_extract_lines
from tests.samples import SAMPLE_TABLES, log, logged
from tests.support import assert_rows, snapshot, table

SUCCESS_MESSAGE = "OK (3 filas, 0.005 MB, 1.5s)"


def test_parses_only_well_formed_lines_with_known_labels(spark):
    malformed_lines = [
        logged(f"[Version] {SUCCESS_MESSAGE}")[:-1],
        logged(f"[Version] {SUCCESS_MESSAGE}\n"),
        logged(f"[Version] {SUCCESS_MESSAGE}", time="25:00:00"),
        logged(f"[Version] {SUCCESS_MESSAGE}").replace("INFO", "info"),
        logged(f"[Indexes] {SUCCESS_MESSAGE}"),
        logged(f"[[a] Indexes] {SUCCESS_MESSAGE}"),
        logged(f"[[a].[b] Permissions] {SUCCESS_MESSAGE}"),
        logged("[Version] OK (3 filas, 0,5 MB, 1s)"),
        "[[[] OK ([[[[[[[[",
    ]
    valid_lines = [
        logged("[[a.b c].[$1] Indexes] ejecutando..."),
        logged(f"[[a] Permissions] ERROR:  [x] {SUCCESS_MESSAGE}\n"),
    ]
    assert_rows(
        parse_extract_lines(
            table(spark, "run_log", log(*malformed_lines, *valid_lines))
        ),
        [
            ("[a.b c].[$1] Indexes", "a.b c", "$1", "start", None),
            ("[a] Permissions", "a", None, "failure", f" [x] {SUCCESS_MESSAGE}\n"),
        ],
        *("label", "database_name", "schema_name", "event", "message"),
    )


def test_numeric_overflow_yields_null(spark):
    overflow = "9" * 400
    lines = (
        log(
            logged(f"[Version] {SUCCESS_MESSAGE}"),
            logged(f"[Version] OK ({overflow} filas, {overflow} MB, 2s)"),
        )
        * 2
    )
    metrics_df = runs.extract_metrics(table(spark, "run_log", lines))
    assert_rows(
        metrics_df,
        [(3, 0.005, 1.5), (None, None, 2.0)],
        "row_count",
        "size_mb",
        "elapsed_s",
    )


def test_classifies_failures(spark):
    messages = [
        "[Version] ERROR: LOGIN FAILED",
        "[Version] ERROR: ",
        "[ACCESO DENEGADO] BD 'o'brien' omitida: 'x' omitida",
    ]
    assert_rows(
        runs.classify_failures(table(spark, "run_log", log(*map(logged, messages)))),
        [
            (None, "permission_denied", "LOGIN FAILED"),
            (None, "error", ""),
            ("o'brien", "database_skipped", None),
        ],
        *("database_name", "failure_class", "message"),
    )


def test_databases_can_share_an_output_folder(spark):
    labels = ["Version", "[a/b] Permissions", "[A:B].[x] Indexes", "[a:b ].[X] SP Code"]
    summary_df = runs.output_summary(
        table(
            spark,
            "run_log",
            log(*(logged(f"[{label}] {SUCCESS_MESSAGE}") for label in labels)) * 2,
        )
    )
    expected = [
        ("_instance", 1, Decimal("0.01"), 0, 0),
        ("a_b", 3, Decimal("0.02"), 2, 1),
        ("*", 4, Decimal("0.02"), 2, 1),
    ]
    assert_rows(summary_df.drop("instance_id", "run_id"), expected)


def test_missing_schema_is_only_a_warning(spark):
    labels = [
        "Server Config",
        "Database Summary",
        "[SHOP].[DBO] Indexes",
        "[ssisdb] Permissions",
        "[gone] Permissions",
    ]
    lines = log(
        *(logged(f"[{label}] {SUCCESS_MESSAGE}") for label in labels),
        logged("RECOLECCION COMPLETADA - today"),
    )
    lines += log(logged(f"[Server Config] {SUCCESS_MESSAGE}"), instance_id=2) + log(
        "noise", instance_id=3
    )
    verification = runs.verify_runs(
        Catalog.of(snapshot(spark, **SAMPLE_TABLES, run_log=lines))
    )

    expected_verdicts = [
        (1, 1, 0, 0, 1, True, True),
        (2, 1, 1, 1, 1, False, False),
        (3, 1, 2, 0, 0, False, False),
    ]
    assert_rows(verification.verdicts, expected_verdicts)
    assert_rows(
        verification.missing_items.drop("run_id"),
        [
            (1, "warning", "schema", "Shop", "Staging", ""),
            (2, "failure", "file", "", "", "Database Summary"),
            (2, "failure", "database", "SHOP", "", ""),
            (2, "warning", "schema", "SHOP", "dbo", ""),
            (3, "failure", "file", "", "", "Server Config"),
            (3, "failure", "file", "", "", "Database Summary"),
        ],
    )
