"""Parse the logs of metadata collection runs into typed rows.

A log line is ``[yyyy-MM-dd HH:mm:ss] [LEVEL] message``. An *extract* is one report for one instance,
database or schema. Its lines have the message ``[label] outcome``, where the label is ``report``,
``[database] report`` or ``[database].[schema] report``. Truncated and unrelated lines are ignored.
The parsers neither deduplicate nor shuffle, so they all accept streaming DataFrames.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.evaluation import evaluate_once
from cadastre.functions.text import null_if_empty
from cadastre.sources.schemas import LINE_KEY

# Report names as they appear in collection logs.
INSTANCE_REPORTS = (
    "Version",
    "Server Config",
    "Linked Servers",
    "SQL Agent Jobs",
    "Server Logins",
    "Database Summary",
)
DATABASE_REPORTS = ("DB Principals", "Role Members", "Permissions", "Object Summary")
SCHEMA_REPORTS = (
    "Tables+Columns",
    "Primary Keys",
    "No-PK Tables",
    "Foreign Keys",
    "Indexes",
    "Check Constraints",
    "SP Code",
    "Function Code",
    "Trigger Code",
    "View Code",
    "Table Sizes",
    "Extended Properties",
    "Dependencies",
    "User Types",
)

START = "start"
SUCCESS = "success"
FAILURE = "failure"

# Log message patterns and formats.
NUMBER_PATTERN = r"(\d+(?:\.\d+)?)"
EVENT_PATTERNS = {
    START: r"(ejecutando)\.\.\.",
    SUCCESS: rf"OK \((\d+) filas, {NUMBER_PATTERN} MB, {NUMBER_PATTERN}s\)",
    FAILURE: r"ERROR: (.*)",
}
EVENT_MARKERS = {START: "] ejecutando", SUCCESS: "] OK (", FAILURE: "] ERROR: "}
SKIPPED_DATABASE_PATTERN = r"\[ACCESO DENEGADO\] BD '(.*?)' omitida"
COMPLETION_MESSAGE = "RECOLECCION COMPLETADA"
DENIAL_PREFIX = "PERMISO DENEGADO: "
EVENT_FORMATS = {
    START: "ejecutando...",
    SUCCESS: "OK (%d filas, %.2f MB, %.1fs)",
    FAILURE: "ERROR: %s",
}

HEADER_PATTERN = r"(?s)\A\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\] \[[A-Z]+\] ++"
NAME_PATTERN = r"([^\[\]]++)"
EXTRACT_LINE_PATTERN = rf"{HEADER_PATTERN}\[(?:\[{NAME_PATTERN}\](?:\.\[{NAME_PATTERN}\])? )?{NAME_PATTERN}\] (?:{'|'.join(EVENT_PATTERNS.values())})\z"
EXTRACT_GROUPS = (
    "database_name",
    "schema_name",
    "report",
    START,
    "row_count",
    "size_mb",
    "elapsed_s",
    "message",
)


def parse_extract_lines(log: DataFrame, *events: str) -> DataFrame:
    """Parse the extract log lines for the given events (all events by default).

    The database and schema are null if the label omits them. Successes have a ``row_count``, plus
    ``size_mb`` and ``elapsed_s`` as the logged strings; failures have a ``message``.
    """
    events = events or tuple(EVENT_PATTERNS)
    candidate_lines = log.filter(
        reduce(or_, (F.col("line").contains(EVENT_MARKERS[event]) for event in events))
    )

    # Extract all capture groups in one regex pass, delimited by a bracket, which only the last group
    # can contain. A line that does not match yields empty groups.
    replacement = "[".join(
        f"${group_number}" for group_number, _ in enumerate(EXTRACT_GROUPS, start=1)
    )
    groups = F.split(
        F.regexp_replace("line", rf"{EXTRACT_LINE_PATTERN}|\A.*", replacement),
        r"\[",
        len(EXTRACT_GROUPS),
    )
    captures = {
        name: F.col("groups")[index] for index, name in enumerate(EXTRACT_GROUPS)
    }

    database = null_if_empty(captures["database_name"])
    schema = null_if_empty(captures["schema_name"])
    report = captures["report"]
    is_known_report = (
        F.when(schema.isNotNull(), report.isin(*SCHEMA_REPORTS))
        .when(database.isNotNull(), report.isin(*DATABASE_REPORTS))
        .otherwise(report.isin(*INSTANCE_REPORTS))
    )
    event = (
        F.when(captures[START] != "", START)
        .when(captures["row_count"] != "", SUCCESS)
        .otherwise(FAILURE)
    )
    return (
        candidate_lines.withColumn("groups", evaluate_once(groups))
        .filter(is_known_report & event.isin(*events) & _logged_at().isNotNull())
        .select(
            *LINE_KEY,
            _logged_at().alias("logged_at"),
            _format_label(database, schema, report).alias("label"),
            database.alias("database_name"),
            schema.alias("schema_name"),
            report.alias("report"),
            event.alias("event"),
            null_if_empty(captures["row_count"]).try_cast("bigint").alias("row_count"),
            null_if_empty(captures["size_mb"]).alias("size_mb"),
            null_if_empty(captures["elapsed_s"]).alias("elapsed_s"),
            F.when(event == FAILURE, captures["message"]).alias("message"),
        )
    )


def parse_skipped_database_lines(log: DataFrame) -> DataFrame:
    """Parse the ``database_name`` from lines that report a database as skipped because access was denied."""
    database_name = F.regexp_extract(
        "line", HEADER_PATTERN + SKIPPED_DATABASE_PATTERN, 1
    )
    return log.filter(_message_matches(SKIPPED_DATABASE_PATTERN)).select(
        *LINE_KEY, database_name.alias("database_name")
    )


def is_completion_line() -> Column:
    """Check whether a line marks its collection run as complete."""
    return _message_matches(COMPLETION_MESSAGE)


def with_denials_as_failures(log: DataFrame) -> DataFrame:
    """Rewrite the separate permission-denied lines that some collectors emit as "access denied" failures."""
    denial_pattern = rf"({HEADER_PATTERN}\[(?:\[{NAME_PATTERN}\](?:\.\[{NAME_PATTERN}\])? )?{NAME_PATTERN}\] ){DENIAL_PREFIX}"
    return log.withColumn(
        "line",
        F.regexp_replace(
            "line", denial_pattern, "$1" + EVENT_FORMATS[FAILURE] % "access denied: "
        ),
    )


def format_extract_line(event: str, timestamp: datetime) -> Column:
    """Format the log line for an extract event from the ``database_name``, ``schema_name`` and ``report`` columns.

    A success also requires ``row_count``, ``size_bytes`` and ``elapsed_s``; a failure requires ``error``.
    """
    format_args = {
        START: [],
        SUCCESS: ["row_count", F.col("size_bytes") / 2**20, "elapsed_s"],
        FAILURE: ["error"],
    }
    label = _format_label(
        null_if_empty("database_name"), null_if_empty("schema_name"), F.col("report")
    )
    header = _format_header(timestamp, "ERROR" if event == FAILURE else "INFO")
    return F.format_string(
        f"{header} [%s] {EVENT_FORMATS[event]}", label, *format_args[event]
    )


def format_completion_line(timestamp: datetime) -> Column:
    return F.lit(f"{_format_header(timestamp, 'INFO')} {COMPLETION_MESSAGE}")


def _format_header(timestamp: datetime, level: str) -> str:
    return f"[{timestamp:%Y-%m-%d %H:%M:%S}] [{level}]"


def _format_label(database: Column, schema: Column, report: Column) -> Column:
    scope_prefix = F.concat(
        F.lit("["), null_if_empty(F.concat_ws("].[", database, schema)), F.lit("] ")
    )
    return F.concat_ws("", scope_prefix, report)


def _logged_at() -> Column:
    return F.substring("line", 2, len("yyyy-MM-dd HH:mm:ss")).try_cast("timestamp_ntz")


def _message_matches(message_pattern: str) -> Column:
    """Check whether a line has a valid header and the start of its message matches the pattern."""
    return F.when(
        F.col("line").rlike(HEADER_PATTERN + message_pattern), _logged_at()
    ).isNotNull()
