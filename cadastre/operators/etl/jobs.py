"""Scheduled jobs: their steps, SQL commands and package calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.evaluation import evaluate_once
from cadastre.functions.paths import (
    SEPARATOR,
    first_switch,
    folder_prefix,
    switch_argument,
)
from cadastre.functions.redaction import redacted
from cadastre.functions.text import (
    CRLF,
    contains_any,
    folded,
    is_one_of,
    lookup_label,
    replace_line_breaks,
    empty_if_null,
    trimmed,
)
from cadastre.operators.skew import OrderedGroups, join_aggregate
from cadastre.sources.artifacts import ORIGIN_CATALOG, ORIGIN_DISK, ORIGIN_LEGACY
from cadastre.sources.schemas import ARTIFACT_KEY

STEP_KEY = ["instance_id", "job_id", "step_id"]

# The scheduler's frequency codes.
FREQUENCIES = {
    1: "Once",
    4: "Daily",
    8: "Weekly",
    16: "Monthly",
    32: "Monthly-relative",
    64: "Agent start",
    128: "Idle",
}

# The scheduler's subsystems, and the keywords that indicate a package call outside the SSIS subsystem.
PACKAGE_SUBSYSTEM = "SSIS"
SQL_SUBSYSTEM = "TSQL"
SHELL_SUBSYSTEMS = ("CmdExec", "PowerShell")
PACKAGE_KEYWORDS = ("dtsx", "SSISDB", ".ispac")

# SQL commands up to this length are considered trivial and excluded from the script.
TRIVIAL_SQL_LENGTH = 10

# The package runner's command-line switches, mapped to the package store each one reads from.
FILE_SWITCH = "/FILE"
SWITCH_ORIGINS = {
    FILE_SWITCH: ORIGIN_DISK,
    "/SQL": ORIGIN_LEGACY,
    "/ISSERVER": ORIGIN_CATALOG,
}

SCRIPT_SEPARATOR = "-- " + "=" * 44


def job_steps(jobs: DataFrame) -> DataFrame:
    """Explode jobs into one row per step, with ``job_name`` and ``job_enabled``."""
    return jobs.select(
        "instance_id",
        "job_id",
        F.col("name").alias("job_name"),
        F.col("enabled").alias("job_enabled"),
        F.inline("steps"),
    )


def job_step_schedules(jobs: DataFrame) -> DataFrame:
    """Return one row per job, step and schedule. Jobs without steps or schedules get 0 for the missing id."""
    frequency = F.col("schedule.freq_type")
    return (
        jobs.withColumn("step", F.explode_outer("steps"))
        .withColumn("schedule", F.explode_outer("schedules"))
        .select(
            "instance_id",
            "job_id",
            F.coalesce("step.step_id", F.lit(0)).alias("step_id"),
            F.coalesce("schedule.schedule_id", F.lit(0)).alias("schedule_id"),
            F.col("name").alias("job_name"),
            F.col("enabled").alias("job_enabled"),
            F.col("description").alias("job_description"),
            "category",
            "step.step_name",
            "step.subsystem",
            F.col("step.command").alias("step_command"),
            "step.database_name",
            "step.output_file_name",
            F.col("schedule.name").alias("schedule_name"),
            F.col("schedule.enabled").alias("schedule_enabled"),
            frequency,
            F.coalesce(
                lookup_label(frequency, FREQUENCIES), frequency.cast("string")
            ).alias("frequency"),
            "schedule.freq_interval",
            "schedule.freq_subday_type",
            "schedule.freq_subday_interval",
            "schedule.active_start_time",
        )
    )


def classified_steps(jobs: DataFrame) -> DataFrame:
    """Return one row per step and matching ``report`` category: "package", "tsql" or "shell"."""
    conditions = {
        "package": is_one_of("subsystem", [PACKAGE_SUBSYSTEM])
        | contains_any("command", PACKAGE_KEYWORDS),
        "tsql": _is_nontrivial_sql_step(),
        "shell": is_one_of("subsystem", SHELL_SUBSYSTEMS),
    }
    reports = F.array(
        *(F.when(condition, report) for report, condition in conditions.items())
    )
    return (
        job_steps(jobs)
        .select(
            *STEP_KEY,
            F.explode(reports).alias("report"),
            "job_name",
            "step_name",
            "subsystem",
            "command",
        )
        .filter(F.col("report").isNotNull())
    )


def script_blocks(jobs: DataFrame) -> DataFrame:
    """Format the SQL steps as the blocks of one script per instance.

    ``position`` orders an instance's blocks by job name. Each ``block`` is a header followed by the
    redacted command flattened to one line. After flattening, a ``--`` comments out the rest of the
    command, so the original ``command`` is returned as well.
    """
    steps = job_steps(jobs).filter(_is_nontrivial_sql_step())
    steps = steps.select(
        *STEP_KEY,
        "job_name",
        "step_name",
        "command",
        folded("job_name").alias("sort_name"),
    )
    script_order = OrderedGroups(["instance_id"], ["sort_name", "job_id", "step_id"])
    block = F.concat_ws(
        CRLF,
        F.lit(SCRIPT_SEPARATOR),
        F.concat(F.lit("-- Job: "), trimmed("job_name")),
        F.concat(F.lit("-- Step: "), empty_if_null(trimmed("step_name"))),
        F.lit(SCRIPT_SEPARATOR),
        redacted("command_flat"),
    )
    return (
        script_order.scan(steps, totals={"position": F.lit(1)})
        .withColumn("command_flat", trimmed(replace_line_breaks("command")))
        .select(*STEP_KEY, "position", "command", "command_flat", block.alias("block"))
    )


def job_package_paths(jobs: DataFrame) -> DataFrame:
    """Extract the distinct package paths referenced by job steps.

    ``kind`` is "file" when the path is the ``/FILE`` argument. If a command references a package
    without that switch, ``kind`` is "prefix" and the path is its text up to the last backslash.
    """
    has_switch = first_switch("command", [FILE_SWITCH]).isNotNull()
    path = F.when(has_switch, switch_argument("command", [FILE_SWITCH])).when(
        contains_any("command", [".dtsx"]), folder_prefix("command")
    )
    return (
        _steps_that_can_run_packages(jobs)
        .select(
            "instance_id",
            F.when(has_switch, "file").otherwise("prefix").alias("kind"),
            evaluate_once(path).alias("dtsx_path"),
        )
        .filter(F.col("dtsx_path").isNotNull())
        .distinct()
    )


def job_package_links(jobs: DataFrame, packages: DataFrame) -> DataFrame:
    """Return each step that calls a package, with the package's ``path`` (null if it is not found)."""
    join_keys = ["instance_id", "origin", "folded_path"]
    package_paths = (
        packages.withColumn("folded_path", folded("path"))
        .groupBy(*join_keys)
        .agg(F.min("path").alias("path"))
    )
    return join_aggregate(
        _package_calls(jobs), package_paths, join_keys, "left"
    ).select(*STEP_KEY, "job_name", "job_enabled", "origin", "argument", "path")


def unused_packages(
    jobs: DataFrame, execution_polls: DataFrame, packages: DataFrame
) -> DataFrame:
    """Return packages that never ran and that no enabled job calls, with a count of disabled jobs calling each."""
    join_keys = ["instance_id", "origin", "folded_path"]
    caller_counts = (
        _package_calls(jobs)
        .select(*join_keys, "job_id", "job_enabled")
        .distinct()
        .groupBy(*join_keys)
        .agg(
            F.count_if("job_enabled").alias("enabled_jobs"),
            F.count_if(~F.col("job_enabled")).alias("disabled_jobs"),
        )
    )
    executed_packages = execution_polls.select(
        "instance_id",
        F.lit(ORIGIN_CATALOG).alias("origin"),
        folded(
            F.concat_ws(SEPARATOR, "folder_name", "project_name", "package_name")
        ).alias("folded_path"),
    ).distinct()
    return (
        packages.withColumn("folded_path", folded("path"))
        .join(executed_packages, join_keys, "left_anti")
        .join(caller_counts, join_keys, "left")
        .fillna(0, ["enabled_jobs", "disabled_jobs"])
        .filter(F.col("enabled_jobs") == 0)
        .select(*ARTIFACT_KEY, "disabled_jobs", "size_bytes")
    )


def _is_nontrivial_sql_step() -> Column:
    return is_one_of("subsystem", [SQL_SUBSYSTEM]) & (
        F.length(F.rtrim("command")) > TRIVIAL_SQL_LENGTH
    )


def _steps_that_can_run_packages(jobs: DataFrame) -> DataFrame:
    return job_steps(jobs).filter(
        is_one_of("subsystem", [PACKAGE_SUBSYSTEM, *SHELL_SUBSYSTEMS])
    )


def _package_calls(jobs: DataFrame) -> DataFrame:
    """Return the steps that call a package, with that package's ``origin`` and ``folded_path``."""
    calls = _steps_that_can_run_packages(jobs).select(
        *STEP_KEY,
        "job_name",
        "job_enabled",
        lookup_label(first_switch("command", SWITCH_ORIGINS), SWITCH_ORIGINS).alias(
            "origin"
        ),
        evaluate_once(switch_argument("command", SWITCH_ORIGINS)).alias("argument"),
    )
    path = (
        F.when(
            F.col("origin") == ORIGIN_CATALOG,
            F.regexp_replace("argument", r"(?i)\A\\SSISDB\\", ""),
        )
        .when(
            F.col("origin") == ORIGIN_LEGACY,
            F.regexp_replace("argument", r"\A\\(?=[^\\]*\\)", ""),
        )
        .otherwise(F.col("argument"))
    )
    return calls.filter(F.col("argument").isNotNull()).withColumn(
        "folded_path", folded(path)
    )
