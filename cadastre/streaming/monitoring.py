"""Streaming jobs that monitor the logs of active collection runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.operators.runs import is_permission_denied
from cadastre.operators.skew import OrderedGroups
from cadastre.sinks.store import Table, Writer
from cadastre.sources.logs import FAILURE, START, SUCCESS, parse_extract_lines
from cadastre.sources.schemas import LINE_KEY, RUN_KEY
from cadastre.streaming.base import UpsertStream, week_start_sql

LINE_KEY_SCHEMA = "instance_id bigint, run_id bigint, line_no bigint"

# Timeout for a single extract in a collection run.
EXTRACT_TIMEOUT_SECONDS = 600

# Run ids increase over time with arbitrary gaps, so fixed-width ranges could create one partition per run.
# Hash-partition the runs into this many folders instead.
RUN_FOLDERS = 4


class HourlyOutcomeStream(UpsertStream):
    """Counts successes, failures and permission errors per instance and wall-clock hour."""

    FIGURES = ("succeeded", "failed", "denied", "rows_extracted")
    FIGURES_SCHEMA = ", ".join(f"{metric} bigint" for metric in FIGURES)
    WEEK = week_start_sql("unix_date(date(hour_start))")
    LINES = Table(
        "lines",
        f"{LINE_KEY_SCHEMA}, hour_start timestamp_ntz, {FIGURES_SCHEMA}",
        ranges=WEEK,
    )
    HOURS = Table(
        "hours",
        f"instance_id bigint, hour_start timestamp_ntz, {FIGURES_SCHEMA}",
        key=["instance_id", "hour_start"],
        ranges=WEEK,
    )

    source_table = "run_log"
    tables = (LINES, HOURS)

    def parse(self, rows: DataFrame) -> DataFrame:
        # Avoid ``date_trunc``, which would apply a time zone conversion to the wall-clock time.
        hour_start = F.timestamp_add(
            "HOUR", F.hour("logged_at"), F.to_date("logged_at").cast("timestamp_ntz")
        )
        metrics = (
            F.col("event") == SUCCESS,
            F.col("event") == FAILURE,
            is_permission_denied("message"),
            F.col("row_count"),
        )
        return parse_extract_lines(rows, SUCCESS, FAILURE).select(
            *LINE_KEY,
            hour_start.alias("hour_start"),
            *(
                F.coalesce(metric.cast("bigint"), F.lit(0)).alias(name)
                for name, metric in zip(self.FIGURES, metrics)
            ),
        )

    def merge(self, parsed_df: DataFrame, write: Writer) -> None:
        new_df = write(self.LINES, self.unseen(parsed_df, self.LINES, LINE_KEY))
        existing_df = self.store.read(self.HOURS, among=new_df.select(*self.HOURS.key))
        combined_df = existing_df.unionByName(new_df.select(*existing_df.columns))
        write(
            self.HOURS,
            combined_df.groupBy(*self.HOURS.key).agg(
                *(F.try_sum(name).alias(name) for name in self.FIGURES)
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.HOURS)


class StalledExtractStream(UpsertStream):
    """Alerts on started extracts that are "lost", or ended as "slow_success" or "slow_failure".

    An extract is "lost" until its outcome arrives. An outcome logged within the timeout clears the alert.
    """

    EXTRACT = (*RUN_KEY, "label")
    RUNS = f"pmod(xxhash64(run_id), {RUN_FOLDERS})"
    LINES = Table(
        "lines",
        f"{LINE_KEY_SCHEMA}, label string, event string, logged_at timestamp_ntz",
        ranges=RUNS,
    )
    ALERTS = Table(
        "alerts",
        f"{LINE_KEY_SCHEMA}, label string, started_at timestamp_ntz, state string, seconds bigint",
        key=LINE_KEY,
        ranges=RUNS,
    )

    source_table = "run_log"
    tables = (LINES, ALERTS)

    def parse(self, rows: DataFrame) -> DataFrame:
        return parse_extract_lines(rows).select(
            *LINE_KEY, "label", "event", "logged_at"
        )

    def merge(self, parsed_df: DataFrame, write: Writer) -> None:
        # Min/max statistics let the scans skip files outside the batch's run id range.
        run_filter = F.col("run_id").between(
            *map(F.lit, parsed_df.agg(F.min("run_id"), F.max("run_id")).first())
        )
        new_df = write(
            self.LINES, self.unseen(parsed_df, self.LINES, LINE_KEY, run_filter)
        )
        existing_df = self.store.read(
            self.LINES, among=new_df.select(*self.EXTRACT)
        ).filter(run_filter)
        history_df = existing_df.withColumn("is_earlier", F.lit(True)).union(
            new_df.withColumn("is_earlier", F.lit(False))
        )

        outcome = F.when(F.col("event") != START, F.struct("event", "logged_at"))
        duration_seconds = (F.col("outcome.logged_at") - F.col("logged_at")).cast(
            "bigint"
        )
        state = F.when(F.col("outcome").isNull(), "lost").when(
            F.col("seconds") > EXTRACT_TIMEOUT_SECONDS,
            F.concat(F.lit("slow_"), "outcome.event"),
        )
        starts_df = (
            OrderedGroups(self.EXTRACT, ["line_no"])
            .scan(history_df, following={"outcome": outcome})
            .filter(F.col("event") == START)
            .withColumn("seconds", duration_seconds)
            .withColumns({"state": state, "started_at": F.col("logged_at")})
        )
        # Upsert starts from earlier batches even when their state is null, to clear any existing alert.
        write(
            self.ALERTS,
            starts_df.filter(F.col("state").isNotNull() | F.col("is_earlier")),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.ALERTS).filter(F.col("state").isNotNull())
