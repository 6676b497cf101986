"""Streaming jobs that process package execution polls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastre.functions.numbers import floor_to
from cadastre.operators.etl.executions import is_open, latest_polls
from cadastre.sinks.store import Table, Writer
from cadastre.sources.schemas import EXECUTION_KEY, TABLES
from cadastre.streaming.base import UpsertStream, week_start_sql

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
DAY_MICROS = 24 * 60 * 60 * 1_000_000
START_DAY_SQL = f"(unix_micros(start_time) - pmod(unix_micros(start_time), {DAY_MICROS})) div {DAY_MICROS}"

# Execution ids increase within an instance, so executions still being polled span only a few id ranges.
EXECUTIONS_PER_RANGE = 4096


class ExecutionStateStream(UpsertStream):
    """Tracks the latest poll of each execution. An older poll never overwrites a newer one."""

    STATES = Table(
        "states",
        TABLES["etl_executions"],
        key=EXECUTION_KEY,
        ranges=f"execution_id div {EXECUTIONS_PER_RANGE} * {EXECUTIONS_PER_RANGE}",
    )

    source_table = "etl_executions"
    tables = (STATES,)

    def parse(self, rows: DataFrame) -> DataFrame:
        return rows

    def merge(self, parsed_df: DataFrame, write: Writer) -> None:
        existing_df = self.store.read(
            self.STATES, among=parsed_df.select(*EXECUTION_KEY)
        )
        write(self.STATES, latest_polls(existing_df.unionByName(parsed_df)))

    def result(self) -> DataFrame:
        return self.store.read(self.STATES).withColumn("is_open", is_open())


class LoadSessionStream(UpsertStream):
    """Sessionizes package starts per instance, with at most 30 minutes between consecutive starts.

    A late-arriving start can extend a session or merge two. Stored sessions are split at midnight, so a
    start rewrites only that day's sessions. The segments are merged on read.
    """

    STARTS = Table(
        "starts",
        "instance_id bigint, execution_id bigint, start_time timestamp_ltz",
        ranges=week_start_sql(START_DAY_SQL),
    )
    SESSIONS = Table(
        "sessions",
        "instance_id bigint, day bigint, first_start timestamp_ltz, last_start timestamp_ltz, starts bigint",
        key=["instance_id", "day"],
        ranges=week_start_sql("day"),
    )

    source_table = "etl_executions"
    tables = (STARTS, SESSIONS)

    def parse(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("start_time").isNotNull()).select(
            *EXECUTION_KEY, "start_time"
        )

    def merge(self, parsed_df: DataFrame, write: Writer) -> None:
        new_df = write(
            self.STARTS, self.unseen(parsed_df, self.STARTS, parsed_df.columns)
        )
        new_df = new_df.withColumn("day", F.expr(START_DAY_SQL))
        key = self.SESSIONS.key
        # Starts in the same 30-minute tumbling window always share a session. Pre-aggregating them
        # leaves at most 48 rows per day and instance, regardless of volume.
        windowed_df = new_df.groupBy(
            *key, floor_to(F.unix_micros("start_time"), SESSION_GAP_MICROS)
        ).agg(
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.count("*").alias("starts"),
        )
        existing_df = self.store.read(self.SESSIONS, among=new_df.select(*key))
        write(
            self.SESSIONS,
            _merge_sessions(
                existing_df.unionByName(windowed_df.select(*existing_df.columns)), key
            ),
        )

    def result(self) -> DataFrame:
        segments_df = self.store.read(self.SESSIONS)
        midnight = F.col("day") * DAY_MICROS
        boundary_gap = F.least(
            F.unix_micros("first_start") - midnight,
            midnight + DAY_MICROS - F.unix_micros("last_start"),
        )
        complete_df = segments_df.filter(boundary_gap > SESSION_GAP_MICROS).drop("day")
        return complete_df.unionByName(
            _merge_sessions(
                segments_df.filter(boundary_gap <= SESSION_GAP_MICROS), ["instance_id"]
            )
        )


def _merge_sessions(sessions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge sessions with the same key that overlap or are separated by at most the session gap."""
    window = Window.partitionBy(*key).orderBy("first_start", "last_start")
    previous_end = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_start") - F.unix_micros(previous_end)
    return (
        sessions_df.withColumn("follows_pause", gap_micros > SESSION_GAP_MICROS)
        .withColumn("session", F.count_if("follows_pause").over(window))
        .groupBy(*key, "session")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("starts").alias("starts"),
        )
        .drop("session")
    )
