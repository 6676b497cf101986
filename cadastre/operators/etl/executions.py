"""Package execution history and metrics. The input has one row per *poll* of an execution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastre.functions.numbers import floor_to
from cadastre.functions.text import folded, lookup_label
from cadastre.operators.skew import OrderedGroups
from cadastre.sources.schemas import EXECUTION_KEY

# The catalog's execution status codes.
STATUSES = {
    1: "Created",
    2: "Running",
    3: "Canceled",
    4: "Failed",
    5: "Pending",
    6: "Unexpected",
    7: "Succeeded",
    8: "Stopping",
    9: "Completed",
}
SUCCESS_STATUS = 7
FAILURE_STATUSES = (4, 6)
OPEN_STATUSES = (1, 2, 5, 8)

HISTORY_LENGTH = 200
PACKAGE_NAME_COLUMNS = ["folder_name", "project_name", "package_name"]

DAY_MICROS = 86_400_000_000

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def succeeded() -> Column:
    return F.col("status").eqNullSafe(SUCCESS_STATUS)


def failed() -> Column:
    return F.col("status").isin(*FAILURE_STATUSES).eqNullSafe(True)


def is_open() -> Column:
    return F.col("status").isin(*OPEN_STATUSES).eqNullSafe(True)


def duration_seconds() -> Column:
    """Count the second boundaries between start and end, as the server does: 0.9 s to 1.1 s gives 1."""
    return F.unix_seconds("end_time") - F.unix_seconds("start_time")


def latest_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls, keeping the latest for each execution.

    Spark also applies the window limit before the shuffle, so a heavily polled execution is not a hot key.
    """
    recency_window = Window.partitionBy(*EXECUTION_KEY).orderBy(F.desc("polled_at"))
    return (
        polls.withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") == 1)
        .drop("age")
    )


def execution_history(polls: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return the latest ``length`` executions per instance. Each task shuffles at most that many per instance."""
    recency_window = Window.partitionBy("instance_id").orderBy(
        F.desc("start_time"), F.desc("execution_id")
    )
    return (
        latest_polls(polls)
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= length)
        .select(
            *EXECUTION_KEY,
            *PACKAGE_NAME_COLUMNS,
            "status",
            F.coalesce(lookup_label("status", STATUSES), F.lit("Unknown")).alias(
                "status_desc"
            ),
            "start_time",
            "end_time",
            duration_seconds().alias("duration_seconds"),
            "executed_as_name",
        )
    )


def package_reliability(polls: DataFrame) -> DataFrame:
    """Compute each package's failure rate, longest failure streak and mean duration, keyed by case-folded names."""
    package_key = ["instance_id", *PACKAGE_NAME_COLUMNS]
    runs = latest_polls(polls).select(
        *EXECUTION_KEY,
        *(folded(name).alias(name) for name in PACKAGE_NAME_COLUMNS),
        "start_time",
        succeeded().alias("succeeded"),
        failed().alias("failed"),
        F.when(succeeded() & (duration_seconds() >= 0), duration_seconds()).alias(
            "seconds"
        ),
    )
    # Gaps and islands: failures with the same running count of successes form one streak.
    run_order = OrderedGroups(package_key, ["start_time", "execution_id"])
    streaks = (
        run_order.scan(
            runs, totals={"successes_so_far": F.col("succeeded").cast("int")}
        )
        .groupBy(*package_key, "successes_so_far")
        .agg(
            F.count("*").alias("runs"),
            F.count_if("succeeded").alias("successes"),
            F.count_if("failed").alias("failures"),
            F.sum("seconds").alias("total_seconds"),
            F.count("seconds").alias("timed"),
            F.max("start_time").alias("last_start"),
        )
    )
    successes = F.sum("successes")
    failures = F.sum("failures")
    return streaks.groupBy(*package_key).agg(
        F.sum("runs").alias("executions"),
        successes.alias("succeeded"),
        failures.alias("failed"),
        F.try_divide(failures, successes + failures).alias("failure_rate"),
        F.max("failures").alias("longest_failure_streak"),
        F.try_divide(F.sum("total_seconds"), F.sum("timed")).alias("mean_seconds"),
        F.max("last_start").alias("last_start"),
    )


def execution_concurrency(polls: DataFrame) -> DataFrame:
    """Compute peak concurrency and when it was first reached, per instance and UTC day with an execution start.

    Uses a sweep line over start and end events to avoid a self-join of overlapping executions.
    """

    def make_event(micros: Column, delta: int) -> Column:
        return F.struct(micros.alias("moment"), F.lit(delta).alias("change"))

    start = F.unix_micros("start_time")
    end = F.unix_micros("end_time")
    # Add an event at midnight, since executions carried over from earlier days can be the day's peak.
    events = F.array(
        make_event(floor_to(start, DAY_MICROS), 0),
        make_event(start, 1),
        make_event(end, -1),
    )
    deltas = (
        latest_polls(polls)
        .filter(F.col("end_time") > F.col("start_time"))
        .select("instance_id", F.inline(events))
        .groupBy("instance_id", "moment")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )
    peak = F.max(F.struct("running", (-F.col("moment")).alias("earliness")))
    return (
        OrderedGroups(["instance_id"], ["moment"])
        .scan(deltas, totals={"running": F.col("change")})
        .groupBy("instance_id", utc_day(F.col("moment")).alias("day"))
        .agg(F.sum("started").alias("started"), peak.alias("peak"))
        .filter(F.col("started") > 0)
        .select(
            "instance_id",
            F.date_from_unix_date("day").alias("run_date"),
            "started",
            F.col("peak.running").alias("peak_running"),
            F.timestamp_micros(-F.col("peak.earliness")).alias("peak_at"),
        )
    )


def duration_percentiles(polls: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 durations of successful executions per instance, using a mergeable sketch."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    percentiles = F.percentile_approx(
        duration_seconds(), list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        latest_polls(polls)
        .filter(succeeded() & (duration_seconds() >= 0))
        .groupBy("instance_id")
        .agg(
            F.count("*").alias("executions"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def utc_day(micros: Column) -> Column:
    """Convert epoch microseconds to days since 1970-01-01 UTC, regardless of the session time zone."""
    return (floor_to(micros, DAY_MICROS) / DAY_MICROS).cast("int")
