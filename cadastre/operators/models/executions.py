"""Predict failures and durations of package runs.

Both models train on runs that started before a cutoff and score all later runs, so predictions can
be evaluated against actual outcomes. Training aggregates are integer sums, which makes the results
independent of partitioning and row order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.text import folded
from cadastre.operators.etl.executions import (
    PACKAGE_NAME_COLUMNS,
    duration_seconds,
    failed,
    latest_polls,
    succeeded,
    utc_day,
)
from cadastre.operators.skew import OrderedGroups, join_aggregate
from cadastre.sinks.scratch import materialize
from cadastre.sources.schemas import EXECUTION_KEY

PACKAGE_KEY = ["instance_id", *PACKAGE_NAME_COLUMNS]
FEATURES = ["log_odds", "last_outcome"]

# A package without history is treated as if it had this many runs with this failure rate.
PRIOR_RUNS = 8
PRIOR_FAILURE_RATE = 0.1

# Two pseudo-observations of weight 0.5 (a success after a good history and a failure after a bad one)
# keep the regression well defined when the training set is empty or contains only one class.
PRIOR_TRAINING_ROWS = "VALUES (-2.0, -1, 0, 0.5), (0.0, 1, 1, 0.5)"

# Bin width for log-odds during training, which bounds the number of distinct training rows.
LOG_ODDS_STEP = 0.125

# Fixed-point scale for summing log durations as integers.
LOG_SCALE = 1_000_000

# Smoothing weights, in runs, for the parent level's estimate and for a neutral weekday effect.
PARENT_LEVEL_PRIOR_RUNS = 0.25
WEEKDAY_PRIOR_RUNS = 10
PRIOR_DURATION_SECONDS = 60


def predict_failures(polls: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``failure_probability`` and the ``failed`` label for finished runs started at or after the cutoff.

    Fits a logistic regression on features known when each run started: the package's historical
    failure rate and the outcome of its last run.
    """
    runs = materialize(_with_history_features(latest_polls(polls)))
    is_training = F.col("start_time") < F.lit(cutoff)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=25).fit(
        _aggregate_training_rows(runs.filter(is_training))
    )
    margin = model.intercept + sum(
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    probability = 1 / (1 + F.exp(-margin))
    return runs.filter(~is_training).select(
        *EXECUTION_KEY, "failed", probability.alias("failure_probability")
    )


def predict_durations(polls: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``predicted_seconds`` and the actual duration for successful runs started at or after the cutoff.

    The prediction is a package baseline multiplied by a weekday (UTC) factor. The baseline is a
    geometric mean smoothed hierarchically toward the project, instance and global means. Smoothing
    matters only for packages with few or no runs.
    """
    runs = materialize(
        latest_polls(polls)
        .filter(succeeded() & (duration_seconds() >= 1))
        .select(
            *EXECUTION_KEY,
            *_folded_names(),
            F.pmod(utc_day(F.unix_micros("start_time")), F.lit(7)).alias("weekday"),
            duration_seconds().alias("duration_seconds"),
            (F.col("start_time") < F.lit(cutoff)).alias("is_training"),
        )
    )
    training_stats = materialize(
        runs.filter("is_training")
        .groupBy(*PACKAGE_KEY, "weekday")
        .agg(
            F.count("*").alias("runs"),
            F.sum((F.log("duration_seconds") * LOG_SCALE).cast("bigint")).alias(
                "total"
            ),
        )
    )

    def aggregate_by(*keys: str) -> DataFrame:
        return training_stats.groupBy(*keys).agg(
            F.sum("runs").alias("level_runs"), F.sum("total").alias("level_total")
        )

    def smooth_toward(prior: Column) -> Column:
        smoothed = (F.col("level_total") + prior * PARENT_LEVEL_PRIOR_RUNS) / (
            F.col("level_runs") + PARENT_LEVEL_PRIOR_RUNS
        )
        return F.coalesce(smoothed, prior)

    # The weekday effects have at most seven rows, so they can be broadcast.
    residual = F.col("total") - (
        F.col("runs") * (F.col("level_total") / F.col("level_runs"))
    ).cast("bigint")
    weekday_effects = (
        training_stats.join(aggregate_by(*PACKAGE_KEY), PACKAGE_KEY)
        .groupBy("weekday")
        .agg(
            (F.sum(residual) / (F.sum("runs") + WEEKDAY_PRIOR_RUNS)).alias(
                "weekday_effect"
            )
        )
    )

    # Compute estimates per package so the runs need one large join instead of four.
    scoring_runs = runs.filter(~F.col("is_training"))
    global_mean = (
        aggregate_by()
        .select(smooth_toward(F.log(F.lit(PRIOR_DURATION_SECONDS)) * LOG_SCALE))
        .scalar()
    )
    packages = (
        scoring_runs.select(*PACKAGE_KEY).distinct().withColumn("typical", global_mean)
    )
    for level_keys in (PACKAGE_KEY[:1], PACKAGE_KEY[:3], PACKAGE_KEY):
        packages = join_aggregate(
            packages, aggregate_by(*level_keys), level_keys, "left"
        )
        packages = packages.select(
            *PACKAGE_KEY, smooth_toward(F.col("typical")).alias("typical")
        )

    log_duration = (
        F.col("typical") + F.coalesce("weekday_effect", F.lit(0))
    ) / LOG_SCALE
    return (
        join_aggregate(scoring_runs, packages, PACKAGE_KEY)
        .join(F.broadcast(weekday_effects), "weekday", "left")
        .select(
            *EXECUTION_KEY,
            "duration_seconds",
            F.exp(log_duration).alias("predicted_seconds"),
        )
    )


def _aggregate_training_rows(runs: DataFrame) -> DataFrame:
    """Aggregate any number of runs into a few hundred weighted training rows in deterministic order."""
    binned_log_odds = F.round(F.col("log_odds") / LOG_ODDS_STEP) * LOG_ODDS_STEP
    counts = runs.groupBy(
        binned_log_odds, "last_outcome", F.col("failed").cast("int")
    ).count()
    training_rows = counts.union(runs.sparkSession.sql(PRIOR_TRAINING_ROWS)).toDF(
        *FEATURES, "label", "weight"
    )
    sorted_rows = training_rows.repartition(1).sortWithinPartitions(
        *training_rows.columns
    )
    return sorted_rows.withColumn("features", array_to_vector(F.array(*FEATURES)))


def _folded_names() -> list[Column]:
    return [folded(name).alias(name) for name in PACKAGE_NAME_COLUMNS]


def _with_history_features(executions: DataFrame) -> DataFrame:
    """Compute features for each finished run from runs of the same package that ended before it started.

    ``last_outcome`` is 1 after a failure, -1 after a success and 0 for a first run.
    """
    # Recorded end times can precede start times, so clamp them to keep a run's own label from leaking
    # into its features. Start events sort before end events with the same timestamp.
    outcome_time = F.when(
        F.col("end_time").isNotNull(), F.greatest("start_time", "end_time")
    )
    events = (
        executions.filter((succeeded() | failed()) & F.col("start_time").isNotNull())
        .select(
            *EXECUTION_KEY,
            *_folded_names(),
            failed().alias("failed"),
            F.posexplode(F.array("start_time", outcome_time)).alias("ends", "moment"),
        )
        .filter(F.col("moment").isNotNull())
    )
    failure_flag = F.col("failed").cast("int")
    history = OrderedGroups(PACKAGE_KEY, ["moment", "ends", "execution_id"]).scan(
        events,
        totals={"runs": F.col("ends"), "failures": F.col("ends") * failure_flag},
        previous={"last_outcome": F.when(F.col("ends") == 1, 2 * failure_flag - 1)},
    )
    failure_rate = (F.col("failures") + PRIOR_RUNS * PRIOR_FAILURE_RATE) / (
        F.col("runs") + PRIOR_RUNS
    )
    return history.filter(F.col("ends") == 0).select(
        *EXECUTION_KEY,
        F.col("moment").alias("start_time"),
        "failed",
        F.log(failure_rate / (1 - failure_rate)).alias("log_odds"),
        F.coalesce("last_outcome", F.lit(0)).alias("last_outcome"),
    )
