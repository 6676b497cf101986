"""Spark session setup and default configuration for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # A single database can hold a third of all objects, so skewed join partitions must be split even
    # if that adds a shuffle before the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Catalog data is repetitive and compresses well. Based on file size alone, Spark would broadcast
    # tables that far exceed the broadcast threshold once decompressed.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Package ingestion stores one state key per file across all instances, so state must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime defaults without overriding values already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "cadastre") -> SparkSession:
    """Build the CLI's Spark session, leaving master and resource settings to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return apply_defaults(builder.getOrCreate())
