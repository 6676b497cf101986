"""Instance-level reports. Scope filters do not apply to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.numbers import array_sum, pages_to_mb
from cadastre.functions.text import is_one_of, lookup_label
from cadastre.operators.catalog.scope import LAST_SYSTEM_DATABASE_ID
from cadastre.sources.schemas import DATABASE_KEY

# Release names by major version.
RELEASES = {
    10: "2008/2008R2",
    11: "2012",
    12: "2014",
    13: "2016",
    14: "2017",
    15: "2019",
    16: "2022",
}
OLDEST_MAJOR = 10

# The major versions that introduced a catalog column or a feature.
MEMORY_IN_KB_SINCE = 11
AUTHENTICATION_TYPE_SINCE = 11
TEMPORAL_TABLES_SINCE = 13
STRING_AGG_SINCE = 14

# SQL logins, Windows logins and Windows groups, and the accounts built into every installation.
LOGIN_TYPES = ("S", "U", "G")
BUILT_IN_LOGINS = ("sa", "NT AUTHORITY\\SYSTEM", "NT SERVICE\\MSSQLSERVER")
INTERNAL_LOGIN_PREFIX = "##"


def _parse_major_version() -> Column:
    version_text = F.concat_ws(
        " ", "product_version", "product_level", "edition", "full_version"
    )
    return F.regexp_extract(version_text, r"(?<!\d)(\d+)\.\d+\.\d", 1).try_cast("int")


def major_version() -> Column:
    """Return an instance's major version, defaulting to the oldest supported version if none can be parsed."""
    return F.coalesce(_parse_major_version(), F.lit(OLDEST_MAJOR))


def version_census(instances: DataFrame) -> DataFrame:
    """Return each instance's major version, release name and version-dependent features."""
    major = major_version()
    return instances.select(
        "instance_id",
        "product_version",
        "product_level",
        "edition",
        major.alias("major"),
        F.coalesce(
            lookup_label(_parse_major_version(), RELEASES), F.lit("Unknown")
        ).alias("release"),
        (major >= STRING_AGG_SINCE).alias("has_string_agg"),
        (major >= TEMPORAL_TABLES_SINCE).alias("has_temporal"),
    )


def server_config(instances: DataFrame, databases: DataFrame) -> DataFrame:
    """Return each instance's identifiers, edition, hardware and count of user databases in any state."""
    user_db_counts = _user_databases(databases).groupBy("instance_id").count()
    memory_mb = F.when(
        major_version() >= MEMORY_IN_KB_SINCE, F.expr("physical_memory_kb div 1024")
    ).otherwise(F.expr("physical_memory_in_bytes div 1048576"))
    return instances.join(user_db_counts, "instance_id", "left").select(
        "instance_id",
        "server_name",
        "machine_name",
        "instance_name",
        "product_version",
        F.col("product_level").alias("service_pack"),
        "edition",
        "engine_edition",
        "collation",
        "is_clustered",
        "is_hadr",
        "fulltext",
        F.coalesce("count", F.lit(0)).alias("user_db_count"),
        F.col("sqlserver_start_time").alias("start_time"),
        memory_mb.alias("memory_mb"),
        "cpu_count",
    )


def linked_servers(instances: DataFrame) -> DataFrame:
    """Return the linked servers that each instance can query."""
    return (
        instances.select("instance_id", F.inline("servers"))
        .filter("is_linked")
        .drop("is_linked")
    )


def server_logins(instances: DataFrame) -> DataFrame:
    """Return user, group and application logins, including disabled ones."""
    return (
        instances.select("instance_id", F.inline("logins"))
        .filter(is_one_of("type", LOGIN_TYPES))
        .filter(
            ~F.col("name").startswith(INTERNAL_LOGIN_PREFIX)
            & ~is_one_of("name", BUILT_IN_LOGINS)
        )
        .drop("type")
    )


def database_summary(databases: DataFrame) -> DataFrame:
    """Return the settings, data size and log size of every user database, online or not."""

    def total_size_mb(file_type: int) -> Column:
        files = F.filter("files", lambda file: file["type"] == file_type)
        return pages_to_mb(array_sum(files["size"])).cast("double")

    return _user_databases(databases).select(
        *DATABASE_KEY,
        F.col("name").alias("database_name"),
        "create_date",
        "compatibility_level",
        "recovery_model_desc",
        "state_desc",
        "collation_name",
        "is_read_only",
        "is_auto_shrink_on",
        total_size_mb(file_type=0).alias("data_mb"),
        total_size_mb(file_type=1).alias("log_mb"),
    )


def _user_databases(databases: DataFrame) -> DataFrame:
    return databases.filter(F.col("database_id") > LAST_SYSTEM_DATABASE_ID)
