"""Table-level lineage derived from the data flows of all packages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.text import folded, null_if_empty, empty_if_null, trimmed
from cadastre.operators import graphs
from cadastre.operators.packages import mining
from cadastre.sources.schemas import ARTIFACT_KEY

TABLE_LOCATION_FIELDS = ("server", "database", "table")


def package_table_lineage(packages: DataFrame) -> DataFrame:
    """Return each source-target table pair with the number of packages whose data flows contain it.

    Accepts whole packages or package fragments. An unknown server or database is an empty string. Tables are
    paired only within one data flow of one package, so group size is bounded by the distinct tables in a flow.
    """

    def collect_locations(component_type: str) -> Column:
        return F.collect_set(
            F.when(F.col("component_type") == component_type, F.col("place"))
        )

    location = F.struct(
        empty_if_null(folded("connection.server_name")).alias("server"),
        empty_if_null(folded("connection.database_name")).alias("database"),
        "table",
    )
    # The connection lookup, the grouping by data flow and the subsequent distinct share one shuffle by package.
    dataflows_df = (
        mining.with_connections(packages, _table_accesses())
        .filter(F.isnotnull("table"))
        .withColumn("place", location)
        .groupBy(*ARTIFACT_KEY, "dataflow_id")
        .agg(
            collect_locations(mining.SOURCE).alias("sources"),
            collect_locations(mining.DESTINATION).alias("targets"),
        )
    )
    return (
        dataflows_df.withColumn("source", F.explode("sources"))
        .select(*ARTIFACT_KEY, "source", F.explode("targets").alias("target"))
        .distinct()
        .groupBy(
            *(
                F.col(side)[field].alias(f"{side}_{field}")
                for side in ("source", "target")
                for field in TABLE_LOCATION_FIELDS
            )
        )
        .agg(F.count("*").alias("packages"))
    )


def lineage_stages(table_lineage: DataFrame) -> DataFrame:
    """Return each fully qualified table with its nearest root table and ``stage``, the hop count from that root.

    The stage and root columns are null for a table that is reachable only from a cycle.
    """

    def build_location(side: str) -> Column:
        return F.struct(
            *(F.col(f"{side}_{field}").alias(field) for field in TABLE_LOCATION_FIELDS)
        )

    edges_df = table_lineage.select(
        build_location("source").alias("src"), build_location("target").alias("dst")
    )
    is_fully_qualified = ~F.array_contains(
        F.array("src.server", "src.database", "dst.server", "dst.database"), ""
    )
    return graphs.nearest_roots(
        edges_df.filter(is_fully_qualified & (F.col("src") != F.col("dst")))
    ).select(
        *(
            F.col("node")[field].alias(f"{field}_name")
            for field in TABLE_LOCATION_FIELDS
        ),
        F.col("depth").alias("stage"),
        *(
            F.col("root")[field].alias(f"root_{field}")
            for field in TABLE_LOCATION_FIELDS
        ),
    )


def _table_accesses() -> Column:
    """Return an array of data flow sources and destinations, each with its qualified ``table`` name, if any."""

    def build_table_access(component: Column) -> Column:
        raw_name = F.coalesce(component["open_rowset"], component["table_or_view"])
        normalized_name = null_if_empty(
            F.lower(trimmed(F.translate(raw_name, "[]", "")))
        )
        return F.struct(
            *(
                component[field].alias(field)
                for field in ("dataflow_id", "component_type", "connection_name")
            ),
            F.regexp_replace(normalized_name, r"\A(?=[^.]*\z)", "dbo.").alias("table"),
        )

    endpoints = F.filter(
        mining.components(),
        lambda component: (component["component_type"] != mining.TRANSFORM)
        & component["dataflow_id"].isNotNull(),
    )
    return F.transform(endpoints, build_table_access)
