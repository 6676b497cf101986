"""A snapshot of the ingested catalog views, ETL stores and logs of multiple instances."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastre.functions.text import is_one_of
from cadastre.session import apply_defaults
from cadastre.sinks import filesystem
from cadastre.sinks.buckets import read_bucketed
from cadastre.sources.schemas import CATALOG_TABLES, DATABASE_KEY, OBJECT_KEY, TABLES

NAME_INDEX = "object_names"

# The sys.objects type code for default constraints.
DEFAULT_CONSTRAINT_TYPE = "D"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def table_path(folder: str, name: str) -> str:
    return filesystem.join(folder, f"{name}.parquet")


def _table_property(name: str) -> property:
    return property(lambda snapshot: snapshot.table(name), doc=f"The ``{name}`` table.")


class Snapshot:
    """Lazy access to the tables declared in :mod:`cadastre.sources.schemas`.

    Args:
        read_prepared: returns a bucketed table, including the columns precomputed when it was saved
            (see :mod:`cadastre.plans.snapshots`), or None if the table is not bucketed.
    """

    instances = _table_property("sql_instances")
    databases = _table_property("sql_databases")
    objects = _table_property("db_objects")
    columns = _table_property("db_columns")
    indexes = _table_property("db_indexes")
    dependencies = _table_property("db_dependencies")
    jobs = _table_property("agent_jobs")
    projects = _table_property("etl_projects")
    package_files = _table_property("package_files")
    execution_polls = _table_property("etl_executions")
    run_log = _table_property("run_log")
    staging_buffer = _table_property("staging_buffer")

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        read_prepared: Callable[[str], DataFrame | None] = lambda name: None,
    ) -> None:
        self.spark = apply_defaults(spark)
        self.table = cache(read_table)
        self._prepared = cache(read_prepared)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Snapshot:
        """Open a snapshot, bucketed or not, from a folder with one ``<table>.parquet`` file or folder per table."""
        read_prepared = cache(
            lambda name: read_bucketed(spark, table_path(folder, name))
        )

        def read_table(name: str) -> DataFrame:
            df = read_prepared(name) or spark.read.schema(TABLES[name]).parquet(
                table_path(folder, name)
            )
            return df.select(*_get_column_names(name))

        return cls(spark, read_table, read_prepared)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Snapshot:
        """Create a snapshot from the given DataFrames. Omitted tables are empty."""
        return cls(spark, lambda name: empty_table(spark, TABLES[name])).replacing(
            **tables
        )

    def replacing(self, **tables: DataFrame) -> Snapshot:
        """Return a new snapshot with the named tables replaced by the given DataFrames."""

        def read_table(name: str) -> DataFrame:
            return tables[name] if name in tables else self.table(name)

        if tables.keys() & CATALOG_TABLES:
            return Snapshot(self.spark, read_table)
        return Snapshot(self.spark, read_table, self._prepared)

    def through(self, transform: Callable[[str, DataFrame], DataFrame]) -> Snapshot:
        """Return a new snapshot with ``transform(name, df)``, such as a filter, applied to each table."""

        def read_prepared(name: str) -> DataFrame | None:
            df = self._prepared(name)
            return df and transform(name, df)

        return Snapshot(
            self.spark, lambda name: transform(name, self.table(name)), read_prepared
        )

    def with_prepared(self, **prepared: DataFrame) -> Snapshot:
        """Return a new snapshot that reads the given bucketed copies of its tables instead of the originals."""

        def read_table(name: str) -> DataFrame:
            return (
                prepared[name].select(*_get_column_names(name))
                if name in prepared
                else self.table(name)
            )

        return Snapshot(
            self.spark,
            read_table,
            lambda name: prepared.get(name) or self._prepared(name),
        )

    def is_prepared(self, name: str) -> bool:
        return self._prepared(name) is not None

    @cached_property
    def object_names(self) -> DataFrame:
        """The key, ``schema_id``, ``name`` and ``type`` of every object. A stored index also has ``schema_name``."""
        return self._prepared(NAME_INDEX) or self.objects.select(
            *OBJECT_KEY, "schema_id", "name", "type"
        )

    @cached_property
    def columns_with_defaults(self) -> DataFrame:
        """All columns with their default definition as ``default_value``, or null if unset or not found."""
        if prepared_df := self._prepared("db_columns"):
            return prepared_df
        defaults_df = (
            self.objects.filter(is_one_of("type", [DEFAULT_CONSTRAINT_TYPE]))
            .select(*OBJECT_KEY, "definition")
            .alias("d")
        )
        has_default = F.col("default_object_id") != 0
        # Most columns have no default. Join those on their table's id to avoid one hot key per database.
        join_key = F.when(has_default, F.col("default_object_id")).otherwise(
            F.col("c.object_id")
        )
        join_conditions = [
            *(F.col(f"c.{key}") == F.col(f"d.{key}") for key in DATABASE_KEY),
            join_key == F.col("d.object_id"),
        ]
        joined_df = self.columns.alias("c").join(defaults_df, join_conditions, "left")
        return joined_df.select(
            "c.*", F.when(has_default, F.col("definition")).alias("default_value")
        )


@cache
def _get_column_names(table: str) -> list[str]:
    return StructType.fromDDL(TABLES[table]).names


def read_stream(
    spark: SparkSession, folder: str, name: str, max_bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read a snapshot table as a streaming file source."""
    reader = apply_defaults(spark).readStream.schema(TABLES[name])
    reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    path = table_path(folder, name)
    if filesystem.is_folder(spark, path):
        return reader.parquet(path)
    # The file source accepts folders and globs but not a single file path, so match the file with a glob.
    return reader.parquet(filesystem.join(folder, f"{{{name}.parquet}}"))
