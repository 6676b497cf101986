"""Selection of the databases, schemas and objects in scope for a collection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.text import WHITE_SPACE, folded, is_one_of, empty_if_null
from cadastre.operators.skew import MAX_BROADCAST_KEYS, join_aggregate
from cadastre.sinks.scratch import materialize, materialize_and_count
from cadastre.sources.schemas import COLUMN_KEY, DATABASE_KEY, SCHEMA_KEY
from cadastre.sources.snapshot import NAME_INDEX, Snapshot

# Ids 1 to 4 are master, tempdb, model and msdb.
LAST_SYSTEM_DATABASE_ID = 4

# Object type codes of the system catalog.
TABLE = "U"
VIEW = "V"
PROCEDURE = "P"
FUNCTIONS = ("FN", "IF", "TF")
TRIGGER = "TR"
FOREIGN_KEY = "F"
CHECK = "C"
MODULES = (VIEW, PROCEDURE, *FUNCTIONS, TRIGGER)

# Schemas that are built into every database and excluded from discovery.
BUILT_IN_SCHEMAS = (
    "sys",
    "INFORMATION_SCHEMA",
    "guest",
    "db_owner",
    "db_accessadmin",
    "db_securityadmin",
    "db_ddladmin",
    "db_backupoperator",
    "db_datareader",
    "db_datawriter",
    "db_denydatareader",
    "db_denydatawriter",
)

DATABASE_CONTENT_TABLES = (
    "db_objects",
    "db_columns",
    "db_indexes",
    "db_dependencies",
    NAME_INDEX,
)

# The leading columns of database and schema reports.
DATABASE_ID_COLUMNS = [*DATABASE_KEY, "database_name"]
SCHEMA_ID_COLUMNS = [*DATABASE_ID_COLUMNS, "schema_name"]


def split_list(text: str | None) -> tuple[str, ...]:
    """Split a comma-separated list into trimmed entries, deduplicated case-insensitively."""
    entries: dict[str, str] = {}
    for entry in (text or "").split(","):
        if name := entry.strip(WHITE_SPACE):
            entries.setdefault(name.lower(), name)
    return tuple(entries.values())


@dataclass(frozen=True)
class Scope:
    """Independent database and schema lists that override discovery. An empty list falls back to discovery.

    A listed database is collected regardless of its id or state. A listed schema is collected in every
    collected database, even if it is built in, empty or missing.
    """

    databases: tuple[str, ...] = ()
    schemas: tuple[str, ...] = ()

    @classmethod
    def parse(cls, databases: str | None = None, schemas: str | None = None) -> Scope:
        return cls(split_list(databases), split_list(schemas))


DEFAULT_SCOPE = Scope()


def filter_by_type(objects: DataFrame, *types: str) -> DataFrame:
    return objects.filter(is_one_of("type", types))


def schema_names(databases: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per schema, including the database columns named in ``extra_columns``."""
    schemas = databases.select(*DATABASE_KEY, *extra_columns, F.inline("schemas"))
    return schemas.withColumnRenamed("name", "schema_name")


def collected_databases(databases: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Return the named databases, or all online user databases if no names are given."""
    if names:
        in_scope = is_one_of("name", names)
    else:
        in_scope = (F.col("database_id") > LAST_SYSTEM_DATABASE_ID) & is_one_of(
            "state_desc", ["ONLINE"]
        )
    return databases.filter(in_scope).withColumnRenamed("name", "database_name")


@dataclass(frozen=True)
class Catalog:
    """A snapshot filtered by a scope, used as the input to every database and schema report.

    Attributes:
        databases: the collected databases with their nested arrays.
        schemas: the collected schemas; a listed schema that does not exist has a null id.
        candidate_schemas: the schemas that are collected if they contain a table or module.
    """

    snapshot: Snapshot
    databases: DataFrame
    schemas: DataFrame
    candidate_schemas: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot, scope: Scope = DEFAULT_SCOPE) -> Catalog:
        databases = collected_databases(snapshot.databases, scope.databases)
        if scope.schemas:
            requested_schemas = _listed_schemas(databases, scope.schemas)
            return cls(snapshot, databases, requested_schemas, requested_schemas)
        candidates = schema_names(databases, "database_name")
        candidates = candidates.filter(~is_one_of("schema_name", BUILT_IN_SCHEMAS))
        non_empty_schemas = (
            filter_by_type(snapshot.object_names, TABLE, *MODULES)
            .select(*SCHEMA_KEY)
            .distinct()
        )
        return cls(
            snapshot,
            databases,
            candidates.join(non_empty_schemas, SCHEMA_KEY, "left_semi"),
            candidates,
        )

    def pinned(self) -> Catalog:
        """Return a copy with materialized schemas, so jobs that build many reports run discovery only once."""
        schemas = materialize(self.schemas)
        return replace(self, schemas=schemas, candidate_schemas=schemas)

    def narrowed(self) -> Catalog:
        """Return a catalog that filters out rows of out-of-scope databases immediately after each scan.

        This helps when few databases are collected and their keys can be broadcast. With many databases it
        would require a shuffle, so the catalog is returned unchanged and each report's joins drop those rows.
        """
        keys, key_count = materialize_and_count(self.databases.select(*DATABASE_KEY))
        if key_count > MAX_BROADCAST_KEYS:
            return self

        def filter_to_scope(name: str, table: DataFrame) -> DataFrame:
            return (
                table.join(F.broadcast(keys), DATABASE_KEY, "left_semi")
                if name in DATABASE_CONTENT_TABLES
                else table
            )

        return replace(self, snapshot=self.snapshot.through(filter_to_scope))

    def objects(self, *types: str) -> DataFrame:
        """Return the objects in collected schemas, with their database and schema names.

        Any candidate schema that contains a table or module is collected, so requesting only
        those types skips the discovery pass.
        """
        objects = (
            filter_by_type(self.snapshot.objects, *types)
            if types
            else self.snapshot.objects
        )
        if types and set(types) <= {TABLE, *MODULES}:
            return objects.join(self.candidate_schemas, SCHEMA_KEY)
        return join_aggregate(objects, self.schemas, SCHEMA_KEY)

    def tables(self, *extra_columns: str) -> DataFrame:
        """Return in-scope tables with the identifier columns used in schema reports, plus ``extra_columns``."""
        return self.objects(TABLE).select(
            *SCHEMA_ID_COLUMNS,
            "object_id",
            F.col("name").alias("table_name"),
            *extra_columns,
        )

    def with_owner(self, df: DataFrame, id_column: str = "object_id") -> DataFrame:
        """Filter to rows whose parent table or view is in scope, and add its schema and ``table_name``.

        Like :meth:`with_object_name`, this joins on the object first, so only the required rows
        reach the schema join, where a single database can be a hot key.
        """
        joined = df.join(
            self._identities(id_column, "table_name").drop("schema_name"),
            [*DATABASE_KEY, id_column],
        )
        return join_aggregate(joined, self.schemas, SCHEMA_KEY).drop("schema_id")

    def with_object_name(
        self, df: DataFrame, id_column: str, schema_alias: str, name_alias: str
    ) -> DataFrame:
        """Add the schema and name of an object in any schema, or nulls if the object is unknown."""
        object_names = self._identities(id_column, name_alias).withColumnRenamed(
            "schema_name", schema_alias
        )
        joined = df.join(object_names, [*DATABASE_KEY, id_column], "left")
        if schema_alias not in joined.columns:
            schemas = schema_names(self.databases).withColumnRenamed(
                "schema_name", schema_alias
            )
            joined = joined.join(schemas, SCHEMA_KEY, "left")
        return joined.drop("schema_id")

    def with_column_name(
        self,
        df: DataFrame,
        object_column: str = "object_id",
        id_column: str = "column_id",
        name_alias: str = "column_name",
        how: str = "inner",
    ) -> DataFrame:
        """Add the name of the column identified by ``object_column`` and ``id_column``.

        Joining on the object key can reuse the snapshot's bucketing or an adjacent join's partitioning. The column id
        is matched with a range predicate to keep it out of the join key, which is cheap as objects have few columns.
        """
        lookup = self.snapshot.columns.select(*COLUMN_KEY, "name").toDF(
            *(f"named_{key}" for key in COLUMN_KEY), name_alias
        )
        object_matches = [
            F.col(left) == F.col(right)
            for left, right in zip([*DATABASE_KEY, object_column], lookup.columns)
        ]
        column_matches = F.col(id_column).between(
            F.col("named_column_id"), F.col("named_column_id")
        )
        return df.join(lookup, [*object_matches, column_matches], how).select(
            *df.columns, name_alias
        )

    def type_names(
        self, id_alias: str = "user_type_id", name_alias: str = "data_type"
    ) -> DataFrame:
        """Return a lookup table from type id to type name."""
        return self.databases.select(*DATABASE_KEY, F.inline("types")).select(
            *DATABASE_KEY,
            F.col("user_type_id").alias(id_alias),
            F.col("name").alias(name_alias),
        )

    def _identities(self, id_alias: str, name_alias: str) -> DataFrame:
        return self.snapshot.object_names.drop("type").withColumnsRenamed(
            {"object_id": id_alias, "name": name_alias}
        )


def scope_listing(catalog: Catalog) -> DataFrame:
    """Return one row per collected schema. A database with none gets one row with an empty schema name."""
    schemas = catalog.schemas.select(*DATABASE_KEY, "schema_name")
    listing = catalog.databases.select(*DATABASE_ID_COLUMNS).join(
        schemas, DATABASE_KEY, "left"
    )
    return listing.withColumn("schema_name", empty_if_null("schema_name"))


def find_missing_databases(snapshot: Snapshot, scope: Scope) -> DataFrame:
    """Return, per instance, the databases listed in the scope that do not exist on it."""
    names = F.array(*map(F.lit, scope.databases)).cast("array<string>")
    requested = snapshot.instances.select(
        "instance_id", F.explode(names).alias("database_name")
    )
    existing = snapshot.databases.select(
        "instance_id", folded("name").alias("folded_name")
    )
    return (
        requested.withColumn("folded_name", folded("database_name"))
        .join(existing, ["instance_id", "folded_name"], "left_anti")
        .drop("folded_name")
    )


def _listed_schemas(databases: DataFrame, names: Sequence[str]) -> DataFrame:
    requested = databases.withColumn(
        "schema_name", F.explode(F.array(*map(F.lit, names)))
    )
    matches = F.filter(
        "schemas", lambda schema: folded(schema["name"]) == folded("schema_name")
    )
    return requested.select(
        *SCHEMA_ID_COLUMNS, F.get(matches, 0)["schema_id"].alias("schema_id")
    )
