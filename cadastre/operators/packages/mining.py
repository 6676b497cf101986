"""Extract connections, SQL, scripts and data flow components from packages.

The input has one row per package, with ``text`` and ``elements`` columns. Each type of finding is
an array expression over that row, so any number of them can share one parse without a shuffle.
Redaction can break XML, so packages are parsed first and the findings are redacted afterwards.

The same expressions process packages of any size one fragment at a time (:mod:`cadastre.sources.streamed_files`).
Functions that take ``fragments`` use window functions to resolve package-level values. They shuffle
only the findings and return the same rows regardless of fragment boundaries.

Only attributes and CDATA sections are read. Names or statements stored as the text content of a
child ``property`` element are not extracted.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastre.functions.decoding import from_base64
from cadastre.functions.evaluation import let
from cadastre.functions.redaction import redacted
from cadastre.functions.text import (
    build_alternation_regex,
    contains_any,
    null_if_empty,
    trimmed,
)
from cadastre.functions.xml_documents import (
    CONNECTION_MANAGER,
    SCRIPT_PROJECT,
    SCRIPT_TASK,
)
from cadastre.sources.schemas import ARTIFACT_KEY

PACKAGE_NAMESPACE_SUFFIX = "/SqlServer/Dts"

# Attributes that hold a task's SQL statement, and those that hold a component's query or table name.
STATEMENT_ATTRIBUTES = ("SQLTask:SqlStatementSource", "SqlStatementSource")
QUERY_ATTRIBUTES = ("OpenRowset", "SqlCommand", "TableOrViewName")

# Keywords used to detect SQL in CDATA sections and source code in decoded base64.
SQL_KEYWORDS = (
    "SELECT",
    "INSERT",
    "UPDATE",
    "DELETE",
    "EXEC",
    "CREATE",
    "ALTER",
    "MERGE",
    "TRUNCATE",
)
CODE_KEYWORDS = ("using", "Imports", "public", "class", "void", "Sub ", "Function ")

# Text is skipped if its trimmed length is at or below these thresholds.
TRIVIAL_QUERY_LENGTH = 5
TRIVIAL_SCRIPT_LENGTH = 10
TRIVIAL_CDATA_LENGTH = 20

# Creation name substrings used to classify data flow components. The first matching class takes precedence.
SOURCE = "SOURCE"
DESTINATION = "DESTINATION"
TRANSFORM = "TRANSFORM"
COMPONENT_CLASSES = {
    SOURCE: (
        "OLEDBSource",
        "ADONETSource",
        "FlatFileSource",
        "ExcelSource",
        "ODBCSource",
        "XMLSource",
    ),
    DESTINATION: (
        "OLEDBDest",
        "ADONETDest",
        "FlatFileDest",
        "ExcelDest",
        "ODBCDest",
        "SqlDest",
        "RecordsetDest",
    ),
    TRANSFORM: (
        "Lookup",
        "DerivedColumn",
        "ConditionalSplit",
        "Merge",
        "UnionAll",
        "Sort",
        "Aggregate",
        "Pivot",
        "RowCount",
        "DataConversion",
        "ScriptComp",
    ),
}


def explode_findings(packages: DataFrame, findings: Column) -> DataFrame:
    """Explode one of this module's array expressions into one row per package and finding."""
    return packages.select(*ARTIFACT_KEY, F.inline(findings))


def package_connections(fragments: DataFrame) -> DataFrame:
    """Return each package's :func:`connections`, keeping only those in the package namespace if any fragment has one."""
    findings = fragments.select(
        *ARTIFACT_KEY, _has_package_namespace_managers(), F.inline(connections())
    )
    return (
        findings.withColumn("counts", _is_preferred())
        .filter("counts")
        .drop("is_own", "counts")
    )


def package_embedded_sql(fragments: DataFrame) -> DataFrame:
    """Return each package's :func:`embedded_sql`."""
    return explode_findings(fragments, embedded_sql())


def package_cdata_sql(fragments: DataFrame) -> DataFrame:
    """Return each package's :func:`cdata_sql`, numbered consecutively across its fragments."""
    ordinal_window = Window.partitionBy(*ARTIFACT_KEY).orderBy("fragment_no", "ordinal")
    findings = fragments.select(*ARTIFACT_KEY, "fragment_no", F.inline(cdata_sql()))
    return findings.withColumn("ordinal", F.row_number().over(ordinal_window) - 1).drop(
        "fragment_no"
    )


def package_scripts(fragments: DataFrame) -> DataFrame:
    """Return each package's :func:`scripts`, numbered consecutively across its fragments."""
    package_window = Window.partitionBy(*ARTIFACT_KEY)
    files = fragments.select(*ARTIFACT_KEY, F.inline(_script_files()))
    return files.select(
        *ARTIFACT_KEY,
        (
            F.row_number().over(package_window.orderBy("container_id", "node_id")) - 1
        ).alias("ordinal"),
        _script_name(
            F.col("container_name"),
            F.rank().over(package_window.orderBy("container_id")) - 1,
        ),
        "file_name",
        "code",
    )


def package_dataflows(fragments: DataFrame) -> DataFrame:
    """Return each package's data flow :func:`components`."""
    return explode_findings(fragments, components()).drop("dataflow_id")


def with_connections(fragments: DataFrame, findings: Column) -> DataFrame:
    """Like :func:`explode_findings`, but add the package's first ``connection`` that exactly matches ``connection_name``.

    The connection can come from any fragment and is null if none matches. ``places`` holds the package's distinct
    (``server_name``, non-null ``database_name``) pairs. Uses window functions because a join would parse the XML twice.
    """
    is_declaration = F.col("declares")
    package_window = Window.partitionBy(*ARTIFACT_KEY)
    name = F.when(is_declaration, F.col("connection.name")).otherwise(
        F.col("entry.connection_name")
    )
    location = F.when(
        F.isnotnull("declared.database_name"),
        F.struct("declared.server_name", "declared.database_name"),
    )
    first_connection = F.min_by("declared", "declared.node_id").over(
        Window.partitionBy(*ARTIFACT_KEY, "name")
    )
    return (
        fragments.select(
            *ARTIFACT_KEY,
            _has_package_namespace_managers(),
            connections().alias("connection"),
            findings.alias("entry"),
        )
        .select(*ARTIFACT_KEY, "is_own", F.inline(F.arrays_zip("connection", "entry")))
        .withColumn("declares", F.explode(F.lit([True, False])))
        .filter(
            F.when(is_declaration, F.isnotnull("connection")).otherwise(
                F.isnotnull("entry")
            )
        )
        .withColumns(
            {
                "name": name,
                "declared": F.when(
                    is_declaration & _is_preferred(), F.col("connection")
                ),
            }
        )
        .withColumn("connection", F.when(F.isnotnull("name"), first_connection))
        .withColumn("places", F.collect_set(location).over(package_window))
        .filter(~is_declaration)
        .select(*ARTIFACT_KEY, "entry.*", "connection", "places")
    )


@cache
def connections() -> Column:
    """Extract connection managers with the settings nested under their first ``ObjectData`` child.

    Managers outside the package namespace are included only if the package has none inside it.
    Nested managers get their own entries, usually without a name.
    """

    def select_preferred(managers: Column) -> Column:
        package_managers = F.filter(managers, _is_package_namespace_manager)
        return F.when(F.array_size(package_managers) > 0, package_managers).otherwise(
            managers
        )

    def build_connection(manager: Column) -> Column:
        object_data = F.filter(
            _descendants(manager),
            lambda node: (node["parent_id"] == manager["node_id"])
            & (node["local_name"] == "ObjectData"),
        )
        nodes = let(F.get(object_data, 0), _descendants)
        return let(
            F.flatten(
                F.transform(nodes, lambda node: F.map_entries(node["attributes"]))
            ),
            lambda settings: F.struct(
                manager["node_id"].alias("node_id"),
                manager["object_name"].alias("name"),
                redacted(
                    _first_attribute_with_suffix(settings, "ConnectionString")
                ).alias("connection_string"),
                _first_attribute_with_suffix(settings, "ServerName").alias(
                    "server_name"
                ),
                _first_attribute_with_suffix(settings, "InitialCatalog").alias(
                    "database_name"
                ),
            ),
        )

    managers = F.filter(
        "elements", lambda node: node["local_name"] == CONNECTION_MANAGER
    )
    return F.transform(let(managers, select_preferred), build_connection)


@cache
def embedded_sql() -> Column:
    """Extract SQL statements, queries and table names from attributes, each with its owning task."""

    def extract_sql(node: Column) -> Column:
        values = {STATEMENT_ATTRIBUTES[-1]: get_attribute(node, *STATEMENT_ATTRIBUTES)}
        values |= {name: node["attributes"][name] for name in QUERY_ATTRIBUTES}
        pairs = F.array(
            *(
                F.struct(F.lit(name).alias("name"), trimmed(value).alias("sql"))
                for name, value in values.items()
            )
        )
        return F.transform(
            F.filter(pairs, exceeds_length_threshold),
            lambda pair: F.struct(
                node["node_id"].alias("node_id"),
                pair["name"].alias("attribute"),
                node["owner_name"].alias("task_name"),
                redacted(pair["sql"]).alias("sql"),
            ),
        )

    def exceeds_length_threshold(pair: Column) -> Column:
        is_query = pair["name"].isin(*QUERY_ATTRIBUTES)
        return F.length(pair["sql"]) > F.when(is_query, TRIVIAL_QUERY_LENGTH).otherwise(
            0
        )

    return F.flatten(F.transform("elements", extract_sql))


@cache
def cdata_sql() -> Column:
    """Extract CDATA sections that contain SQL. Searches the raw text, so matches inside comments are included."""
    word_character = r"[\p{L}\p{N}_]"
    keyword_pattern = f"(?i)(?<!{word_character}){build_alternation_regex(SQL_KEYWORDS)}(?!{word_character})"
    sections = F.transform(
        F.regexp_extract_all("text", F.lit(r"(?s)<!\[CDATA\[(.*?)\]\]>")), trimmed
    )
    return F.transform(
        F.filter(
            sections,
            lambda sql: (F.length(sql) > TRIVIAL_CDATA_LENGTH)
            & sql.rlike(keyword_pattern),
        ),
        lambda sql, ordinal: F.struct(
            ordinal.alias("ordinal"), redacted(sql).alias("sql")
        ),
    )


@cache
def scripts() -> Column:
    """Extract source files from script tasks and script projects, decoding any base64-encoded code.

    Files of a project nested in a task are listed under both. An unnamed container gets a default
    name based on the ordinal of its first file.
    """

    def assign_ordinals(all_files: Column) -> Column:
        def build_script(file: Column, ordinal: Column) -> Column:
            first_ordinal = (
                F.array_position(all_files["container_id"], file["container_id"]) - 1
            )
            return F.struct(
                ordinal.alias("ordinal"),
                _script_name(file["container_name"], first_ordinal),
                file["file_name"].alias("file_name"),
                file["code"].alias("code"),
            )

        return F.transform(all_files, build_script)

    return let(_script_files(), assign_ordinals)


@cache
def _script_files() -> Column:
    """Extract script files in container order, without ordinals."""

    def is_container(node: Column) -> Column:
        is_task = contains_any(node["attributes"]["DTS:CreationName"], [SCRIPT_TASK])
        return is_task | (F.lower(node["local_name"]) == SCRIPT_PROJECT.lower())

    def extract_files(container: Column) -> Column:
        return F.transform(
            F.filter(
                _descendants(container),
                lambda node: F.length(trimmed(node["source_text"]))
                > TRIVIAL_SCRIPT_LENGTH,
            ),
            lambda file: F.struct(
                container["node_id"].alias("container_id"),
                get_attribute(container, "DTS:ObjectName").alias("container_name"),
                file["node_id"].alias("node_id"),
                get_attribute(file, "FileName", "Name").alias("file_name"),
                let(trimmed(file["source_text"]), decode_and_redact).alias("code"),
            ),
        )

    def decode_and_redact(text: Column) -> Column:
        decoded_code = let(
            from_base64(text),
            lambda decoded: F.when(contains_any(decoded, CODE_KEYWORDS), decoded),
        )
        return let(F.coalesce(decoded_code, text), redacted)

    return F.flatten(F.transform(F.filter("elements", is_container), extract_files))


@cache
def components() -> Column:
    """Extract named sources, destinations and transformations, each with its data flow and table."""

    def build_component(node: Column) -> Column:
        class_name = creation_name(node)
        type_cases = (
            F.when(contains_any(class_name, substrings), name)
            for name, substrings in COMPONENT_CLASSES.items()
        )
        return F.struct(
            node["node_id"].alias("node_id"),
            F.coalesce(*type_cases).alias("component_type"),
            node["object_name"].alias("name"),
            node["dataflow_id"].alias("dataflow_id"),
            node["dataflow_name"].alias("dataflow_name"),
            get_attribute(node, "OpenRowset").alias("open_rowset"),
            get_attribute(node, "TableOrViewName").alias("table_or_view"),
            redacted(get_attribute(node, "SqlCommand")).alias("sql_command"),
            get_attribute(node, "ConnectionName").alias("connection_name"),
        )

    named_nodes = F.filter("elements", lambda node: node["object_name"].isNotNull())
    return F.filter(
        F.transform(named_nodes, build_component),
        lambda component: component["component_type"].isNotNull(),
    )


def get_element(node_id: Column) -> Column:
    """Return the element with the given ID, which must be in the current row."""
    return F.col("elements")[node_id - F.get("elements", 0)["node_id"]]


def get_attribute(node: Column, *names: str) -> Column:
    """Return the first non-empty value among the given attributes, matching names exactly as written."""
    return F.coalesce(*(null_if_empty(node["attributes"][name]) for name in names))


def creation_name(node: Column) -> Column:
    """Return the name of the class that an element instantiates."""
    return get_attribute(node, "DTS:CreationName", "CreationName")


def _is_package_namespace_manager(node: Column) -> Column:
    return (node["local_name"] == CONNECTION_MANAGER) & node["ns_uri"].endswith(
        PACKAGE_NAMESPACE_SUFFIX
    )


def _has_package_namespace_managers() -> Column:
    """Return the ``is_own`` flag: whether the row has any connection managers in the package namespace."""
    return (
        F.exists("elements", _is_package_namespace_manager)
        .eqNullSafe(True)
        .alias("is_own")
    )


def _is_preferred() -> Column:
    return F.col("is_own") == F.max("is_own").over(Window.partitionBy(*ARTIFACT_KEY))


def _script_name(container_name: Column, first_ordinal: Column) -> Column:
    return F.coalesce(
        container_name, F.format_string("ScriptTask_%d", first_ordinal)
    ).alias("script_name")


def _descendants(node: Column) -> Column:
    """Return an element's descendants. Uses index lookups because ``slice`` copies the whole array."""
    base_ids = F.array_repeat(
        node["node_id"] + 1, (node["last_descendant_id"] - node["node_id"]).cast("int")
    )
    return F.transform(base_ids, lambda base_id, offset: get_element(base_id + offset))


def _first_attribute_with_suffix(attributes: Column, suffix: str) -> Column:
    matching = F.filter(
        attributes, lambda entry: F.lower(entry["key"]).endswith(suffix.lower())
    )
    return F.get(matching, 0)["value"]
