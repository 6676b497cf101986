"""Tests for extracting table- and column-level lineage from SQL."""

import time

from pyspark.sql import functions as F

from cadastre.functions.dynamic_sql import expand_dynamic_sql
from cadastre.operators.sql_lineage import embedded_sql_lineage
from cadastre.sources.snapshot import Snapshot
from tests import samples
from tests.support import assert_rows, snapshot, stored_rows, collect_tuples

# Maps each SQL script to the tables and columns it reads (<) and writes (>); ? marks an unresolved table.
CASES = {
    "SELECT Email FROM [dbo].[Customers] -- FROM Audit\n WHERE 'FROM Orders' = x": "<customers <customers.email",
    "select o.Year, c.* from Orders AS o, dbo . Customers c /* JOIN Audit */": (
        "<orders <orders.year <customers <customers.id <customers.email"
    ),
    "INSERT Audit (OrderId) SELECT Year FROM Orders": ">audit >audit.orderid <orders <orders.year",
    "UPDATE o SET Year = 1, [CustomerId] = 2 FROM Orders o WHERE Id = 3": (
        ">orders >orders.year >orders.customerid <orders <orders.id"
    ),
    "DELETE TOP (5) FROM Audit WHERE OrderId IN (SELECT Year FROM Orders)": (
        ">audit <audit.orderid <orders <orders.year"
    ),
    "MERGE INTO Audit a USING Orders ON 1 = 1 WHEN MATCHED THEN UPDATE SET Shape = Year;": (
        ">audit >audit.shape <orders <orders.year"
    ),
    "WITH x AS (SELECT Body FROM staging.Raw) SELECT * INTO #t FROM x JOIN @v ON 1 = 1": "<raw <raw.body",
    "TRUNCATE TABLE Shop..Audit SELECT [Last Update] FROM dbo.[Gone]]; SELECT]": ">audit <gone]; select?",
    "CREATE TRIGGER t ON Orders AFTER INSERT, UPDATE AS FETCH NEXT FROM Audit INTO @x": "",
    "SELECT o.Id FROM Orders o JOIN Customers c ON c.Email = o.Year": (
        "<orders <orders.id <orders.year <customers <customers.email"
    ),
    "SELECT c.Id FROM Orders o WITH (NOLOCK, INDEX(Year)), Customers c": "<orders <customers <customers.id",
    "SELECT Email FROM (SELECT 1 AS x) d, Customers": "<customers <customers.email",
    "SELECT Year FROM (Orders o JOIN Customers c ON (o.CustomerId = c.Id)), Audit": (
        "<orders <orders.year <orders.customerid <customers <customers.id <audit"
    ),
    "WITH Orders AS (SELECT Email FROM Customers) SELECT Year FROM Orders": "<customers <customers.email",
    "WITH a AS (SELECT 1 x), Orders (Id) AS (SELECT Year FROM dbo.Orders) INSERT Audit (Shape) SELECT Id FROM Orders": (
        "<orders <orders.year >audit >audit.shape"
    ),
    "WITH Audit AS (SELECT 1 x) SELECT Shape FROM Audit SELECT OrderId FROM Audit": "<audit <audit.orderid",
    "/* a /* it's b */ DELETE FROM Audit /* c /* d */ */ */ SELECT '/*', Year FROM Orders": "<orders <orders.year",
    "EXEC('DELETE FROM dbo.Audit WHERE Shape = ''' + @x + '''')": ">audit <audit.shape",
    "SET @s = N'SELECT Year FROM Orders, dbo.Log' + @y SET @t = 'DELETE Audit' EXEC sp_executesql @s": (
        "<orders <orders.year"
    ),
    "SET @q='DELETE '; SET @Q=@q+'FROM dbo.Audit'; EXEC(@q)": ">audit",
    "SET @a = 'DELETE ' SET @b = 'SELECT 1 FROM ' SET @a += 'Audit' EXEC(@b + 'Orders') EXEC @r = sp_executesql @a": (
        ">audit <orders"
    ),
    "SET @q = 'DELETE Audit' EXEC(@q) SET @q = 'SELECT 1 FROM Orders' EXEC(@q)": ">audit <orders",
    f"DECLARE @q{' ' * 80}AS NVARCHAR(MAX){' ' * 80}= 'TRUNCATE TABLE Audit' EXEC(@q)": ">audit",
    "WITH c AS (SELECT Id FROM dbo.Orders) DELETE FROM c": "<orders <orders.id >orders",
    "WITH a AS (SELECT Year FROM Orders), b AS (SELECT Year FROM a) UPDATE [b] SET Year = 1": (
        "<orders <orders.year >orders >orders.year"
    ),
    "SELECT 1 FROM Audit a JOIN Orders o ON 1 = CASE WHEN NOT 1 = 2 THEN 1 END JOIN Customers c ON 1 = 1": (
        "<audit <orders <customers"
    ),
    "EXEC('EXEC(''TRUNCATE TABLE Audit'')')": ">audit",
    "SELECT TOP 1 * FROM Audit": "<audit <audit.orderid <audit.shape",
    "SELECT COUNT(*), 2 * 3 AS Shape FROM Audit WHERE EXISTS (SELECT * FROM Orders)": "<audit <orders",
    "INSERT INTO Audit VALUES (1, 2)": ">audit >audit.orderid >audit.shape",
    "SELECT Id FROM Orders o WHERE 1 IN (SELECT Email FROM Customers WHERE o.Year = 1)": (
        "<orders <orders.id <orders.year <customers <customers.email"
    ),
    "MERGE Audit a USING Orders o ON a.OrderId = o.Id WHEN NOT MATCHED THEN INSERT (OrderId, Shape) VALUES (1, Year)": (
        ">audit >audit.orderid >audit.shape <audit.orderid <orders <orders.id <orders.year"
    ),
}


def described(row):
    prefix = {"read": "<", "write": ">"}[row.access]
    return (
        prefix
        + ".".join(filter(None, [row.table_name, row.column_name]))
        + ("" if row.target_object_id else "?")
    )


def test_extracts_table_and_column_lineage(spark):
    modules = [
        samples.make_db_object(900 + i, sql, "P", definition=sql)
        for i, sql in enumerate(CASES)
    ]
    tables = samples.SAMPLE_TABLES | {
        "db_objects": samples.SAMPLE_TABLES["db_objects"] + modules
    }
    lineage_df = embedded_sql_lineage(snapshot(spark, **tables)).withColumn(
        "name", F.get_json_object("location", "$.name")
    )
    rows = lineage_df.collect()

    actual = {
        sql: sorted(" ".join(described(row) for row in rows if row.name == sql).split())
        for sql in CASES
    }
    assert actual == {sql: sorted(expected.split()) for sql, expected in CASES.items()}


def test_dynamic_sql_expansion_scales_linearly(spark):
    def time_expansion(num_variables):
        script = "".join(
            f"SET @v{n} = 'SELECT ' SET @v{n} += '{n}' SET @idle{n} = 'x' "
            for n in range(num_variables)
        )
        script += "".join(f"EXEC(@v{n}) " for n in range(num_variables))
        expanded_df = spark.createDataFrame([(script,)], "sql string").select(
            expand_dynamic_sql("sql")
        )
        start = time.perf_counter()
        assert set(expanded_df.collect()[0][0][1:]) == {
            f"SELECT {n}" for n in range(num_variables)
        }
        return time.perf_counter() - start

    baseline_seconds = time_expansion(1000)
    assert time_expansion(16_000) < 40 * baseline_seconds


def test_names_resolve_across_servers_and_connections(spark):
    package = samples.PACKAGE_XML.replace(
        "SELECT id FROM src", "SELECT Email FROM Customers"
    )
    tables = samples.SAMPLE_TABLES | {
        "agent_jobs": [
            samples.make_job(
                "far", ("TSQL", "SELECT Phone FROM far.shop.dbo.Customers")
            )
        ],
        "package_files": [samples.make_file("C:\\a.dtsx", package, instance_id=2)],
        "etl_projects": [],
    }
    assert_rows(
        embedded_sql_lineage(snapshot(spark, **tables)).filter("source != 'module'"),
        [
            *(
                ("job_step", 1, "far", 2, "customers", column)
                for column in (None, "phone")
            ),
            *(
                ("package", 2, "h1", 1, "customers", column)
                for column in (None, "email")
            ),
            *(("package", 2, "", None, table, None) for table in ("sales", "c")),
        ],
        *(
            "source",
            "instance_id",
            "server_name",
            "target_instance_id",
            "table_name",
            "column_name",
        ),
    )


def test_data_flow_lineage_includes_all_table_columns(spark):
    package = samples.PACKAGE_XML.replace('"stg.sales"', '"[dbo].[Orders]"').replace(
        "dim.c", "Audit"
    )
    tables = samples.SAMPLE_TABLES | {
        "package_files": [samples.make_file("C:\\a.dtsx", package)],
        "etl_projects": [],
    }
    lineage_df = embedded_sql_lineage(snapshot(spark, **tables)).filter(
        "source = 'package' AND table_name != 'sales'"
    )

    expected = ">orders >orders.id >orders.year >orders.customerid <audit <audit.orderid <audit.shape"
    assert sorted(map(described, lineage_df.collect())) == sorted(expected.split())


def test_lineage_matches_server_recorded_dependencies(spark, estate):
    objects = {
        (row["instance_id"], row["database_id"], row["object_id"]): row
        for row in stored_rows(estate, "db_objects")
    }
    expected = set()
    for row in stored_rows(estate, "db_dependencies"):
        module_key, target_key = (
            (row["instance_id"], row["database_id"], row[id_col])
            for id_col in ("referencing_id", "referenced_id")
        )
        if objects.get(module_key, {}).get("definition") and objects.get(
            target_key, {}
        ).get("type") in ("U ", "V "):
            expected.add(module_key + target_key)

    lineage_df = embedded_sql_lineage(Snapshot.open(spark, estate)).filter(
        "source = 'module'"
    )
    location = F.from_json("location", "database_id bigint, object_id bigint")
    edges_df = lineage_df.select(
        "instance_id",
        location["database_id"],
        location["object_id"],
        *lineage_df.columns[-3:],
    )
    actual = {
        row
        for row in collect_tuples(edges_df)
        if row[:2] == row[3:5] and objects[row[3:]]["type"] in ("U ", "V ")
    }

    assert len(actual & expected) >= 0.95 * len(expected)
    assert len(actual & expected) >= 0.9 * len(actual)
