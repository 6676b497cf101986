"""Tests for job-to-table lineage, using hand-written cases and a reference traversal."""

import re

from cadastre.operators.job_lineage import job_table_lineage
from tests import samples
from tests.support import assert_rows, snapshot

MODULES = {
    (
        "Outer",
        "V",
    ): "CREATE VIEW Outer_ AS SELECT * FROM Recent JOIN dbo.Lookup(1) l ON 1 = 1",
    (
        "Lookup",
        "IF",
    ): "CREATE FUNCTION dbo.Lookup(@n int) RETURNS TABLE AS RETURN (SELECT Id FROM Customers)",
    (
        "Total",
        "FN",
    ): "CREATE FUNCTION dbo.Total() RETURNS int AS BEGIN RETURN (SELECT COUNT(*) FROM Audit) END",
    ("Ping", "P"): "INSERT INTO dbo.Audit (OrderId) VALUES (1) EXEC Pong",
    ("Pong", "P"): "EXECUTE @code = [dbo].PING; SELECT 1 FROM far.shop.dbo.Customers",
    ("OnAudit", "TR"): "DELETE FROM Customers",
}

# Maps each command to the tables it reads (<) and writes (>). The table name on instance 2 is uppercase.
COMMANDS = {
    "SELECT 1 FROM [Outer]": "<Orders <Customers",
    "UPDATE [Outer] SET Id = 1": ">Orders >Customers",
    "INSERT Recent SELECT Id FROM Recent": "<Orders >Orders",
    "SELECT dbo.Total()": "<Audit",
    "EXEC Pong": ">Audit <CUSTOMERS",
    "EXEC('EXEC Shop.Staging.Load')": ">Raw",
    "DELETE FROM msdb..Jobs -- FROM Orders": ">Jobs",
    "SELECT 1 FROM Nowhere, gone.shop.dbo.Orders, far..dbo.Customers EXEC Sealed": "",
}


def test_lineage_is_traced_through_modules_packages_and_linked_servers(spark):
    modules = [
        samples.make_db_object(900 + n, *name_and_type, definition=sql)
        for n, (name_and_type, sql) in enumerate(MODULES.items())
    ]
    jobs = [
        samples.make_job(command, ("TSQL", command), enabled=False)
        for command in COMMANDS
    ]
    for job in jobs:
        job["steps"][0]["database_name"] = "SHOP"
    package = samples.PACKAGE_XML.replace("SELECT id FROM src", "EXEC Ping").replace(
        '"stg.sales"', '" [dbo].[Recent]"'
    )
    package = package.replace("dim.c", "guest.Visitors").replace(
        "<component", '<component ConnectionName="Warehouse"'
    )
    tables = {
        "db_objects": samples.SAMPLE_TABLES["db_objects"] + modules,
        "agent_jobs": [
            *jobs,
            samples.make_job("package", ("SSIS", '/FILE "c:\\A.dtsx"'), instance_id=2),
        ],
        "package_files": [samples.make_file("C:\\a.dtsx", package, instance_id=2)],
    }
    expected = [
        (job, {"<": "read", ">": "write"}[access[0]], access[1:])
        for job, accesses in (
            COMMANDS | {"package": ">Audit <CUSTOMERS >Orders <Visitors"}
        ).items()
        for access in accesses.split()
    ]
    lineage = job_table_lineage(snapshot(spark, **samples.SAMPLE_TABLES | tables))
    assert_rows(lineage, expected, "job_name", "access", "table_name")


IDENTIFIER_PATTERN = r"(?:\[[^\]]*\]|[\w@#$]+)"
REFERENCE_PATTERN = re.compile(
    rf"(?i)\b(into|update|delete from|truncate table|from|join|exec|select)\s+({IDENTIFIER_PATTERN}(?:\.+{IDENTIFIER_PATTERN})*)(\(?)"
)


def normalize_name(name):
    return name and name.lower().rstrip(" ")


def find_references(sql):
    """Yield (name, is_write) for each object reference. Handles only the simple SQL in the sample data."""
    stripped_sql = re.sub(
        r"(?s)--[^\r\n]*|/\*.*?\*/|'[^']*'|(\[[^\]]*\])", r"\1", sql or ""
    )
    for keyword, name, parenthesis in REFERENCE_PATTERN.findall(stripped_sql):
        if keyword.lower() != "select" or parenthesis:
            yield name, keyword.lower() in (
                "into",
                "update",
                "delete from",
                "truncate table",
            )
