"""Tests for artifact loading and package mining. All packages, credentials and corrupt inputs are synthetic."""

import base64

import pytest
from cadastre.operators import secrets
from cadastre.operators.packages import kinship, lineage, mining
from cadastre.sources.artifacts import load_artifacts, load_packages, parsed_packages
from cadastre.sources.folders import Mount, read_mounted_files
from tests.brute_force.packages import parse
from tests.samples import PACKAGE_XML, make_file, make_instance, make_job, make_project
from tests.support import (
    assert_rows,
    snapshot,
    collect_tuples,
    write_snapshot,
    make_zip,
)

NAMESPACES = 'xmlns:DTS="x/SqlServer/Dts" xmlns:SQLTask="urn:t"'
NON_CODE_BASE64 = base64.b64encode(b"nothing to see here").decode()

EDGE_CASE_PACKAGES = {
    "plain": PACKAGE_XML,
    "utf16": ('<?xml version="1.0" encoding="utf-16"?>' + PACKAGE_XML).encode("utf-16"),
    "other secret": PACKAGE_XML.replace("made-up", "also-made-up").encode("utf-8-sig"),
    "bad byte": b'<a ObjectName="\xff"><b SqlCommand="SELECT \xe9"/></a>',
    "no mark": "<a/>".encode("utf-16-le"),
    "cut": PACKAGE_XML[:-5],
    "doctype": '<!DOCTYPE a [<!ENTITY e "x">]><a>&e;</a>',
    "undeclared": '<a DTS:ObjectName="x"/>',
    "deep": "<a>" * 300 + "</a>" * 300,
    "other prefix": '<p:a xmlns:p="x/SqlServer/Dts" p:ObjectName="no"><p:ConnectionManager/><ConnectionManager/></p:a>',
    "no namespace": """<a><ConnectionManager ObjectName="c"><x><ObjectData><y ServerName="deeper"/></ObjectData></x>
        <ObjectData ServerName="own"><y myservername="" ServerName="second"/><y InitialCatalog="a&amp;b"/></ObjectData>
        <ObjectData><y ConnectionString="later"/></ObjectData></ConnectionManager></a>""",
    "lengths": f"""<a {NAMESPACES} DTS:ObjectName="" ObjectName="bare" SqlCommand=" 12345 " OpenRowset="123456">
        <b SQLTask:SqlStatementSource="" SqlStatementSource="x"/>
        <b SQLTask:SqlStatementSource=" " SqlStatementSource="x"/>
        <![CDATA[ SELECT 8901234567890 ]]><![CDATA[select 89012345678\r\n1]]><![CDATA[EXECUTE something long enough]]>
        <![CDATA[éSELECT something long enough]]><!-- <![CDATA[DELETE FROM somewhere -pwd=x]]> --></a>""",
    "scripts": f"""<a><ScriptProject><File>1234567890</File></ScriptProject>
        <scriptproject><File FileName="" Name="n">12345<i>678</i><![CDATA[901]]></File>
        <SourceCode>{NON_CODE_BASE64}</SourceCode><File>cHVibGljIGNsYXNzIE1haW4ge30</File></scriptproject>
        <ScriptProject><File>dm9pZCBw\n d2Q9eDs=</File></ScriptProject></a>""",
    "flows": f"""<a {NAMESPACES}><c ObjectName="outside" CreationName="XMLSource" OpenRowset="x"/>
        <DTS:ConnectionManager ObjectName="c"><ObjectData><y ServerName="S" InitialCatalog="D "/></ObjectData>
        </DTS:ConnectionManager><f DTS:CreationName="dataflow" ObjectName="outer">
        <c ObjectName="s" CreationName="MergeOLEDBSource" OpenRowset=" [T] " ConnectionName="c"/>
        <c ObjectName="s" CreationName="ExcelSource" OpenRowset="[ ]" TableOrViewName="hidden"/>
        <c ObjectName="d" CreationName="sqldest" OpenRowset="" TableOrViewName="e.U" ConnectionName="c"/>
        <c CreationName="SqlDest" OpenRowset="nameless"/><f DTS:CreationName="Pipeline">
        <c ObjectName="d" CreationName="SqlDest" OpenRowset="inner" ConnectionName="C"/></f></f></a>""",
    "declared late": f"""<a {NAMESPACES}><ConnectionManager ObjectName="c"><ObjectData><y ServerName="hidden"/>
        </ObjectData></ConnectionManager><f DTS:CreationName="Pipeline">
        <c ObjectName="s" CreationName="XMLSource" OpenRowset="early" ConnectionName="c"/>
        <c ObjectName="d" CreationName="SqlDest" OpenRowset="unconnected"/></f>
        <DTS:ConnectionManager><ObjectData><y ServerName="nameless"/></ObjectData></DTS:ConnectionManager>
        <DTS:ConnectionManager ObjectName="c"><ObjectData><y ServerName="first"/></ObjectData></DTS:ConnectionManager>
        <DTS:ConnectionManager ObjectName="c"><ObjectData><y ServerName="second"/></ObjectData></DTS:ConnectionManager>
        </a>""",
}


def corrupt_archive(archive, offset, xor_mask):
    return (
        archive[:offset] + bytes([archive[offset] ^ xor_mask]) + archive[offset + 1 :]
    )


@pytest.fixture(scope="module")
def awkward_estate(spark, tmp_path_factory):
    valid_zip = make_zip(
        {
            "A.DTSX": PACKAGE_XML,
            "empty.dtsx": "",
            "p.params": "x",
            "sub/": "",
            "sub/b.dtsx": PACKAGE_XML,
            "c.txt": "x",
        }
    )
    encrypted_zip = corrupt_archive(valid_zip, valid_zip.index(b"PK\x01\x02") + 8, 1)
    archives = [
        valid_zip,
        valid_zip[:-9],
        corrupt_archive(valid_zip, 80, 255),
        encrypted_zip,
        b"",
        None,
        make_zip({}),
    ]
    files = [
        make_file(f"C:\\ETL\\_all\\{name}.dtsx", content)
        for name, content in EDGE_CASE_PACKAGES.items()
    ]
    files += [
        files[0],
        make_file("c:\\etl\\plain.DTSX", PACKAGE_XML),
        make_file("C:\\ETL2\\beside.dtsx", PACKAGE_XML),
        make_file("C:\\ETL\\null.dtsx", None),
        make_file("C:\\ETL\\mark.dtsx", b"\xff\xfe"),
        make_file(
            "C:\\Program Files\\Microsoft SQL Server\\150\\DTS\\a.dtsConfig",
            "dts pwd=x",
        ),
        make_file(
            "C:\\Program Files\\Microsoft SQL Server\\150\\x\\DTS\\a.config", "dts"
        ),
        make_file("C:\\ProgramData\\SSIS\\a.config", "unrelated"),
        make_file("Root", PACKAGE_XML, "legacy"),
        make_file("a\\b", None, "legacy"),
        make_file("\\a_b", "<a/>", "legacy"),
    ]
    commands = [
        r'/SQL "\Root"',
        r"/sql \a\b /FILE x",
        r'/ISSERVER "\"\ssisdb\ops\p0\a.dtsx\""',
        r"/FILE C:\ETL\PLAIN.dtsx",
    ]
    jobs = [
        make_job("on", *(("SSIS", command) for command in commands[:3])),
        make_job("off", *[("CmdExec", commands[3])] * 2, enabled=False),
    ]
    projects = [make_project(i, archive) for i, archive in enumerate(archives)]
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    return write_snapshot(
        snapshot_dir,
        sql_instances=[make_instance(1)],
        package_files=files,
        etl_projects=projects,
        agent_jobs=jobs,
    )


def make_package_snapshot(spark, *contents):
    return snapshot(
        spark,
        package_files=[
            make_file(f"C:\\{i}.dtsx", content) for i, content in enumerate(contents)
        ],
    )


def test_extracts_findings_from_single_package(spark):
    package_df = parsed_packages(make_package_snapshot(spark, PACKAGE_XML))

    def collect_findings(findings, *columns):
        return collect_tuples(mining.explode_findings(package_df, findings), *columns)

    assert collect_findings(
        mining.connections(), "name", "connection_string", "server_name"
    ) == [
        ("Warehouse", "Host=h1;Password=***REDACTED***;", "H1"),
        (None, None, None),
    ]
    assert collect_findings(mining.embedded_sql(), "task_name", "sql") == [
        ("Clear", "TRUNCATE TABLE stg.sales"),
        ("Load", "SELECT id FROM src"),
        ("Load", "stg.sales"),
    ]
    assert collect_findings(mining.cdata_sql(), "sql") == [
        ("UPDATE stg.sales SET loaded = 1",)
    ]
    code = "public class Main {}"
    assert collect_findings(mining.scripts(), "script_name", "code") == [
        ("Notify", code),
        ("ScriptTask_1", code),
    ]
    assert collect_findings(mining.components(), "component_type") == [
        ("SOURCE",),
        ("TRANSFORM",),
        ("DESTINATION",),
    ]


def test_large_package_is_mined_without_truncation(spark):
    managers_xml = (
        '<ConnectionManager><ObjectData><c ServerName="s"/></ObjectData></ConnectionManager>'
        * 50_000
    )
    connections_df = mining.explode_findings(
        parsed_packages(make_package_snapshot(spark, f"<a>{managers_xml}</a>")),
        mining.connections(),
    )
    assert connections_df.filter("server_name = 's'").count() == 50_000


def test_lineage_stages_require_resolved_tables_and_a_root(spark):
    def make_data_flow(source, target, connection="c"):
        endpoints = (("OLEDBSource", source), ("OLEDBDest", target))
        return (
            f'<a {NAMESPACES} DTS:CreationName="Pipeline"><ConnectionManager ObjectName="c">'
            '<ObjectData><x ServerName="S" InitialCatalog="D"/></ObjectData></ConnectionManager>'
            + "".join(
                f'<c ObjectName="n" CreationName="{class_name}" OpenRowset="{name}" ConnectionName="{connection}"/>'
                for class_name, name in endpoints
            )
            + "</a>"
        )

    packages = [
        make_data_flow(*edge) for edge in ("bc", "ac", "ac", "cd", "aa", "xy", "yx")
    ] + [make_data_flow("z", "a", "unknown")]
    assert_rows(
        lineage.lineage_stages(
            lineage.package_table_lineage(
                parsed_packages(make_package_snapshot(spark, *packages))
            )
        ),
        [
            *(
                (f"dbo.{name}", stage, f"dbo.{root}")
                for name, stage, root in zip("abcd", (0, 0, 1, 2), "abaa")
            ),
            *((f"dbo.{name}", None, None) for name in "xy"),
        ],
        *("table_name", "stage", "root_table"),
    )


def test_safe_redaction_keeps_xml_well_formed(spark):
    raw_xml = (
        '<?p  q?><a xmlns:token="urn:u" MyToken="s1" b="password = &quot;s2&quot;;x&#xA;&lt;" c="kept">'
        "pwd=<![CDATA[s3;<]]><!--secret=s4-->&#xD;&amp;<v>pwd=s5</v><![CDATA[]]]]><![CDATA[>]]></a>"
    )
    redacted_df = secrets.redact_packages_safely(
        load_packages(make_package_snapshot(spark, raw_xml, "<a pwd='s6'>"))
    )
    (xml, num_elements, num_changed), unparsed_row = collect_tuples(
        redacted_df.orderBy("path"), "xml", "elements", "changed_attributes"
    )

    assert xml.partition("\n")[2] == (
        '<?p q?><a xmlns:token="urn:u" MyToken="***REDACTED***" '
        'b="password=&quot;***REDACTED***&quot;;x&#xA;&lt;" c="kept">'
        "<![CDATA[pwd=***REDACTED***;<]]><!--secret=***REDACTED***-->&#xD;&amp;<v>pwd=***REDACTED***</v>]]&gt;</a>"
    )
    assert parse(xml)
    assert (num_elements, num_changed, unparsed_row) == (2, 2, (None, None, None))


def test_each_redaction_rule_counts_matches_in_previous_rule_output(spark):
    redacted_df = secrets.redact_artifacts(
        load_artifacts(
            make_package_snapshot(spark, 'pwd=token=a;PWD="b" secret=c apikey = d')
        )
    )
    assert_rows(
        redacted_df, [(1, 1, 2)], "plain_passwords", "quoted_passwords", "tokens"
    )


@pytest.mark.parametrize("candidates", [1, 4096])
def test_package_families_cluster_variants_by_template(spark, monkeypatch, candidates):
    monkeypatch.setattr(kinship, "TEMPLATE_CANDIDATES", candidates)
    templates = [
        ["FlatFileSource", "Lookup", "OLEDBDest"],
        ["ODBCSource", "Sort", "ExcelDest", "FtpTask"],
        [],
    ]
    variants = [
        classes
        for template in templates[:2]
        for classes in (template, template, [*template, "DerivedColumn"])
    ] + [[]]
    packages = [
        "<a>" + "".join(f'<c CreationName="{name}"/>' for name in classes) + "</a>"
        for classes in variants
    ]

    rows = (
        kinship.package_families(
            parsed_packages(make_package_snapshot(spark, *packages, "<cut"))
        )
        .orderBy("path")
        .collect()
    )

    assert [row.family_size for row in rows] == [3] * 6 + [1]
    assert [row.is_template for row in rows] == [True, False, False] * 2 + [True]
    assert [row.similarity for row in rows] == [1, 1, 0.75, 1, 1, 0.8, 1]
    assert rows[2].family_traits == "reads files, writes a database, combines inputs"
    assert rows[2].extra_traits == "derives columns"


def test_mounted_directories_are_read_recursively(spark, tmp_path, caplog):
    root = tmp_path / "mounted disk"
    (root / "_old" / "deep").mkdir(parents=True)
    for name, content in {
        "_old/deep/_a.DTSX": b"<a/>",
        "empty.params": b"",
        "notes.txt": b"x",
    }.items():
        (root / name).write_bytes(content)

    files_df = read_mounted_files(
        spark,
        [Mount(1, "D:\\ETL\\", str(root)), Mount(1, "E:", str(tmp_path / "missing"))],
    )

    expected = [
        ("D:\\ETL\\_old\\deep", "_a.DTSX", b"<a/>"),
        ("D:\\ETL", "empty.params", b""),
    ]
    assert_rows(
        files_df.filter("content IS NOT NULL"), expected, "folder", "name", "content"
    )
    assert "missing" in caplog.text
    (root / "empty.params").unlink()
    assert_rows(
        files_df.filter("name = 'empty.params'"),
        [(1, "disk", None)],
        "instance_id",
        "store",
        "content",
    )
