"""Tests for oversized project archive members and the number of decompression passes."""

import io
import tracemalloc
import zipfile
from collections import defaultdict
from itertools import chain, repeat
from unittest.mock import patch

from hypothesis import settings

from cadastre.functions.xml_documents import iter_closed_elements
from cadastre.plans.etl import FINDING_TABLES
from cadastre.queries import collection, etl
from cadastre.sinks.reports import read_table
from cadastre.sources import archives
from tests.brute_force.estate import ExpectedResults
from tests.brute_force.packages import decode, redact
from tests.samples import PACKAGE_XML, make_job, make_project
from tests.support import assert_rows, collect_tuples, write_snapshot, make_zip

# Fragments of synthetic credentials.
FRAGMENTS = ["password", "Pwd=", 'pwd="', "token=", "api_key", *'=" \n;x', "some text"]


def test_2_gib_member_does_not_affect_other_members(spark, tmp_path):
    archive = io.BytesIO(make_zip({"A.dtsx": PACKAGE_XML}))
    with (
        zipfile.ZipFile(
            archive, "a", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as zip_file,
        zip_file.open("Huge.dtsx", "w", force_zip64=True) as member,
    ):
        member.writelines([bytes(2**24)] * 2**7)
    source = write_snapshot(
        tmp_path / "source", etl_projects=[make_project(1, archive.getvalue())]
    )

    with patch(
        "cadastre.operators.etl.inventory.with_archive_status"
    ) as archive_status_mock:
        summary_df = collection.export_catalog_projects(
            spark, source, str(tmp_path / "output")
        )
    assert_rows(
        summary_df,
        [("exported", 2, 2, 1)],
        "status",
        "members",
        "packages",
        "parsed_packages",
    )
    problems_df = read_table(spark, str(tmp_path / "output/catalog_problems"))
    assert_rows(
        problems_df, [("Ops\\P1\\Huge.dtsx", "malformed package")], "path", "problem"
    )
    chunks_df = read_table(spark, str(tmp_path / "output/catalog_chunks"))
    assert_rows(
        chunks_df.selectExpr("sum(octet_length(text))", "max(chunk_no) + 1 = count(*)"),
        [(2**31, True)],
    )
    archive_status_mock.assert_not_called()


def test_members_are_decompressed_once_if_they_fit_in_cache():
    archive = make_zip({"A.dtsx": "a" * 8, "B.params": "b" * 8, "sub/C.dtsx": "c"})
    for cache_bytes, expected_opens in ((16, 3), (8, 4)):
        with patch.object(
            zipfile.ZipFile, "open", autospec=True, side_effect=zipfile.ZipFile.open
        ) as open_spy:
            members = dict(archives._decompress_archive(archive, cache_bytes).members)
        assert (members, open_spy.call_count) == (
            {"A.dtsx": b"a" * 8, "B.params": b"b" * 8},
            expected_opens,
        )


def test_oversized_package_is_exported_as_redacted_chunks_and_finding_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "MAX_VALUE_BYTES", 10_000)
    large_xml = f"<all>{PACKAGE_XML * 200}</all>"
    source = write_snapshot(
        tmp_path / "source",
        etl_projects=[
            make_project(1, make_zip({"L.dtsx": large_xml.encode("utf-16")}))
        ],
    )

    summary_df = collection.export_catalog_projects(
        spark, source, str(tmp_path / "output"), browsable=True
    )
    assert_rows(summary_df, [(1, 1)], "packages", "parsed_packages")
    problems_df = read_table(spark, str(tmp_path / "output/catalog_problems"))
    assert_rows(problems_df, [("package too large for documents",)], "problem")
    chunks = sorted(
        collect_tuples(
            read_table(spark, str(tmp_path / "output/catalog_chunks")),
            "chunk_no",
            "text",
        )
    )
    assert len(chunks) > 10 and "".join(text for _, text in chunks) == redact(large_xml)
    for name in FINDING_TABLES:
        expected = list(
            getattr(ExpectedResults(source), name.replace("catalog", "package"))()
        )
        assert len(expected) >= 200
        assert_rows(read_table(spark, str(tmp_path / "output" / name)), expected)


def test_parser_streams_elements_with_bounded_memory():
    tracemalloc.start()
    try:
        count = sum(
            1
            for _ in iter_closed_elements(
                chain(["<a>"], repeat('<b ObjectName="x"/>' * 500, 400), ["</a>"])
            )
        )
        assert (count, tracemalloc.get_traced_memory()[1] < 2**20) == (200_001, True)
    finally:
        tracemalloc.stop()


def test_chunks_reassemble_into_redacted_text_of_each_member(spark, estate):
    texts = defaultdict(str)
    for *key, _, _, _, text in sorted(
        collect_tuples(collection.export_project_chunks(spark, estate))
    ):
        texts[tuple(key)] += text
    assert texts == {
        file.key: redact(file.text)
        for file in ExpectedResults(estate).artifacts
        if file.key[1] == "catalog"
    }
