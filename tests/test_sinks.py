"""Tests for writers, job output, table stores and scratch space. All credentials and corrupt data are synthetic."""

import csv
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cadastre.sinks import filesystem, reports, scratch
from cadastre.sinks.delivery import Delivery
from cadastre.sinks.loose_files import write_artifact_files
from cadastre.sinks.steps import StepsFailedError
from cadastre.sinks.store import TableStore, Table
from tests.support import assert_rows, settings, collect_tuples, parse_utc

REPORT_SCHEMA = (
    "instance_id bigint, database_id bigint, database_name string, schema_name string, name int, text string, "
    "local timestamp_ntz, moment timestamp"
)
REPORT_SCOPES = [
    (1, 5, "a/b:c", "007"),
    (1, 6, "Año %41 =", ".."),
    (1000, 5, "x", "dbo"),
]


@pytest.fixture(scope="module")
def report(spark):
    rng = random.Random(2)
    tokens = [
        ",",
        '"',
        "\\",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "😀",
        "null",
        "\\N",
    ]
    texts = [
        None,
        "",
        "x" * 1_200_000,
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(900)),
    ]
    timestamps = datetime(2025, 3, 9, 2, 30, 0, 123456), parse_utc(
        "2025-01-01 00:00:00.000001"
    )
    rows = [
        (*rng.choice(REPORT_SCOPES), name, text, *timestamps)
        for name, text in enumerate(texts)
    ]
    return spark.createDataFrame(rng.sample(rows, len(rows)), REPORT_SCHEMA)


@pytest.mark.parametrize("tree", [(), ("instance_id", "database_name", "schema_name")])
def test_csv_round_trip_is_lossless(spark, tmp_path, report, tree):
    path = str(tmp_path / "report")
    reports.write_csv(report, path, ["name"], tree=tree)

    assert_rows(reports.read_csv(spark, path, report.schema), collect_tuples(report))
    scoped_df = reports.read_csv(
        spark,
        path,
        report.schema,
        instance_id=1,
        database_name="a/b:c",
        schema_name="007",
    )
    assert_rows(scoped_df, collect_tuples(report.filter("schema_name = '007'")))


def test_report_stats_match_csv_sizes_without_rescanning_data(spark, tmp_path, report):
    written_df = Delivery(spark, str(tmp_path), csv=True).report(
        "report", report, measured=True
    )
    stats_df = reports.compute_report_stats(written_df, ["instance_id"])

    for instance_id, row_count, size_bytes in collect_tuples(stats_df):
        files = tmp_path.glob(
            f"csv/report/instances_from={instance_id // 256 * 256}/*.csv"
        )
        assert size_bytes == sum(
            len(path.read_bytes().partition(b"\n")[2]) for path in files
        )
        assert row_count == report.filter(F.col("instance_id") == instance_id).count()
    plan = stats_df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<instance_id:bigint,record_bytes:bigint>" in plan
    assert reports.read_table(spark, str(tmp_path / "report")).columns == report.columns


def test_standard_csv_reader_returns_rows_in_sort_order(spark, tmp_path, report):
    short_text_df = report.filter(F.length("text") < 100)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reports.write_csv(short_text_df, str(tmp_path / "report"), ["-name"])

    actual = []
    for path in sorted(tmp_path.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as stream:
            actual += [
                (int(row["name"]), row["text"])
                for row in csv.DictReader(stream)
                if row["schema_name"] == "dbo"
            ]
    assert actual == sorted(
        collect_tuples(short_text_df.filter("schema_name = 'dbo'"), "name", "text"),
        reverse=True,
    )


@pytest.mark.parametrize("hot_files", [1, 4])
def test_csv_export_is_sorted_and_shuffles_only_multi_file_partitions(
    spark, tmp_path, monkeypatch, hot_files
):
    report_df = spark.range(400).selectExpr(
        "if(id < 300, 1L, 1000L) AS instance_id", "id AS name"
    )
    for range_start, instance_id, files in ((0, 1, hot_files), (768, 1000, 1)):
        partition_df = report_df.filter(
            F.col("instance_id") == instance_id
        ).repartition(files)
        partition_df.write.parquet(
            str(tmp_path / f"report/instances_from={range_start}")
        )
    shuffled_row_counts = []
    original_repartition = type(report_df).repartitionByRange

    def repartition_spy(df, *keys):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(report_df), "repartitionByRange", repartition_spy)
    per_file_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, per_file_conf):
        Delivery(spark, str(tmp_path), csv=True).report("report", report_df, ["-name"])

    assert shuffled_row_counts == ([300] if hot_files > 1 else [])
    files = sorted(tmp_path.glob("csv/report/*/*.csv"))
    names = [
        int(row["name"])
        for path in files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert names == [*range(299, -1, -1), *range(399, 299, -1)]


def test_instance_filter_prunes_other_partitions(spark, tmp_path, report):
    path = str(tmp_path / "report")
    reports.write_table(report, path)
    for pruned_file in Path(path, "instances_from=0").glob("*.parquet"):
        pruned_file.write_bytes(b"deliberately corrupted for the test")

    assert_rows(
        reports.read_table(spark, path, report.schema, instance_id=1000),
        collect_tuples(report.filter("instance_id = 1000")),
    )


def test_delimited_text_is_neither_quoted_nor_trimmed(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, None, ' "a,b"\r\n')], "a bigint, b string, c string"
    )
    reports.write_delimited(df, str(tmp_path / "text"), ",")
    assert (
        "".join(path.read_text() for path in tmp_path.rglob("*.txt")) == '1,, "a,b"  \n'
    )


def test_long_script_is_split_into_ordered_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "BLOCKS_PER_PART", 10)
    blocks_df = spark.range(1, 40).selectExpr(
        "7 AS instance_id", "id AS position", "string(id) AS block"
    )
    reports.write_scripts(blocks_df, str(tmp_path / "scripts"))

    part_files = sorted((tmp_path / "scripts" / "instance_id=7").glob("*.txt"))
    assert len(part_files) > 1
    assert "".join(path.read_text() for path in part_files).split("\n\n")[1:-1] == [
        str(i) for i in range(1, 40)
    ]


def test_local_scripts_use_one_file_each_and_match_hdfs_output(
    spark, tmp_path, monkeypatch
):
    blocks_df = spark.range(90).selectExpr(
        "nullif(id % 30, 0) AS instance_id",
        "id div 30 + 1 AS position",
        "concat('año ', id) AS block",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        reports.write_scripts(blocks_df, str(tmp_path / "on disk"))
    monkeypatch.setattr(filesystem, "qualified", lambda _, path: f"hdfs:{path}")
    reports.write_scripts(blocks_df, str(tmp_path / "elsewhere"))

    def read_scripts(directory, pattern):
        files = (
            path for path in (tmp_path / directory).rglob(pattern) if path.is_file()
        )
        return sorted((path.parent.name, path.read_bytes()) for path in files)

    assert len(read_scripts("on disk", "*")) == 30
    assert read_scripts("on disk", "*") == read_scripts("elsewhere", "*.txt")


def test_artifact_writer_prevents_path_traversal_and_collisions(spark, tmp_path):
    paths = [
        "C:\\a\\x",
        "D:\\a\\x",
        "C_\\a\\x",
        "..\\..\\..\\x",
        "a/../../../../x",
        "\\\\a\\x",
        "\\a\\x",
        "é" * 300 + "\\x",
    ]
    rows = [(1, "disk", path, "x.dtsx", path) for path in paths]
    output_dir = tmp_path / "deep" / "er" / "with space"
    write_artifact_files(
        spark.createDataFrame(
            rows, ["instance_id", "origin", "path", "file_name", "text"]
        ),
        str(output_dir),
    )

    output_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert all(
        path.is_relative_to(output_dir / "1" / "disk") and path.name == "x.dtsx"
        for path in output_files
    )
    assert sorted(path.read_text(encoding="utf-8") for path in output_files) == sorted(
        paths
    )


def test_failed_step_leaves_no_partial_output_and_completes_on_rerun(spark, tmp_path):
    valid_df = spark.range(100)
    failing_df = valid_df.filter(
        F.assert_true(F.col("id") < 99, "pwd=made-up").isNull()
    )
    with Delivery(spark, str(tmp_path)) as first_run:
        first_run.run(
            {
                "a": lambda: first_run.table("a", valid_df),
                "b": lambda: first_run.table("b", failing_df),
            }
        )
    with pytest.raises(StepsFailedError, match=r"^b: .*pwd=\*\*\*REDACTED"):
        first_run.require_complete()
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "a",
        "request.json",
        "runs",
    ]

    with Delivery(spark, str(tmp_path)) as rerun:
        results = rerun.run(
            {
                "a": lambda: rerun.table("a", failing_df),
                "b": lambda: rerun.table("b", valid_df),
            }
        )
    assert [df.count() for df in results.values()] == [100, 100]
    assert "failed steps: 1" in (tmp_path / "runs/0001/run.log").read_text()
    assert "failed steps: 0" in (tmp_path / "runs/0002/run.log").read_text()


def test_empty_table_preserves_columns(spark, tmp_path, report):
    Delivery(spark, str(tmp_path)).table("nothing", report.filter("name < 0"))
    assert (
        reports.read_table(spark, str(tmp_path / "nothing"), instance_id=1).columns
        == report.columns
    )


def test_output_directory_cannot_be_reused_for_different_request(spark, tmp_path):
    Delivery(spark, str(tmp_path), {"schemas": "dbo"})
    with pytest.raises(FileExistsError):
        Delivery(spark, str(tmp_path), {"schemas": "etl"})


EVENTS = Table("events", "id bigint")
GROUPS = Table("groups", "instance_id bigint, id bigint", key=["instance_id"])


def test_store_appends_replaces_by_key_and_compacts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), EVENTS, GROUPS, merge_after=2)

    def commit(batch_id):
        def write_batch(write):
            write(EVENTS, spark.range(batch_id, batch_id + 1))
            write(
                GROUPS,
                spark.range(batch_id, 6).withColumn("instance_id", F.lit(batch_id % 3)),
            )

        store.commit(batch_id, write_batch)

    assert store.read(EVENTS).count() == 0
    for batch_id in (1, 2, 2, 3, 4, 5, 1):
        commit(batch_id)

    assert_rows(store.read(EVENTS), [(event_id,) for event_id in range(1, 6)])
    assert_rows(store.read(GROUPS), [(0, 3), (0, 4), (0, 5), (1, 4), (1, 5), (2, 5)])
    assert_rows(
        store.read(GROUPS, among=spark.range(2, 9).toDF("instance_id")), [(2, 5)]
    )
    scanned_commits = {
        Path(file).parents[1].name.removeprefix("commit=").lstrip("0")
        for file in store.read(EVENTS).inputFiles()
    }
    assert scanned_commits == {"4-merged-merged", "5"}


def test_interrupted_batch_is_not_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), EVENTS)

    def write_then_interrupt(write):
        write(EVENTS, spark.range(3))
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        store.commit(1, write_then_interrupt)
    assert (store.last_batch(), store.read(EVENTS).count()) == (None, 0)
    store.commit(1, lambda write: write(EVENTS, spark.range(3)))
    assert store.read(EVENTS).count() == 3


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    assert scratch.new_scratch_path(
        make_fake_session("yarn", "hdfs://shared/x"), "table"
    ).startswith("hdfs://shared/x/")
    assert scratch.new_scratch_path(
        make_fake_session("local[2]", None), "table"
    ).startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.new_scratch_path(make_fake_session(master, None), "table")


def test_temporary_scratch_removes_only_its_own_tables(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.temporary(spark):
        path, count = scratch.write_counting(spark.range(5), F.col("id") > 2)
    assert (count, filesystem.exists(spark, path), existing_df.count()) == (2, False, 3)
