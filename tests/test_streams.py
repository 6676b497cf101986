"""Tests that streaming results are independent of batch boundaries, arrival order and restarts.

All hand-built rows, including their credentials and corrupt data, are synthetic.
"""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from cadastre.sinks.store import COMPACTION_THRESHOLD
from cadastre.sources.snapshot import read_stream
from cadastre.streaming.executions import ExecutionStateStream, LoadSessionStream
from cadastre.streaming.intake import OrderAuditStream, PackageIngestionStream
from cadastre.streaming.monitoring import HourlyOutcomeStream, StalledExtractStream
from tests.brute_force.estate import ExpectedResults
from tests.samples import (
    PACKAGE_XML,
    make_file,
    log,
    logged,
    make_poll,
    make_staging_row,
)
from tests.support import (
    assert_rows,
    ranges_read,
    run_sql_query,
    table,
    collect_tuples,
    parse_utc,
    write_snapshot,
)

STREAMS = {
    "stream_execution_upsert": ExecutionStateStream,
    "stream_load_sessions": LoadSessionStream,
    "stream_failure_windows": HourlyOutcomeStream,
    "stream_stalled_extracts": StalledExtractStream,
    "stream_package_intake": PackageIngestionStream,
    "order_status_audit": OrderAuditStream,
}


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_arrival_order_and_batch_replay(
    spark, estate, tmp_path, name
):
    job = STREAMS[name](spark, str(tmp_path / "output"))
    rows = pq.read_table(f"{estate}/{job.source_table}.parquet")
    arrival_order = random.Random(6).sample(range(len(rows)), len(rows))
    input_dir = tmp_path / f"{job.source_table}.parquet"
    input_dir.mkdir()

    def write_input_file(index):
        pq.write_table(
            rows.take(arrival_order[index::3]), input_dir / f"{index}.parquet"
        )

    write_input_file(0)
    write_input_file(1)
    job.catch_up(
        read_stream(spark, str(tmp_path), job.source_table, max_bytes_per_batch=1)
    )
    # Simulate a crash after the second batch is written but before it is committed to the checkpoint.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "output/checkpoint/commits" / commit_file).unlink()
    write_input_file(2)
    result_df = job.catch_up(read_stream(spark, str(tmp_path), job.source_table))

    assert_rows(
        result_df,
        (
            getattr(ExpectedResults(estate), name)()
            if hasattr(ExpectedResults, name)
            else collect_tuples(run_sql_query(estate, name))
        ),
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    job = ExecutionStateStream(spark, str(tmp_path / "output"))
    input_dir = tmp_path / "etl_executions.parquet"
    input_dir.mkdir()
    query = job.start(
        read_stream(spark, str(tmp_path), job.source_table), every="1 second"
    )
    try:
        for day, status, is_open in ((1, 2, True), (2, 7, False)):
            batch_df = table(
                spark,
                job.source_table,
                [make_poll(1, status, None, polled=f"2025-01-0{day}")],
            )
            batch_df.write.mode("append").parquet(str(input_dir))
            # The first call can return after a trigger that listed the directory just before the new files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(job.result(), [(status, is_open)], "status", "is_open")
    finally:
        query.stop()


def take_in(job, *batches):
    """Process the batches in order, yielding the job's result after each one."""
    for batch_id, rows in enumerate(batches):
        job.take_in(table(job.spark, job.source_table, rows), batch_id)
        yield job.result()


def test_late_start_event_merges_two_sessions(spark, tmp_path):
    first, middle, last, after_gap = (
        f"2025-01-01 {time}" for time in ("10:00", "10:30", "11:00", "11:30:00.000001")
    )
    initial_batch = [
        make_poll(1, 7, first),
        make_poll(2, 7, last),
        make_poll(3, 7, after_gap),
        make_poll(4, 1, None),
    ]
    late_batch = [make_poll(5, 7, middle), make_poll(1, 7, first)]
    initial_df, merged_df = take_in(
        LoadSessionStream(spark, str(tmp_path)), initial_batch, late_batch
    )

    assert initial_df.count() == 3
    assert_rows(
        merged_df,
        [
            (1, parse_utc(first), parse_utc(last), 3),
            (1, parse_utc(after_gap), parse_utc(after_gap), 1),
        ],
    )


def test_session_spans_midnight(spark, tmp_path):
    starts = [
        "1969-12-31 23:30",
        "1970-01-01 00:00",
        "1970-01-01 00:30",
        "1970-01-01 23:40",
        "1970-01-02 00:10",
    ]
    (sessions_df,) = take_in(
        LoadSessionStream(spark, str(tmp_path)),
        [make_poll(n, 7, start) for n, start in enumerate(starts)],
    )
    assert_rows(
        sessions_df,
        [
            (1, parse_utc(starts[0]), parse_utc(starts[2]), 3),
            (1, parse_utc(starts[3]), parse_utc(starts[4]), 2),
        ],
    )


@pytest.mark.parametrize(
    ("batches", "merge_after"), [(3, 2), (21, COMPACTION_THRESHOLD)]
)
@pytest.mark.parametrize(
    "kind",
    [
        ExecutionStateStream,
        LoadSessionStream,
        HourlyOutcomeStream,
        StalledExtractStream,
    ],
)
def test_small_late_batch_reads_only_affected_range(
    spark, tmp_path, kind, batches, merge_after
):
    def make_week_rows(week, instance_id=1):
        day = date(2025, 1, 1) + timedelta(weeks=week)
        if kind.source_table == "etl_executions":
            return [make_poll(10_000 * week, 7, str(day), instance_id=instance_id)]
        lines = (
            f"[{day} 10:00:00] [INFO] [Version] {outcome}"
            for outcome in ("ERROR: x", "ejecutando...")
        )
        return log(*lines, run_id=100 * week, instance_id=instance_id)

    job = kind(spark, str(tmp_path))
    job.store.merge_after = merge_after
    history = (
        [row for week in range(offset, 21, batches) for row in make_week_rows(week)]
        for offset in range(batches)
    )
    list(take_in(job, *history))

    with ranges_read(job.store) as ranges:
        job.take_in(
            table(
                spark,
                job.source_table,
                make_week_rows(4) + make_week_rows(4, instance_id=2),
            ),
            batches,
        )
    assert (len(ranges), job.result().count()) == (1, 22)


def test_late_outcome_retracts_or_updates_alert(spark, tmp_path):
    start = "[Version] ejecutando..."
    success = "[Version] OK (1 filas, 0 MB, 1s)"
    lines = log(
        logged(start),
        logged(success, "10:10:00"),
        logged(start),
        logged("[Version] ERROR: x", "10:10:01"),
        logged(start),
    )
    lost_df, slow_df, final_df = take_in(
        StalledExtractStream(spark, str(tmp_path)), lines[::2], lines[3:], lines[:2]
    )

    assert_rows(lost_df, [(1, "lost"), (3, "lost"), (5, "lost")], "line_no", "state")
    assert_rows(
        slow_df,
        [(1, "slow_failure"), (3, "slow_failure"), (5, "lost")],
        "line_no",
        "state",
    )
    assert_rows(
        final_df,
        [(3, "slow_failure", 601), (5, "lost", None)],
        "line_no",
        "state",
        "seconds",
    )


@pytest.mark.parametrize("step", [1, 10_000])
def test_file_count_is_bounded_for_dense_and_sparse_run_ids(spark, tmp_path, step):
    run_ids = [20250101000000 + i * step for i in range(40)]
    messages = logged("[Version] ejecutando..."), logged(
        "[Version] ERROR: x", "10:10:01"
    )
    lines = [line for run_id in run_ids for line in log(*messages, run_id=run_id)]
    results = take_in(
        StalledExtractStream(spark, str(tmp_path)), lines[::2], [], lines[20:40]
    )

    assert_rows(
        next(results), [(run_id, "lost") for run_id in run_ids], "run_id", "state"
    )
    assert len(list(tmp_path.rglob("*.parquet"))) <= 8
    *_, updated_df = results
    expected = [
        (run_id, "slow_failure" if run_id in run_ids[10:20] else "lost")
        for run_id in run_ids
    ]
    assert_rows(updated_df, expected, "run_id", "state")


def test_ignores_stale_poll_and_detects_lost_checkpoint(spark, tmp_path):
    job = ExecutionStateStream(spark, str(tmp_path))
    *_, states_df = take_in(
        job,
        [make_poll(1, None, None, polled="2025-01-02")],
        [make_poll(1, 2, "2025-01-01", polled="2025-01-01")],
        [],
    )

    assert_rows(states_df, [(None, None, False)], "status", "start_time", "is_open")
    with pytest.raises(RuntimeError, match="older than the tables"):
        next(take_in(job, []))


def test_invalid_records_are_quarantined(spark, tmp_path):
    files = [
        make_file("C:\\a.dtsx", PACKAGE_XML),
        make_file("C:\\b.dtsx", "<a pwd=made-up"),
        make_file("C:\\c.dtsx", None),
        make_file("C:\\d.dtsx", ""),
    ]
    updates = [
        '{"updatedColumns": ["status "], "orderId": 1}',
        '{"updatedColumns": "Status"}',
        "{",
    ]
    staging_rows = [
        make_staging_row(i, update, feed="order_update")
        for i, update in enumerate(updates)
    ]
    source = write_snapshot(
        tmp_path / "source", package_files=files, staging_buffer=staging_rows
    )
    ingestion = PackageIngestionStream(spark, str(tmp_path / "intake"))
    audit = OrderAuditStream(spark, str(tmp_path / "audit"))
    for job in (ingestion, audit):
        job.catch_up(read_stream(spark, source, job.source_table))

    assert_rows(
        ingestion.artifacts(),
        [(PACKAGE_XML.replace("made-up", "***REDACTED***"),)],
        "text",
    )
    assert_rows(
        ingestion.quarantine(),
        [("malformed", "<a pwd=***REDACTED***"), ("unreadable", None)],
        "reason",
        "text",
    )
    assert "RocksDB" in (tmp_path / "intake/checkpoint/offsets/0").read_text()
    assert_rows(audit.result(), [(0, None)], "buffer_id", "details")
    assert_rows(audit.broken_records(), [(2, "{")], "buffer_id", "raw_json")
