"""Test the external shuffle against a pure-Python implementation of hash bucketing and Fisher-Yates."""

import struct
import zlib
from collections import Counter
from itertools import permutations
from math import ceil, sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadastre.llm import queries, sharding
from cadastre.llm.sharding import fisher_yates, shuffled, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
    rank,
)
from tests.support import assert_rows, settings, stored_rows, collect_tuples


def chained_hash(*values):
    """Reproduce Spark's ``xxhash64`` for 64-bit integers: each hash seeds the next, and nulls are skipped."""
    digest = 42
    for value in values:
        digest = (
            digest
            if value is None
            else xxh64_intdigest(struct.pack("<q", value), digest)
        )
    return (digest ^ 2**63) - 2**63


def shuffle_items(items, get_swap_index):
    items = list(items)
    for step in range(len(items)):
        items[step], items[get_swap_index(step)] = (
            items[get_swap_index(step)],
            items[step],
        )
    return items


def with_shuffle_keys(rows, seed):
    for row, n_copies in Counter(rows).items():
        shuffle_key = chained_hash(seed, *rank(row)[1:])
        yield from (
            (shuffle_key if n_copies == 1 else chained_hash(shuffle_key, i + 1), row)
            for i in range(n_copies)
        )


def expected_shard_assignments(
    rows, n_shards, seed=0, bucket_bytes=sharding.BUCKET_BYTES
):
    """Yield the expected (doc_id, text, shard, slot) for each input row."""
    total_bytes = sum(len((text or "").encode()) + 16 for _, text in rows)
    buckets = [
        [] for _ in range(max(ceil(total_bytes / bucket_bytes), ceil(sqrt(len(rows)))))
    ]
    for shuffle_key, row in sorted(
        with_shuffle_keys(rows, seed), key=lambda pair: pair[0]
    ):
        buckets[shuffle_key % len(buckets)].append(row)
    shuffled_rows, shard_sizes = [], Counter()
    for bucket_id, bucket in enumerate(buckets):
        shuffled_rows += shuffle_items(
            bucket, lambda step: chained_hash(seed, bucket_id, step) % (step + 1)
        )
    for position, row in enumerate(shuffled_rows):
        shard = position * n_shards // len(shuffled_rows)
        yield (*row, shard, shard_sizes[shard])
        shard_sizes[shard] += 1


@pytest.mark.parametrize(
    "draw",
    [
        lambda step: step,
        lambda step: step * 0,
        lambda step: step * step % (step + 1),
        lambda step: 7919 % (step + 1),
    ],
)
def test_fisher_yates_matches_sequential_swaps(spark, draw):
    for count, positions in collect_tuples(
        spark.range(70).select("id", fisher_yates(F.col("id"), draw))
    ):
        assert sorted(range(count), key=positions.__getitem__) == shuffle_items(
            range(count), draw
        )


def test_item_swapped_at_every_step_reaches_last_position(spark):
    positions = fisher_yates(
        F.lit(100_000), lambda step: F.greatest(step - 1, F.lit(0))
    )
    assert spark.range(1).select(positions).first()[0] == [99_999, *range(99_999)]


def test_permutations_are_uniformly_distributed(spark):
    positions = fisher_yates(
        F.lit(4), lambda step: F.pmod(F.xxhash64("id", step.cast("bigint")), step + 1)
    )
    counts = Counter(
        tuple(permutation)
        for (permutation,) in collect_tuples(spark.range(24_000).select(positions))
    )
    # Chi-square critical value for 23 degrees of freedom; an unbiased shuffle exceeds it with probability 0.001.
    assert (
        sum(
            (counts[permutation] - 1000) ** 2 / 1000
            for permutation in permutations(range(4))
        )
        < 49.7
    )


def test_shards_edge_case_rows_with_small_buckets(spark, tmp_path):
    rows = [(doc_id, "the same text") for doc_id in range(300)] + EDGE_CASE_ROWS
    docs = make_corpus(spark, rows).withColumns(
        {name: F.lit(name) for name in ("lot", "bucket", "place", "shard")}
    )
    result = write_shards(
        docs, str(tmp_path / "shards"), 7, seed=5, bucket_bytes=4000
    ).toArrow()

    assert_rows(
        result,
        expected_shard_assignments(rows, 7, 5, 4000),
        "doc_id",
        "text",
        "shard",
        "slot",
    )
    assert set(collect_tuples(result, "lot", "bucket", "place")) == {
        ("lot", "bucket", "place")
    }
    assert_conflicting_columns_preserved(result)
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) in (44, 45)


def test_order_is_independent_of_partitioning(spark, tmp_path):
    rows = [(doc_id, None) for doc_id in range(50)]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        result = write_shards(
            make_corpus(spark, rows[::-1]).repartition(5), str(tmp_path / "shards"), 2
        )
    assert_rows(
        result, expected_shard_assignments(rows, 2), "doc_id", "text", "shard", "slot"
    )


def test_duplicate_rows_do_not_skew_buckets(spark, monkeypatch):
    rows = [(None, "one text")] * 1200 + [
        (doc_id, "one text") for doc_id in range(2400)
    ]
    bucket_sizes = []
    original_tickets = sharding._tickets

    def record_bucket_sizes(buckets, *args):
        bucket_sizes.extend(count for (count,) in collect_tuples(buckets, "count"))
        return original_tickets(buckets, *args)

    monkeypatch.setattr(sharding, "_tickets", record_bucket_sizes)
    assert_rows(
        shuffled(make_corpus(spark, rows).repartition(5), 4),
        expected_shard_assignments(rows, 4),
        "doc_id",
        "text",
        "shard",
        "slot",
    )
    assert max(bucket_sizes) < 2 * len(rows) / len(bucket_sizes)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    rows = [(doc_id, "") for doc_id in range(count)]
    result = write_shards(make_corpus(spark, rows), str(tmp_path / "shards"), 40)
    assert_rows(
        result, expected_shard_assignments(rows, 40), "doc_id", "text", "shard", "slot"
    )


def test_fails_without_output_when_input_changes_between_passes(
    spark, tmp_path, monkeypatch
):
    original_materialize = sharding.materialize
    monkeypatch.setattr(
        sharding, "materialize", lambda df: original_materialize(df).limit(9)
    )
    with pytest.raises(PySparkException, match="rows changed"):
        write_shards(
            make_corpus(spark, [(doc_id, "") for doc_id in range(10)]),
            str(tmp_path / "shards"),
            2,
        )
    assert not (tmp_path / "shards").exists()


def test_plan_shuffles_text_once_and_has_no_python_udfs(spark, small_estate):
    plan = (
        shuffled(queries.read_table(spark, small_estate, "documents"), 4)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().partition("FileScan")[0].count("Exchange") == 1
    assert "Python" not in plan.toString()


def test_query_matches_brute_force(spark, estate):
    rows = [(row["doc_id"], row["text"]) for row in stored_rows(estate, "documents")]
    expected = [
        (
            doc_id,
            len((text or "").encode()) + 16,
            zlib.crc32((text or "").encode()),
            "rows",
            shard,
            slot,
            None,
        )
        for doc_id, text, shard, slot in expected_shard_assignments(rows, 40)
    ]
    assert_rows(queries.shuffled_shards(spark, estate), expected)
