"""Uniformly shuffled training shards, built by a two-pass external shuffle using only native Spark expressions.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a uniform permutation of the corpus
(Sanders, "Random permutations on distributed, external and hierarchical memory", 1998), which is split into shards.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let
from cadastre.llm.documents import DOC, pack_rows, unpack_rows
from cadastre.llm.expressions import index_range
from cadastre.operators.skew import OrderedGroups, bloom_filter_join
from cadastre.sinks import filesystem
from cadastre.sinks.scratch import materialize, materialize_and_count

BUCKET_BYTES = 64 * 2**20

# Per-record overhead: an id and a length.
HEADER_BYTES = 16


def record_size(text: Column) -> Column:
    """Return the record size in bytes, including the header. A null text counts as empty."""
    return F.zeroifnull(F.octet_length(text)).cast("bigint") + HEADER_BYTES


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Atomically write the output of :func:`shuffled` to a new directory and read it back.

    Each non-empty shard gets a partition directory, whose files hold consecutive slots in order.
    """
    spark = docs.sparkSession
    sharded = shuffled(docs, n_shards, seed, bucket_bytes)
    with filesystem.publishing(spark, folder) as staging_dir:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_dir)
    return (
        spark.read.schema(sharded.schema)
        .parquet(folder)
        .to(sharded.schema.toNullable())
    )


def shuffled(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot``. Shard row counts differ by at most one.

    The order depends on the ids, texts, seed and bucket size, but not on partitioning, retries or the number
    of shards. Duplicate texts are shuffled independently, even if they also share an id; which of those
    duplicates gets which of their slots is unspecified. Null ids and texts are shuffled normally and stay null.
    See :mod:`cadastre.llm.documents` for other columns.

    ``docs`` is evaluated for sizing and again for shuffling, so it must be deterministic or the job fails.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    spark, totals = docs.sparkSession, Observation()
    records = pack_rows(docs).select(
        F.xxhash64(F.lit(seed).cast("bigint"), DOC).alias("lot"), "row"
    )
    metrics = F.count("*").alias("rows"), F.zeroifnull(
        F.sum(record_size(F.col("row.text")))
    ).alias("bytes")
    shuffle_keys = materialize(records.observe(totals, *metrics).select("lot"))
    n_rows = max(totals.get["rows"], 1)
    min_buckets = ceil(totals.get["bytes"] / bucket_bytes)
    records, shuffle_keys = _rekey_duplicates(records, shuffle_keys)

    # The square root lower bound preserves parallelism for a small corpus and keeps permutations short for tiny records.
    n_buckets = max(min_buckets, ceil(sqrt(n_rows)))
    n_tasks = min(
        max(min_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))), n_buckets
    )
    bucket = F.pmod("lot", F.lit(n_buckets))
    positions = _tickets(
        shuffle_keys.groupBy(bucket.alias("bucket")).count(), seed, n_tasks
    )
    partitioned = (
        records.withColumn("bucket", bucket)
        .unionByName(positions, allowMissingColumns=True)
        .withColumn(
            "task", _int_divide(F.col("bucket") * n_tasks, n_buckets).cast("int")
        )
        .repartitionById(n_tasks, "task")
    )

    shard = _int_divide(F.col("place") * n_shards, n_rows)
    slot = F.col("place") - _int_divide(shard * n_rows + n_shards - 1, n_shards)
    return unpack_rows(
        _assign_positions(partitioned), {"shard": shard.cast("int"), "slot": slot}
    )


def fisher_yates(count: Column, swap_index: Callable[[Column], Column]) -> Column:
    """Return the final positions of ``count`` items after swapping ``step`` and ``swap_index(step)`` at each step.

    ``swap_index(step)`` must lie in ``[0, step]``. Spark arrays are immutable, and copying one per swap would take
    quadratic time, so the items are traced through the swaps instead. Step ``i`` makes two *moves*: move ``2i``
    takes the item at the swap index to position ``i``, and move ``2i + 1`` takes item ``i`` to the swap index.
    An item stays in place until the next move to its position, whose step displaces it. Sorting the moves by
    position therefore links each to its item's next move, and pointer doubling resolves every chain to its end.
    """
    n_moves = 2 * count.cast("bigint")

    def target(move: Column) -> Column:
        step = F.shiftright(move, 1)
        return F.when(move % 2 == 1, swap_index(step)).otherwise(step)

    def link_moves(sorted_moves: Column) -> Column:
        def link(entry: Column, rank: Column) -> Column:
            move = entry % n_moves
            next_entry = F.get(sorted_moves, rank + 1)
            is_displaced = _int_divide(next_entry, n_moves) == _int_divide(
                entry, n_moves
            )
            return move * n_moves + F.when(
                is_displaced, next_entry % n_moves - 1
            ).otherwise(move)

        return F.transform(
            F.sort_array(F.transform(sorted_moves, link)),
            lambda pair: (pair % n_moves).cast("int"),
        )

    # Pairs are packed into single integers, which sort much faster than structs.
    next_moves = let(
        F.sort_array(
            F.transform(
                index_range(n_moves), lambda move: target(move) * n_moves + move
            )
        ),
        link_moves,
    )
    iterations = F.array_repeat(F.lit(0), F.ceil(F.log2(count + 1)).cast("int"))
    final_moves = F.aggregate(
        iterations,
        next_moves,
        lambda links, _: F.transform(links, lambda move: links[move]),
    )
    return let(
        final_moves,
        lambda ends: F.transform(
            index_range(count.cast("int")), lambda i: target(ends[2 * i + 1])
        ),
    )


def _rekey_duplicates(
    records: DataFrame, shuffle_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rehash duplicate shuffle keys (``lot``) and return the updated records and keys.

    Duplicates would otherwise all land in one bucket, causing unbounded skew. They are numbered across many tasks
    and salted with that number, so the set of new keys does not depend on the input partitioning.
    """
    duplicate_keys, count = materialize_and_count(
        shuffle_keys.groupBy("lot").count().filter("count > 1").select("lot")
    )
    if not count:
        return records, shuffle_keys
    duplicates = bloom_filter_join(
        records, duplicate_keys, ["lot"], "left_semi"
    ).withColumn("serial", F.monotonically_increasing_id())
    numbered = OrderedGroups(["lot"], ["serial"]).scan(
        materialize(duplicates), totals={"copy": F.lit(1)}
    )
    salted = numbered.withColumn("lot", F.xxhash64("lot", "copy"))

    def replace_duplicates(df: DataFrame) -> DataFrame:
        return bloom_filter_join(df, duplicate_keys, ["lot"], "left_anti").unionByName(
            salted.select(*df.columns)
        )

    return replace_duplicates(records), replace_duplicates(shuffle_keys)


def _tickets(buckets: DataFrame, seed: int, tasks: int) -> DataFrame:
    """Map each record index within a ``bucket`` to its position (``place``) in the global permutation."""

    def swap_index(step: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed).cast("bigint"), "bucket", step.cast("bigint")),
            step + 1,
        )

    count = F.col("count")
    bucket_offsets = OrderedGroups(["corpus"], ["bucket"]).scan(
        buckets.withColumn("corpus", F.lit(0)), totals={"end": count}
    )
    return (
        bucket_offsets.repartition(tasks, "bucket")
        .select(
            "bucket",
            (F.col("end") - count).alias("start"),
            fisher_yates(count, swap_index).alias("places"),
        )
        .select("bucket", "start", F.posexplode_outer("places").alias("lot", "offset"))
        .select(
            "bucket",
            F.col("lot").cast("bigint"),
            (F.col("start") + F.col("offset")).alias("place"),
        )
    )


def _assign_positions(partitioned: DataFrame) -> DataFrame:
    """Pair each record with its position using partition-local windows; a join would shuffle the texts again."""
    rank_window, pair_window = (
        Window.partitionBy("task", "bucket", key) for key in ("is_record", "turn")
    )
    mismatch_error = F.raise_error(
        "the rows changed between being counted and being scattered"
    )
    return (
        partitioned.withColumn("is_record", F.isnull("place"))
        .withColumn("turn", F.row_number().over(rank_window.orderBy("lot")))
        .withColumns(
            {
                "place": F.max("place").over(pair_window),
                "members": F.count("*").over(pair_window),
            }
        )
        .filter(
            F.when(F.col("members") == 2, F.col("is_record")).otherwise(mismatch_error)
        )
    )


def _int_divide(number: Column, divisor: Column | int) -> Column:
    return F.call_function("div", number, F.lit(divisor))
