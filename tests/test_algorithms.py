"""Tests for graph traversals, the similarity join and ordered scans against brute-force results on random inputs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadastre.operators import graphs, similarity, skew
from cadastre.operators.skew import SLICE, OrderedGroups, join_aggregate
from tests.brute_force import graphs as brute_force
from tests.support import assert_rows, settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def random_edges():
    """Generate several graphs with overlapping node IDs, self-loops, duplicate edges, hubs and int64 boundary IDs."""
    rng = random.Random(7)
    edges = [
        (graph, rng.randint(-6, 6), rng.randint(-6, 6))
        for graph in range(30)
        for _ in range(graph)
    ]
    edges += [(30, spoke, 2**63 - 1) for spoke in range(150)] + [
        (30, 2**63 - 1, -(2**63)),
        (30, -(2**63), 63),
    ]
    for graph, hubs in ((31, [0]), (31, [0, 1]), (32, [1])):
        spokes = range(100 * len(hubs), 100 * len(hubs) + 70)
        edges += [(graph, spoke, hub) for spoke in spokes for hub in hubs] + [
            (graph, hubs[-1], n) for n in spokes[::9]
        ]
    return edges


@pytest.fixture(params=[random_edges(), []], ids=["random", "empty"])
def sample(request, spark):
    rows = request.param
    edges = {((graph, source), (graph, target)) for graph, source, target in rows}
    return spark.createDataFrame(rows, "graph int, src bigint, dst bigint"), edges


def test_shortest_paths(sample):
    edges_df, edges = sample
    expected = [
        (*a, b[1], depth)
        for a, distances in brute_force.compute_distances(edges).items()
        for b, depth in distances.items()
        if depth
    ]
    assert_rows(graphs.shortest_paths(edges_df, ["graph"]), expected)


def test_ancestor_counts_with_pruning(sample, monkeypatch):
    monkeypatch.setattr(graphs, "MIN_ROWS_TO_PRUNE", 0)
    edges_df, edges = sample
    counts = Counter(
        (*b, depth)
        for distances in brute_force.compute_distances(edges).values()
        for b, depth in distances.items()
        if depth
    )
    result_df = (
        graphs.ancestor_counts(edges_df, ["graph"])
        .groupBy("graph", "node", "depth")
        .sum("ancestors")
    )
    assert_rows(result_df, [(*key, count) for key, count in counts.items()])


def test_ancestor_counts_output_is_linear_for_bidirectional_star(spark):
    spokes_df = spark.range(1, 8000)
    edges_df = (
        spokes_df.select("id", F.lit(0))
        .union(spokes_df.select(F.lit(0), "id"))
        .toDF("src", "dst")
    )
    rows = collect_tuples(graphs.ancestor_counts(edges_df, []))

    assert len(rows) <= 3 * 8000
    assert sum(ancestors for *_, ancestors in rows) == 8000 * 7999


def test_cycle_detection_converges_quickly_regardless_of_id_order(spark):
    orderings = {
        "rising": list(range(1000)),
        "shuffled": random.Random(1).sample(range(1000), 1000),
    }
    edges = [
        (ordering, *edge)
        for ordering, nodes in orderings.items()
        for edge in pairwise([*nodes, nodes[0]])
    ]
    with patch.object(
        graphs, "write_counting", wraps=graphs.write_counting
    ) as write_spy:
        result_df = graphs.find_cycle_nodes(
            spark.createDataFrame(edges, "ring string, src int, dst int"), ["ring"]
        )

    assert_rows(
        result_df,
        [(ordering, node, 0) for ordering in orderings for node in range(1000)],
    )
    assert write_spy.call_count <= 40


def test_topological_layering_processes_fewer_edges_each_iteration(spark):
    edges_df = spark.createDataFrame(pairwise(range(4)), "src bigint, dst bigint")
    with patch.object(
        graphs, "write_counting", wraps=graphs.write_counting
    ) as write_spy:
        graphs.assign_topological_layers(spark.range(4).toDF("node"), edges_df, [])
    assert [call.args[0].count() for call in write_spy.call_args_list] == [3, 2, 1]


def test_find_cycle_nodes(sample):
    edges_df, edges = sample
    expected = [
        (*node, min(group)[1]) for node, group in brute_force.find_cycles(edges).items()
    ]
    assert_rows(graphs.find_cycle_nodes(edges_df, ["graph"]), expected)


def test_assign_topological_layers(spark, sample):
    edges_df, edges = sample
    nodes = {(99, 1), *(node for edge in edges for node in edge)}
    result_df = graphs.assign_topological_layers(
        spark.createDataFrame(list(nodes), "graph int, node bigint"),
        edges_df,
        ["graph"],
    )
    assert_rows(
        result_df,
        [
            (*node, *layer)
            for node, layer in brute_force.compute_layers(nodes, edges).items()
        ],
    )


def merge_graphs(sample):
    edges_df, edges = sample
    merged_df = edges_df.select(
        *(
            F.concat_ws(":", "graph", endpoint).alias(endpoint)
            for endpoint in ("src", "dst")
        )
    )
    return merged_df, {
        tuple(f"{graph}:{node}" for graph, node in edge) for edge in edges
    }


def test_nearest_roots(sample):
    edges_df, edges = merge_graphs(sample)
    expected = [
        (node, root, depth)
        for node, (depth, root) in brute_force.find_nearest_roots(edges).items()
    ]
    assert_rows(graphs.nearest_roots(edges_df), expected)


def test_connected_components(sample):
    edges_df, edges = merge_graphs(sample)
    expected = [
        (node, min(group))
        for node, group in brute_force.components(edges).items()
        if node != min(group)
    ]
    assert_rows(graphs.connected_components(edges_df), expected)


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(3).sample(range(3000), 3000)
    result_df = graphs.connected_components(
        spark.createDataFrame(pairwise(nodes), "src int, dst int")
    )
    assert_rows(result_df, [(node, 0) for node in range(1, 3000)])


def test_traversal_depth_can_exceed_max_step_tables(spark):
    nodes = range(graphs.MAX_STEP_TABLES + 6)
    edges_df = spark.createDataFrame(
        [*pairwise(nodes), (nodes[-1], 1)], "src int, dst int"
    )
    assert_rows(graphs.nearest_roots(edges_df), [(node, 0, node) for node in nodes])


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_find_similar_pairs_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "TILE_SETS", 3)
    rng = random.Random(5)
    base_sets = [set(rng.sample(range(60), rng.randint(0, 25))) for _ in range(25)]
    sets = [
        base_set ^ set(rng.sample(range(300), rng.randint(0, 4)))
        for base_set in base_sets
        for _ in range(12)
    ]
    sets_df = spark.createDataFrame(
        [(item, list(members)) for item, members in enumerate(sets)],
        "item int, members array<int>",
    )

    scores = [
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x | y
    ]
    assert any(jaccard == threshold for *_, jaccard in scores)
    expected = [
        (a, b, float(jaccard)) for a, b, jaccard in scores if jaccard >= threshold
    ]
    assert_rows(similarity.find_similar_pairs(sets_df, threshold), expected)


def test_sliced_scan_matches_window_functions(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 3 > 0, 0, id % 50) AS key",
        "nullif(id % 7, 0) AS tie",
        "id",
        "id % 5 - 2 AS amount",
        "if(id % 1700 = 1 OR id % 21 = 0, id, NULL) AS value",
    )
    with settings(spark, NO_COALESCE_CONF):
        result_df = OrderedGroups(["key"], ["tie", "id"]).scan(
            df,
            totals={"total": F.col("amount")},
            previous={"before": F.col("value")},
            following={"after": F.col("value")},
        )
    window = Window.partitionBy("key").orderBy("tie", "id")
    expected_df = df.select(
        "id",
        F.sum("amount").over(window),
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )

    assert result_df.filter("key = 0").select(SLICE).distinct().count() >= 5
    assert_rows(
        result_df, collect_tuples(expected_df), "id", "total", "before", "after"
    )


def test_join_aggregate_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    with settings(spark, skew_join_conf):
        joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "sieve_words", [1, skew.SIEVE_WORDS], ids=["overfull", "roomy"]
)
def test_bloom_filter_does_not_change_results(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(skew, "SIEVE_WORDS", sieve_words)
    df = spark.createDataFrame(
        [(key,) for key in [*range(300), 7, 7, None, None]], "key int"
    )
    lookup_df = df.filter("key % 7 = 0 OR key IS NULL").withColumn("found", F.lit(True))

    for how in ("inner", "left", "left_anti"):
        assert_rows(
            skew.bloom_filter_join(df, lookup_df, ["key"], how),
            collect_tuples(df.join(lookup_df, "key", how)),
        )
    assert_rows(skew.drop_sparse_duplicates(df, ["key"]), collect_tuples(df.distinct()))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(300).select(F.lit(1).alias("key"), F.col("id").alias(name))
        for name in "ab"
    )
    partition_counts_df = (
        skew.salted_join(left_df, right_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = [count for _, count in collect_tuples(partition_counts_df)]
    assert sum(counts) == 300 * 300 > 3 * max(counts)
