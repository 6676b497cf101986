"""Graph traversals implemented as iterative joins, with no depth limit.

Edges have the columns ``src`` and ``dst``. Where a function takes ``graph_keys``, those columns
identify independent graphs that are traversed together. Work is partitioned by node rather than
by graph, so one huge graph is distributed as well as many small ones. Every iteration is checkpointed
to shared scratch storage, which truncates the query plan and tolerates executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.operators.skew import (
    MAY_MATCH,
    OrderedGroups,
    join_aggregate,
    with_bloom_filter_flag,
)
from cadastre.sinks.scratch import materialize, materialize_and_count, write_counting

# Compact a traversal's per-iteration tables once they exceed this count, to keep file listings short.
MAX_STEP_TABLES = 24

# Visited row count at which a Bloom filter pays off: only rows that may match a candidate are shuffled.
MIN_ROWS_TO_PRUNE = 1_000_000

# Node sets are bitsets of 64-bit words: the low six bits of a node's number give its bit position.
WORD_SHIFT = 6
WORD_BITS = 1 << WORD_SHIFT

# Keep trimming dead ends while a pass retains at most this fraction of the edges.
TRIM_RATIO_THRESHOLD = 0.8


def ancestor_counts(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Count the ancestors of each ``node``, excluding itself, at each shortest-path ``depth``.

    A node and depth can have several rows; sum ``ancestors`` for the total. Node pairs are never materialized:
    sources are numbered densely and packed 64 per row into bitmasks. A large group of sources with the same
    successors, such as the spokes of a hub, is collapsed into one weighted source. The state is still
    quadratic when many sources with different successors each reach many nodes, as in one huge cycle.
    """
    edges = materialize(edges.filter(F.col("src") != F.col("dst")).distinct())
    fingerprint = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "dst")).alias(half)
            for half in ("high", "low")
        )
    )
    sources = edges.groupBy(*graph_keys, F.col("src").alias("node")).agg(
        fingerprint.alias("successors")
    )
    source_groups = sources.groupBy(*graph_keys, "successors").agg(
        F.count("*").alias("weight"), F.min("node").alias("leader")
    )
    sources = join_aggregate(
        sources,
        source_groups.filter(F.col("weight") > WORD_BITS),
        [*graph_keys, "successors"],
        "left",
    )
    sources = sources.select(
        *graph_keys, "node", F.coalesce("leader", "node").alias("leader"), "weight"
    ).fillna(1, "weight")

    # Number the sources within each weight. All members of a group share their leader's number.
    is_leader = F.col("node") == F.col("leader")
    is_grouped = F.col("weight") > 1
    source_order = OrderedGroups([*graph_keys, "weight"], ["leader", "node"])
    sources = materialize(
        _encode_source_bitmasks(
            source_order.scan(sources, totals={"number": is_leader.cast("int")})
        )
    )
    state_keys = [*graph_keys, "node", "weight", "word"]
    # Seed each group at its successors, because a cycle may lead back to any of its own members.
    group_seeds = _follow_edges(
        sources.filter(is_grouped & is_leader).select(*state_keys, "bits"),
        edges,
        graph_keys,
    )
    group_seeds = group_seeds.groupBy(*state_keys).agg(F.bit_or("bits"), F.lit(1))
    reached = _multi_source_bfs(
        edges,
        sources.filter(~is_grouped)
        .select(*state_keys, "bits", "depth")
        .union(group_seeds),
        graph_keys,
    )

    member_bits = sources.filter(is_grouped).select(
        *state_keys, F.col("bits").alias("own_bit")
    )
    self_matches = (
        reached.filter(is_grouped)
        .join(member_bits, state_keys)
        .filter("bits & own_bit != 0")
    )
    counts = reached.select(
        *graph_keys,
        "node",
        "depth",
        (F.bit_count("bits") * F.col("weight")).alias("ancestors"),
    )
    return counts.union(self_matches.select(*graph_keys, "node", "depth", F.lit(-1)))


def shortest_paths(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return the shortest-path ``depth`` from each integer node ``src`` to every other reachable node ``dst``."""
    edges = materialize(edges)
    sources = edges.select(
        *graph_keys, F.col("src").alias("node"), F.col("src").alias("number")
    ).distinct()
    return (
        _multi_source_bfs(edges, _encode_source_bitmasks(sources), graph_keys)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1))))
        .filter(F.bit_get("bits", "bit") == 1)
        .select(
            *graph_keys,
            (F.col("word") * WORD_BITS + F.col("bit")).alias("src"),
            F.col("node").alias("dst"),
            "depth",
        )
    )


def find_reachable_nodes(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each distinct ``node`` in ``starts``, as ``start``, with every ``node`` it reaches, including itself."""
    edges, pair_keys = materialize(edges), ["start", "node"]

    def merge(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*pair_keys)
            .agg(F.bool_or("is_known").alias("is_known"))
            .filter("NOT is_known")
            .drop("is_known")
        )

    start = starts.select(F.col("node").alias("start"), "node")
    return _expand_to_fixpoint(
        start, lambda frontier, _: _follow_edges(frontier, edges, []), merge, pair_keys
    )


def nearest_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its nearest ``root`` (a node with no incoming edges) and its ``depth``.

    Ties go to the smallest root. Both columns are null for nodes unreachable from any root.
    """
    edges = materialize(edges)
    endpoints = F.array(
        *(
            F.struct(F.col(endpoint).alias("node"), F.lit(endpoint).alias("end"))
            for endpoint in ("src", "dst")
        )
    )
    nodes = (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.bool_and(F.col("end") == "src").alias("is_root"))
    )
    agg_exprs = [
        F.min("root").alias("root"),
        (F.max("depth") + 1).alias("depth"),
        F.bool_or("is_known").alias("is_known"),
    ]

    def merge(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("node").agg(*agg_exprs).filter("NOT is_known").drop("is_known")
        )

    roots = nodes.filter("is_root").select(
        "node", F.col("node").alias("root"), F.lit(0).alias("depth")
    )
    reached = _expand_to_fixpoint(
        roots, lambda frontier, _: _follow_edges(frontier, edges, []), merge, ["node"]
    )
    return nodes.select("node").join(reached, "node", "left")


def assign_topological_layers(
    nodes: DataFrame, edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Add each node's out-degree (``successors``) and ``layer``, the length of the longest path from it.

    Each iteration removes the edges into nodes with no remaining outgoing edges, shrinking the next one's
    input. The layer is null for nodes left with an outgoing edge: they are on a cycle or can reach one.
    """
    remaining_edges, edge_count = materialize_and_count(edges.distinct())
    layer_paths: list[str] = []
    while True:
        pending_nodes = remaining_edges.select(
            *graph_keys, F.col("src").alias("dst"), F.lit(True).alias("waits")
        ).distinct()
        layered_edges = join_aggregate(
            remaining_edges, pending_nodes, [*graph_keys, "dst"], "left"
        )
        layered_edges = layered_edges.select(
            *remaining_edges.columns,
            F.when(F.isnull("waits"), len(layer_paths) + 1).alias("layer"),
        )
        path, blocked_count = write_counting(layered_edges, F.isnull("layer"))
        layer_paths.append(path)
        reader = edges.sparkSession.read.schema(layered_edges.schema)
        blocked_edges = reader.parquet(path).filter(F.isnull("layer"))
        if blocked_count in (0, edge_count):
            break
        remaining_edges = blocked_edges.drop("layer")
        edge_count = blocked_count
    inner_nodes = (
        reader.parquet(*layer_paths)
        .filter(F.isnotnull("layer"))
        .union(blocked_edges)
        .groupBy(*graph_keys, F.col("src").alias("node"))
        .agg(
            F.count("*").alias("successors"),
            F.when(F.every(F.isnotnull("layer")), F.max("layer")).alias("layer"),
        )
    )
    return (
        nodes.join(inner_nodes, [*graph_keys, "node"], "left")
        .withColumn(
            "layer", F.when(F.col("successors").isNull(), 0).otherwise(F.col("layer"))
        )
        .fillna(0, ["successors"])
    )


def find_cycle_nodes(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each integer ``node`` on a cycle with the smallest node of its strongly connected ``component``.

    Each node is labeled with its minimum ancestor and minimum descendant, ordered by hash. When the
    two labels match, they identify its component. An edge whose endpoints have different labels cannot
    be on a cycle, so it is dropped and the search repeats on the remaining edges.
    """
    is_self_loop = F.col("src") == F.col("dst")
    is_resolved = F.col("ancestor") == F.col("descendant")
    # This hash is collision-free on 64-bit integers.
    hashed_endpoints = (
        F.xxhash64(F.col(endpoint).cast("bigint")).alias(endpoint)
        for endpoint in ("src", "dst")
    )
    edges = edges.select(*graph_keys, F.col("src").alias("name"), *hashed_endpoints)
    edges, active_count = materialize_and_count(edges.distinct(), ~is_self_loop)
    cycle_nodes = edges.filter(is_self_loop).select(
        *graph_keys, "name", F.col("name").alias("component")
    )
    active_edges = edges.filter(~is_self_loop)
    while active_count:
        active_edges = _trim_dead_ends(active_edges, active_count, graph_keys)
        labels = _propagate_min_labels(active_edges.drop("name"), graph_keys)
        src_labels = labels.withColumnRenamed("node", "src")
        dst_labels = labels.withColumnRenamed("node", "dst")
        matching_edges = join_aggregate(
            join_aggregate(active_edges, src_labels, [*graph_keys, "src"]),
            dst_labels,
            dst_labels.columns,
            "left_semi",
        )
        matching_edges, active_count = materialize_and_count(
            matching_edges, ~is_resolved
        )
        resolved_edges = matching_edges.filter(is_resolved)
        component_ids = resolved_edges.groupBy(*graph_keys, "ancestor").agg(
            F.min("name").alias("component")
        )
        cycle_nodes = cycle_nodes.unionByName(
            join_aggregate(
                resolved_edges, component_ids, [*graph_keys, "ancestor"]
            ).select(*cycle_nodes.columns)
        )
        active_edges = matching_edges.filter(~is_resolved).select(*edges.columns)
    return cycle_nodes.groupBy(*graph_keys, F.col("name").alias("node")).agg(
        F.min("component").alias("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected to a smaller one, with the smallest node of its ``component``.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), so a chain of length n converges in O(log n) iterations.
    """
    # From here on, every edge points from its larger endpoint to its smaller one.
    edges, changed_count = materialize_and_count(
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        )
        .distinct()
    )
    while changed_count:
        # Large star: redirect each edge to the minimum neighbor of its smaller endpoint.
        next_hops = edges.groupBy(F.col("src").alias("via")).agg(
            F.min("dst").alias("onward")
        )
        large_star_edges = join_aggregate(
            edges.withColumnRenamed("dst", "via"), next_hops, ["via"], "left"
        ).select(
            "src",
            F.coalesce("onward", "via").alias("dst"),
            F.col("onward").isNotNull().alias("moved"),
        )
        # Small star: keep each node's minimum neighbor and reconnect its other neighbors to that one.
        min_neighbors = large_star_edges.groupBy("src").agg(
            F.min("dst").alias("smallest")
        )
        is_rewired = F.col("dst") != F.col("smallest")
        edges, changed_count = materialize_and_count(
            join_aggregate(large_star_edges, min_neighbors, ["src"])
            .groupBy(
                F.when(is_rewired, F.col("dst")).otherwise(F.col("src")).alias("src"),
                F.col("smallest").alias("dst"),
            )
            .agg(F.bool_or(F.col("moved") | is_rewired).alias("moved")),
            F.col("moved"),
        )
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))


def _expand_to_fixpoint(
    start: DataFrame,
    expand: Callable[[DataFrame, DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Expand from ``start`` until an iteration adds no new rows, and return all visited rows.

    Args:
        expand: generates candidate rows from the current frontier and all rows visited so far.
        merge: selects the new rows from the candidates and the visited rows with the same ``keys``. It
            receives their union, flagged by ``is_known``, so it can aggregate both in one shuffle.
    """
    reader = start.sparkSession.read.schema(start.schema)
    path, frontier_count = write_counting(start)
    paths, visited_count = [path], frontier_count
    while frontier_count:
        if len(paths) > MAX_STEP_TABLES:
            paths = [write_counting(reader.parquet(*paths))[0]]
        visited = reader.parquet(*paths)
        candidates = expand(reader.parquet(path), visited).withColumn(
            "is_known", F.lit(False)
        )
        if visited_count >= MIN_ROWS_TO_PRUNE:
            candidates = materialize(candidates)
            visited = (
                with_bloom_filter_flag(visited, candidates, keys)
                .filter(MAY_MATCH)
                .drop(MAY_MATCH)
            )
        path, frontier_count = write_counting(
            merge(candidates.unionByName(visited.withColumn("is_known", F.lit(True))))
        )
        paths.append(path)
        visited_count += frontier_count
    return reader.parquet(*paths)


def _follow_edges(
    rows: DataFrame, edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Propagate each row one hop along every outgoing edge of its ``node``."""
    joined = rows.withColumnRenamed("node", "src").join(edges, [*graph_keys, "src"])
    return joined.withColumnRenamed("dst", "node").select(*rows.columns)


def _if_known(column: str) -> Column:
    return F.when(F.col("is_known"), F.col(column))


def _encode_source_bitmasks(sources: DataFrame) -> DataFrame:
    """Replace each source's ``number`` with a ``word`` index and a single-bit mask ``bits``, at ``depth`` 0."""
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod("number", F.lit(WORD_BITS)).cast("int"),
    )
    word = F.shiftright("number", WORD_SHIFT)
    return sources.withColumns({"word": word, "bits": bit, "depth": F.lit(0)}).drop(
        "number"
    )


def _multi_source_bfs(
    edges: DataFrame, start: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Run a breadth-first search from all sources at once.

    Each output row means the sources encoded by ``word`` and ``bits`` first reach ``node`` at ``depth``. See
    Then et al., "The More the Merrier: Efficient Multi-Source Graph Traversal" (VLDB 2014).
    """
    keys = start.drop("bits", "depth").columns
    new_bits = (
        F.bit_or("bits")
        .bitwiseXOR(F.coalesce(F.bit_or(_if_known("bits")), F.lit(0)))
        .alias("bits")
    )
    next_depth = (F.max("depth") + 1).alias("depth")

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(new_bits, next_depth).filter("bits != 0")

    return _expand_to_fixpoint(
        start,
        lambda frontier, _: _follow_edges(frontier, edges, graph_keys),
        merge,
        keys,
    ).filter(F.col("depth") > 0)


def _trim_dead_ends(
    edges: DataFrame, edge_count: int, graph_keys: Sequence[str]
) -> DataFrame:
    """Cheaply prune most edges that have no preceding edge or no following edge."""
    while True:
        with_incoming = edges.select(*graph_keys, F.col("dst").alias("src")).distinct()
        with_outgoing = edges.select(*graph_keys, F.col("src").alias("dst")).distinct()
        inner_edges = join_aggregate(
            join_aggregate(edges, with_incoming, with_incoming.columns, "left_semi"),
            with_outgoing,
            with_outgoing.columns,
            "left_semi",
        )
        edges, remaining_count = materialize_and_count(inner_edges)
        if not 0 < remaining_count <= TRIM_RATIO_THRESHOLD * edge_count:
            return edges
        edge_count = remaining_count


def _propagate_min_labels(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with its minimum ``ancestor`` and ``descendant``, including itself.

    Labels propagate along edges, and also from a node to every node that has had it as a label (pointer
    jumping). With nodes in random order, a path of length n converges in O(log n) iterations.
    """
    # Traverse the graph and its reverse together, as two independent graphs.
    directed_keys = [*graph_keys, "forward"]
    reversed_edges = edges.select(
        *graph_keys, F.col("dst").alias("src"), F.col("src").alias("dst")
    )
    bidirectional_edges = edges.withColumn("forward", F.lit(True)).unionByName(
        reversed_edges.withColumn("forward", F.lit(False))
    )
    agg_exprs = [
        F.min("label").alias("label"),
        F.min(_if_known("label")).alias("so_far"),
    ]

    def expand(frontier: DataFrame, visited: DataFrame) -> DataFrame:
        shortcuts = visited.filter("label != node").withColumnsRenamed(
            {"label": "src", "node": "dst"}
        )
        return _follow_edges(
            frontier, bidirectional_edges.unionByName(shortcuts), directed_keys
        )

    def merge(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*directed_keys, "node")
            .agg(*agg_exprs)
            .filter("label < so_far")
            .drop("so_far")
        )

    nodes = bidirectional_edges.select(
        *graph_keys, F.col("src").alias("node")
    ).distinct()
    start = nodes.select(
        "*",
        F.explode(F.lit([True, False])).alias("forward"),
        F.col("node").alias("label"),
    )
    return (
        _expand_to_fixpoint(start, expand, merge, [*directed_keys, "node"])
        .groupBy(*graph_keys, "node")
        .agg(
            F.min(F.when(F.col("forward"), F.col("label"))).alias("ancestor"),
            F.min(F.when(~F.col("forward"), F.col("label"))).alias("descendant"),
        )
    )
