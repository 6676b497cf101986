"""Merkle trees of any size, stored as logs of their nodes in postorder.

On each level with multiple nodes, every group of ``arity`` consecutive nodes gets a parent; the last may be smaller.
A parent's digest is the SHA-256 of its children's hex digests. Postorder is the order in which a single pass over
the leaves completes the nodes, so a builder is append-only and buffers one incomplete sibling group per level.

A node's position is computed from the sizes of the subtrees to its left. Builders whose blocks of leaves are
aligned to a power of the arity can therefore run in parallel without coordination. The roots of their
blocks are the input to the next *tier* of builders. The same formula locates a node's siblings, so
the log needs no pointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cadastre.operators.skew import MAY_MATCH, with_bloom_filter_flag
from cadastre.sinks import filesystem
from cadastre.sinks.scratch import materialize

# A node is identified by its ``index`` within its ``level``, in a ``tree`` of ``size`` leaves. Leaves are at level 0.
NODE_SCHEMA = (
    "tree string, size bigint, position bigint, level int, index bigint, digest string"
)

# A Merkle proof path: the concatenated digests of the left and of the right siblings at each level from a node up.
PATH_TYPE = "array<struct<before: string, after: string>>"

BLOCK_KEYS = ["tree", "block"]


@dataclass(frozen=True)
class Shape:
    """The tree ``arity`` and the number of levels per builder. The latter does not affect the resulting trees."""

    arity: int = 3
    builder_levels: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.builder_levels < 1:
            raise ValueError(
                "a parent needs room for two children, and a builder for one level"
            )

    def height(self, size: int) -> int:
        """Return the root level of a tree with ``size`` leaves."""
        height = 0
        while self.arity**height < size:
            height += 1
        return height

    def width(self, size: int, level: int) -> int:
        """Return the number of nodes at a level."""
        return -(-size // self.arity**level)

    def position(self, size: int, level: int, index: int) -> int:
        """Return a node's position in its tree's postorder log.

        The leaves before the node's last leaf form complete subtrees: each base-``arity`` digit of their count
        is the number of subtrees of that height. These are followed by the last leaf and its ancestors.
        """
        preceding_leaves = min((index + 1) * self.arity**level, size) - 1
        position, subtree_nodes = level, 1
        while preceding_leaves:
            preceding_leaves, num_subtrees = divmod(preceding_leaves, self.arity)
            position += num_subtrees * subtree_nodes
            subtree_nodes = subtree_nodes * self.arity + 1
        return position

    def levels(self, size: int, base_level: int) -> range:
        """Return the levels whose parent nodes are built by the tier starting at ``base_level``."""
        return range(
            base_level, min(base_level + self.builder_levels, self.height(size))
        )

    def completed(
        self, size: int, base_level: int, block: Iterable[tuple[int, str]]
    ) -> Iterator[tuple]:
        """Yield ``(position, level, index, digest)`` for each node that a block completes, in postorder.

        Args:
            block: the ``(index, digest)`` of each input node, ascending. Non-leaf inputs are already in the log.
        """
        buffers: dict[int, list[str]] = {
            level: [] for level in self.levels(size, base_level)
        }
        last_index = self.width(size, base_level) - 1
        for index, digest in block:
            position = self.position(size, base_level, index)
            is_last = index == last_index
            if base_level == 0:
                yield position, base_level, index, digest
            for level, children in buffers.items():
                children.append(digest)
                if len(children) < self.arity and not is_last:
                    break
                position = position + 1
                index = index // self.arity
                digest = _parent_digest(children)
                children.clear()
                yield position, level + 1, index, digest

    def siblings(
        self, size: int, level: int, index: int
    ) -> tuple[list[int], list[int]]:
        """Return the log positions of a node's left siblings and right siblings."""
        first = index - index % self.arity
        children = range(first, min(first + self.arity, self.width(size, level)))
        positions = [
            self.position(size, level, child) for child in children if child != index
        ]
        return positions[: index - first], positions[index - first :]


@dataclass(frozen=True)
class PostorderLog:
    """The persisted logs of any number of trees. ``floors`` holds one node table per tier."""

    floors: tuple[DataFrame, ...]
    shape: Shape

    @classmethod
    def build(cls, leaves: DataFrame, directory: str, shape: Shape) -> PostorderLog:
        """Write the logs to a new directory. Each task holds at most one block at a time, regardless of tree size.

        Args:
            leaves: the ``tree``, its ``size``, the zero-based ``index`` and the ``digest`` of each leaf; all non-null.
        """
        spark = leaves.sparkSession
        base_nodes = leaves
        base_level = 0
        while True:
            path = filesystem.join(directory, f"floor-{base_level:03d}")
            observation = Observation()
            nodes = _build_tier_nodes(base_nodes, shape, base_level)
            base_level += shape.builder_levels
            needs_parent = (F.col("level") == base_level) & (
                F.col("size") > shape.arity**base_level
            )
            nodes.observe(
                observation, F.count_if(needs_parent).alias("open")
            ).write.parquet(path)
            if not observation.get["open"]:
                return cls.open(spark, directory, shape)
            base_nodes = (
                spark.read.schema(NODE_SCHEMA).parquet(path).where(needs_parent)
            )

    @classmethod
    def open(cls, spark: SparkSession, directory: str, shape: Shape) -> PostorderLog:
        paths = (
            filesystem.join(directory, name)
            for name in filesystem.list_names(spark, directory)
        )
        return cls(
            tuple(spark.read.schema(NODE_SCHEMA).parquet(path) for path in paths), shape
        )

    def nodes(self) -> DataFrame:
        return reduce(DataFrame.union, self.floors)

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its ``size`` and root ``digest``. In a single-leaf tree, the leaf is the root."""
        covers_all_leaves = F.pow(F.lit(self.shape.arity), "level") >= F.col("size")
        return (
            self.nodes()
            .where((F.col("index") == 0) & covers_all_leaves)
            .select("tree", "size", "digest")
        )

    def with_paths(
        self, leaves: DataFrame, beyond: DataFrame | None = None
    ) -> DataFrame:
        """Add a Merkle proof ``path`` to each leaf.

        All leaves in a block share the upper part of their path. It is extracted once and sent to that
        block, so nodes near the root do not become hot keys and full paths are never shuffled.

        Args:
            leaves: a materialized DataFrame of distinct leaves, identified by ``tree``, ``size`` and ``index``.
            beyond: an optional ``path`` per ``tree`` that continues the proof above its root.
        """
        return self._with_paths(leaves, beyond, storey=0)

    def _with_paths(
        self, targets: DataFrame, beyond: DataFrame | None, storey: int
    ) -> DataFrame:
        shape = self.shape
        base_level = storey * self.shape.builder_levels
        targets = targets.withColumn("block", _block_index(shape, F.lit(0)))
        blocks = materialize(targets.select(*BLOCK_KEYS, "size").distinct())

        level_offset = F.col("level") - base_level
        nodes = reduce(DataFrame.union, self.floors[max(storey - 1, 0) : storey + 1])
        nodes = nodes.where(
            F.col("level").between(base_level, base_level + shape.builder_levels - 1)
        )
        nodes = nodes.select(
            "tree",
            _block_index(shape, level_offset).alias("block"),
            "position",
            "digest",
        )
        null_path = F.lit(None).cast(PATH_TYPE).alias("path")
        proof_inputs = (
            with_bloom_filter_flag(nodes, blocks, BLOCK_KEYS)
            .where(MAY_MATCH)
            .select(*nodes.columns, null_path)
        )
        if storey + 1 < len(self.floors):
            upper_paths = self._with_paths(
                blocks.withColumnRenamed("block", "index"), beyond, storey + 1
            )
            upper_paths = upper_paths.withColumnRenamed("index", "block")
            proof_inputs = proof_inputs.unionByName(
                upper_paths.drop("size"), allowMissingColumns=True
            )
        elif beyond is not None:
            proof_inputs = proof_inputs.unionByName(
                blocks.drop("size").join(beyond, "tree"), allowMissingColumns=True
            )

        schema = targets.drop("block").select("*", null_path).schema
        arrow_schema = to_arrow_schema(schema)

        def add_paths(block_targets: pa.Table, block_inputs: pa.Table) -> pa.Table:
            if not block_targets.num_rows:
                return arrow_schema.empty_table()
            return block_targets.drop_columns("block").append_column(
                "path",
                _build_proof_paths(block_targets, block_inputs, shape, base_level),
            )

        return (
            targets.groupBy(*BLOCK_KEYS)
            .cogroup(proof_inputs.groupBy(*BLOCK_KEYS))
            .applyInArrow(add_paths, schema)
        )


def _parent_digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _block_index(shape: Shape, level_offset: Column) -> Column:
    """Return the index of the block containing a node ``level_offset`` levels above its tier's base level."""
    widths = [shape.arity**levels for levels in range(shape.builder_levels, 0, -1)]
    return F.call_function("div", F.col("index"), F.get(F.lit(widths), level_offset))


def _build_tier_nodes(
    base_nodes: DataFrame, shape: Shape, base_level: int
) -> DataFrame:
    """Build the nodes of one tier, processing each block of base nodes independently."""
    fields = list(to_arrow_schema(StructType.fromDDL(NODE_SCHEMA)))

    def build_block(block: pa.Table) -> pa.Table:
        tree = block["tree"][0].as_py()
        size = block["size"][0].as_py()
        input_nodes = sorted(
            zip(block["index"].to_pylist(), block["digest"].to_pylist())
        )
        nodes = [
            (tree, size, *node)
            for node in shape.completed(size, base_level, input_nodes)
        ]
        return pa.Table.from_struct_array(pa.array(nodes, pa.struct(fields)))

    blocks = base_nodes.select(
        "tree", "size", "index", "digest", _block_index(shape, F.lit(0)).alias("block")
    )
    return blocks.groupBy(*BLOCK_KEYS).applyInArrow(build_block, NODE_SCHEMA)


def _build_proof_paths(
    targets: pa.Table, proof_inputs: pa.Table, shape: Shape, base_level: int
) -> pa.ListArray:
    """Build the proof paths of a block's target nodes from its log segment and the path of its root."""
    size = targets["size"][0].as_py()
    indexes = targets["index"].to_numpy()
    digest_by_position = dict(
        zip(proof_inputs["position"].to_pylist(), proof_inputs["digest"].to_pylist())
    )
    upper_steps = [
        tuple(step.values())
        for path in proof_inputs["path"].drop_null().to_pylist()
        for step in path
    ]
    levels = shape.levels(size, base_level)

    # Build each distinct proof step once, then assemble the paths by step index.
    steps = list(upper_steps)
    step_indexes = np.empty((len(indexes), len(levels) + len(upper_steps)), np.int64)
    step_indexes[:, len(levels) :] = np.arange(len(upper_steps))
    for level in levels:
        ancestors, inverse = np.unique(
            indexes // shape.arity ** (level - base_level), return_inverse=True
        )
        step_indexes[:, level - base_level] = len(steps) + inverse
        for ancestor in ancestors.tolist():
            siblings = shape.siblings(size, level, ancestor)
            steps.append(
                tuple(
                    "".join(digest_by_position[position] for position in side)
                    for side in siblings
                )
            )
    path_steps = pa.array(steps, proof_inputs["path"].type.value_type).take(
        step_indexes.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(len(indexes) + 1) * step_indexes.shape[1], path_steps
    )
