"""A Merkle manifest of a corpus: one root hash covering every row, with a short inclusion proof per row.

A row's *leaf* is the SHA-256 of its ``FIELDS``. Each source has a tree over its leaves, sorted by id, and
the root of that tree is its *subroot*. A top tree over the subroots, sorted bytewise by source, produces
the *root*. Given a trusted root, a single row can be verified from its proof alone. All digests are hexadecimal,
and the trees are stored as postorder logs (:mod:`cadastre.llm.postorder_log`).

Null is a regular value, distinct from the empty string; null ids and sources sort first. Every row gets its own
leaf, including duplicates, and leaves with equal ids are sorted by digest. Other columns are ignored. An empty
corpus has no root and no proofs. Texts are hashed in full on the map side and are never shuffled.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm.postorder_log import PostorderLog, Shape
from cadastre.operators.skew import OrderedGroups, join_aggregate
from cadastre.sinks import filesystem, scratch
from cadastre.sinks.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

SUMMARY_FILE = "manifest.json"
LEAVES = "leaves"
SOURCE_LOGS = "source_logs"
SUBROOTS = "subroots"
TOP_LOG = "top_log"


def leaf_digest(**overrides: Column) -> Column:
    """Compute a row's leaf hash, optionally overriding field values.

    To keep the encoding unambiguous, each field is written as ``<UTF-8 byte length>:<value>``, or ``-`` if null.
    """

    def encode_field(name: str) -> Column:
        value = overrides.get(name, F.col(name)).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    return F.sha2(F.concat(*map(encode_field, FIELDS)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its proof. It matches the manifest root only if both are valid."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Compute the SHA-256 of a proof's sibling hashes, ordered from leaf to root and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


@dataclass(frozen=True)
class MerkleManifest:
    """A persisted Merkle manifest.

    Attributes:
        leaves: each row's ``doc_id``, ``source``, ``leaf`` and ``note``, with its position in its source's tree.
        subroots: the ``digest`` of each ``source_tree``, with its position in the top tree.
    """

    root: str | None
    leaves: DataFrame
    source_logs: PostorderLog
    subroots: DataFrame
    top_log: PostorderLog

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        shape: Shape = Shape(),
        note: Column | None = None,
    ) -> MerkleManifest:
        """Build the manifest of a corpus and write it atomically to a new folder.

        Args:
            note: a small metadata value stored with each leaf, such as the row's input file. Not covered by the root.
        """
        spark = docs.sparkSession
        note = F.lit(None).cast("string") if note is None else note
        # Prefix non-null sources with "+" so that the null source gets its own tree name and sorts first.
        tree = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("tree")
        hashed = docs.select(
            tree, "doc_id", "source", leaf_digest().alias("leaf"), note.alias("note")
        )

        with filesystem.publishing(spark, folder) as staging_path:
            path = partial(filesystem.join, staging_path)
            leaves = _write_indexed_leaves(hashed, ["doc_id", "leaf"], path(LEAVES))
            roots = PostorderLog.build(
                leaves.withColumnRenamed("leaf", "digest"), path(SOURCE_LOGS), shape
            ).roots()
            top_leaves = roots.select(
                F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest"
            )
            subroots = _write_indexed_leaves(
                top_leaves, ["source_tree"], path(SUBROOTS)
            )
            root = PostorderLog.build(subroots, path(TOP_LOG), shape).roots().first()
            summary = {
                "root": root and root.digest,
                "fields": FIELDS,
                "shape": asdict(shape),
            }
            filesystem.write_text(
                spark, path(SUMMARY_FILE), json.dumps(summary, indent=2)
            )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> MerkleManifest:
        path = partial(filesystem.join, folder)
        summary = json.loads(filesystem.read_text(spark, path(SUMMARY_FILE)))
        shape = Shape(**summary["shape"])
        return cls(
            summary["root"],
            spark.read.parquet(path(LEAVES)),
            PostorderLog.open(spark, path(SOURCE_LOGS), shape),
            spark.read.parquet(path(SUBROOTS)),
            PostorderLog.open(spark, path(TOP_LOG), shape),
        )

    def proofs(self, condition: Column | None = None) -> DataFrame:
        """Return each leaf with its ``subroot``, ``root`` and ``proof``, optionally filtered by ``condition``."""
        leaves = self.leaves if condition is None else self.leaves.filter(condition)
        tree_key = F.col("source_tree").alias("tree")
        top_paths = self.top_log.with_paths(self.subroots).select(tree_key, "path")
        joined = join_aggregate(
            leaves,
            self.subroots.select(tree_key, F.col("digest").alias("subroot")),
            ["tree"],
            "left",
        )
        return self.source_logs.with_paths(joined, beyond=top_paths).select(
            "doc_id",
            "source",
            "note",
            "leaf",
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            F.col("path").alias("proof"),
        )


def verify_received(
    docs: DataFrame, folder: str | None = None, shape: Shape = Shape()
) -> DataFrame:
    """Build a manifest from the original rows and verify each row's ``received_text`` against it.

    Returns every row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof_sha256``. ``folded_root`` is recomputed
    from the proof and the leaf hash with the received text, and ``verified`` is true if it matches the root.
    """
    folder = folder or scratch.new_scratch_path(docs.sparkSession, "manifest")
    proofs = MerkleManifest.build(
        docs, folder, shape, note=leaf_digest(text=F.col("received_text"))
    ).proofs()
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        compute_root_from_proof(F.col("note"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _write_indexed_leaves(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write each leaf with its tree's ``size`` and its ``index`` in that tree. Large trees span multiple tasks."""
    # The unique id is a tiebreaker that lets range partitioning split even long runs of identical leaves.
    materialized = materialize(
        leaves.withColumn("serial", F.monotonically_increasing_id())
    )
    ranked = OrderedGroups(["tree"], [*order, "serial"]).scan(
        materialized, totals={"rank": F.lit(1)}
    )
    with_sizes = join_aggregate(
        ranked, materialized.groupBy("tree").agg(F.count("*").alias("size")), ["tree"]
    )
    with_sizes.select(
        *leaves.columns, "size", (F.col("rank") - 1).alias("index")
    ).write.parquet(path)
    return leaves.sparkSession.read.parquet(path)
