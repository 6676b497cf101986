"""Test the Merkle manifest against reference trees built level by level in pure Python."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadastre.llm import queries
from cadastre.llm.merkle_manifest import (
    FIELDS,
    MerkleManifest,
    compute_root_from_proof,
    leaf_digest,
    verify_received,
)
from cadastre.llm.postorder_log import Shape
from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import assert_rows, stored_rows, collect_tuples

SCHEMA = pa.schema(
    {
        name: pa.int64() if name in ("doc_id", "n_chars") else pa.string()
        for name in FIELDS
    }
)


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row):
    return sha256(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def levels(leaves, arity):
    tree = [leaves]
    while len(tree[-1]) > 1:
        tree.append(
            [
                sha256(*tree[-1][start : start + arity])
                for start in range(0, len(tree[-1]), arity)
            ]
        )
    return tree


def path(tree, index, arity):
    proof = []
    for level in tree[:-1]:
        group_start = index - index % arity
        proof.append(
            (
                "".join(level[group_start:index]),
                "".join(level[index + 1 : group_start + arity]),
            )
        )
        index //= arity
    return proof


def postorder(tree, arity, level=None, index=0):
    """Return (level, index, digest) for every node in postorder."""
    level = len(tree) - 1 if level is None else level
    children = (
        range(index * arity, min((index + 1) * arity, len(tree[level - 1])))
        if level
        else ()
    )
    descendants = [
        node for child in children for node in postorder(tree, arity, level - 1, child)
    ]
    return [*descendants, (level, index, tree[level][index])]


def expected_verification_rows(rows, arity=3):
    """Yield the expected output of ``verify_received``. Rows without ``received_text`` are treated as unmodified."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"], leaf_hash(row))
    ):
        rows_by_source[row["source"]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    source_trees = [
        levels([leaf_hash(row) for row in rows_by_source[source]], arity)
        for source in sources
    ]
    top_tree = levels([tree[-1][0] for tree in source_trees], arity)
    for source_index, (source, tree) in enumerate(zip(sources, source_trees)):
        for leaf_index, row in enumerate(rows_by_source[source]):
            proof = path(tree, leaf_index, arity) + path(top_tree, source_index, arity)
            digest = leaf_hash(row | {"text": row.get("received_text", row["text"])})
            for left, right in proof:
                digest = sha256(left, digest, right)
            proof_digest = sha256(*(left + right for left, right in proof))
            yield row["doc_id"], tree[0][leaf_index], tree[-1][0], top_tree[-1][
                0
            ], proof_digest, digest, digest == top_tree[-1][0]


def documents(source_sizes):
    """Generate the given number of synthetic rows per source, with unique IDs in random order."""
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    doc_ids = random.Random(1).sample(range(-500, 500), len(sources))
    return [
        dict(zip(FIELDS, (doc_id, source, "en", 5, f"é\n{doc_id}")))
        for doc_id, source in zip(doc_ids, sources)
    ]


def make_documents_df(spark, rows, schema=SCHEMA):
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)
    return with_conflicting_columns(docs).withColumns(
        {name: F.lit(name) for name in ("tree", "index", "leaf", "note", "root")}
    )


@given(st.integers(1, 200), st.integers(2, 5))
def test_positions_match_postorder_traversal(size, arity):
    nodes = postorder(levels([str(i) for i in range(size)], arity), arity)
    assert [
        Shape(arity).position(size, level, index) for level, index, _ in nodes
    ] == list(range(len(nodes)))


@pytest.mark.parametrize("shape", [Shape(3, 2), Shape(2, 3)])
def test_multi_tier_trees_with_edge_case_and_tampered_rows(spark, tmp_path, shape):
    # In UTF-8 the last source sorts after the one before it; in UTF-16 it would not.
    source_sizes = {
        None: 4,
        "": 1,
        "a": 9,
        "b": 10,
        "hot": 83,
        "c": 8,
        "d": 2,
        "e": 27,
        "f": 3,
        "～": 1,
        "😀": 1,
    }
    rows = documents(source_sizes) + [
        dict.fromkeys(FIELDS) | {"doc_id": doc_id, "text": text}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [rows[-1] | {"lang": ""}, rows[-1] | {"lang": "-"}]
    rows = [
        row | {"received_text": "" if (row["doc_id"] or 0) % 5 == 1 else row["text"]}
        for row in rows
    ]
    docs = make_documents_df(
        spark, rows, SCHEMA.append(pa.field("received_text", pa.string()))
    )
    expected = list(expected_verification_rows(rows, shape.arity))

    assert {row[-1] for row in expected} == {True, False}
    assert_rows(verify_received(docs, str(tmp_path / "manifest"), shape), expected)

    hot_rows = sorted(
        (row for row in rows if row["source"] == "hot"), key=lambda row: row["doc_id"]
    )
    log_df = (
        MerkleManifest.open(spark, str(tmp_path / "manifest"))
        .source_logs.nodes()
        .filter("tree = '+hot'")
    )
    expected_nodes = postorder(
        levels([leaf_hash(row) for row in hot_rows], shape.arity), shape.arity
    )
    assert_rows(
        log_df,
        [(position, *node) for position, node in enumerate(expected_nodes)],
        "position",
        "level",
        "index",
        "digest",
    )
    for file in tmp_path.glob("manifest/source_logs/*/*.parquet"):
        sort_keys = collect_tuples(pq.read_table(file), "tree", "position")
        assert sort_keys == sorted(sort_keys)


def test_verifies_row_using_only_proof_and_root(spark, tmp_path):
    rows = documents({"a": 30, "b": 2})
    MerkleManifest.build(
        make_documents_df(spark, rows),
        str(tmp_path / "manifest"),
        Shape(builder_levels=2),
    )
    manifest = MerkleManifest.open(spark, str(tmp_path / "manifest"))
    proof_df = manifest.proofs(F.col("doc_id") == rows[7]["doc_id"]).select(
        "doc_id", "proof"
    )

    received_df = make_documents_df(spark, [rows[7], rows[7] | {"lang": "de"}]).join(
        proof_df, "doc_id"
    )
    is_valid = compute_root_from_proof(leaf_digest(), F.col("proof")) == manifest.root
    assert_rows(received_df.select("lang", is_valid), [("en", True), ("de", False)])


@pytest.mark.parametrize("size", [0, 1])
def test_root_is_none_when_empty_and_leaf_hash_for_single_row(spark, tmp_path, size):
    rows = documents({"a": size})
    manifest = MerkleManifest.build(
        make_documents_df(spark, rows), str(tmp_path / "manifest")
    )

    assert manifest.root == (leaf_hash(rows[0]) if rows else None)
    assert (
        collect_tuples(manifest.proofs(), "leaf", "subroot", "proof")
        == [(manifest.root, manifest.root, [])] * size
    )


def test_query_matches_brute_force(spark, estate):
    proofs_df = queries.document_proofs(spark, estate).withColumn(
        "folded", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    expected = [
        (*row[:4], row[5])
        for row in expected_verification_rows(stored_rows(estate, "documents"))
    ]
    assert_rows(proofs_df, expected, "doc_id", "leaf", "subroot", "root", "folded")
