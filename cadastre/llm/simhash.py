"""Near-duplicate document detection with SimHash.

Words are split on ASCII whitespace and ASCII letters are lowercased. Every sequence of ``shingle_words``
consecutive words, joined by spaces, is hashed with XXH64; a shorter text is one shingle. A fingerprint
bit is set if it is set in more than half of the hashes, so a tie gives 0. Documents are linked if the
Hamming distance between their fingerprints is at most ``max_distance``, and the connected components
form the groups. See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).

A text that is null or has no words gets fingerprint 0 and is matched like any other.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadastre.llm.batches import make_value_udf
from cadastre.llm.documents import (
    DOC,
    doc_key,
    pack_rows,
    unpack_rows,
    exclude_documents,
)
from cadastre.llm.expressions import encode_utf8
from cadastre.llm.trie_join import FINGERPRINT_BITS, find_hamming_pairs
from cadastre.operators.graphs import connected_components
from cadastre.operators.skew import join_aggregate, bloom_filter_join
from cadastre.sinks.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a bigint."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_value_udf(
        lambda: partial(_compute_fingerprint, shingle_words=shingle_words), "bigint"
    )(encode_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the earliest id in its group).

    Other columns are ignored. See :mod:`cadastre.llm.documents` for null ids and duplicate rows.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select(
        "doc.doc_id", "fingerprint", F.col("earliest.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the earliest document in each group, unchanged. If it has several rows, keep an arbitrary one."""
    duplicates = materialize(
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy(DOC, (F.col(DOC) == F.col("earliest")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    canonical_copies = bloom_filter_join(
        pack_rows(docs), duplicates.filter("stays"), [DOC], "left_semi"
    )
    deduplicated = canonical_copies.withColumn(
        "copy", F.row_number().over(Window.partitionBy(DOC).orderBy(DOC))
    ).filter("copy = 1")
    return exclude_documents(docs, duplicates).union(unpack_rows(deduplicated))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``, with the ``earliest`` document in its group.

    Identical fingerprints collapse to one trie leaf and one graph node, however many documents share them.
    """
    fingerprints = materialize(
        docs.select(doc_key(), fingerprint("text", shingle_words).alias("fingerprint"))
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(DOC).alias("earliest"))
    )
    components = connected_components(
        find_hamming_pairs(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = nodes.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    groups = members.groupBy("component").agg(F.min("earliest").alias("earliest"))
    return fingerprints.join(
        join_aggregate(members.drop("earliest"), groups, ["component"]), "fingerprint"
    ).drop("component")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
