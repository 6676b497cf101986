"""The input contract and document helpers shared by the corpus operators.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Unless an operator says otherwise:

- A *document* is identified by its id and text. Rows that duplicate both are one document, and each of
  them gets that document's result. Rows that share only the id are separate documents.
- Documents are ordered (*earlier* or *later*) by id. Null ids sort first, and a hash of the text breaks ties.
- Other columns pass through unchanged, except that an output column replaces one of the same name.
- An empty corpus produces an empty result with the usual schema.
- Texts are processed whole. The only limit is that a single text must fit in a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.operators.skew import bloom_filter_join

DOC = "doc"


def doc_key() -> Column:
    """Build the non-null ``doc`` key column, which identifies and orders documents."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(DOC)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each input row into a ``row`` struct keyed by ``doc``, to avoid name clashes with intermediate columns."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def unpack_rows(
    packed: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the rows packed by :func:`pack_rows` and add the result columns."""
    row = F.col("row")
    for name, value in (result_columns or {}).items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to all documents, computed from their text and from annotations on a small subset of them.

    Args:
        annotations: a materialized DataFrame with at most one row per ``doc``. Its columns are null for
            unmatched documents, whose texts are not shuffled.
        build_columns: returns the new columns, given the text column.
    """
    return unpack_rows(
        bloom_filter_join(pack_rows(docs), annotations, [DOC], "left"),
        build_columns(F.col("row.text")),
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``doc`` is not in the materialized DataFrame ``excluded_keys``."""
    return unpack_rows(
        bloom_filter_join(pack_rows(docs), excluded_keys, [DOC], "left_anti")
    )
