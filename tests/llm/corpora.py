"""Small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.support import collect_tuples

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "row",
        "start",
        "end",
        "count",
        "words",
        "spans",
        "unit",
        "term",
        "node",
        "group",
        "value",
        "path",
    ),
    *(
        "may_match",
        "guess",
        "coded",
        "digest",
        "phrase",
        "owner",
        "fingerprint",
        "rest",
        "size",
        "odd.name",
    ),
)


def generate_words(seed, count, vocabulary=5000):
    """Generate seeded random words. The default vocabulary is large enough to avoid accidental duplicate passages."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def join_into_lines(words, words_per_line):
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


SHARED_TEXT = join_into_lines(generate_words("shared", 120), 30)
EDGE_CASE_ROWS = [
    (None, None),
    (None, SHARED_TEXT),
    (-5, ""),
    (901, None),
    (902, " \t\r\n\x0b\x0c"),
    (903, SHARED_TEXT),
    (903, SHARED_TEXT),
    (903, "One ID, another text: ÉCOLE İ 😀 漢字 \x00\x1c\x85 end\r\n"),
    (2**63 - 1, join_into_lines(generate_words("long", 30_000), 10_000)),
]


def make_corpus(spark, rows, **extra_columns):
    """Create a DataFrame from (doc_id, text) rows, adding ``extra_columns`` and ``CONFLICTING_COLUMNS``."""
    arrays = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(arrays)).repartition(3)
    )


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(result):
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged in the Arrow table."""
    assert set(collect_tuples(result, *CONFLICTING_COLUMNS)) == {CONFLICTING_COLUMNS}


def rank(doc):
    """Return a document's sort key: ID (nulls first), then the signed hash of the text."""
    doc_id, text = doc
    text_hash = 42 if text is None else xxh64_intdigest(text.encode(), 42)
    return doc_id is not None, doc_id, (text_hash ^ 2**63) - 2**63


def fetch_sql_rows(data_dir, query, **tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()
