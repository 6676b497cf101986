"""Compare the BPE transducer with tiktoken and verify lossless round trips."""

import os
import random
import sys
import unicodedata
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cadastre.llm import queries
from cadastre.llm.byte_bpe import ByteBpe
from cadastre.llm.transducer import SINGLE_BYTES, MergeTransducer, StreamingDecoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
)
from tests.support import assert_rows, stored_rows, collect_tuples

WHOLE_TEXT_PATTERN = r"[\s\S]+"


def make_tiktoken_encoding(ranks, pattern):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_transducer(transducer, texts):
    return transducer.encode(pa.array(texts, pa.binary())).to_pylist()


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    texts=st.lists(st.text("abc", max_size=30)),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    transducer = MergeTransducer(ranks, max_transitions=20)
    reference = make_tiktoken_encoding(ranks, WHOLE_TEXT_PATTERN)
    # Including every suffix often yields enough texts to exercise batched encoding.
    texts = [text[start:] for text in texts for start in range(len(text) + 1)]
    assert encode_with_transducer(transducer, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize(
    "rank_file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_lookahead_is_bounded_for_long_inputs(rank_file):
    ranks = ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], rank_file)).ranks
    transducer = MergeTransducer(ranks)
    reference = make_tiktoken_encoding(ranks, WHOLE_TEXT_PATTERN)
    for text in (
        "a" * 5001,
        "-" * 5001,
        "ab" * 3000,
        "".join(random.Random(1).choices("etaoinshr漢é", k=5000)),
    ):
        assert encode_with_transducer(transducer, [text]) == [
            reference.encode_ordinary(text)
        ]
    assert transducer.longest_lookahead() <= 3 * max(map(len, ranks))


def test_streaming_decoder_buffers_incomplete_characters(bpe):
    decoder = StreamingDecoder(bpe.ranks)
    ids = [bpe.ranks[bytes([byte])] for byte in "a😀".encode()]
    assert [decoder.feed([token_id]) for token_id in ids] == ["a", "", "", "", "😀"]
    assert (decoder.feed(ids[:3]), decoder.finish(), decoder.feed(ids)) == (
        "a",
        "�",
        "a😀",
    )


def test_round_trip_handles_edge_cases_and_unicode_categories(spark, bpe):
    assigned = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    sample = (
        assigned[:400]
        + assigned[400::50]
        + [char for char in assigned if unicodedata.category(char)[0] in "ZC"]
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, "".join(f"a{char}1 {char}{char}  " for char in sample)),
        (2, "<|endoftext|> it's  \n\n I'LL"),
    ]
    docs_df = make_corpus(spark, rows, ids=["stale"] * len(rows))
    reference = make_tiktoken_encoding(bpe.ranks, bpe.pattern)

    for result in (
        bpe.round_trip(docs_df).toArrow(),
        bpe.decode(bpe.encode(docs_df)).toArrow(),
    ):
        assert_rows(
            result, [(*row, row[1] or "") for row in rows], "doc_id", "text", "decoded"
        )
        assert all(
            ids == reference.encode_ordinary(text or "")
            for text, ids in collect_tuples(result, "text", "ids")
        )
        assert_conflicting_columns_preserved(result)


def test_code_point_classification_matches_tiktoken(spark, bpe):
    characters = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) != "Cs"
    ]
    rows = [
        (start, "'s".join(characters[start : start + 2**14 + 1]))
        for start in range(0, len(characters), 2**14)
    ]
    encoded_df = bpe.encode(make_corpus(spark, rows))
    reference_encode = make_tiktoken_encoding(bpe.ranks, bpe.pattern).encode_ordinary
    assert not [
        start
        for start, text, ids in collect_tuples(encoded_df, "doc_id", "text", "ids")
        if ids != reference_encode(text)
    ]


def test_handles_invalid_token_ids_and_empty_input(spark, bpe):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([bpe.ranks[b"a"], None, -1, 10**6],)], "ids array<int>"
    )
    assert_rows(bpe.decode(ids_df), [("",), ("",), ("a" + 3 * "�",)], "decoded")
    assert bpe.round_trip(make_corpus(spark, [])).isEmpty()


def test_query_matches_tiktoken(spark, estate, bpe):
    encode = make_tiktoken_encoding(bpe.ranks, bpe.pattern).encode_ordinary

    def summarize_encoding(text):
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, encode(text))), text)
        )
        return len(encode(text)), *digests

    expected = [
        (row["doc_id"], *summarize_encoding(row["text"] or ""))
        for row in stored_rows(estate, "documents")
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, estate), expected)
