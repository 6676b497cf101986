"""Byte-level BPE encoding and decoding of a corpus, without any shuffle.

Text is pre-tokenized with a regex, and each piece is encoded by a
:class:`~cadastre.llm.transducer.MergeTransducer`. There are no special tokens: their literal strings are
encoded as ordinary text. Rows are processed independently, including duplicates, and an output column
replaces any input column of the same name. Empty input produces an empty result.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.llm.batches import make_block_udf
from cadastre.llm.documents import pack_rows, unpack_rows
from cadastre.llm.expressions import encode_utf8
from cadastre.llm.transducer import MergeTransducer, StreamingDecoder

# The pre-tokenization pattern used with the public rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

# Letters and numbers added after Unicode 16.0, the version whose character classes tiktoken uses for splitting.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Placeholder for those characters during splitting. It is permanently unassigned, matching their status in 16.0.
NONCHARACTER = "\uffff"

# Number of token ids passed to the decoder at a time.
DECODE_CHUNK_SIZE = 4096

Coder = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, defined by its token ``ranks`` (also the token ids) and its split ``pattern``."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError("a split pattern must not have capturing groups")

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a file with one base64 token and its rank per line, by default from the ``TOKENIZER_DIR`` directory."""
        rank_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        entries = (
            line.rpartition(b" ") for line in rank_file.read_bytes().splitlines()
        )
        ranks = {
            b64decode(token): int(rank)
            for token, _, rank in entries
            if token.strip(b"=")
        }
        return cls(ranks, pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each row's ``text`` into token ``ids``. Null or empty text produces an empty array."""
        vocab = self._share(docs)
        return docs.withColumn(
            "ids",
            make_block_udf(lambda: _build_encoder(**vocab.value), "array<int>")(
                encode_utf8("text")
            ),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's ``ids`` into ``decoded``. A null array is treated as empty, and a null id as unknown."""
        vocab = self._share(df)
        return df.withColumn(
            "decoded",
            make_block_udf(lambda: _build_decoder(vocab.value["ranks"]), "string")(
                F.col("ids")
            ),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` in a single UDF, so the ids cross the Python boundary only once."""
        vocab = self._share(docs)

        def build_coder() -> Coder:
            encode = _build_encoder(**vocab.value)
            decode = _build_decoder(vocab.value["ranks"])
            return lambda texts: pa.StructArray.from_arrays(
                [ids := encode(texts), decode(ids)], ["ids", "decoded"]
            )

        packed = pack_rows(docs).withColumn(
            "coded",
            make_block_udf(build_coder, "ids array<int>, decoded string")(
                encode_utf8("row.text")
            ),
        )
        return unpack_rows(
            packed, {"ids": F.col("coded.ids"), "decoded": F.col("coded.decoded")}
        )

    def _share(self, df: DataFrame) -> Broadcast:
        return df.sparkSession.sparkContext.broadcast(
            {"ranks": dict(self.ranks), "pattern": self.pattern}
        )


def _build_encoder(ranks: Mapping[bytes, int], pattern: str) -> Coder:
    transducer = MergeTransducer(ranks)
    splitter = regex.compile(pattern)
    newer_ranges = re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_UNICODE_RANGES
    )
    newer_char_re = re.compile(f"[{newer_ranges}]")
    prefilter_re = re.compile(f"[{newer_ranges[0]}-{newer_ranges[-1]}]")

    def pretokenize(text: str) -> list[str]:
        if (
            not text.isascii()
            and prefilter_re.search(text)
            and newer_char_re.search(text)
        ):
            return [
                text[slice(*match.span())]
                for match in splitter.finditer(newer_char_re.sub(NONCHARACTER, text))
            ]
        return splitter.findall(text, concurrent=False)

    def encode(texts: pa.Array) -> pa.Array:
        pieces, offsets = [], [0]
        for text in texts.to_pylist():
            pieces += pretokenize(text.decode(errors="replace"))
            offsets.append(len(pieces))
        ids = transducer.encode(pa.array(pieces, pa.binary()))
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    return encode


def _build_decoder(ranks: Mapping[bytes, int]) -> Coder:
    decoder = StreamingDecoder(ranks)

    def decode_ids(ids: np.ndarray) -> str:
        parts = [
            decoder.feed(ids[start : start + DECODE_CHUNK_SIZE])
            for start in range(0, len(ids), DECODE_CHUNK_SIZE)
        ]
        return "".join(parts) + decoder.finish()

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        return pa.array(
            [decode_ids(ids[start:end]) for start, end in pairwise(offsets)],
            pa.string(),
        )

    return decode
