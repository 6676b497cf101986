"""Generate fill-in-the-middle (FIM) examples using a secondary sort.

Each text is split at two unit boundaries into prefix, middle and suffix, and the middle is moved to the end
so that a model learns to infill it from both sides (Bavarian et al., 2022). A sentinel precedes each part:

- form ``psm``: prefix, suffix, middle;
- form ``spm``: suffix, prefix, middle;
- form ``plain``: the original text, without sentinels.

Parts are shuffled as *chunks* of a bounded number of units, keyed by document and output position.
Chunks are partitioned by document and sorted within partitions (the DataFrame equivalent of
``repartitionAndSortWithinPartitions``), then hashed incrementally. To restore a text, the stream is
split on its sentinels, rekeyed by source position and sorted again, without a second shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.text import empty_if_null
from cadastre.llm.documents import DOC, pack_rows, unpack_rows
from cadastre.llm.expressions import slice_array

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Lossless tokenization patterns. A line includes its LF, and a word includes its trailing whitespace.
UNIT_PATTERNS = {
    "line": r"[^\n]++\n?+|\n",
    "word": r"\S++\s*+|\s++",
    "character": r"(?s).",
}

# In source order, each part's chunk positions are offset by a multiple of this value.
POSITIONS_PER_PART = 2**32

# The sort key includes the form because the same output can map to different source texts in different forms.
CHUNK_SORT_KEYS = (DOC, "form", "position")


@dataclass(frozen=True)
class FimConfig:
    """Configuration for splitting and reordering documents.

    Attributes:
        seed: combined with the document id to determine the split points and form.
        percent: percentage of documents to transform.
        spm_percent: percentage of transformed documents that use the suffix-first form.
        unit: a key of ``UNIT_PATTERNS``; texts are split only at unit boundaries.
        sentinels: tokens that mark the start of the prefix, middle and suffix.
        piece_units: maximum number of units per chunk. Does not affect the result.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    unit: str = "line"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    piece_units: int = 256

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS or self.piece_units < 1:
            raise ValueError(
                f"a piece needs at least one unit, which is one of: {', '.join(UNIT_PATTERNS)}"
            )
        for (index, sentinel), (other_index, other) in product(
            enumerate(self.sentinels), repeat=2
        ):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if (
                overlaps
                or "\n" in sentinel
                or (sentinel in other and index != other_index)
            ):
                raise ValueError(
                    "sentinels that overlap or hold a line break could not be found again"
                )


def transform(docs: DataFrame, rules: FimConfig = FimConfig()) -> DataFrame:
    """Apply the FIM transformation to each row's ``text`` and add ``form`` and ``output_sha256``.

    ``n_units`` is the number of units in the text. ``prefix_chars`` and ``middle_chars`` count code points and
    are null for the plain form. Texts that are empty or contain a sentinel always stay plain. Null texts
    and ids are treated as empty strings. Equal split points produce an empty middle. See
    :mod:`cadastre.llm.documents` for the handling of duplicate rows and other columns.
    """
    assembled = _assemble_chunks(_build_output_chunks(docs, rules), keep_text=True)
    return unpack_rows(
        assembled,
        {
            "text": F.col("text"),
            "form": F.col("form"),
            "output_sha256": F.col("sha256"),
        },
    )


def restore_documents(examples: DataFrame, rules: FimConfig = FimConfig()) -> DataFrame:
    """Restore each row's source ``text`` from its transformed ``text`` and ``form``, and add ``restored_sha256``.

    A null form is treated as plain. In the other forms, any text before the first sentinel is treated as prefix.
    """
    rows = pack_rows(examples).withColumns(
        {"units": _split_units("line"), "form": F.coalesce("row.form", F.lit(PLAIN))}
    )
    full_part = _build_part("", F.lit(0), F.size("units"))
    assembled = _assemble_chunks(
        _restore_source_order(
            _split_into_chunks(rows, F.array(full_part), rules), rules
        ),
        keep_text=True,
    )
    return unpack_rows(
        assembled, {"text": F.col("text"), "restored_sha256": F.col("sha256")}
    )


def round_trip(docs: DataFrame, rules: FimConfig = FimConfig()) -> DataFrame:
    """Return the result of :func:`transform` followed by :func:`restore_documents`, without ``text``.

    Neither the transformed nor the restored text is ever fully assembled in memory.
    """
    assembled = _assemble_chunks(
        _restore_source_order(_build_output_chunks(docs, rules), rules), keep_text=False
    )
    output_columns = {
        "form": F.col("form"),
        "output_sha256": F.col("output_sha256"),
        "restored_sha256": F.col("sha256"),
    }
    return unpack_rows(assembled, output_columns).drop("text")


def _split_units(unit: str) -> Column:
    return F.regexp_extract_all(
        empty_if_null("row.text"), F.lit(UNIT_PATTERNS[unit]), 0
    )


def _build_part(sentinel: str, start: Column, end: Column) -> Column:
    return F.struct(
        F.lit(sentinel).alias("sentinel"), start.alias("start"), end.alias("end")
    )


def _build_output_chunks(docs: DataFrame, rules: FimConfig) -> DataFrame:
    """Sample each document's split points and form from a hash of the seed and its id, then chunk it."""
    text = empty_if_null("row.text")
    unit_count = F.size("units")
    digest = F.sha2(
        F.concat(
            F.lit(f"{rules.seed}:"), empty_if_null(F.col("row.doc_id").cast("string"))
        ),
        256,
    )

    def sample_int(index: int, upper_bound: Column | int) -> Column:
        return (
            F.conv(F.substring("digest", 8 * index + 1, 8), 16, 10).cast("bigint")
            % upper_bound
        ).cast("int")

    def count_chars(start: Column, end: Column) -> Column:
        length = F.length(F.array_join(slice_array(F.col("units"), start, end), ""))
        return F.when(F.col("form") != PLAIN, length).cast("bigint")

    has_sentinel = F.greatest(
        *(text.contains(sentinel) for sentinel in rules.sentinels)
    )
    is_plain = (text == "") | has_sentinel | (sample_int(2, 100) >= rules.percent)
    form = (
        F.when(is_plain, PLAIN)
        .when(sample_int(3, 100) < rules.spm_percent, SPM)
        .otherwise(PSM)
    )
    split_points = sample_int(0, unit_count + 1), sample_int(1, unit_count + 1)

    bounds = F.lit(0), F.col("first_cut"), F.col("second_cut"), unit_count
    prefix, middle, suffix = map(_build_part, rules.sentinels, bounds, bounds[1:])
    row_with_stats = (
        F.col("row")
        .withField("n_units", unit_count.cast("bigint"))
        .withField("prefix_chars", count_chars(*bounds[0:2]))
        .withField("middle_chars", count_chars(*bounds[1:3]))
    )
    rows = (
        pack_rows(docs)
        .withColumns({"units": _split_units(rules.unit), "digest": digest})
        .withColumns(
            {
                "form": form,
                "first_cut": F.least(*split_points),
                "second_cut": F.greatest(*split_points),
            }
        )
        .withColumn("row", row_with_stats)
    )
    parts = (
        F.when(F.col("form") == PSM, F.array(prefix, suffix, middle))
        .when(F.col("form") == SPM, F.array(suffix, prefix, middle))
        .otherwise(F.array(_build_part("", F.lit(0), unit_count)))
    )
    return _split_into_chunks(rows, parts, rules)


def _split_into_chunks(rows: DataFrame, parts: Column, rules: FimConfig) -> DataFrame:
    """Split each part of a row's ``units`` into chunks (``doc``, ``position``, ``data``), partitioned by document.

    Every part yields at least one chunk. A terminator chunk with null data ends the document and holds its ``row``.
    The partition key is salted with the input partition id so that heavily duplicated rows do not skew one task.
    """

    def split_part(part: Column) -> Column:
        def build_chunk(start: Column, index: Column) -> Column:
            units = slice_array(
                F.col("units"), start, F.least(start + rules.piece_units, part["end"])
            )
            return F.concat_ws("", F.when(index == 0, part["sentinel"]), units)

        starts = F.sequence(
            part["start"],
            F.greatest(part["end"] - 1, part["start"]),
            F.lit(rules.piece_units),
        )
        return F.transform(starts, build_chunk)

    null_text = F.lit(None).cast("string")
    chunks = F.array_append(F.flatten(F.transform(parts, split_part)), null_text)
    return (
        rows.select(
            DOC,
            "form",
            F.col("row").withField("text", null_text).alias("row"),
            chunks.alias("pieces"),
        )
        .select(
            DOC, "form", "row", F.posexplode_outer("pieces").alias("position", "data")
        )
        .select(
            DOC,
            "form",
            F.when(F.isnull("data"), F.col("row")).alias("row"),
            F.col("position").cast("bigint"),
            F.col("data").cast("binary"),
        )
        .repartition(DOC, F.spark_partition_id())
    )


class _DigestStream:
    """Reads sorted chunks across batches and maintains a running ``digest`` of the current document."""

    def __init__(self) -> None:
        self.digest = hashlib.sha256()
        self._position: int | None = None

    def read(self, batch: pa.RecordBatch) -> Iterator[tuple[int, bytes | None, bool]]:
        """Yield each chunk's index, its data, and whether it is the first chunk of a document.

        Data chunks from duplicate rows are deduplicated, but every terminator chunk is yielded.
        """
        for index, (position, data) in enumerate(
            zip(batch["position"].to_pylist(), batch["data"].to_pylist())
        ):
            if data is None:
                self._position = None
                yield index, None, False
            elif position != self._position:
                if is_first := self._position is None:
                    self.digest = hashlib.sha256()
                self.digest.update(data)
                self._position = position
                yield index, data, is_first


def _assemble_chunks(chunks: DataFrame, keep_text: bool) -> DataFrame:
    """Return the terminator chunks with the ``sha256`` of each document's ordered data and, optionally, its ``text``."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, buffer = _DigestStream(), bytearray()
        for batch in batches:
            end_indexes, digests, texts = [], [], []
            for index, data, is_first in stream.read(batch):
                if is_first:
                    buffer.clear()
                if data is None:
                    end_indexes.append(index)
                    digests.append(stream.digest.hexdigest())
                    texts.append(buffer.decode())
                elif keep_text:
                    buffer += data
            yield _take_chunks(
                batch,
                end_indexes,
                sha256=pa.array(digests, pa.string()),
                text=pa.array(texts, pa.string()),
            )

    schema = (
        chunks.drop("position", "data")
        .schema.add("sha256", "string")
        .add("text", "string")
    )
    return chunks.sortWithinPartitions(*CHUNK_SORT_KEYS).mapInArrow(assemble, schema)


def _restore_source_order(chunks: DataFrame, rules: FimConfig) -> DataFrame:
    """Split output chunks on sentinels and rekey them by source position, using only the form as metadata.

    Terminator chunks get ``output_sha256``, the hash of the transformed text.
    """
    sentinels = [sentinel.encode() for sentinel in rules.sentinels]
    sentinel_pattern = re.compile(b"(" + b"|".join(map(re.escape, sentinels)) + b")")

    def rekey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _DigestStream()
        part_index = 0
        fragment_count = 0
        for batch in batches:
            forms, rekeyed = batch["form"].to_pylist(), []
            for index, data, is_first in stream.read(batch):
                if data is None:
                    rekeyed.append(
                        (
                            index,
                            len(sentinels) * POSITIONS_PER_PART,
                            None,
                            stream.digest.hexdigest(),
                        )
                    )
                    continue
                if is_first:
                    part_index = fragment_count = 0
                for split_index, fragment in enumerate(
                    [data] if forms[index] == PLAIN else sentinel_pattern.split(data)
                ):
                    if split_index % 2:
                        part_index = sentinels.index(fragment)
                    elif fragment or not fragment_count:
                        rekeyed.append(
                            (
                                index,
                                part_index * POSITIONS_PER_PART + fragment_count,
                                fragment,
                                None,
                            )
                        )
                        fragment_count += 1
            if rekeyed:
                indexes, positions, fragments, digests = zip(*rekeyed)
                yield _take_chunks(
                    batch,
                    list(indexes),
                    position=pa.array(positions, pa.int64()),
                    data=pa.array(fragments, pa.binary()),
                    output_sha256=pa.array(digests, pa.string()),
                )

    schema = chunks.withColumn("output_sha256", F.lit(None).cast("string")).schema
    return chunks.sortWithinPartitions(*CHUNK_SORT_KEYS).mapInArrow(rekey, schema)


def _take_chunks(
    batch: pa.RecordBatch, indexes: list[int], **columns: pa.Array
) -> pa.RecordBatch:
    """Select chunks from a batch by index, replacing ``position`` and ``data`` with the given columns."""
    selected = batch.drop_columns(["position", "data"]).take(
        pa.array(indexes, pa.int64())
    )
    return pa.RecordBatch.from_arrays(
        [*selected.columns, *columns.values()], [*selected.schema.names, *columns]
    )
