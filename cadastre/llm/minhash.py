"""Split texts into the units compared by substring deduplication and compute their MinHash LSH bands."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

UNITS_SCHEMA = (
    "start array<int>, end array<int>, digest array<binary>, bands array<array<bigint>>"
)
CONTEXTS_TYPE = "array<struct<before: array<bigint>, starts: array<int>, after: array<bigint>, ends: array<int>>>"

# Number of sliding windows searched for their minimum hash per batch.
WINDOW_BATCH_SIZE = 4096

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LshBanding:
    """A MinHash signature layout of ``bands`` times ``rows`` hashes. Two sets collide if any whole band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> LshBanding:
        """Choose the most rows per band (fewest false positives) that meet the target recall at this similarity."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity and recall must lie between 0 and 1")
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).collision_chance(similarity) >= recall:
                return cls(
                    (
                        1
                        if similarity == 1
                        else ceil(log(1 - recall) / log(1 - similarity**rows))
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at similarity {similarity}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for detecting duplicate passages.

    Attributes:
        similarity: minimum Jaccard similarity between two paragraphs' shingles of ``shingle_words`` words.
        recall: collision probability for paragraphs at the similarity threshold; higher for more similar pairs.
        max_hashes: maximum MinHash signature length available to reach that recall.
        min_words: minimum length of a passage that can be removed on its own.
        sure_words: length at which an exact duplicate is guaranteed to be detected at any position.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    max_hashes: int = 64
    min_words: int = 25
    sure_words: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words <= self.sure_words:
            raise ValueError(
                "shingle_words, min_words and sure_words must be positive and must not descend"
            )
        self.banding()

    def banding(self) -> LshBanding:
        return LshBanding.tuned(self.similarity, self.recall, self.max_hashes)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's shingles."""
    return np.unique(
        _hash_shingles(_hash_words(text.lower().split()), shingle_words)
    ).view(np.int64)


def cut_units(texts: pa.Array, rules: PassageDedupConfig) -> pa.StructArray:
    """Return the byte offsets and digests of each binary text's units (paragraphs first) and its paragraphs' bands.

    The texts are concatenated so that each step runs once for the whole batch.
    """
    joined = b"\n".join(texts.to_pylist())
    words, (starts, ends, line_bounds) = joined.lower().split(), _compute_text_offsets(
        joined
    )
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy() + 1))
    hashes = _hash_words(words)
    text_bounds = np.searchsorted(starts, text_offsets)

    paragraphs = np.column_stack([line_bounds[:-1], line_bounds[1:]])[
        np.diff(line_bounds) >= rules.min_words
    ]
    anchors = _find_minimizers(hashes, text_bounds, rules)
    anchors = anchors[
        ~np.isin(
            anchors,
            paragraphs[paragraphs[:, 1] - paragraphs[:, 0] == rules.min_words, 0],
        )
    ]
    units = np.concatenate(
        [paragraphs, np.column_stack([anchors, anchors + rules.min_words])]
    )
    text_ids = np.searchsorted(text_bounds, units[:, 0], "right") - 1
    order = np.argsort(text_ids, kind="stable")
    (start_words, end_words), sorted_text_ids = units[order].T, text_ids[order]
    digests = [
        xxh3_128_digest(b" ".join(words[a:b]))
        for a, b in zip(start_words.tolist(), end_words.tolist())
    ]

    def group_by_text(ids: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.searchsorted(ids, np.arange(len(texts) + 1)), values
        )

    columns = {
        "start": group_by_text(
            sorted_text_ids,
            pa.array(starts[start_words] - text_offsets[sorted_text_ids], pa.int32()),
        ),
        "end": group_by_text(
            sorted_text_ids,
            pa.array(ends[end_words - 1] - text_offsets[sorted_text_ids], pa.int32()),
        ),
        "digest": group_by_text(sorted_text_ids, pa.array(digests, pa.binary())),
        "bands": group_by_text(
            text_ids[: len(paragraphs)], _compute_band_keys(hashes, paragraphs, rules)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def extract_contexts(
    text: bytes, unit_starts: list[int], unit_ends: list[int], context_size: int
) -> list[tuple]:
    """Return the hashes of up to ``context_size`` words before and after each unit, nearest first.

    Each list of hashes is followed by the unit's start or end byte offsets when extended by 0, 1, ... of those words.
    """
    hashes, (starts, ends, _) = _hash_words(text.lower().split()).view(
        np.int64
    ), _compute_text_offsets(text)
    start_words = np.searchsorted(starts, unit_starts).tolist()
    end_words = np.searchsorted(starts, unit_ends).tolist()
    contexts = []
    for start_word, end_word in zip(start_words, end_words):
        low = max(start_word - context_size, 0)
        high = end_word + context_size
        left_context = hashes[low:start_word][::-1], starts[low : start_word + 1][::-1]
        contexts.append(
            (*left_context, hashes[end_word:high], ends[end_word - 1 : high])
        )
    return contexts


def _compute_text_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, and the line boundaries as word indices."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = (
        np.flatnonzero(is_space[1:] != is_space[:-1]).astype(np.int32).reshape(-1, 2).T
    )
    return (
        starts,
        ends,
        np.r_[
            0, np.searchsorted(starts, np.flatnonzero(data == ord("\n"))), len(starts)
        ],
    )


def _compute_band_keys(
    word_hashes: np.ndarray, paragraphs: np.ndarray, rules: PassageDedupConfig
) -> pa.ListArray:
    """Compute the LSH band keys of each paragraph, given as a half-open range of word indices."""
    banding = rules.banding()
    seeds = _mix_bits(
        np.arange(1, 2 * banding.bands * banding.rows + 1, dtype=np.uint64)
    ) | np.uint64(1)
    permutations = seeds[::2].astype(np.uint32)
    key_weights = seeds[1::2]
    shingles = np.pad(
        _hash_shingles(word_hashes, rules.shingle_words).astype(np.uint32), (0, 1)
    )
    # The even-indexed ranges between these bounds each hold one paragraph's shingles.
    bounds = (paragraphs - [0, rules.shingle_words - 1]).ravel()
    signatures = np.column_stack(
        [np.minimum.reduceat(shingles * factor, bounds)[::2] for factor in permutations]
    )
    keys = (
        (signatures * key_weights).reshape(-1, banding.rows).sum(axis=1).view(np.int64)
    )
    return pa.ListArray.from_arrays(
        np.arange(len(paragraphs) + 1) * banding.bands, keys
    )


def _find_minimizers(
    word_hashes: np.ndarray, text_bounds: np.ndarray, rules: PassageDedupConfig
) -> np.ndarray:
    """Return the start index of the ``min_words``-gram with the smallest hash in each window of ``sure_words`` words.

    Selection depends only on the window's content, so all copies of a passage select the same minimizer. See
    Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003).
    """
    ngram_hashes = _hash_shingles(word_hashes, rules.min_words)
    window_size = rules.sure_words - rules.min_words + 1
    windows = sliding_window_view(np.pad(ngram_hashes, (0, window_size)), window_size)
    batches = (
        windows[start : start + WINDOW_BATCH_SIZE]
        for start in range(0, len(windows), WINDOW_BATCH_SIZE)
    )
    min_positions = np.concatenate(
        [batch.argmin(axis=1) for batch in batches]
    ) + np.arange(len(windows))
    is_minimizer = np.zeros(len(ngram_hashes), bool)
    for start_word, end_word in pairwise(text_bounds.tolist()):
        if end_word - start_word >= rules.sure_words:
            is_minimizer[
                min_positions[start_word : end_word - rules.sure_words + 1]
            ] = True
        elif end_word - start_word >= rules.min_words:
            is_minimizer[
                start_word
                + ngram_hashes[start_word : end_word - rules.min_words + 1].argmin()
            ] = True
    minimizers = np.flatnonzero(is_minimizer)
    # Periodic text yields an identical minimizer in every period; keep only enough to cover the text.
    offsets = (
        minimizers - text_bounds[np.searchsorted(text_bounds, minimizers, "right") - 1]
    )
    is_redundant = (np.diff(ngram_hashes[minimizers]) == 0) & (
        np.diff(minimizers - offsets % ceil(rules.min_words / 2)) == 0
    )
    return np.delete(minimizers, np.flatnonzero(is_redundant) + 1)


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each shingle of ``length`` words by combining overlapping shingles of increasing length."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = _mix_bits(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_length += step
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * GOLDEN_RATIO_64
    return values ^ values >> np.uint64(29)
