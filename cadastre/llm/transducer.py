"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

Two tokens are *compatible* if applying BPE merges to their concatenated bytes yields the same two
tokens. A token sequence is the byte-pair encoding of its bytes if and only if all adjacent tokens
are compatible. This defines a nondeterministic transducer that follows token prefixes and may end
a token wherever it is compatible with the previous one. The subset construction makes it
deterministic: a state is the set of active runs, each with its pending tokens, and a token is
emitted once all runs agree on it. The required lookahead depends on the vocabulary, not
on the input. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), and Mohri,
"Finite-State Transducers in Language and Speech Processing" (1997).
"""

from __future__ import annotations

import codecs
import marshal
from array import array
from collections.abc import Mapping
from itertools import count, pairwise
from math import inf
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The transition cache is cleared when it reaches this size, then rebuilt on demand.
MAX_TRANSITIONS = 300_000

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]

# The input alphabet is the 256 bytes plus an end-of-piece symbol. State ids are multiples of the
# alphabet size, so state + symbol is a unique transition key.
END_SYMBOL = 256
NUM_SYMBOLS = 257
START_STATE = 0

# A transition is packed into one integer: target state, offset into the output buffer, and output length.
TARGET_SHIFT, PLACE_SHIFT = 35, 10

# Pieces are processed in vectorised batches. The last few in a batch are finished one at a time.
PIECE_BATCH_SIZE = 2**14
SMALL_BATCH_THRESHOLD = 32

# Fibonacci hashing distributes consecutive keys evenly: 2^32 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B9

# A run's pending tokens (completed but not yet emitted) and the bytes of its current partial token.
Run = tuple[tuple[bytes, ...], bytes]


class MergeTransducer:
    """BPE encoder for text pieces. The ranked vocabulary must contain a token for every single byte."""

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        self._ranks = ranks
        self._max_transitions = min(max_transitions, MAX_TRANSITIONS)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = pa.array(
            [[rank] for rank in ranks.values()], pa.list_(pa.int32())
        )
        self._prefixes = {token[:end] for token in ranks for end in range(len(token))}
        self._outputs = array("i")
        self._forget()

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each binary piece.

        Duplicate pieces are encoded once, and a piece found in the vocabulary maps directly to its token.
        """
        distinct = pieces.dictionary_encode()
        indices = (
            pc.index_in(distinct.dictionary, self._tokens)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        oov_pieces = distinct.dictionary.filter(indices < 0)
        indices[indices < 0] = len(self._tokens) + np.arange(len(oov_pieces))
        batches = (
            oov_pieces[start : start + PIECE_BATCH_SIZE]
            for start in range(0, len(oov_pieces), PIECE_BATCH_SIZE)
        )
        return pa.concat_arrays([self._token_ids, *map(self._run, batches)]).take(
            indices[distinct.indices.to_numpy()]
        )

    def longest_lookahead(self) -> int:
        """Return the maximum number of bytes read but not yet emitted in any cached state."""
        return max(sum(map(len, marshal.loads(runs)[-1][0])) for runs in self._runs)

    def _run(self, pieces: pa.Array) -> pa.ListArray:
        """Encode a batch by recording the transition for each input symbol and concatenating the outputs."""
        if len(self._outputs) > 8 * self._max_transitions:
            self._outputs = array("i")
            self._forget()
        ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        symbols = np.insert(
            np.frombuffer(_concat_bytes(pieces), np.uint8).astype(np.int32),
            ends,
            END_SYMBOL,
        )
        bounds = np.append(0, ends) + np.arange(len(pieces) + 1)
        trace, positions, states = (
            np.empty(len(symbols), np.int64),
            bounds[:-1],
            np.full(len(pieces), START_STATE),
        )
        while len(positions) > SMALL_BATCH_THRESHOLD:
            inputs = symbols[positions]
            trace[positions] = transitions = self._look_up(
                self._with_room(states) + inputs
            )
            positions, states = (
                positions[inputs != END_SYMBOL] + 1,
                transitions[inputs != END_SYMBOL] >> TARGET_SHIFT,
            )
        for start, runs in zip(
            positions.tolist(), [self._runs[state // NUM_SYMBOLS] for state in states]
        ):
            self._finish(
                self._state(runs), start, memoryview(symbols), memoryview(trace)
            )

        lengths = trace % 2**PLACE_SHIFT
        starts = trace % 2**TARGET_SHIFT >> PLACE_SHIFT
        offsets = np.append(0, np.cumsum(lengths))
        ids = np.frombuffer(self._outputs, np.int32)[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        return pa.ListArray.from_arrays(offsets[bounds], ids)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        entries = self._slots.take(self._slot_of(keys), axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
        transitions = np.array(
            [
                self._transitions.get(key) or self._determinise(key)
                for key in missing_keys.tolist()
            ],
            np.int64,
        )
        self._slots[self._slot_of(missing_keys)] = np.column_stack(
            [missing_keys, transitions]
        )
        entries[misses, 1] = transitions[inverse]
        return entries[:, 1]

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys * HASH_MULTIPLIER & 2**32 - 1) * len(self._slots) >> 32

    def _finish(
        self, state: int, start: int, symbols: memoryview, trace: memoryview
    ) -> None:
        for pos in count(start):
            transition = self._transitions.get(state + symbols[pos])
            trace[pos] = transition or self._determinise(
                int(self._with_room(np.array([state]))[0]) + symbols[pos]
            )
            if symbols[pos] == END_SYMBOL:
                return
            state = trace[pos] >> TARGET_SHIFT

    def _determinise(self, key: int) -> int:
        """Build and cache the transition for a state + symbol key."""
        runs = marshal.loads(self._runs[key // NUM_SYMBOLS])
        symbol = key % NUM_SYMBOLS
        active_runs = (
            runs[-1:]
            if symbol == END_SYMBOL
            else self._advance(runs, SINGLE_BYTES[symbol])
        )
        emitted = commonprefix([pending for pending, _ in active_runs])
        target = self._state(
            _serialize_runs(
                [(pending[len(emitted) :], partial) for pending, partial in active_runs]
            )
        )
        transition = self._transitions[key] = (
            target << TARGET_SHIFT | len(self._outputs) << PLACE_SHIFT | len(emitted)
        )
        self._outputs.extend(map(self._ranks.__getitem__, emitted))
        return transition

    def _advance(self, runs: list[Run], byte: bytes) -> list[Run]:
        """Consume one byte and return the runs that can continue, followed by the run that completes a token.

        Only one run can complete a token here because the encoding is unique.
        """
        active_runs, completed = [], None
        for pending, partial in runs:
            partial += byte
            if partial in self._prefixes:
                active_runs.append((pending, partial))
            if (
                not completed
                and partial in self._ranks
                and self._is_encoding(b"".join(pending[-1:]), partial)
            ):
                completed = (*pending, partial)
        return [*active_runs, (completed, b"")]

    def _is_encoding(self, previous: bytes, token: bytes) -> bool:
        """Return whether encoding ``previous + token`` yields the same tokens; ``previous`` may be empty.

        Merges are applied lowest rank first, with ties going to the leftmost pair.
        """
        pair_key = self._ranks.get(previous, -1) << 32 | self._ranks[token]
        if pair_key not in self._verdicts:
            parts = [SINGLE_BYTES[byte] for byte in previous + token]
            while (
                min(
                    ranks := [self._ranks.get(a + b, inf) for a, b in pairwise(parts)],
                    default=inf,
                )
                < inf
            ):
                merge_index = ranks.index(min(ranks))
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            self._verdicts[pair_key] = parts == (
                [previous, token] if previous else [token]
            )
        return self._verdicts[pair_key]

    def _state(self, runs: bytes) -> int:
        if runs not in self._states:
            self._states[runs] = NUM_SYMBOLS * len(self._runs)
            self._runs.append(runs)
        return self._states[runs]

    def _with_room(self, states: np.ndarray) -> np.ndarray:
        """Clear the cache if it is full, retaining only ``states``, and return their possibly reassigned ids."""
        if len(self._transitions) < self._max_transitions:
            return states
        retained_runs = [self._runs[state // NUM_SYMBOLS] for state in states]
        self._forget()
        return np.array([self._state(runs) for runs in retained_runs])

    def _forget(self) -> None:
        self._runs: list[bytes] = []
        self._states: dict[bytes, int] = {}
        self._transitions: dict[int, int] = {}
        self._verdicts: dict[int, bool] = {}
        # Direct-mapped cache of recently used (key, transition) entries for vectorised lookups.
        self._slots = np.full((4 * self._max_transitions, 2), -1, np.int64)
        self._state(_serialize_runs([((), b"")]))


class StreamingDecoder:
    """Incrementally decodes token ids to text.

    Tokens can end mid-character, so their bytes pass through an incremental UTF-8 decoder that
    buffers up to three bytes of an incomplete character. Invalid sequences and unknown ids
    each decode to U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        # Unknown ids, whether gaps in the vocabulary or out of range, map to a byte that is never valid UTF-8.
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, b"\xff") for rank in range(-1, max(tokens) + 2)],
            pa.binary(),
        )
        self._machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Decode the ids and return any newly completed characters."""
        indices = np.minimum(np.maximum(ids, -1), len(self._tokens) - 2) + 1
        return self._machine.decode(_concat_bytes(self._tokens.take(indices)))

    def finish(self) -> str:
        """Flush and reset the decoder. An incomplete trailing character decodes to U+FFFD."""
        return self._machine.decode(b"", final=True)


def _serialize_runs(runs: list[Run]) -> bytes:
    """Serialize runs to a quarter of their in-memory size. Marshal version 2 encodes equal values identically."""
    return marshal.dumps(runs, 2)


def _concat_bytes(values: pa.Array) -> bytes:
    """Concatenate all values of a binary array."""
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return data[start:end].to_pybytes()
