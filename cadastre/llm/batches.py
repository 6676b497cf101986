"""Helpers for processing Arrow batches in Python, in blocks of bounded size."""

from __future__ import annotations

import ctypes
import gc
import platform
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_LENGTH = 2**21


def iter_blocks(values: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield consecutive slices of a binary or list array as ``(offset, slice)`` pairs.

    Excluding its last value, a slice holds fewer than ``BLOCK_LENGTH`` bytes or elements.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    lengths = lengths.fill_null(0).to_numpy().astype(np.int64)
    block_ids = (np.cumsum(lengths) - lengths) // BLOCK_LENGTH
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(values)]
    ):
        yield start, values[start:end]


def make_block_udf(
    make_func: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that builds a function once per task and applies it to each block of binaries or lists."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or make_func()
            yield from (func(block) for _, block in iter_blocks(batch))
        func = batch = None
        _release_memory()

    # Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    return F.arrow_udf(apply, DataType.fromDDL(return_type)).asNondeterministic()


def make_value_udf(
    make_func: Callable[[], Callable[[Any], Any]], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF like :func:`make_block_udf`, for a function that takes one value at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def make_block_func() -> Callable[[pa.Array], pa.Array]:
        func = make_func()
        return lambda block: pa.array(
            [func(value.as_py()) for value in block], arrow_type
        )

    return make_block_udf(make_block_func, return_type)


def _release_memory() -> None:
    """Return freed memory to the OS. A worker outlives its task and must not starve later non-Python tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
