"""Helpers for applying Python functions to text columns in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``slice_bytes`` plus one text, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)[
        1
    ].tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]
        # Arrow's memory pool would otherwise retain its peak allocation for the worker's lifetime.
        pa.default_memory_pool().release_unused()


def map_slices(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorized function to a string or binary column that contains no nulls."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_bytes))

    return F.arrow_udf(apply, return_type)(texts)


def map_texts(texts: Column, func: Callable, return_type: str) -> Column:
    """Apply a scalar function to each text. For a struct type, ``func`` returns a tuple."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_slice(text_slice: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in text_slice.to_pylist()], arrow_type)

    return map_slices(texts, apply_to_slice, return_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the zero-based offsets that delimit them."""
    values = values.cast(pa.binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of ``flatten_bytes`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
