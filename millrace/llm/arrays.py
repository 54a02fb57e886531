"""Conversions between Arrow batches and flat NumPy arrays inside tasks.

Variable-length rows are stored as one flat array plus ``offsets``, where row ``i`` spans
``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 4 * 1024**2

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numpy(values: ArrowColumn) -> np.ndarray:
    """Convert ``values``, which must not contain nulls, to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the ``lengths`` of consecutive rows to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating null lists as empty."""
    lengths = to_numpy(pc.list_value_length(lists).fill_null(0))
    return to_numpy(pc.list_flatten(lists)), lengths_to_offsets(lengths)


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary column from flat bytes and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices, each of total size at most ``limit`` excluding its last row."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    boundaries = [*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_text_chunk_slices(
    texts: ArrowColumn, limit: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``limit`` bytes each, without splitting any text."""
    return iter_chunk_slices(to_numpy(pc.binary_length(texts).fill_null(0)), limit)
