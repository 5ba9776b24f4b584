"""Helpers for slicing Arrow batches by size and for ragged arrays stored as values and offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges whose size exceeds ``limit`` by at most the last item."""
    range_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise([*find_run_starts(range_ids).tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = SLICE_BYTES,
    row_cost: int = 16,
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with about ``limit`` bytes of ``column`` each, to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        total = sizes.sum() + row_cost * len(sizes)
        for start, end in split_ranges_by_size(
            sizes + row_cost, total // max(round(total / limit), 1) + 1
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
    # Workers are reused across tasks, and the system allocator, like Arrow's, retains freed memory.
    pa.system_memory_pool().release_unused()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key from a partition sorted by ``key``.

    This is much cheaper than one UDF call per group when groups are small.
    """
    group_slices, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
            if group_slices and keys[start] != current_key:
                yield (
                    group_slices[0]
                    if len(group_slices) == 1
                    else pa.concat_batches(group_slices)
                )
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = keys[start]
    if group_slices:
        yield pa.concat_batches(group_slices)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = whole(column).cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values``, split into rows at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_column(values, offsets: np.ndarray) -> pa.Array:
    """Build a list column from ``values``, split into rows at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def to_padded_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, dtype, fill_value=0
) -> np.ndarray:
    """Convert a list column to a matrix, right-padding short rows with ``fill_value``."""
    column = whole(column)
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.full((len(column), width), fill_value, dtype)
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix
