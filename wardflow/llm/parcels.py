"""Batch many small records into a single shuffle row.

One row per n-gram would shuffle many times the size of the corpus. Instead, the records from one
input slice to one shard are serialized as a *parcel*: a binary payload of compressed unsigned
integer columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from wardflow.llm import arrays

PARCEL_SCHEMA = "shard int, records long, parcel binary"

# Values below this take two bytes before compression; all others take eight extra overflow bytes.
UINT16_MAX = 0xFFFF


def pack(columns: Iterable[np.ndarray]) -> bytes:
    """Serialize columns, compressing their low bytes, high bytes and overflow values separately."""
    compressor = zstandard.ZstdCompressor(level=1)
    buffers = []
    for column in columns:
        values = column.astype("<u8", copy=False)
        clipped = np.minimum(values, UINT16_MAX).astype(np.uint16)
        low = clipped.astype(np.uint8)
        high = (clipped >> 8).astype(np.uint8)
        buffers += map(compressor.compress, (low, high, values[clipped == UINT16_MAX]))
    return b"".join(
        [np.array([len(buffers), *map(len, buffers)], "<u4").tobytes(), *buffers]
    )


def unpack(parcels: Iterable[bytes]) -> list[np.ndarray]:
    """Deserialize one or more parcels with the same schema and concatenate them per column."""
    decompressor = zstandard.ZstdDecompressor()
    decompressed = []
    for parcel in parcels:
        sizes = np.frombuffer(parcel, "<u4", int.from_bytes(parcel[:4], "little"), 4)
        bounds = pairwise(4 + sizes.nbytes + arrays.lengths_to_offsets(sizes))
        decompressed.append(
            [decompressor.decompress(parcel[start:end]) for start, end in bounds]
        )
    buffers = [b"".join(chunks) for chunks in zip(*decompressed)]
    columns = []
    for low, high, overflow in zip(buffers[::3], buffers[1::3], buffers[2::3]):
        clipped = np.frombuffer(high, np.uint8).astype(np.uint16) << 8 | np.frombuffer(
            low, np.uint8
        )
        columns.append(clipped.astype(np.uint64))
        columns[-1][clipped == UINT16_MAX] = np.frombuffer(overflow, "<u8")
    return columns


def pack_by_shard(
    shards: np.ndarray, get_columns: Callable[[np.ndarray], Sequence[np.ndarray]]
) -> pa.RecordBatch:
    """Build one parcel per distinct shard, passing its sorted record indices to ``get_columns``."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    bounds = np.append(arrays.find_run_starts(shards[order]), len(order))
    packed = [pack(get_columns(order[start:end])) for start, end in pairwise(bounds)]
    return pa.record_batch(
        {
            "shard": shards[order[bounds[:-1]]].astype(np.int32),
            "records": np.diff(bounds),
            "parcel": pa.array(packed, pa.binary()),
        }
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of a task's record batches as a dict."""
    for batch in arrays.slice_batches(batches, "parcel"):
        yield from batch.to_pylist()
