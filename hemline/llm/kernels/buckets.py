"""Pack numbers into one row per ``bucket``, which is far cheaper to shuffle than one per value."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from hemline.llm.kernels.arrays import lengths_to_offsets

RUN_LENGTH = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_to_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each 64-bit key to a bucket by hashing all of its bits."""
    return ((keys.view(np.uint64) * _HASH_MULTIPLIER >> 32) * n_buckets >> 32).view(
        np.int64
    )


def coalesce_chunks(
    chunks: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate chunks by column until they reach ``RUN_LENGTH`` rows or the input ends."""
    pending, n_rows = [], 0
    for chunk in chunks:
        pending.append(chunk)
        n_rows += len(chunk[0])
        if n_rows >= RUN_LENGTH:
            merged = list(map(np.concatenate, zip(*pending)))
            pending = []
            n_rows = 0
            yield merged
    if n_rows:
        yield list(map(np.concatenate, zip(*pending)))


def blobs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack values into a binary array, with ``lengths`` giving the number of values per entry."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per non-empty ``bucket``, with each column's values packed as bytes."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    sizes = np.bincount(buckets)
    non_empty = np.flatnonzero(sizes)
    packed = {
        name: blobs(values.take(order), sizes[non_empty])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": non_empty, **packed})


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> np.ndarray:
    """Unpack all rows of a packed column into one flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
