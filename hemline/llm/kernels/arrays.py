"""Helpers for slicing, converting and building Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAX_SLICE_BYTES = 2 << 20


def iter_slices(
    values: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        midpoint = len(values) // 2
        yield from iter_slices(values[:midpoint], max_bytes)
        yield from iter_slices(values[midpoint:], max_bytes)
    elif len(values):
        yield values


def utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to ``bytes``, whose ``split`` and ``lower`` methods handle only ASCII."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array_to_numpy(lists: pa.Array) -> list[np.ndarray]:
    """Convert a numeric list array to one NumPy array per list."""
    values = lists.flatten().to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
