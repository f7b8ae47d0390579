"""Conversions between Arrow list columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def explode_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning each element's row index and the elements."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_dense_matrix(
    names: pa.Array, columns: pa.Array, values: pa.Array | None = None
) -> np.ndarray:
    """Encode lists of names as a dense matrix over ``columns``, using ``values`` (default 1)."""
    row_indices, flat_names = explode_lists(names)
    column_indices = pc.index_in(flat_names, columns).fill_null(-1).to_numpy()
    is_known = column_indices >= 0
    matrix = np.zeros((len(names), len(columns)))
    fill_values = (
        1.0 if values is None else pc.list_flatten(values).to_numpy()[is_known]
    )
    matrix[row_indices[is_known], column_indices[is_known]] = fill_values
    return matrix


def packed(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer batches until they reach ``min_bytes`` and serialise each group as a binary ``block``."""

    def serialise_block(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, buffered[0].schema) as writer:
            writer.write_table(pa.Table.from_batches(buffered).combine_chunks())
        return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield serialise_block(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield serialise_block(buffered)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise each block produced by ``packed`` into one record batch."""
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())
