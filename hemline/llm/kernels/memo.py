"""Word-level encoding cache. Token ids are packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemline.llm.kernels.arrays import lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_MAX_MEMO_BYTES = 32 << 20


def pack_id_runs(ids: np.ndarray, lengths: Sequence[int]) -> list[bytes]:
    """Split ``ids`` into consecutive runs of the given lengths and pack each into bytes."""
    data = ids.astype(ID_TYPE).tobytes()
    offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).tolist()
    return [data[start:end] for start, end in zip(offsets, offsets[1:])]


def unpacked(packed: pa.Array) -> pa.ListArray:
    """Unpack token ids into lists of integers. Nulls become empty lists."""
    rows = packed.fill_null(b"").to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets([len(row) // ID_TYPE.itemsize for row in rows])
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(rows), ID_TYPE).astype(np.int32)
    )


class WordCache:
    """Cache of packed token ids, keyed by word.

    A full cache stops adding entries rather than evicting, since frequent words appear early.
    """

    def __init__(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.binary())

    def encode(
        self, texts: pa.Array, encode_words: Callable[[list[str]], Iterable[bytes]]
    ) -> pa.Array:
        """Return packed ids for texts given as word lists, encoding only the cache misses."""
        dict_encoded = texts.values.cast(pa.string()).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        indices = pc.index_in(self._words, distinct_words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        new_words = distinct_words.take(misses)
        encoded = encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.array(encoded, pa.binary())
        ids = pa.concat_arrays([*self._ids.filter(indices.is_valid()).chunks, new_ids])
        if self._words.nbytes + self._ids.nbytes < _MAX_MEMO_BYTES:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        ids_by_word = ids.take(np.argsort(np.concatenate([hits, misses]))).take(
            dict_encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(texts.offsets, ids_by_word), b"")
