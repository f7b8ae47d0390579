"""Tokenising documents and cutting them into pieces that fit a sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hemline.llm.kernels.memo import ID_TYPE, WordCache, pack_id_runs

_TEXTS_PER_CALL = 1_000
_SPACING_PROBE = " It's 42  words,\ton\r\n\ntwo lines. "


class TokenChunker:
    """Turns texts into lists of packed ids, each at most ``capacity`` ids long."""

    def __init__(self, definition: str, end_id: int, capacity: int) -> None:
        # A task has one core, so the tokenizer's own threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = end_id.to_bytes(ID_TYPE.itemsize, "little")
        self._piece_bytes = capacity * ID_TYPE.itemsize
        whole, *words = self._encode([_SPACING_PROBE, *_SPACING_PROBE.split()])
        self._drops_spacing = whole == b"".join(words)
        self._memo = WordCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        size = self._piece_bytes
        if self._drops_spacing:
            encoded = self._memo.encode(
                pc.ascii_split_whitespace(texts), self._encode
            ).to_pylist()
        else:
            encoded = self._encode(texts.to_pylist())
        ended = (ids + self._end for ids in encoded)
        pieces = [
            [ids[at : at + size] for at in range(0, len(ids), size)] for ids in ended
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    def _encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            some = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            yield from pack_id_runs(flat, list(map(len, ids)))
