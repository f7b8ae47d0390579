"""Vectorised word splitting and hashing that avoids allocating a string per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hemline.llm.kernels.arrays import lengths_to_offsets, utf8_bytes

_STEP_BYTES = 8
_LONG_WORD_BYTES = 8 * _STEP_BYTES
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(_STEP_BYTES + 1)], np.uint64)
# SplitMix64 constants.
_SEED, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and split on ASCII whitespace; return each word's 64-bit hash and text index."""
    lowered = pc.utf8_lower(texts)
    joined = b" ".join([b"", *utf8_bytes(lowered), b" " * _STEP_BYTES])
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(
        starts, lengths_to_offsets(pc.binary_length(lowered).to_numpy() + 1)
    )
    return _hash_byte_spans(joined, starts, lengths), np.repeat(
        np.arange(len(texts)), np.diff(offsets)
    )


def _hash_byte_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all spans in vectorised 8-byte steps. The few long ones are hashed individually."""
    windows = np.ndarray(len(data) - _STEP_BYTES, "<u8", data, strides=(1,))

    def mix_block(
        hashes: np.ndarray, positions: np.ndarray, n_remaining: np.ndarray
    ) -> np.ndarray:
        hashes ^= windows[positions] & _LOW_BYTE_MASKS.take(n_remaining, mode="clip")
        for shift, factor in ((30, _FIRST), (27, _SECOND)):
            hashes ^= hashes >> shift
            hashes *= factor
        hashes ^= hashes >> 31
        return hashes

    hashes = mix_block(lengths.view(np.uint64) * _SEED, starts, lengths)
    pending = np.flatnonzero(lengths > _STEP_BYTES)
    for offset in range(_STEP_BYTES, _LONG_WORD_BYTES, _STEP_BYTES):
        hashes[pending] = mix_block(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + _STEP_BYTES]
    for i in pending:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes.view(np.int64)
