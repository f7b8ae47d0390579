"""Compare how well two zstandard dictionaries compress each sliding window of a text."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from hemline.llm.kernels.arrays import (
    lengths_to_offsets,
    list_array_to_numpy,
    utf8_bytes,
)

# With two spaces on each side, a full stem reaches the minimum match length but a partial does not.
SEPARATOR = "  "
STEM_LETTERS = 5
MAX_SAVING = 16

_MIN_MATCH_BYTES = 7
_WINDOW_BYTES = 128
_WINDOW_STRIDE = 112
# Compressible padding stops zstandard from storing a window raw, which would hide small savings.
_PADDING = b"~" * 32


class ClassDictionaries(NamedTuple):
    """The raw compression dictionary content for each class."""

    ordinary: bytes
    toxic: bytes


def words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lower-cased alphanumeric tokens. The first and last may be empty."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]+", " "
    )
    return pc.ascii_split_whitespace(normalised)


def stems(whole_words: Sequence[str], word_lists: pa.Array) -> pa.ListArray:
    """Truncate each word to its stem, replacing those in ``whole_words`` with unique codes.

    Written in full, such a word would still match its own prefix. It is therefore encoded as its
    index in ``whole_words`` using upper-case letters, which cannot collide with lower-cased words.
    """
    tokens = word_lists.flatten()
    digits = np.arange(len(whole_words))[:, None] // 26 ** np.arange(STEM_LETTERS) % 26
    codes = (digits + ord("A")).astype(np.uint8).view(f"S{STEM_LETTERS}").ravel()
    positions = pc.index_in(tokens, pa.array(whole_words, tokens.type))
    encoded = pa.array(codes).cast(tokens.type).take(positions)
    stemmed = pc.coalesce(encoded, pc.utf8_slice_codeunits(tokens, 0, STEM_LETTERS))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(word_lists.value_lengths().to_numpy()), stemmed
    )


def window_savings(
    dictionaries: ClassDictionaries, whole_words: Sequence[str], texts: pa.Array
) -> pa.Array:
    """Return the bytes saved by the toxic dictionary over the ordinary one, per text window."""
    compress_ordinary, compress_toxic = (
        _build_compressor(content).compress for content in dictionaries
    )
    sep = SEPARATOR.encode()

    def compute_savings(stemmed: bytes) -> np.ndarray:
        starts = range(0, len(stemmed), _WINDOW_STRIDE)
        windows = (
            stemmed[start : start + _WINDOW_BYTES] + _PADDING for start in starts
        )
        savings = [len(compress_ordinary(w)) - len(compress_toxic(w)) for w in windows]
        return np.clip(savings, -MAX_SAVING, MAX_SAVING).astype(np.int8)

    joined = utf8_bytes(pc.binary_join(stems(whole_words, words(texts)), SEPARATOR))
    return pa.array(
        [compute_savings(sep + text + sep) for text in joined], pa.list_(pa.int8())
    )


def strongest_stretch(weights: Sequence[float], savings: pa.Array) -> pa.Array:
    """Return each text's maximum subarray sum of window weights, and its total window count."""
    weight_table = np.asarray(weights)

    def summarise(text_savings: np.ndarray) -> tuple[float, int]:
        prefix_sums = np.concatenate(
            [[0.0], np.cumsum(weight_table[text_savings + MAX_SAVING])]
        )
        return (prefix_sums - np.minimum.accumulate(prefix_sums)).max(), len(
            text_savings
        )

    result_type = pa.struct([("evidence", pa.float64()), ("n_windows", pa.int64())])
    return pa.array(list(map(summarise, list_array_to_numpy(savings))), result_type)


def strongest_stretch_of_texts(
    dictionaries: ClassDictionaries,
    whole_words: Sequence[str],
    weights: Sequence[float],
    texts: pa.Array,
) -> pa.Array:
    """Compute and score window savings together, so a task needs one Python worker, not two."""
    return strongest_stretch(weights, window_savings(dictionaries, whole_words, texts))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a match-only compressor, since entropy-coding literals would mask a one-word match."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_MIN_MATCH_BYTES,
        window_log=20,
        hash_log=17,
    )
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
