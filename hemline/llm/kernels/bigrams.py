"""Kernels for counting words and bigrams and computing their losses under two bigram models.

A word's key is a negative 64-bit hash. The key is also its id, except for frequent words, which get
small sequential ids. A bigram's key combines two ids and is never negative, so words and bigrams
can share one table. The key of two frequent words encodes both ids losslessly.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from hemline.llm.kernels.arrays import lengths_to_offsets
from hemline.llm.kernels.buckets import blobs
from hemline.llm.kernels.words import hash_words

MODELS = ("target", "background")

# Ids of the unknown token, the text boundary and the first frequent word.
UNKNOWN, EDGE, FIRST_NUMBER = range(3)
# Must be odd so that the key of a word followed by itself preserves the hash's entropy.
WORD_ID_BITS = 29

_SIGN_BIT = np.iinfo(np.int64).min

_Ids = tuple[np.ndarray, np.ndarray, np.ndarray]


class LossTables(NamedTuple):
    """Lookup tables sent to tasks, each with a row for the target and one for the background.

    A text of only unknown words has log probability ``per_text``, plus ``per_token`` for each word.
    Other texts add their word and bigram gains. Only the gains of ``common_keys`` are stored here.
    """

    frequent_words: pd.Index
    per_text: np.ndarray
    per_token: np.ndarray
    common_keys: pd.Index
    common_gains: np.ndarray


def word_keys(texts: pa.Array) -> np.ndarray:
    """Return the hash key of every word in the texts."""
    return _words(texts)[0]


def frequent_pair_keys(frequent_words: pd.Index, texts: pa.Array) -> np.ndarray:
    """Return the key of every bigram in the texts that contains no rare word."""
    prev_ids, word_ids, _ = _ids(frequent_words, *_words(texts))
    return _bigram_keys(prev_ids, word_ids)[(prev_ids | word_ids) >= 0]


def rare_uses(frequent_words: pd.Index, texts: pa.Array) -> pa.Array:
    """List every infrequent ``word`` in each text, with the ids ``before`` and ``after`` it."""
    hashes, text_indices = _words(texts)
    return _rare_word_occurrences(
        _ids(frequent_words, hashes, text_indices), text_indices, len(texts)
    )


def partial_losses(tables: LossTables, texts: pa.Array) -> pa.Array:
    """Return each text's token count, losses, and unresolved ``rare_keys`` and ``rare_uses``."""
    sum_by_text = partial(np.bincount, minlength=len(texts))
    hashes, text_indices = _words(texts)
    prev_ids, word_ids, next_ids = ids = _ids(
        tables.frequent_words, hashes, text_indices
    )
    ends = np.flatnonzero(next_ids == EDGE)
    keys = np.concatenate(
        [
            hashes,
            _bigram_keys(prev_ids, word_ids),
            _bigram_keys(word_ids[ends], next_ids[ends]),
        ]
    )
    positions = tables.common_keys.get_indexer(keys)
    key_text_indices = np.concatenate([text_indices, text_indices, text_indices[ends]])
    hits = np.flatnonzero(positions >= 0)
    misses = np.flatnonzero(positions < 0)
    n_tokens = sum_by_text(text_indices)
    misses = misses[np.argsort(key_text_indices[misses], kind="stable")]
    hit_text_indices = key_text_indices[hits]
    hit_positions = positions[hits]
    baselines = np.outer(tables.per_text, n_tokens > 0) + np.outer(
        tables.per_token, n_tokens
    )
    losses = (
        -baseline - sum_by_text(hit_text_indices, gains[hit_positions])
        for baseline, gains in zip(baselines, tables.common_gains)
    )
    return pa.StructArray.from_arrays(
        [
            n_tokens,
            *losses,
            blobs(keys[misses], sum_by_text(key_text_indices[misses])),
            _rare_word_occurrences(ids, text_indices, len(texts)),
        ],
        ["n_tokens", *MODELS, "rare_keys", "rare_uses"],
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every lower-cased word and the index of the text it belongs to."""
    hashes, text_indices = hash_words(texts)
    return hashes | _SIGN_BIT, text_indices


def _ids(
    frequent_words: pd.Index, hashes: np.ndarray, text_indices: np.ndarray
) -> _Ids:
    """Return the previous, current and next word id for each token."""
    positions = frequent_words.get_indexer(hashes)
    word_ids = np.where(positions < 0, hashes, positions + FIRST_NUMBER)
    prev_ids = np.roll(word_ids, 1)
    next_ids = np.roll(word_ids, -1)
    starts = np.flatnonzero(np.diff(text_indices, prepend=-1) > 0)
    prev_ids[starts] = next_ids[starts - 1] = EDGE
    return prev_ids, word_ids, next_ids


def _bigram_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    bits = first.view(np.uint64)
    rotated = (bits << WORD_ID_BITS) | (bits >> (64 - WORD_ID_BITS))
    return (rotated.view(np.int64) ^ second) & ~_SIGN_BIT


def _rare_word_occurrences(
    ids: _Ids, text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    rare = np.flatnonzero(ids[1] < 0)
    occurrences = pa.StructArray.from_arrays(
        [row[rare] for row in ids], ["before", "word", "after"]
    )
    lengths = np.bincount(text_indices[rare], minlength=n_texts)
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), occurrences)
