"""Map- and reduce-side kernels for counting keys and looking up gains in two bigram models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hemline.llm.kernels.arrays import iter_slices
from hemline.llm.kernels.bigrams import MODELS, WORD_ID_BITS
from hemline.llm.kernels.buckets import (
    coalesce_chunks,
    pack_buckets,
    hash_to_buckets,
    unpack_column,
)

Batches = Iterator[pa.RecordBatch]

_BANDS = 64


def count_keys(
    keys_of: Callable[[pa.Array], np.ndarray], n_buckets: int, batches: Batches
) -> Batches:
    """Yield partial counts of the words or bigrams in ``text``, packed into buckets.

    Bigrams with the same first word hash to the same band of buckets. This reduces skew from very
    frequent words while limiting how many buckets contribute to each word's totals.
    """
    width = math.ceil(n_buckets / _BANDS)
    chunks = (
        [keys_of(texts)] for batch in batches for texts in iter_slices(batch["text"])
    )
    for (chunk,) in coalesce_chunks(chunks):
        keys, counts = np.unique(chunk, return_counts=True)
        buckets = hash_to_buckets(
            keys >> WORD_ID_BITS, _BANDS
        ) * width + hash_to_buckets(keys, width)
        yield pack_buckets(buckets, key=keys, count=counts.astype(np.int32))
    pa.default_memory_pool().release_unused()


def word_counts(bucket: pa.Table) -> pa.Table:
    """Return each distinct ``key`` in a bucket with its count per model."""
    keys, counts = _sum_counts_by_key(bucket)
    return pa.table([keys, *counts], ["key", *MODELS])


def aggregate_bigram_counts(discount: float, bucket: pa.Table) -> pa.Table:
    """Aggregate a bucket's bigram counts by their two word ids.

    Bigrams whose count is at most ``discount`` in both models are rolled up by ``first``.
    """
    keys, counts = _sum_counts_by_key(bucket)
    above_discount = np.maximum(*counts) > discount
    retained = np.flatnonzero(above_discount)
    pruned = np.flatnonzero(~above_discount)
    codes, contexts = pd.factorize(keys[pruned] >> WORD_ID_BITS)
    first_ids = np.concatenate([keys[retained] >> WORD_ID_BITS, contexts])
    second_ids = [
        pa.array(keys[retained] & 2**WORD_ID_BITS - 1),
        pa.nulls(len(contexts), pa.int64()),
    ]
    totals = (
        np.concatenate(
            [values[retained], np.bincount(codes, values[pruned]).astype(np.int64)]
        )
        for values in (*counts, *(counts > 0))
    )
    names = ["first", "second", *MODELS, *(f"followers_{model}" for model in MODELS)]
    return pa.table([first_ids, pa.concat_arrays(second_ids), *totals], names)


def packed_gains(n_buckets: int, batches: Batches) -> Batches:
    """Pack each ``key`` and its gains into buckets, hash-partitioned by key."""
    chunks = (
        [batch[name].to_numpy() for name in ("key", *MODELS)] for batch in batches
    )
    for keys, *gains in coalesce_chunks(chunks):
        yield pack_buckets(
            hash_to_buckets(keys, n_buckets), key=keys, **dict(zip(MODELS, gains))
        )


def packed_lookups(
    part: int, n_parts: int, n_buckets: int, batches: Batches
) -> Batches:
    """Pack one shard of ``rare_keys`` and their ``row`` ids, hash-partitioned by key."""

    def iter_chunks() -> Iterator[list[np.ndarray]]:
        for rows in (
            batch_slice for batch in batches for batch_slice in iter_slices(batch)
        ):
            keys = unpack_column(rows["rare_keys"])
            row_ids = np.repeat(rows["row"].to_numpy(), _n_keys(rows["rare_keys"]))
            shard_indices = np.flatnonzero(keys - keys // n_parts * n_parts == part)
            yield [keys[shard_indices], row_ids[shard_indices]]

    for keys, row_ids in coalesce_chunks(iter_chunks()):
        yield pack_buckets(hash_to_buckets(keys, n_buckets), key=keys, row=row_ids)


def found_gains(n_buckets: int, batches: Batches) -> Batches:
    """Hash-join lookups to gains on ``key`` and pack the matches into buckets by ``row``.

    The input must be sorted by ``bucket`` and ``is_lookup``. Only one bucket's gains are held in
    memory at a time, and the lookups are streamed.
    """

    def iter_matches() -> Iterator[list[np.ndarray]]:
        loaded_bucket = None
        for (bucket, is_lookup), group in groupby(
            _split_batches_by_group(batches), itemgetter(0)
        ):
            slices = map(itemgetter(1), group)
            if not is_lookup:
                loaded_bucket, table = bucket, pa.Table.from_batches(slices)
                keys = pd.Index(unpack_column(table["key"]))
                gains = [unpack_column(table[model], np.float64) for model in MODELS]
                if not keys.is_unique:
                    indices, keys = keys.factorize()
                    gains = [np.bincount(indices, values) for values in gains]
            elif bucket == loaded_bucket:
                for lookups in slices:
                    indices = keys.get_indexer(unpack_column(lookups["key"]))
                    hits = np.flatnonzero(indices >= 0)
                    yield [
                        unpack_column(lookups["row"])[hits],
                        *(g[indices[hits]] for g in gains),
                    ]

    for row_ids, *gains in coalesce_chunks(iter_matches()):
        yield pack_buckets(
            hash_to_buckets(row_ids, n_buckets), row=row_ids, **dict(zip(MODELS, gains))
        )


def refunds_by_row(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's gains by ``row`` and negate them to give per-model loss adjustments."""
    codes, row_ids = pd.factorize(unpack_column(bucket["row"]))
    deltas = (
        -np.bincount(codes, unpack_column(bucket[model], np.float64))
        for model in MODELS
    )
    return pa.table([row_ids, *deltas], ["row", *MODELS])


def _n_keys(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(column).to_numpy() // np.dtype(np.int64).itemsize


def _sum_counts_by_key(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's distinct keys and a matrix of their counts with one row per ``model``."""
    codes, keys = pd.factorize(unpack_column(bucket["key"]))
    codes += np.repeat(bucket["model"].to_numpy() * len(keys), _n_keys(bucket["key"]))
    sums = np.bincount(
        codes, unpack_column(bucket["count"], np.int32), len(MODELS) * len(keys)
    )
    return keys, sums.astype(np.int64).reshape(len(MODELS), -1)


def _split_batches_by_group(
    batches: Batches,
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split batches wherever ``(bucket, is_lookup)`` changes, yielding that key with each slice."""
    for batch in batches:
        buckets, is_lookup = (
            batch[name].to_numpy(False) for name in ("bucket", "is_lookup")
        )
        starts = np.flatnonzero(np.diff(2 * buckets + is_lookup, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield (buckets[start], is_lookup[start]), batch.slice(start, end - start)
