"""Plan the bin packing of chunks into sequences from a histogram of chunk lengths.

Runtime and plan size are bounded by the sequence length regardless of the number of chunks, because
each layout is repeated as many times as the remaining chunks allow.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingLayout(NamedTuple):
    """Layout of ``repeats`` sequences: ``(length, copies)`` runs plus ``gap`` unused tokens."""

    gap: int
    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Plan layouts that use every chunk once: exact fills first, then best-fit decreasing.

    Sequences start with the longest remaining chunk. If up to three other chunks cannot fill the
    sequence exactly, that chunk is deferred to the best-fit pass.
    """
    pool = _ChunkPool(counts, capacity)
    exact_layouts = []
    residual = {}
    for first_length in sorted(counts, reverse=True):
        while pool.counts[first_length] and (layout := pool.exact_fill(first_length)):
            exact_layouts.append(layout)
            for length, copies in layout.runs:
                pool.take(length, copies * layout.repeats)
        if remaining := int(pool.counts[first_length]):
            residual[first_length] = remaining
            pool.take(first_length, remaining)
    return exact_layouts + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Assign each chunk, longest first, to the fullest sequence that has room for it."""
    layouts: list[PackingLayout] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=lambda layout: layout.gap)
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else PackingLayout(capacity, (), remaining)
            )
            copies = min(best_fit.gap // length, remaining)
            repeats = min(best_fit.repeats, remaining // copies)
            runs = (*best_fit.runs, (length, copies))
            insort(
                layouts, PackingLayout(best_fit.gap - copies * length, runs, repeats)
            )
            if best_fit.runs and repeats < best_fit.repeats:
                insort(layouts, best_fit._replace(repeats=best_fit.repeats - repeats))
            remaining -= copies * repeats
    return layouts


class _ChunkPool:
    """Unassigned chunks, indexed by the sums of one, two or three of their lengths.

    Each index maps a sum to the number of ordered tuples of lengths that add up to it, so an
    unfillable gap can be detected with three lookups.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._singles = np.sign(self.counts)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def take(self, length: int, n_chunks: int) -> None:
        """Remove chunks from the pool, dropping their length from the indexes if none remain."""
        self.counts[length] -= n_chunks
        if self.counts[length]:
            return
        n_sums = self._capacity + 1 - length
        old_singles = self._singles.copy()
        old_pairs = self._pairs.copy()
        self._singles[length] = 0
        self._pairs[length:] -= old_singles[:n_sums]
        pairs_with_other_first = self._pairs.copy()
        self._pairs[length:] -= self._singles[:n_sums]
        # Subtract the triples where this length first appears in position one, two or three.
        self._triples[length:] -= (old_pairs + pairs_with_other_first + self._pairs)[
            :n_sums
        ]

    def exact_fill(self, first_length: int) -> PackingLayout | None:
        """Find a gapless layout starting with ``first_length``, repeated as the pool allows."""
        for complement in self._complements(self._capacity - first_length):
            runs = tuple(Counter((first_length, *complement)).items())
            if repeats := min(
                int(self.counts[length]) // copies for length, copies in runs
            ):
                return PackingLayout(0, runs, repeats)
        return None

    def _complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of lengths that sum to ``gap``.

        Those with fewer, more evenly sized chunks come first, to conserve short chunks.
        """
        if not gap:
            yield ()
        if self._singles[gap]:
            yield (gap,)
        if self._pairs[gap]:
            yield from self._pairs_of(gap)
        if self._triples[gap]:
            for shortest in self._parts(gap, gap // 3, self._pairs):
                yield from (
                    (*pair, shortest) for pair in self._pairs_of(gap - shortest)
                )

    def _pairs_of(self, gap: int) -> Iterator[tuple[int, int]]:
        return (
            (gap - shorter, shorter)
            for shorter in self._parts(gap, gap // 2, self._singles)
        )

    def _parts(self, gap: int, max_length: int, index: np.ndarray) -> list[int]:
        """List available lengths, from ``max_length`` down, with ``gap - length`` in ``index``."""
        lengths = np.arange(max_length, 0, -1)
        return lengths[self._singles[lengths] * index[gap - lengths] > 0].tolist()
