"""Compute SimHash fingerprints and a minimal set of edges connecting near-duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

from hemline.llm.kernels.arrays import list_array_to_numpy, utf8_bytes

_SEED = 42
_HASHES_PER_CHUNK = 50_000


def simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's 64-bit SimHash by a strict bitwise majority of its shingle hashes."""

    def simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
        bit_counts, n_hashes = np.zeros(64, np.int64), 0
        while digests := b"".join(islice(hashes, _HASHES_PER_CHUNK)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_hashes += len(bits)
        return np.packbits(2 * bit_counts > n_hashes).tobytes()

    packed = b"".join(map(simhash, utf8_bytes(texts)))
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Rewrite a 2 x N edge array to link each node to the minimum of its connected component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    active_edges = node_indices.reshape(edges.shape)
    while active_edges.size:
        np.minimum.at(parents, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        active_edges = parents[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    return np.stack([nodes, nodes[parents]])[:, nodes != nodes[parents]]


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``to_star_edges`` to each batch of edges independently."""
    for batch in batches:
        yield _to_edge_batch(
            to_star_edges(np.stack([col.to_numpy() for col in batch.columns]))
        )


def link_tiles(
    max_distance: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each tile's ``residents`` and ``visitors`` within Hamming distance ``max_distance``."""
    for batch in tiles:
        edges = [np.empty((2, 0), np.int64)]
        for left, right in zip(
            list_array_to_numpy(batch["residents"]),
            list_array_to_numpy(batch["visitors"]),
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(left_indices):
                edges.append(
                    to_star_edges(np.stack([left[left_indices], right[right_indices]]))
                )
        yield _to_edge_batch(to_star_edges(np.hstack(edges)))


def _to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[0], "lower": edges[1]})
