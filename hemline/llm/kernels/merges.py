"""Byte-pair encoding (BPE) using a segment tree over byte positions.

A token is identified by the position of its first byte. The leaf at that position stores the rank
of merging it with its right neighbour, encoded as ``rank * width + position``, and each internal
node stores the minimum of its subtree. The root is therefore the leftmost lowest-ranked pair. A
merge updates three leaves, so encoding a piece of n bytes takes O(n log n) time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hemline.llm.kernels.memo import ID_TYPE, WordCache, pack_id_runs, unpacked

# Below this many pieces, NumPy's per-call overhead outweighs the benefit of vectorising.
_MIN_VECTORISED_PIECES = 32
_LEAVES_PER_BATCH = 1 << 17


class BytePairCodec:
    """BPE encoder and decoder for Arrow arrays. A token's id is its rank (index in ``tokens``)."""

    def __init__(self, tokens: Sequence[bytes], split_pattern: str) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._ranks = ranks
        self._tokens = pa.array(tokens, pa.binary())
        self._split = regex.compile(split_pattern)
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._none = len(tokens)
        merge_ranks = {
            self._pair_key(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merge_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*merge_ranks.values(), self._none])
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        pieces = [
            self._split.findall(text) for text in texts.to_numpy(zero_copy_only=False)
        ]
        return self._memo.encode(
            pa.array(pieces, pa.list_(pa.string())), self._encode_pieces
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        ids = unpacked(packed)
        tokens = pa.ListArray.from_arrays(ids.offsets, self._tokens.take(ids.values))
        return pc.binary_join(tokens, b"")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode then decode each text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        byte_pieces = [piece.encode() for piece in pieces]
        encoded, by_width = {}, defaultdict(list)
        for piece in byte_pieces:
            if piece in self._ranks:
                encoded[piece] = self._ranks[piece].to_bytes(ID_TYPE.itemsize, "little")
            else:
                by_width[1 << (len(piece) - 1).bit_length()].append(piece)
        for width, group in by_width.items():
            batch_size = max(_MIN_VECTORISED_PIECES, _LEAVES_PER_BATCH // width)
            for batch in (
                group[i : i + batch_size] for i in range(0, len(group), batch_size)
            ):
                if len(batch) < _MIN_VECTORISED_PIECES:
                    encoded.update(
                        (piece, self._merge_one(piece, width)) for piece in batch
                    )
                else:
                    encoded.update(zip(batch, self._merge_in_step(batch, width)))
        return [encoded[piece] for piece in byte_pieces]

    def _merge_one(self, piece: bytes, width: int) -> bytes:
        """Encode one piece as packed ids, using a segment tree with ``width`` leaves."""
        size = len(piece)
        ranks = self._ranks
        no_pair = self._none * width
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [no_pair] * (2 * width)

        def update(position: int, end: int) -> None:
            rank = ranks.get(piece[position:end]) if end <= size else None
            node = width + position
            min_value = no_pair if rank is None else rank * width + position
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        for position in range(size):
            update(position, position + 2)
        while tree[1] < no_pair:
            left = tree[1] % width
            right = next_pos[left]
            after = next_pos[right]
            next_pos[left], prev_pos[after] = after, left
            update(right, right)
            update(left, next_pos[after])
            if left:
                update(prev_pos[left], after)
        ids, position = [], 0
        while position < size:
            ids.append(ranks[piece[position : next_pos[position]]])
            position = next_pos[position]
        return np.array(ids, ID_TYPE).tobytes()

    def _merge_in_step(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Vectorised ``_merge_one``: each iteration applies one merge per unfinished piece.

        The last column of each table is a sentinel for the missing neighbour at either end.
        """
        rows, positions = np.arange(len(pieces)), np.arange(width + 1)
        tokens = np.full((len(pieces), width + 1), self._none)
        in_piece = positions < np.fromiter(map(len, pieces), np.int64)[:, None]
        tokens[in_piece] = self._byte_ranks[np.frombuffer(b"".join(pieces), np.uint8)]
        next_pos = np.tile(positions + 1, (len(pieces), 1))
        prev_pos = next_pos - 2
        levels = [self._rank_of(tokens[:, :-1], tokens[:, 1:]) * width + positions[:-1]]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()

        def update(
            rows: np.ndarray, position: np.ndarray, rank: np.ndarray | int
        ) -> None:
            base = rows * 2 * width
            node = width + position
            min_value = rank * width + position
            trees[base + node] = min_value
            for _ in levels[1:]:
                min_value = np.minimum(min_value, trees[base + (node ^ 1)])
                node >>= 1
                trees[base + node] = min_value

        while len(rows := rows[trees[rows * 2 * width + 1] < self._none * width]):
            merged, left = np.divmod(trees[rows * 2 * width + 1], width)
            before = prev_pos[rows, left]
            right = next_pos[rows, left]
            after = next_pos[rows, right]
            tokens[rows, left], tokens[rows, right] = merged, self._none
            next_pos[rows, left], prev_pos[rows, after] = after, left
            update(rows, right, self._none)
            update(rows, left, self._rank_of(merged, tokens[rows, after]))
            has_prev = left > 0
            update(
                rows[has_prev],
                before[has_prev],
                self._rank_of(tokens[rows, before], merged)[has_prev],
            )
        is_token = tokens != self._none
        return pack_id_runs(tokens[is_token], is_token.sum(axis=1))

    def _pair_key(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * (self._none + 1) + right

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_none`` if it cannot be merged."""
        indices = self._pairs.get_indexer(self._pair_key(left, right).ravel())
        return self._pair_ranks[indices].reshape(left.shape)
