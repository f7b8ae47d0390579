"""Shuffle-free byte-level BPE encoding and decoding.

Token ids are packed as little-endian unsigned 32-bit integers, the format that trainers
memory-map. Use ``unpack_token_ids`` to convert them to an array.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from hemline.llm.columns import apply_kernel, text_or_empty
from hemline.llm.kernels.memo import ID_TYPE, unpacked
from hemline.llm.kernels.merges import BytePairCodec
from hemline.llm.vocabularies import read_vocabulary

# Standard byte-level pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBpe:
    """Byte-level BPE tokenizer defined by a rank-ordered vocabulary and a pre-tokenization regex.

    A pre-token found in the vocabulary is emitted directly. Otherwise its bytes are merged, lowest
    rank first, with ties going to the leftmost pair. Special tokens are not supported.
    """

    def __init__(
        self, tokens: Sequence[bytes], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._codec = BytePairCodec(tokens, split_pattern)

    @classmethod
    def from_rank_file(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a ``.tiktoken`` file containing one Base64-encoded token and its rank per line."""
        entries = (line.split() for line in read_vocabulary(path).splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        if set(tokens) != set(range(len(tokens))):
            raise ValueError(f"the ranks in {path} must run from 0 without gaps")
        return cls([tokens[rank] for rank in sorted(tokens)], split_pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text``, adding the packed ``ids`` and their count, ``n_tokens``.

        Null or empty text produces no ids. All rows and other columns are preserved, including
        nulls and duplicates. Existing ``ids`` and ``n_tokens`` columns are overwritten.
        """
        encoded = docs.withColumn(
            "ids", apply_kernel(text_or_empty(), self._codec.encode, "binary")
        )
        return encoded.withColumn("n_tokens", _n_tokens())

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` to bytes, adding or overwriting the ``decoded`` column.

        The result is binary because a truncated token sequence may end mid-character. Null ids
        decode to empty bytes, and an out-of-vocabulary id fails the job.
        """
        return encoded.withColumn(
            "decoded", apply_kernel(col("ids"), self._codec.decode, "binary")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` with the ``encode`` and ``decode`` columns, using a single UDF."""
        trip_col = apply_kernel(
            text_or_empty(), self._codec.round_trip, "ids binary, decoded binary"
        )
        result_df = docs.select("doc_id", trip_col.alias("trip")).select(
            "doc_id", "trip.*"
        )
        return result_df.withColumn("n_tokens", _n_tokens())


def unpack_token_ids(ids: Column) -> Column:
    """Unpack binary token ids into an integer array."""
    return apply_kernel(ids, unpacked, "array<int>")


def _n_tokens() -> Column:
    return (length("ids") / ID_TYPE.itemsize).cast("bigint")
