from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from hemline.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, unpack_token_ids
from hemline.llm.kernels import memo
from hemline.llm.kernels.merges import BytePairCodec
from hemline.llm.vocabularies import vocabulary_path
from tests.frames import create_dataframe
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_ROWS

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_rank_file(vocabulary_path(RANK_FILE))


@pytest.mark.parametrize("texts_at_once", [1, 600], ids=["one tree", "trees in step"])
@pytest.mark.parametrize("seed", range(3))
def test_merges_match_tiktoken_with_random_ranks(monkeypatch, seed, texts_at_once):
    """A two-letter alphabet causes many ties; random ranks let merges lower a neighbour's rank."""
    rng = Random(seed)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("ab", k=rng.randint(2, max_length)))

    monkeypatch.setattr(memo, "_MAX_MEMO_BYTES", 2000)
    tokens = SINGLE_BYTES + list(
        dict.fromkeys(random_text(5).encode() for _ in range(60))
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "ab", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    codec = BytePairCodec(tokens, SPLIT_PATTERN)
    texts = [random_text(40) for _ in range(1200)]
    for start in range(0, len(texts), texts_at_once):
        batch = texts[start : start + texts_at_once]
        expected = [
            plain.pack_token_ids(reference.encode_ordinary(text)) for text in batch
        ]
        assert codec.encode(pa.array(batch)).to_pylist() == expected


def test_edge_case_rows_match_tiktoken_and_round_trip(bpe, odd_documents):
    reference = plain.load_tiktoken_encoding(vocabulary_path(RANK_FILE), SPLIT_PATTERN)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = reference.encode_ordinary(text or "")
        expected[
            doc_id, len(ids), plain.pack_token_ids(ids), (text or "").encode(), "mine"
        ] += 1
    decoded_df = bpe.decode(bpe.encode(odd_documents))
    assert (
        Counter(
            decoded_df.select("doc_id", "n_tokens", "ids", "decoded", "row").collect()
        )
        == expected
    )


def test_unpacks_token_ids_and_decodes_null_as_empty(spark):
    tiny_bpe = ByteBpe([*SINGLE_BYTES, b"aa"])
    encoded_df = tiny_bpe.encode(create_dataframe(spark, "text string", [("aaa",)]))
    assert encoded_df.select(unpack_token_ids(col("ids"))).first()[0] == [256, 97]
    assert (
        tiny_bpe.decode(encoded_df.withColumn("ids", lit(None).cast("binary")))
        .first()
        .decoded
        == b""
    )


def test_empty_input(bpe, no_documents):
    assert bpe.decode(bpe.encode(no_documents)).isEmpty()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        ByteBpe(SINGLE_BYTES[1:])
