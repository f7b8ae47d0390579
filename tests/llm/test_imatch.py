from __future__ import annotations

import math
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from hemline.llm import imatch
from hemline.llm.imatch import (
    IMatchSettings,
    build_lexicon,
    signature_similarity,
    with_signatures,
)
from tests.frames import collect_by_key
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_physical_plan,
    prose,
)

TEXTS = dict(enumerate(f"The {prose(n, 200)}" for n in range(60)))


def spark_xxhash64(*chunks: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, which seeds each value's hash with the previous hash."""
    state = 42
    for chunk in chunks:
        state = xxhash.xxh64_intdigest(chunk, state)
    return state - (state >> 63 << 64)


@pytest.mark.parametrize("broadcast_terms", [10**6, 0], ids=["broadcast", "shuffled"])
def test_signatures_match_reference(strained_spark, monkeypatch, broadcast_terms):
    terms_by_doc = {
        n: set(re.findall(r"\w+", text.lower())) for n, text in TEXTS.items()
    }
    doc_frequencies = Counter(
        term for doc_terms in terms_by_doc.values() for term in doc_terms
    )
    lexicon = {
        term
        for term, n in doc_frequencies.items()
        if n >= 2 and 1 <= math.log(len(TEXTS) / n) <= 9
    }
    assert "the" not in lexicon and 0 < len(lexicon) < len(doc_frequencies) - 1

    def compute_signature(doc_terms: set[str], mask: int, value: int) -> int | None:
        hashes = sorted(spark_xxhash64(term.encode()) for term in doc_terms & lexicon)
        subset_hashes = [
            struct.pack("<q", term_hash)
            for term_hash in hashes
            if term_hash & mask == value
        ]
        return spark_xxhash64(*subset_hashes) if subset_hashes else None

    monkeypatch.setattr(imatch, "_MAX_BROADCAST_TERMS", broadcast_terms)
    documents_df = create_documents_df(strained_spark, TEXTS.items())
    subsets = IMatchSettings().subsets()
    signatures_df = with_signatures(documents_df, build_lexicon(documents_df))
    expected = {
        n: [compute_signature(doc_terms, *subset) for subset in subsets]
        for n, doc_terms in terms_by_doc.items()
    }
    assert collect_by_key(signatures_df, "doc_id", "signatures") == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(signatures_df))


def test_similarity_decreases_with_edit_size(spark):
    words = TEXTS[0].split()
    variants = [
        TEXTS[0],
        " ".join(["typo", *reversed(words), "the"]).upper(),
        " ".join(words[:-3]),
        " ".join(words[:150]),
        TEXTS[1],
    ]
    lexicon = build_lexicon(create_documents_df(spark, TEXTS.items()))
    signatures_df = with_signatures(
        create_documents_df(spark, enumerate(variants)), lexicon
    )
    original = signatures_df.where("doc_id = 0").select("signatures").scalar()
    comparison_df = signatures_df.withColumn("original", original).orderBy("doc_id")
    scores = [
        row[0]
        for row in comparison_df.select(
            signature_similarity("signatures", "original")
        ).collect()
    ]
    assert (
        1
        == scores[0]
        == scores[1]
        > scores[2]
        > 0.8
        > scores[3]
        > 0.3
        > 0.1
        > scores[4]
    )


def test_edge_case_rows(odd_documents):
    signatures_df = with_signatures(odd_documents, build_lexicon(odd_documents))
    rows = signatures_df.withColumn(
        "text", imatch.format_signatures(col("signatures"))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in set(EDGE_CASE_ROWS)
    )
    signatures = {row.doc_id: row.text for row in rows}
    assert (
        signatures[1] == signatures[2] != signatures[4] != signatures[5]
        and signatures[6] == signatures[-(2**63)]
    )
    assert {(row.term, row.digest, row.key_0, row["a.b"]) for row in rows} == {
        ("mine",) * 4
    }


def test_empty_input(no_documents):
    assert with_signatures(no_documents, build_lexicon(no_documents)).isEmpty()
