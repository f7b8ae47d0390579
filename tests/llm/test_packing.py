from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hemline.llm.layouts import best_fit_decreasing, plan_layouts
from hemline.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from hemline.llm.vocabularies import vocabulary_path
from tests.compare import assert_same_rows
from tests.frames import create_dataframe
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_ROWS

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def expand_layouts(layouts) -> list[list[int]]:
    return sorted(
        sorted(length for length, copies in layout.runs for _ in range(copies))
        for layout in layouts
        for _ in range(layout.repeats)
    )


@given(st.lists(st.integers(1, 20), max_size=25))
def test_plan_packs_every_chunk_and_prefers_exact_fits(lengths):
    sequences = expand_layouts(plan_layouts(Counter(lengths), 20))
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert all(0 < sum(sequence) <= 20 for sequence in sequences)
    *others, longest = sorted(lengths) or [0]
    if any(
        sum(subset) == 20 - longest
        for n in range(4)
        for subset in combinations(others, n)
    ):
        assert any(
            longest in sequence and sum(sequence) == 20 for sequence in sequences
        )


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_chunk_best_fit(lengths):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=20)
        if gap < 20:
            gaps.remove(gap)
        gaps.append(gap - length)
    assert sorted(
        20 - sum(s) for s in expand_layouts(best_fit_decreasing(Counter(lengths), 20))
    ) == sorted(gaps)


def test_exact_fits_use_fewer_sequences_than_best_fit_alone():
    counts = {51: 6_000_000, 27: 6_000_000, 26: 6_000_000, 23: 12_000_000}
    assert (
        sum(layout.repeats for layout in best_fit_decreasing(counts, 100)) == 11_000_000
    )
    assert sum(layout.repeats for layout in plan_layouts(counts, 100)) == 9_000_000


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizer(odd_documents, vocabulary):
    path = vocabulary_path(vocabulary)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), 512)):
            chunk = ids[start : start + 512]
            expected[
                doc_id, chunk_index, start, len(chunk), plain.pack_token_ids(chunk)
            ] += 1
    assert Counter(tokenize_and_chunk(odd_documents, path, 512).collect()) == expected


def test_skewed_lengths_pack_tightly_regardless_of_partitioning(spark, strained_spark):
    rng = Random(1)
    rows = [(n, 0, 7 if n % 3 == 0 else rng.randint(1, 40)) for n in range(3000)]
    packed_df = pack_chunks(create_dataframe(spark, PIECES_SCHEMA, rows), 64)
    sequence_lengths = plain.get_sequence_lengths(packed_df.collect(), 64)
    assert sum(sequence_lengths) == sum(length for *_, length in rows)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 64)
    assert_same_rows(
        pack_chunks(
            create_dataframe(strained_spark, PIECES_SCHEMA, rows[::-1]).repartition(5),
            64,
        ),
        packed_df,
    )


def test_edge_case_chunks(spark):
    rows = [(None, None, 5), (None, None, 5), (1, 0, None), (2, 0, 0), (3, 0, 11)]
    chunks_df = create_dataframe(spark, PIECES_SCHEMA, rows).selectExpr(
        "*", "'x' AS offset", "'y' AS row_id"
    )
    packed_df = pack_chunks(chunks_df, 10).select(
        "length", "row_id", "sequence_id", "offset"
    )
    assert set(packed_df.collect()) == {
        (5, "y", 0, 0),
        (5, "y", 0, 5),
        *((length, "y", None, None) for length in (None, 0, 11)),
    }


def test_sequences_contain_chunks_at_assigned_offsets(odd_documents):
    packed_df = pack_chunks(
        tokenize_and_chunk(odd_documents, vocabulary_path("word_bpe_49k.json"))
    )
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences_by_id) == list(range(len(sequences_by_id)))
    for chunk in packed_df.collect():
        sequence = sequences_by_id[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
        assert len(sequence.ids) == 4 * sequence.n_tokens <= 4 * 2048


def test_empty_input(no_documents):
    assert pack_chunks(
        tokenize_and_chunk(no_documents, vocabulary_path("word_bpe_49k.json"))
    ).isEmpty()
