from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from hemline.llm.components import EDGE_SCHEMA, connected_components
from hemline.llm.covering import assign_anchors, find_near_duplicate_edges
from hemline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.frames import collect_by_key, create_dataframe
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, prose


def to_signed_int64(value: int) -> int:
    return int(np.uint64(value).astype(np.int64))


def generate_clustered_fingerprints(n_steps: int) -> dict[int, int]:
    """Generate fingerprints by flipping a few bits of earlier ones, as ``{signed: unsigned}``."""
    rng = Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(n_steps):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return {to_signed_int64(fingerprint): fingerprint for fingerprint in fingerprints}


@pytest.mark.parametrize(
    ("session_name", "distance"), [("spark", 1), ("strained_spark", 3), ("spark", 4)]
)
def test_anchor_blocking_preserves_connected_components(
    request, session_name, distance
):
    fingerprints = generate_clustered_fingerprints(1200)
    fingerprints_df = create_dataframe(
        request.getfixturevalue(session_name), "fingerprint bigint", zip(fingerprints)
    )
    roots = collect_by_key(
        connected_components(find_near_duplicate_edges(fingerprints_df, distance)),
        "node",
        "root",
    )
    assert {
        key: roots.get(key, key) for key in fingerprints
    } == plain.find_connected_components(fingerprints, distance)


def test_each_fingerprint_half_has_one_primary_anchor_within_one_bit(spark):
    fingerprints = generate_clustered_fingerprints(100)
    assignments = assign_anchors(
        create_dataframe(spark, "fingerprint bigint", zip(fingerprints)), 3
    ).collect()
    primary_assignments = [
        (anchor, fingerprints[key])
        for anchor, key, is_primary in assignments
        if is_primary
    ]
    assert len(primary_assignments) == 2 * len(fingerprints) and len(
        assignments
    ) <= 34 * len(fingerprints)
    for anchor, fingerprint in primary_assignments:
        assert ((anchor ^ fingerprint >> 32 * (anchor >> 32)) % 2**32).bit_count() <= 1


def test_long_chain_and_star_graph_each_form_one_component(strained_spark):
    chain = Random(2).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1100)] * 2
    roots = collect_by_key(
        connected_components(create_dataframe(strained_spark, EDGE_SCHEMA, edges)),
        "node",
        "root",
    )
    assert Counter(roots.values()) == {0: 300, 1000: 101}


def test_groups_match_brute_force_comparison(session):
    original = prose(1, 400)
    variants = [f"{original} {prose(n, n % 12)}" for n in range(60)]
    texts = dict(
        enumerate([*map(prose, range(20)), *variants, *[original.upper()] * 40])
    )
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    component_ids = plain.find_connected_components(fingerprints)
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    documents_df = create_documents_df(session, texts.items())
    groups = collect_by_key(
        near_duplicate_groups(documents_df), "doc_id", "fingerprint", "component_id"
    )
    assert groups == {
        doc_id: (to_signed_int64(fingerprints[doc_id]), component_ids[doc_id])
        for doc_id in texts
    }
    assert set(
        collect_by_key(drop_near_duplicates(documents_df), "doc_id", "text")
    ) == set(component_ids.values())


def test_edge_case_rows(odd_documents):
    groups = near_duplicate_groups(odd_documents).collect()
    expected = [
        (doc_id, to_signed_int64(plain.simhash(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(row[:2] for row in groups) == Counter(expected)
    assert {row.doc_id for row in groups if row.component_id == 1} == {1, 2, 3, None}
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected_ids = [1, 4, 5, 7, 7, 9, 10, None, -(2**63), 2**63 - 1]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )


def test_empty_input(no_documents):
    assert near_duplicate_groups(no_documents).isEmpty()
