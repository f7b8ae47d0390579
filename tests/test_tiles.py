"""Test single-tile scoring against a brute-force loop over all pairs."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hemline.operators.recommend.kernels.tiles import top_k_in_tile
from tests.frames import create_arrow_table

RESULT_SCHEMA = pa.schema(
    {"seeker": "int32", "offer": "int32", "score": "float64", "rank": "int32"}
)
COMMON_SCHEMA = "features array<string>, vector array<double>, tags array<string>"


def sparse_dot_product(query: tuple, candidate: tuple) -> float:
    query_weights = dict(zip(query[1], query[2]))
    return sum(
        query_weights.get(feature, 0.0) * value
        for feature, value in zip(candidate[1], candidate[2])
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    random=st.randoms(use_true_random=True),
    n_offers=st.sampled_from([0, 1, 5, 60, 400]),
    features=st.sampled_from(["ab", "abcdefgh"]),
    values=st.sampled_from([[1.0], [-1.0, 0.0, 0.5, 2.0, 2.0 + 2**-40, 3.25]]),
    depths=st.sampled_from([[1], [2, 9], [10**6]]),
)
def test_returns_top_k_eligible_candidates_per_query(
    random, n_offers, features, values, depths
):
    def generate_row(row_id: int) -> tuple:
        feature_names = random.sample(features, random.randrange(3))
        tags = random.sample("xyz", random.randrange(4))
        return row_id, feature_names, random.choices(values, k=len(feature_names)), tags

    def sample_excluded_ids() -> list[int]:
        return random.choices(
            range(n_offers + 1), k=random.choice([0, 3, 2 * n_offers])
        )

    candidates = [
        generate_row(candidate_id)
        for candidate_id in random.sample(range(n_offers), n_offers)
    ]
    queries = [
        (*generate_row(query_id), sample_excluded_ids(), random.choice(depths))
        for query_id in range(6)
    ]

    expected = []
    for query in queries:
        query_id, _, _, tags, excluded_ids, k = query
        eligible = [
            candidate
            for candidate in candidates
            if candidate[0] not in excluded_ids and {*tags} & {*candidate[3]}
        ]
        top_k = sorted(
            (-round(sparse_dot_product(query, candidate), 9), candidate[0])
            for candidate in eligible
        )[:k]
        expected += [
            (query_id, candidate_id, -neg_score, rank)
            for rank, (neg_score, candidate_id) in enumerate(top_k, 1)
        ]

    actual = top_k_in_tile(
        create_arrow_table(
            f"seeker int, {COMMON_SCHEMA}, excluded array<int>, depth int", queries
        ),
        create_arrow_table(f"offer int, {COMMON_SCHEMA}", candidates),
        RESULT_SCHEMA,
        digits=9,
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected
