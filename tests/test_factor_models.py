from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, size

from hemline.operators.recommend import als, backtest, collaborative, evaluation, svd
from hemline.operators.recommend.approximate import (
    approximate_top_lists,
    select_candidate_products,
)
from hemline.operators.recommend.collaborative import FactorModel
from hemline.operators.recommend.interactions import build_interactions
from hemline.operators.recommend.matching import find_top_k_matches
from hemline.operators.recommend.matrix import PRODUCT_CELLS_SETTING, PurchaseMatrix
from hemline.queries import recommendations_sql
from hemline.settings import RecommenderSettings
from hemline.sources.storage import materialise
from hemline.sources.tables import Tables
from tests.compare import assert_same_rows, run_sql
from tests.frames import collect_by_key, create_dataframe, collect_ranked_lists

SMALL_MODEL_SETTINGS = RecommenderSettings(factors=4, iterations=5)
PURCHASE_LOG_SCHEMA = "customer_id string, product_id, order_date, revenue"


def segmented_purchases(spark):
    """Return purchases for three customer segments with disjoint product sets."""
    rng = Random(2)
    rows = [
        (f"{segment}-{customer}", f"{segment}{product:02d}", f"2024-01-0{day}", 40.0)
        for segment in "abc"
        for customer in range(30)
        for day, product in enumerate(rng.sample(range(10), 6), start=1)
    ]
    return create_dataframe(spark, PURCHASE_LOG_SCHEMA, rows)


def stack_vectors(vectors, key: str) -> np.ndarray:
    return np.array(
        [vector for _, vector in sorted(collect_by_key(vectors, key, "vector").items())]
    )


def to_dense_matrix(interactions) -> np.ndarray:
    pivoted = interactions.toPandas().pivot(
        index="customer_id", columns="product_id", values="weight"
    )
    return pivoted.fillna(0).to_numpy()


@pytest.fixture(scope="module")
def tribe_model(spark):
    return FactorModel.fit(
        segmented_purchases(spark), replace(SMALL_MODEL_SETTINGS, factors=3)
    )


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("keep_eligible", [None, 4])
@pytest.mark.parametrize("offers_per_block", [1000, 7])
def test_top_k_matches_equal_brute_force(spark, offers_per_block, keep_eligible):
    rng = Random(1)

    def make_random_vector() -> list[float]:
        return [float(rng.randrange(-1, 3)) for _ in range(3)]

    items = [(f"o{n}", make_random_vector(), rng.sample("xyz", 1)) for n in range(30)]
    item_ids = [item_id for item_id, _, _ in items] + ["unknown"]
    queries = [
        (
            n,
            make_random_vector(),
            rng.sample("xyzq", n % 4),
            rng.sample(item_ids, n % 32),
            n % 7 * 6,
        )
        for n in range(2500)
    ]
    expected = {}
    for query_id, query_vector, tags, excluded, depth in queries:
        candidates = [
            item for item in items if item[0] not in excluded and item[2][0] in tags
        ]
        ranked = sorted(
            candidates, key=lambda item: (-np.dot(query_vector, item[1]), item[0])
        )
        top_ids = [
            item_id
            for item_id, _, _ in ranked[:depth]
            if not keep_eligible or item_id > "o2"
        ]
        if top_ids:
            expected[query_id] = top_ids[:keep_eligible]

    shared_schema = "vector array<double>, tags array<string>"
    matches = find_top_k_matches(
        create_dataframe(
            spark,
            f"seeker int, {shared_schema}, excluded array<string>, depth int",
            queries,
        ),
        create_dataframe(spark, f"offer string, {shared_schema}", items).selectExpr(
            "*", "offer > 'o2' eligible"
        ),
        "seeker",
        "offer",
        offers_per_block=offers_per_block,
        keep_eligible=keep_eligible,
    )
    assert collect_ranked_lists(matches, "seeker", "offer") == expected


def test_als_matches_reference_implementation(session, awkward_dir):
    interactions = materialise(
        build_interactions(Tables(session, awkward_dir).transactions)
    )
    matrix = PurchaseMatrix.of(interactions)
    customers, products = als.factorise(
        matrix, replace(SMALL_MODEL_SETTINGS, iterations=2)
    )

    def solve(weights: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
        lhs = fixed_factors.T * (
            1 + weights[:, None, :]
        ) @ fixed_factors + 0.01 * np.eye(4)
        rhs = np.where(weights > 0, 1 + weights, 0) @ fixed_factors
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]

    weights = to_dense_matrix(interactions).clip(0)
    expected = matrix.random_factors(4, SMALL_MODEL_SETTINGS.seed)
    for _ in range(2):
        expected = solve(weights.T, solve(weights, expected))
    assert stack_vectors(products, "product_id") == pytest.approx(expected, abs=1e-4)
    assert stack_vectors(customers, "customer_id") == pytest.approx(
        solve(weights, expected), abs=1e-4
    )


@pytest.mark.parametrize(("algorithm", "iterations"), [("als", 4), ("svd", 30)])
def test_scores_are_independent_of_execution_plan(
    spark, sample_dir, algorithm, iterations
):
    def compute_scores(session) -> np.ndarray:
        settings = RecommenderSettings(algorithm=algorithm, iterations=iterations)
        model = FactorModel.fit(Tables(session, sample_dir).transactions, settings)
        return (
            stack_vectors(model.customers, "customer_id")
            @ stack_vectors(model.products, "product_id").T
        )

    join_session = spark.newSession()
    join_session.conf.set(PRODUCT_CELLS_SETTING, 0)
    join_session.conf.set("spark.sql.shuffle.partitions", 5)
    assert np.abs(compute_scores(join_session) - compute_scores(spark)).max() < 1e-6


def test_svd_warns_when_not_converged(spark):
    matrix = PurchaseMatrix.of(
        materialise(build_interactions(segmented_purchases(spark)))
    )
    with pytest.warns(svd.ConvergenceWarning):
        svd.decompose(matrix, replace(SMALL_MODEL_SETTINGS, iterations=2))


def test_svd_matches_numpy(session, awkward_dir):
    interactions = materialise(
        build_interactions(Tables(session, awkward_dir).transactions)
    )
    decomposition = svd.decompose(
        PurchaseMatrix.of(interactions), RecommenderSettings(factors=4)
    )
    weights = to_dense_matrix(interactions)
    components = stack_vectors(decomposition.products, "product_id")
    _, singular_values, vt = np.linalg.svd(weights)
    assert decomposition.singular_values == pytest.approx(
        singular_values[:4], rel=0.002
    )
    assert components.T @ components == pytest.approx(np.eye(4), abs=1e-9)
    assert components @ components.T == pytest.approx(vt[:4].T @ vt[:4], abs=0.01)
    assert stack_vectors(decomposition.customers, "customer_id") == pytest.approx(
        weights @ components
    )


def test_recommendations_stay_within_customer_segment(spark, tribe_model):
    recommendations = collect_ranked_lists(tribe_model.top_lists(4))
    purchased = {
        (row.customer_id, row.product_id)
        for row in segmented_purchases(spark).collect()
    }
    assert len(recommendations) == 90
    for customer, products in recommendations.items():
        assert [product[0] for product in products] == [customer[0]] * 4
        assert purchased.isdisjoint((customer, product) for product in products)


@pytest.mark.parametrize("algorithm", ["als", "svd"])
def test_fit_handles_minimal_and_empty_input(spark, algorithm):
    settings = RecommenderSettings(algorithm=algorithm, iterations=1)
    transactions = create_dataframe(
        spark, PURCHASE_LOG_SCHEMA, [("a", "x", None, 5.0), ("b", "x", None, 0.0)]
    )
    model = FactorModel.fit(transactions, settings)
    assert model.top_lists().isEmpty()
    assert collect_ranked_lists(model.including_bought().top_lists()) == {
        "a": ["x"],
        "b": ["x"],
    }
    assert FactorModel.fit(transactions.limit(0), settings).top_lists().isEmpty()


def test_customers_and_products_without_positive_weight_get_zero_factors(spark):
    rows = [
        ("a", "x", None, 5.0),
        ("a", "gift", None, 0.0),
        ("refunded", "x", None, -0.5),
    ]
    model = FactorModel.fit(
        create_dataframe(spark, PURCHASE_LOG_SCHEMA, rows),
        RecommenderSettings(iterations=2),
    )
    assert stack_vectors(model.customers, "customer_id").any(axis=1).tolist() == [
        True,
        False,
    ]
    assert stack_vectors(model.products, "product_id").any(axis=1).tolist() == [
        False,
        True,
    ]


def test_recommend_skips_unknown_customers_and_caps_at_available_products(spark):
    model = FactorModel.fit(
        segmented_purchases(spark),
        replace(SMALL_MODEL_SETTINGS, algorithm="svd", iterations=30),
    )
    cohort = create_dataframe(
        spark, "customer_id string", [("a-1",), ("a-1",), ("nobody",), (None,)]
    )
    recommendations = collect_ranked_lists(
        collaborative.recommend(model, cohort, size=100)
    )
    assert {
        customer: len(products) for customer, products in recommendations.items()
    } == {"a-1": 24}


def test_recommendations_recover_held_out_purchases(spark):
    short_history = create_dataframe(
        spark,
        PURCHASE_LOG_SCHEMA,
        [("thin", f"a0{n}", "2024-01-01", 9.0) for n in range(3)],
    )
    transactions = segmented_purchases(spark).union(short_history)
    holdout_pdf = evaluation.build_holdout_recommendations(
        transactions, 5, replace(SMALL_MODEL_SETTINGS, factors=3)
    ).toPandas()
    latest_purchases = collect_by_key(
        transactions.where("order_date = '2024-01-06'"), "customer_id", "product_id"
    )
    assert (
        dict(zip(holdout_pdf.customer_id, holdout_pdf.hidden_product_id))
        == latest_purchases
    )
    assert holdout_pdf.is_hit.sum() >= 85


def test_launch_backtest_uses_only_pre_launch_history(awkward, awkward_dir):
    launch_date = backtest.latest_launch(awkward.transactions)
    backtest_df = materialise(
        backtest.launch_backtest(
            awkward.transactions,
            awkward.catalog,
            launch_date,
            settings=SMALL_MODEL_SETTINGS,
        )
    )
    expected = run_sql(recommendations_sql.MODEL_FREE_BACKTEST, awkward_dir)
    assert str(launch_date) == "2025-02-01"
    assert_same_rows(backtest_df.where("method != 'collaborative'"), expected)
    customer_counts = collect_by_key(
        backtest.method_summary(backtest_df), "method", "customers"
    )
    assert list(customer_counts.values()) == [len(expected) // 2] * 3


def test_approximate_top_lists_have_full_length_and_high_recall(spark):
    rng = np.random.default_rng(4)
    products = [
        (f"p{n}", (rng.normal(size=4) / (1 + n / 20)).tolist()) for n in range(300)
    ]
    customers = [(n, rng.normal(size=4).tolist(), ["p0"]) for n in range(4000)]
    heavy_buyer = (-1, [1.0] * 4, [product_id for product_id, _ in products[:250]])
    model = FactorModel(
        create_dataframe(
            spark,
            "customer_id, vector array<double>, excluded array<string>",
            [*customers, heavy_buyer],
        ),
        create_dataframe(spark, "product_id, vector array<double>", products),
    )
    exact = collect_ranked_lists(model.top_lists())
    approx = collect_ranked_lists(approximate_top_lists(model))
    assert select_candidate_products(model, 10, 0.98).count() < 100
    assert {len(product_ids) for product_ids in approx.values()} == {10}
    assert (
        np.mean(
            [len(set(approx[customer]) & set(exact[customer])) for customer in exact]
        )
        > 9.5
    )
    assert approx[-1] == exact[-1]


def test_factor_table_indexes_customers_and_products(tribe_model):
    by_kind = tribe_model.factor_table().groupBy("kind")
    summary = by_kind.agg(count_distinct("idx"), F.max("idx"), F.min(size("factors")))
    assert sorted(summary.collect()) == [
        ("customer", 90, 89, 3),
        ("product", 30, 29, 3),
    ]
