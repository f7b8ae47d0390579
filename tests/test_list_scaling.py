"""Tests for shuffle behaviour when fitting and serving recommendations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hemline.operators.recommend import als, collaborative, matrix
from hemline.operators.recommend.approximate import approximate_top_lists
from hemline.operators.recommend.calls import build_cohort_queries
from hemline.operators.recommend.collaborative import FactorModel
from hemline.operators.recommend.matching import find_top_k_matches
from hemline.operators.recommend.matrix import PurchaseMatrix
from hemline.settings import RecommenderSettings
from hemline.sources.storage import materialise
from tests.frames import collect_by_key, collect_ranked_lists

SMALL_MODEL_SETTINGS = RecommenderSettings(factors=3, iterations=2)


def get_physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def solves_vectors_after_last_shuffle(df, capsys) -> bool:
    """Return whether the plan computes customer vectors after its last shuffle."""
    downstream_plan, embedding_node, _ = get_physical_plan(df, capsys).partition(
        "MapInArrow embedded"
    )
    return bool(embedding_node) and "Exchange" not in downstream_plan


@pytest.fixture(scope="module")
def pairs(spark):
    """Return interactions in a session that splits even small files into many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    columns = (
        "id DIV 3 AS customer_id",
        "concat('p', id * 7 % 20) AS product_id",
        "2d AS weight",
    )
    return materialise(session.range(90, numPartitions=1).selectExpr(*columns))


@pytest.fixture(scope="module")
def model(pairs):
    return FactorModel.fit_pairs(pairs, SMALL_MODEL_SETTINGS)


@pytest.fixture
def counted_model(pairs, monkeypatch):
    """Return a model and an accumulator counting customer vectors computed after fitting."""
    n_solved = pairs.sparkSession.sparkContext.accumulator(0)
    original_embedder = PurchaseMatrix.embedder

    def make_counting_embedder(purchases, factors, embed):
        def count_and_embed(baskets, factors):
            n_solved.add(len(baskets))
            return embed(baskets, factors)

        return original_embedder(purchases, factors, count_and_embed)

    monkeypatch.setattr(PurchaseMatrix, "embedder", make_counting_embedder)
    return FactorModel.fit_pairs(pairs, SMALL_MODEL_SETTINGS), n_solved


@pytest.fixture(scope="module")
def catalog(pairs):
    columns = (
        "concat('p', id) AS product_id",
        "array('SS', 'AW', NULL)[int(id % 3)] AS season",
    )
    return pairs.sparkSession.range(18).selectExpr(*columns)


def test_extra_input_partitions_do_not_increase_shuffled_partial_sums(
    pairs, monkeypatch
):
    partition_counts = []
    original_sum_baskets = matrix._sum_baskets

    def sum_baskets_spy(baskets, *args):
        partition_counts.append(baskets.rdd.getNumPartitions())
        return original_sum_baskets(baskets, *args)

    monkeypatch.setattr(matrix, "_sum_baskets", sum_baskets_spy)
    purchases = matrix.PurchaseMatrix.of(pairs)
    als.factorise(purchases, SMALL_MODEL_SETTINGS)
    assert purchases.baskets.rdd.getNumPartitions() > 1 and partition_counts == [1, 1]


def test_customer_vectors_include_purchased_products(pairs):
    vectors = matrix.PurchaseMatrix.of(pairs).customer_vectors(
        np.ones((20, 1)), lambda baskets, _: np.ones((len(baskets), 1))
    )
    purchased = {row.customer_id: set(row.bought) for row in vectors.collect()}
    assert purchased == {
        n: {f"p{(3 * n + k) * 7 % 20}" for k in range(3)} for n in range(30)
    }


def test_top_lists_do_not_shuffle_customers(model, capsys):
    assert "Exchange" not in get_physical_plan(model.top_lists(), capsys)


def test_season_filter_is_applied_during_scoring(model, catalog, capsys):
    queries = build_cohort_queries(model.customers.select("customer_id"), 2, ["SS"])
    candidates = collaborative.generate_candidates(model, queries, col("size"), catalog)
    assert "Window" not in get_physical_plan(candidates, capsys)


@pytest.mark.parametrize("offers_per_block", [1000, 12])
def test_group_filter_is_applied_after_top_k(model, catalog, offers_per_block):
    season_filters = [[], ["SS"], ["AW", "SS"], ["resort"]]
    filter_col = lit(season_filters)[(col("customer_id") % 4).cast("int")]
    queries = model.customers.withColumns(
        {"depth": lit(5), "length": lit(2), "wanted": filter_col}
    )
    items = model.products.join(
        catalog.withColumnRenamed("season", "group"), "product_id", "left"
    )
    seasons = collect_by_key(catalog, "product_id", "season")
    expected = {}
    for customer, top_products in collect_ranked_lists(model.top_lists(5)).items():
        season_filter = season_filters[customer % 4]
        if filtered := [
            product
            for product in top_products
            if not season_filter or seasons.get(product) in season_filter
        ]:
            expected[customer] = filtered[:2]
    matches = find_top_k_matches(
        queries, items, "customer_id", "product_id", None, offers_per_block
    )
    assert collect_ranked_lists(matches) == expected


def test_product_details_join_avoids_skewed_hash_partitioning(pairs, catalog, capsys):
    assert "hashpartitioning" not in get_physical_plan(
        collaborative.with_product_details(pairs, catalog), capsys
    )


@pytest.mark.parametrize("has_catalog", [False, True])
def test_queries_join_baskets_before_vectors_are_computed(
    model, catalog, capsys, has_catalog
):
    queries = build_cohort_queries(
        model.products.sparkSession.range(40).toDF("customer_id"), 2, ["SS"]
    )
    from_baskets, from_vectors = (
        collaborative.generate_candidates(
            scorer, queries, col("size"), catalog if has_catalog else None
        )
        for scorer in (model, FactorModel(model.customers, model.products))
    )
    assert solves_vectors_after_last_shuffle(from_baskets, capsys)
    assert (
        collect_ranked_lists(from_baskets) == collect_ranked_lists(from_vectors) != {}
    )


def test_customers_are_indexed_before_vectors_are_computed(model, capsys):
    factors_df = model.factor_table()
    assert solves_vectors_after_last_shuffle(factors_df, capsys)
    actual = collect_by_key(factors_df.where("kind = 'customer'"), "idx", "factors")
    assert actual == collect_by_key(model.customers, "customer_id", "vector")


def test_top_lists_compute_each_vector_once_without_materialising(counted_model):
    model, n_solved = counted_model
    recommendations = model.top_lists()
    assert n_solved.value == 0
    assert len(collect_ranked_lists(recommendations)) == n_solved.value == 30


def test_approximate_top_lists_compute_sampled_customer_vectors_twice(counted_model):
    model, n_solved = counted_model
    recommendations = approximate_top_lists(model, 2)
    assert n_solved.value == 30
    assert len(collect_ranked_lists(recommendations)) == 30 and n_solved.value == 60


def test_customers_are_filtered_before_vectors_are_computed(model, capsys):
    recommendations = model.of(
        model.products.sparkSession.range(28, 33).toDF("customer_id")
    ).top_lists()
    assert solves_vectors_after_last_shuffle(recommendations, capsys)
    all_recommendations = collect_ranked_lists(model.top_lists())
    assert collect_ranked_lists(recommendations) == {
        customer: all_recommendations[customer] for customer in (28, 29)
    }
