"""Queries for product recommendations and their intermediate tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hemline.concurrency import run_concurrently
from hemline.operators.recommend import (
    backtest,
    collaborative,
    content,
    evaluation,
    interactions,
    svd,
)
from hemline.operators.recommend.also_bought import also_bought
from hemline.operators.recommend.approximate import approximate_top_lists
from hemline.operators.recommend.calls import RECOMMENDATION_COLUMNS
from hemline.operators.recommend.collaborative import FactorModel, PrecomputedScorer
from hemline.operators.recommend.content import ContentBasedModel
from hemline.operators.recommend.hybrid import HybridRecommender
from hemline.operators.recommend.interactions import PAIR_KEY
from hemline.operators.recommend.matrix import PurchaseMatrix
from hemline.operators.recommend.rerank import multipliers, rerank
from hemline.plans.report import report
from hemline.queries.profit import quadrants_by_labels
from hemline.settings import RecommenderSettings
from hemline.sources.storage import materialise
from hemline.sources.tables import Tables

_SVD_SETTINGS = RecommenderSettings(algorithm="svd")
_RERANKED_COLUMNS = (*RECOMMENDATION_COLUMNS, "placement", "reranked_score")


def cf_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-product interaction weights used to train the factor models."""
    pairs = interactions.build_interactions(Tables(spark, data_dir).transactions)
    return pairs.select(*PAIR_KEY, "weight")


def cf_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer and product IDs to their row and column indices in the purchase matrix."""
    return interactions.build_id_index(
        interactions.get_valid_purchase_lines(Tables(spark, data_dir).transactions)
    )


def cf_als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit customer and product latent factors with alternating least squares (ALS)."""
    return FactorModel.fit(Tables(spark, data_dir).transactions).factor_table()


def cf_svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading singular values and product loadings of the purchase matrix."""
    pairs = materialise(cf_interactions(spark, data_dir), "pairs")
    return svd.decompose(PurchaseMatrix.of(pairs), _SVD_SETTINGS).loadings()


def cf_recommend_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unpurchased products per customer using ALS."""
    return FactorModel.fit(Tables(spark, data_dir).transactions).top_lists()


def approx_cf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ALS recommendations by scoring only the likely candidates."""
    return approximate_top_lists(FactorModel.fit(Tables(spark, data_dir).transactions))


def cf_recommend_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend autumn-winter products for each customer using SVD."""
    tables = Tables(spark, data_dir)
    return FactorModel.fit(tables.transactions, _SVD_SETTINGS).seasonal_lists(
        tables.catalog, ["AW"]
    )


def cf_holdout_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each customer's latest product and flag hits in their top 10 recommendations."""
    return evaluation.build_holdout_recommendations(
        Tables(spark, data_dir).transactions
    )


def season_launch_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three recommendation methods at the latest season launch against later purchases."""
    tables = Tables(spark, data_dir)
    launch = backtest.latest_launch(tables.transactions)
    results = backtest.launch_backtest(tables.transactions, tables.catalog, launch)
    materialised_results = materialise(results, "backtest")
    report(
        spark,
        {},
        {"launch": launch},
        methods=backtest.method_summary(materialised_results),
    )
    return materialised_results


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 catalog products by co-purchase similarity for each sold product."""
    tables = Tables(spark, data_dir)
    return also_bought(tables.transactions, tables.catalog)


def candidate_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top 10 unpurchased spring-summer products by web shop score."""
    tables = Tables(spark, data_dir)
    scorer = PrecomputedScorer.of(
        tables.candidates, interactions.build_interactions(tables.transactions)
    )
    return collaborative.recommend(
        scorer, tables.candidates, seasons=["SS"], catalog=tables.catalog
    )


def content_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product features used by the content-based model."""
    return content.product_features(Tables(spark, data_dir).catalog).drop(
        "sells_full_price"
    )


def _fit_content_model(tables: Tables) -> ContentBasedModel:
    return ContentBasedModel.fit(tables.transactions, tables.catalog)


def _fit_single_use_content_model(tables: Tables) -> ContentBasedModel:
    return ContentBasedModel.fit_pairs(
        interactions.build_interactions(tables.transactions), tables.catalog
    )


def content_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's affinity for every feature of the products they have purchased."""
    return _fit_single_use_content_model(Tables(spark, data_dir)).profiles()


def content_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each web shop candidate and the customer's profile."""
    tables = Tables(spark, data_dir)
    return _fit_single_use_content_model(tables).similarity(tables.candidates)


def content_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each customer's 10 most similar unpurchased products, including never-sold ones."""
    return _fit_content_model(Tables(spark, data_dir)).recommend()


def content_recommend_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return content-based recommendations restricted to full-price spring-summer products."""
    return _fit_content_model(Tables(spark, data_dir)).recommend(
        seasons=["SS"], full_price_only=True
    )


def new_product_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers to target for each product with no sales yet."""
    tables = Tables(spark, data_dir)
    unsold_products = content.unsold_products(tables.catalog, tables.transactions)
    return _fit_single_use_content_model(tables).audiences(unsold_products)


def rerank_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return re-ranking multipliers per product and quadrant, by discount and by outlet flag."""
    return multipliers(Tables(spark, data_dir).catalog)


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank all web shop candidates using the INVEST strategy."""
    tables = Tables(spark, data_dir)
    return rerank(tables.candidates, "INVEST", tables.catalog).select(
        *_RERANKED_COLUMNS
    )


def rerank_by_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank web shop candidates using the strategy for each customer's quadrant."""
    tables = Tables(spark, data_dir)
    reranked = rerank(
        tables.candidates, quadrants_by_labels(tables).customers, tables.catalog
    )
    return reranked.select(*_RERANKED_COLUMNS, "quadrant")


def rerank_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare relevance, outlet share and margin per quadrant before and after re-ranking."""
    catalog = Tables(spark, data_dir).catalog
    return evaluation.rerank_impact(rerank_by_quadrant(spark, data_dir), catalog)


def hybrid_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route customers to the collaborative or content-based model by distinct product count."""
    return interactions.assign_routes(
        Tables(spark, data_dir).transactions.select(*PAIR_KEY).distinct()
    )


def _cohort_and_recommender(
    tables: Tables, scores: DataFrame | None = None
) -> tuple[DataFrame, HybridRecommender]:
    history, recommender = run_concurrently(
        tables.transactions.sparkSession,
        [
            partial(quadrants_by_labels, tables),
            partial(
                HybridRecommender.fit,
                tables.transactions,
                tables.catalog,
                scores=scores,
            ),
        ],
    )
    return history.customers, recommender


def recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models and return profit-aware spring-summer recommendations for all customers."""
    cohort, recommender = _cohort_and_recommender(Tables(spark, data_dir))
    return recommender.for_cohort(cohort, seasons=["SS"])


def hybrid_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for each request, using its quadrant, list size and seasons."""
    tables = Tables(spark, data_dir)
    recommender = HybridRecommender.fit(tables.transactions, tables.catalog)
    return recommender.for_requests(tables.requests).select(
        "request_id",
        "rank",
        "customer_id",
        "product_id",
        "score",
        "reranked_score",
        "source",
    )


def hybrid_recommend_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit-aware recommendations from the web shop's precomputed scores.

    Customers with sparse purchase history fall back to the content-based model.
    """
    tables = Tables(spark, data_dir)
    cohort, recommender = _cohort_and_recommender(tables, tables.candidates)
    return recommender.for_cohort(cohort, rerank_content=True)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each product appears in ``hybrid_recommend_from_scores``.

    Useful for inventory planning and for finding products that are never recommended.
    """
    recommendations = hybrid_recommend_from_scores(spark, data_dir)
    return evaluation.product_exposure(recommendations, Tables(spark, data_dir).catalog)
