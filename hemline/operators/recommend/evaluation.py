"""Offline evaluation of recommendations: holdout hits, re-ranking impact and product exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, struct, when

from hemline.functions import purchases
from hemline.functions.columns import column_or_default
from hemline.operators.history import aggregate
from hemline.operators.ranking import top_n_per_group
from hemline.operators.recommend.calls import DEFAULT_SIZE
from hemline.operators.recommend.collaborative import FactorModel
from hemline.operators.recommend.interactions import PAIR_KEY, build_interactions
from hemline.operators.recommend.rerank import tie_order
from hemline.schemas import CATALOG
from hemline.settings import RecommenderSettings
from hemline.sources.storage import materialise


def build_holdout_recommendations(
    transactions: DataFrame,
    size: int = DEFAULT_SIZE,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Hold out each customer's latest new product, fit on the rest, and flag recommendation hits.

    Only customers who still qualify for collaborative filtering without that product are evaluated.
    """
    dated_interactions = build_interactions(
        transactions, settings, {"first_bought_at": F.min("order_date")}
    )
    interactions = materialise(dated_interactions.drop("taste_weight"), "pairs")
    first_bought_at = col("first_bought_at")
    latest = F.max(
        when(first_bought_at.isNotNull(), struct(first_bought_at, "product_id"))
    )
    aggregates = {"product_id": latest["product_id"], "n_products": count("*")}
    eligible_customers = aggregate(interactions, ["customer_id"], aggregates).where(
        col("product_id").isNotNull() & (col("n_products") > settings.min_products)
    )
    holdout = materialise(eligible_customers.select(*PAIR_KEY), "hidden")

    train = materialise(interactions.join(holdout, list(PAIR_KEY), "anti"), "visible")
    return (
        FactorModel.fit_pairs(train, settings)
        .of(holdout)
        .top_lists(size)
        .join(
            holdout.withColumnRenamed("product_id", "hidden_product_id"), "customer_id"
        )
        .withColumn("is_hit", col("product_id") == col("hidden_product_id"))
    )


def rerank_impact(
    reranked: DataFrame,
    catalog: DataFrame,
    size: int = DEFAULT_SIZE,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Compare top-k relevance, outlet share and margin per quadrant before and after re-ranking."""
    scored = reranked.where("score IS NOT NULL")
    score_order = [desc("score"), *tie_order(scored)]
    before = top_n_per_group(scored, ["customer_id"], score_order, size)
    after = scored.where(col("rank") <= size)
    columns = ["quadrant", "product_id", "score"]
    slots = before.select(*columns, lit("before").alias("stage")).unionByName(
        after.select(*columns, lit("after").alias("stage"))
    )

    products = CATALOG.requiring("product_id").conform(catalog)
    attributes = products.select(
        "product_id",
        purchases.is_outlet_priced(products, settings.outlet_discount).alias(
            "is_outlet"
        ),
        column_or_default(products, "margin_pct", None)
        .cast("double")
        .alias("margin_pct"),
    )
    aggregates = {
        "slots": count("*"),
        "avg_score": avg("score"),
        "outlet_share": count_if("is_outlet") / count("*"),
        "avg_margin_pct": avg("margin_pct"),
    }
    return aggregate(
        slots.join(attributes, "product_id", "left"), ["quadrant", "stage"], aggregates
    )


def product_exposure(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count how often each product is recommended and ranked first, and compute its average rank.

    Includes catalog products that are never recommended, and recommended products missing from the
    catalog, for which ``is_listed`` is false.
    """
    aggregates = {
        "lists": count("*"),
        "first_places": count_if(col("rank") == 1),
        "avg_rank": avg("rank"),
    }
    return (
        catalog.select("product_id", lit(True).alias("is_listed"))
        .join(
            aggregate(recommendations, ["product_id"], aggregates), "product_id", "full"
        )
        .fillna({"is_listed": False, "lists": 0, "first_places": 0})
    )
