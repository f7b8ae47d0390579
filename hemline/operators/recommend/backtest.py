"""Backtest recommendation methods against the purchases made after a season launch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from hemline.concurrency import run_concurrently
from hemline.functions.dates import DateLike, instant, season_start
from hemline.operators.history import aggregate
from hemline.operators.recommend.calls import DEFAULT_SIZE
from hemline.operators.recommend.collaborative import FactorModel
from hemline.operators.recommend.content import ContentBasedModel
from hemline.operators.recommend.interactions import (
    COLLABORATIVE,
    CONTENT_BASED,
    PAIR_KEY,
    get_valid_purchase_lines,
    build_interactions,
)
from hemline.schemas import TRANSACTIONS
from hemline.settings import RecommenderSettings
from hemline.sources.storage import materialise

BEST_SELLERS = "best_sellers"


def latest_launch(transactions: DataFrame) -> DateLike | None:
    """Return the start date of the selling season that contains the latest transaction."""
    return (
        TRANSACTIONS.conform(transactions)
        .agg(season_start(F.max("order_date")))
        .first()[0]
    )


def launch_backtest(
    transactions: DataFrame,
    catalog: DataFrame,
    launch_date: DateLike | None,
    size: int = DEFAULT_SIZE,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Evaluate each method per existing customer who bought something new from ``launch_date`` on.

    Models are trained only on pre-launch purchases. Recommendations are compared with the products
    new to that customer using ``hits``, ``recall`` and ``ndcg``, which rewards higher-ranked hits.
    """
    lines = get_valid_purchase_lines(transactions)
    is_train = col("order_date") < instant(launch_date)
    train_pairs = materialise(
        build_interactions(lines.where(is_train), settings), "pairs"
    )
    new_pairs = (
        lines.where(~is_train)
        .select(*PAIR_KEY)
        .distinct()
        .join(train_pairs, list(PAIR_KEY), "anti")
    )
    targets = aggregate(
        new_pairs, ["customer_id"], {"targets": collect_list("product_id")}
    )
    test_set = materialise(targets.join(train_pairs, "customer_id", "semi"), "targets")

    content_model = ContentBasedModel.fit_pairs(train_pairs, catalog, settings)
    methods = {
        COLLABORATIVE: lambda: FactorModel.fit_pairs(train_pairs, settings)
        .of(test_set)
        .top_lists(size),
        CONTENT_BASED: lambda: content_model.recommend(test_set, size),
        BEST_SELLERS: lambda: FactorModel.best_sellers(train_pairs)
        .of(test_set)
        .top_lists(size),
    }
    method_recs = run_concurrently(transactions.sparkSession, list(methods.values()))
    evaluations = (
        _evaluate_recommendations(method, recs, test_set, size)
        for method, recs in zip(methods, method_recs)
    )
    return reduce(DataFrame.unionByName, evaluations)


def method_summary(backtest: DataFrame) -> DataFrame:
    """Return the customer count, mean recall and mean NDCG per method, highest NDCG first."""
    metrics = {
        "customers": count("*"),
        "avg_recall": avg("recall"),
        "avg_ndcg": avg("ndcg"),
    }
    return aggregate(backtest, ["method"], metrics).orderBy(desc("avg_ndcg"), "method")


def _evaluate_recommendations(
    method: str, recs: DataFrame, test_set: DataFrame, size: int
) -> DataFrame:
    def dcg(ranks: Column) -> Column:
        return F.aggregate(ranks, lit(0.0), lambda acc, rank: acc + 1 / log2(rank + 1))

    def rank_if_hit(product: Column, index: Column) -> Column:
        return when(array_contains("targets", product), index + 1)

    ranked_products = sort_array(collect_list(struct("rank", "product_id")))[
        "product_id"
    ]
    products = coalesce("products", array().cast("array<string>"))
    hit_ranks = array_compact(transform(products, rank_if_hit))
    n_targets = F.size("targets")
    ideal_ranks = sequence(lit(1), least(n_targets, lit(size)))
    recs_by_customer = aggregate(recs, ["customer_id"], {"products": ranked_products})
    return test_set.join(recs_by_customer, "customer_id", "left").select(
        lit(method).alias("method"),
        "customer_id",
        n_targets.cast("bigint").alias("n_targets"),
        products.alias("products"),
        F.size(hit_ranks).alias("hits"),
        (F.size(hit_ranks) / n_targets).alias("recall"),
        (dcg(hit_ranks) / dcg(ideal_ranks)).alias("ndcg"),
    )
