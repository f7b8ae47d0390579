"""Collaborative filtering recommendations from a factor model or precomputed scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    desc,
    lit,
    when,
)

from hemline.functions.columns import column_or_default, row_number_within
from hemline.operators.history import aggregate
from hemline.operators.ranking import top_n_per_group
from hemline.operators.recommend import als, svd
from hemline.operators.recommend.calls import (
    DEFAULT_SIZE,
    RECOMMENDATION_COLUMNS,
    build_cohort_queries,
    build_cohort,
)
from hemline.operators.recommend.interactions import (
    PAIR_KEY,
    baskets,
    build_id_index,
    build_interactions,
)
from hemline.operators.recommend.matching import find_top_k_matches
from hemline.operators.recommend.matrix import PurchaseMatrix
from hemline.operators.skew import MAX_BROADCAST_KEYS, broadcast_if_small
from hemline.schemas import CANDIDATES, CATALOG
from hemline.settings import RecommenderSettings
from hemline.sources.storage import materialise

DETAIL_COLUMNS = ("product_name", "category", "price", "season", "margin_pct")


class Scorer(Protocol):
    """Interface for retrieving a customer's top-scoring products."""

    def best(self, queries: DataFrame, depth: Column) -> DataFrame:
        """Return the top ``depth`` products per query.

        The result has the query columns plus ``product_id``, ``score`` and ``rank``.
        """


@dataclass(frozen=True)
class FactorModel:
    """Latent factor model that scores a customer-product pair by the dot product of its vectors.

    Each customer's ``excluded`` column lists purchased products to omit from recommendations.
    """

    customers: DataFrame
    products: DataFrame

    @classmethod
    def fit(
        cls,
        transactions: DataFrame,
        settings: RecommenderSettings = RecommenderSettings(),
    ) -> FactorModel:
        """Fit the model on transactions."""
        interactions = build_interactions(transactions, settings).select(
            *PAIR_KEY, "weight"
        )
        return cls.fit_pairs(materialise(interactions, "pairs"), settings)

    @classmethod
    def fit_pairs(
        cls,
        interactions: DataFrame,
        settings: RecommenderSettings = RecommenderSettings(),
    ) -> FactorModel:
        """Fit the model on materialised interactions using the configured algorithm."""
        matrix = PurchaseMatrix.of(interactions)
        if settings.algorithm == "als":
            customers, products = als.factorise(matrix, settings)
        else:
            decomposition = svd.decompose(matrix, settings)
            customers = decomposition.customers
            products = decomposition.products
        if "bought" not in customers.columns:
            customers = customers.join(baskets(interactions), "customer_id")
        customers = customers.withColumnRenamed("bought", "excluded")
        products = materialise(products, "product-vectors")
        solver = settings.algorithm == "als" and als.make_basket_solver(
            matrix, products, settings
        )
        if solver:
            return _BasketModel(customers, products, matrix.baskets, solver)
        return cls(materialise(customers, "customer-vectors"), products)

    @classmethod
    def best_sellers(cls, interactions: DataFrame) -> FactorModel:
        """Build a popularity baseline that scores each product by its number of buyers."""
        buyer_count_agg = {"vector": array(count("*").cast("double"))}
        return cls(
            baskets(interactions).selectExpr(
                "customer_id", "array(1d) AS vector", "bought AS excluded"
            ),
            materialise(
                aggregate(interactions, ["product_id"], buyer_count_agg),
                "product-vectors",
            ),
        )

    @property
    def _roster(self) -> DataFrame:
        """One row per customer, for filtering and joining before ``_with_vectors`` is applied."""
        return self.customers

    def _with_vectors(self, df: DataFrame) -> DataFrame:
        return df

    def _among(self, customers: DataFrame) -> FactorModel:
        return replace(self, customers=customers)

    @property
    def n_excluded(self) -> Column:
        """The number of excluded products per customer, for use in ``where``."""
        return F.size(column_or_default(self.customers, "excluded", []))

    def count_customers(self) -> int:
        """Return the number of customers in the model."""
        return self._roster.count()

    def where(self, condition: Column) -> FactorModel:
        """Filter the model's customers by a condition on ``customer_id`` or ``n_excluded``."""
        return self._among(self._roster.where(condition))

    def as_tables(self) -> FactorModel:
        """Return a model backed only by the two factor tables, so that it can be saved."""
        return FactorModel(self.customers, self.products)

    def of(self, customers: DataFrame) -> FactorModel:
        """Return a copy of the model restricted to the given customers."""
        return self._among(self._roster.join(customers, "customer_id", "semi"))

    def including_bought(self) -> FactorModel:
        """Return a copy of the model that can recommend already purchased products."""
        return FactorModel(self.customers.drop("excluded"), self.products)

    def best(self, queries: DataFrame, depth: Column) -> DataFrame:
        """See ``Scorer``. Unknown customers produce no rows."""
        requests = queries.withColumn("depth", depth)
        query_vectors = self._with_vectors(requests.join(self._roster, "customer_id"))
        return find_top_k_matches(
            query_vectors, self.products, "call", "product_id", requests
        )

    def best_in_season(
        self, queries: DataFrame, depth: Column, limit: Column, catalog: DataFrame
    ) -> DataFrame:
        """Like ``best``, but tasks keep only the top ``limit`` matches in each query's seasons."""
        requests = queries.withColumns(
            {"depth": depth, "length": limit, "wanted": col("seasons")}
        )
        product_seasons = catalog.select(
            "product_id", col("season").cast("string").alias("group")
        )
        candidates = self.products.join(product_seasons, "product_id", "left")
        query_vectors = self._with_vectors(requests.join(self._roster, "customer_id"))
        return find_top_k_matches(
            query_vectors, candidates, "call", "product_id", requests
        )

    def top_lists(self, size: int = DEFAULT_SIZE) -> DataFrame:
        """Return the top ``size`` products for every customer."""
        requests = self._roster.withColumn("depth", lit(size))
        query_vectors = self._with_vectors(requests)
        matches = find_top_k_matches(
            query_vectors, self.products, "customer_id", "product_id", requests
        )
        return matches.select(*RECOMMENDATION_COLUMNS)

    def seasonal_lists(
        self,
        catalog: DataFrame,
        seasons: Sequence[str],
        size: int = DEFAULT_SIZE,
        settings: RecommenderSettings = RecommenderSettings(),
    ) -> DataFrame:
        """Like ``recommend`` for all customers, with the season filter pushed into the tasks."""
        eligibility = catalog.select(
            "product_id", col("season").isin(*seasons).alias("eligible")
        )
        requests = self._roster.withColumn(
            "depth", lit(size * settings.season_overfetch)
        )
        query_vectors = self._with_vectors(requests)
        candidates = self.products.join(eligibility, "product_id", "left")
        matches = find_top_k_matches(
            query_vectors,
            candidates,
            "customer_id",
            "product_id",
            requests,
            keep_eligible=size,
        )
        return with_product_details(matches.select(*RECOMMENDATION_COLUMNS), catalog)

    def factor_table(self) -> DataFrame:
        """Return customer and product factors in one table, with the dense index of each id."""
        index = build_id_index(
            self._roster.unionByName(self.products, allowMissingColumns=True)
        )
        return (
            self._with_vectors(index.join(self._roster, "customer_id"))
            .drop("excluded")
            .unionByName(index.join(self.products, "product_id"))
            .select(*index.columns, col("vector").alias("factors"))
        )


@dataclass(frozen=True)
class _BasketModel(FactorModel):
    """Factor model that solves customer vectors from stored baskets in the task that uses them.

    A basket is much smaller than a vector, so it is cheaper to store and shuffle.
    """

    baskets: DataFrame
    solver: Callable[[DataFrame], DataFrame]

    @property
    def _roster(self) -> DataFrame:
        return self.baskets

    def _with_vectors(self, df: DataFrame) -> DataFrame:
        return self.solver(df).withColumnRenamed("bought", "excluded")

    def _among(self, customers: DataFrame) -> FactorModel:
        return replace(self, customers=self._with_vectors(customers), baskets=customers)

    @property
    def n_excluded(self) -> Column:
        return F.size("products")


@dataclass(frozen=True)
class PrecomputedScorer:
    """Scorer backed by external scores, e.g. from web shop widgets, one per unpurchased pair."""

    scores: DataFrame

    @classmethod
    def of(cls, candidates: DataFrame, interactions: DataFrame) -> PrecomputedScorer:
        """Build a scorer from the scored, unpurchased candidates of known customers.

        Customer-product pairs are deduplicated by keeping the highest score.
        """
        scored = CANDIDATES.conform(candidates).dropna(subset=[*PAIR_KEY, "score"])
        deduplicated = aggregate(scored, PAIR_KEY, {"score": F.max("score")})
        unpurchased = deduplicated.join(interactions, list(PAIR_KEY), "left_anti")
        return cls(
            unpurchased.join(
                interactions.select("customer_id").distinct(), "customer_id", "semi"
            )
        )

    def best(self, queries: DataFrame, depth: Column) -> DataFrame:
        """See ``Scorer``. Scores are ranked only for queried customers, once per customer."""
        n_queries, max_depth = queries.agg(count("*"), F.max(depth)).first()
        customer_ids = queries.select("customer_id").distinct()
        if n_queries <= MAX_BROADCAST_KEYS:
            customer_ids = broadcast(customer_ids)
        customer_scores = self.scores.join(customer_ids, "customer_id", "semi")
        order = [desc("score"), "product_id"]
        ranked = top_n_per_group(
            customer_scores, ["customer_id"], order, max_depth or 0
        )
        return queries.join(ranked, "customer_id").where(col("rank") <= depth)


def generate_candidates(
    scorer: Scorer,
    queries: DataFrame,
    limit: Column,
    catalog: DataFrame | None,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Return up to ``limit`` products per query, filtered by season if the catalog has seasons.

    Candidates are overfetched by score before the season filter, so a weak match is never included
    just for being in season. A query may therefore return fewer than ``limit`` products.
    """
    if catalog is None or "season" not in catalog.columns:
        return scorer.best(queries, limit)
    any_season = F.size("seasons") == 0
    depth = when(any_season, limit).otherwise(limit * settings.season_overfetch)
    if isinstance(scorer, FactorModel) and _has_unique_product_ids(catalog):
        return scorer.best_in_season(queries, depth, limit, catalog)
    return (
        scorer.best(queries, depth)
        .join(
            broadcast_if_small(catalog.select("product_id", "season")),
            "product_id",
            "left",
        )
        .where(any_season | array_contains("seasons", col("season")))
        .drop("season")
        .withColumn("rank", row_number_within(["call"], ["rank"]))
        .where(col("rank") <= limit)
    )


def _has_unique_product_ids(catalog: DataFrame) -> bool:
    return catalog.groupBy("product_id").count().where("count > 1").isEmpty()


def with_product_details(
    recommendations: DataFrame, catalog: DataFrame | None
) -> DataFrame:
    """Add product name, category, price, season and margin from the catalog, where available."""
    if catalog is None:
        return recommendations
    products = CATALOG.requiring("product_id").conform(catalog)
    detail_columns = [name for name in DETAIL_COLUMNS if name in products.columns]
    lookup = broadcast_if_small(products.select("product_id", *detail_columns))
    return recommendations.join(lookup, "product_id", "left").select(
        *recommendations.columns, *detail_columns
    )


def recommend(
    scorer: Scorer,
    customers: DataFrame,
    size: int = DEFAULT_SIZE,
    seasons: Sequence[str] | None = None,
    catalog: DataFrame | None = None,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Return recommendations for the given ``customers``, enriched with catalog details."""
    queries = build_cohort_queries(
        build_cohort(customers.select("customer_id")), size, seasons
    )
    recommendations = generate_candidates(
        scorer, queries, col("size"), catalog if seasons else None, settings
    )
    return with_product_details(
        recommendations.select(*RECOMMENDATION_COLUMNS), catalog
    )
