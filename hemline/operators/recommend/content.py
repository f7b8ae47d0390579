"""Content-based recommendations: products with attributes similar to a customer's purchases.

This covers cold-start cases: customers with too little history for collaborative filtering, and
unsold products. Vectors are sparse, so the catalog may have any number of categories.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_repeat,
    array_union,
    arrays_overlap,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from hemline.functions import purchases
from hemline.functions.columns import first_match, string_column_or_null
from hemline.operators.history import aggregate
from hemline.operators.recommend.calls import (
    DEFAULT_SIZE,
    RECOMMENDATION_COLUMNS,
    build_cohort_queries,
    build_cohort,
)
from hemline.operators.recommend.interactions import (
    PAIR_KEY,
    baskets,
    build_interactions,
)
from hemline.operators.recommend.matching import find_top_k_matches
from hemline.operators.skew import broadcast_if_small
from hemline.schemas import CATALOG
from hemline.settings import PRICE_TIERS, RecommenderSettings
from hemline.sources.storage import materialise

ONE_HOT_COLUMNS = ("tier_feature", "season_feature", "category_feature")
FLAG_COLUMNS = ("is_full_price", "is_drop")
_ANY_SEASON = "any_season"

# Spark disables whole-stage codegen for aggregations with more than 100 fields.
_MAX_FEATURE_SUMS = 90


def price_tier(price: Column, tiers: Mapping[str, float] = PRICE_TIERS) -> Column:
    """Return the highest tier the price reaches, or ``nan`` for a missing or invalid price."""
    tiers_descending = sorted(tiers, key=tiers.get, reverse=True)
    return first_match(
        ((price >= tiers[name], name) for name in tiers_descending), "nan"
    )


def _prefixed_feature(prefix: str, value: Column) -> Column:
    return concat(lit(prefix), coalesce(value, lit("unknown")))


def product_features(
    catalog: DataFrame, settings: RecommenderSettings = RecommenderSettings()
) -> DataFrame:
    """Build three one-hot features, two flags and ``sells_full_price`` for each product.

    A flag shared by all products carries no information, so it is set to 0.
    """
    products = CATALOG.conform(catalog)
    is_full_price = purchases.is_full_price(products, settings.full_price_discount)
    is_drop = purchases.is_drop(products)
    all_full_price, all_drops = products.agg(
        bool_and(is_full_price), bool_and(is_drop)
    ).first()
    full_price_flag = lit(False) if all_full_price else is_full_price
    return products.select(
        "product_id",
        _prefixed_feature(
            "tier_", price_tier(col("price"), settings.price_tiers)
        ).alias("tier_feature"),
        _prefixed_feature("season_", string_column_or_null(products, "season")).alias(
            "season_feature"
        ),
        _prefixed_feature("cat_", string_column_or_null(products, "category")).alias(
            "category_feature"
        ),
        full_price_flag.cast("int").alias("is_full_price"),
        (lit(False) if all_drops else is_drop).cast("int").alias("is_drop"),
        (is_full_price if settings.full_price_as_listed else full_price_flag).alias(
            "sells_full_price"
        ),
    )


def _active_feature_names() -> Column:
    """Return the names of the features set to 1 in a product's vector."""
    flags = (when(col(name) == 1, name) for name in FLAG_COLUMNS)
    return array_compact(array(*ONE_HOT_COLUMNS, *flags))


def _normalised_binary_vector(features_column: str) -> Column:
    count = F.size(features_column)
    return array_repeat(1 / sqrt(count), count)


def _filter_tags(seasons: Column, full_price: Column) -> Column:
    """Build tags that a query and a product share if and only if the product passes its filters."""
    return transform(seasons, lambda season: concat(full_price.cast("string"), season))


def _feature_weights(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute feature-weight ``entries``, L2 norm (``length``) and ``total`` weight per customer.

    With a few dozen features, conditional sums are several times faster than grouping by feature.
    """
    # Interactions are distinct, so the number of products bounds the rows per customer.
    positive_interactions = interactions.where("taste_weight > 0").repartition(
        "customer_id"
    )
    feature_rows = (
        products.select(explode("features")).distinct().take(_MAX_FEATURE_SUMS + 1)
    )
    if 0 < len(feature_rows) <= _MAX_FEATURE_SUMS:
        return _weights_by_conditional_sums(
            positive_interactions, products, sorted(name for (name,) in feature_rows)
        )
    return _weights_by_grouping(positive_interactions, products)


def _weights_by_conditional_sums(
    interactions: DataFrame, products: DataFrame, feature_names: list[str]
) -> DataFrame:
    all_features = lit(feature_names)
    feature_mask = transform(
        all_features, lambda name: array_contains("features", name)
    )
    product_masks = broadcast_if_small(
        products.select("product_id", feature_mask.alias("has"))
    )
    sum_exprs = [
        f"sum(IF(has[{index}], taste_weight, 0))" for index in range(len(feature_names))
    ]
    aggregates = {
        "weight": expr(f"array({', '.join(sum_exprs)})"),
        "length": expr(
            f"sqrt({' + '.join(f'pow({weight}, 2)' for weight in sum_exprs)})"
        ),
        "total": F.sum("taste_weight"),
    }
    entries = F.filter(
        arrays_zip("feature", "weight"), lambda entry: entry["weight"] > 0
    )
    return (
        aggregate(
            interactions.join(product_masks, "product_id"), ["customer_id"], aggregates
        )
        .withColumn("feature", all_features)
        .select("customer_id", entries.alias("entries"), "length", "total")
    )


def _weights_by_grouping(interactions: DataFrame, products: DataFrame) -> DataFrame:
    purchased = interactions.join(broadcast_if_small(products), "product_id")
    exploded = purchased.withColumn("feature", explode("features"))
    weights = aggregate(
        exploded, ["customer_id", "feature"], {"weight": F.sum("taste_weight")}
    )
    weight = col("weight")
    aggregates = {
        "entries": collect_list(struct("feature", weight)),
        "length": sqrt(F.sum(weight * weight)),
        # Every product has exactly one price tier, so tier weights sum to the total weight.
        "total": F.sum(when(col("feature").startswith("tier_"), weight)),
    }
    return aggregate(weights, ["customer_id"], aggregates)


def _normalised_profiles(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Build L2-normalised customer profiles, so that dot products give cosine similarity."""
    return _feature_weights(interactions, products).select(
        "customer_id",
        col("entries.feature").alias("features"),
        transform("entries.weight", lambda weight: weight / col("length")).alias(
            "vector"
        ),
    )


@dataclass(frozen=True)
class ContentBasedModel:
    """Content-based recommender backed by interactions and materialised product ``features``."""

    pairs: DataFrame
    products: DataFrame
    exclude_bought: bool = True

    @classmethod
    def fit(
        cls,
        transactions: DataFrame,
        catalog: DataFrame,
        settings: RecommenderSettings = RecommenderSettings(),
    ) -> ContentBasedModel:
        """Build product features from the catalog and interaction weights from transactions."""
        interactions = build_interactions(transactions, settings).select(
            *PAIR_KEY, "taste_weight"
        )
        return cls.fit_pairs(materialise(interactions, "pairs"), catalog, settings)

    @classmethod
    def fit_pairs(
        cls,
        interactions: DataFrame,
        catalog: DataFrame,
        settings: RecommenderSettings = RecommenderSettings(),
    ) -> ContentBasedModel:
        """Fit on interactions. Materialise them first, as scoring reads them repeatedly."""
        products = product_features(catalog, settings).select(
            "product_id",
            "season_feature",
            "sells_full_price",
            _active_feature_names().alias("features"),
        )
        return cls(interactions, materialise(products, "product-features"))

    def of(self, customers: DataFrame) -> ContentBasedModel:
        """Return a copy restricted to the given customers, with their interactions materialised."""
        customer_ids = broadcast_if_small(customers.select("customer_id"))
        interactions = self.pairs.join(customer_ids, "customer_id", "semi")
        return replace(self, pairs=materialise(interactions, "pairs"))

    def including_bought(self) -> ContentBasedModel:
        """Return a copy of the model that can recommend already purchased products."""
        return replace(self, exclude_bought=False)

    def profiles(self) -> DataFrame:
        """Compute each customer's ``affinity`` per ``feature`` as a weighted mean over purchases."""
        weights = _feature_weights(self.pairs, self.products)
        entries = weights.select("customer_id", "total", inline("entries"))
        affinity = least(col("weight") / col("total"), lit(1.0))
        return entries.select("customer_id", "feature", affinity.alias("affinity"))

    def similarity(self, candidates: DataFrame) -> DataFrame:
        """Compute cosine similarity for each distinct pair with a profile and a catalog product."""
        profiles = _normalised_profiles(self.pairs, self.products).select(
            "customer_id", map_from_arrays("features", "vector").alias("taste")
        )
        zero = lit(0.0)
        dot_product = F.aggregate(
            "features",
            zero,
            lambda acc, name: acc + coalesce(try_element_at("taste", name), zero),
        )
        cosine = least(dot_product / sqrt(F.size("features")), lit(1.0))
        candidate_pairs = candidates.select(*PAIR_KEY).distinct()
        with_features = candidate_pairs.join(
            broadcast_if_small(self.products), "product_id"
        )
        return with_features.join(profiles, "customer_id").select(
            *PAIR_KEY, cosine.alias("similarity")
        )

    def best(
        self, queries: DataFrame, depth: Column, full_price_only: Column
    ) -> DataFrame:
        """Return the ``depth`` most similar products per query, along with the query columns.

        Filters apply before top-k selection. A query's season filter is ignored if the catalog has
        none of its seasons.
        """
        customer_ids = queries.select("customer_id").distinct()
        interactions = self.pairs.join(customer_ids, "customer_id", "semi")
        any_season = array(lit(_ANY_SEASON))
        query_seasons = transform(
            "seasons", lambda season: _prefixed_feature("season_", season)
        )
        catalog_seasons = self.products.agg(collect_set("season_feature")).scalar()
        seasons = when(
            arrays_overlap(query_seasons, catalog_seasons), query_seasons
        ).otherwise(any_season)
        requests = queries.withColumn("depth", depth)
        query_vectors = (
            requests.withColumn("tags", seasons)
            .withColumn("tags", _filter_tags(col("tags"), full_price_only))
            .join(_normalised_profiles(interactions, self.products), "customer_id")
        )
        if self.exclude_bought:
            exclusions = baskets(interactions).withColumnRenamed("bought", "excluded")
            query_vectors = query_vectors.join(exclusions, "customer_id")

        product_seasons = array_append(any_season, col("season_feature"))
        tags = (
            _filter_tags(product_seasons, flag)
            for flag in (lit(False), col("sells_full_price"))
        )
        candidates = self.products.select(
            "product_id",
            "features",
            _normalised_binary_vector("features").alias("vector"),
            array_union(*tags).alias("tags"),
        )
        return find_top_k_matches(
            query_vectors, candidates, "call", "product_id", requests
        )

    def recommend(
        self,
        customers: DataFrame | None = None,
        size: int = DEFAULT_SIZE,
        seasons: Sequence[str] | None = None,
        full_price_only: bool = False,
    ) -> DataFrame:
        """Return recommendations for ``customers``, defaulting to all customers with a profile."""
        cohort = build_cohort(
            (self.pairs if customers is None else customers).select("customer_id")
        )
        queries = build_cohort_queries(cohort, size, seasons)
        return self.best(queries, col("size"), lit(full_price_only)).select(
            *RECOMMENDATION_COLUMNS
        )

    def audiences(self, products: DataFrame, size: int = 100) -> DataFrame:
        """Return the top ``size`` matching customers for each of the given ``products``.

        Products with identical features share a single search.
        """
        selected_products = self.products.join(products, "product_id", "semi")
        product_styles = selected_products.select(
            "product_id", "features", to_json("features").alias("style")
        )
        product_styles = materialise(product_styles, "styles")
        distinct_styles = product_styles.drop("product_id").distinct()
        query_vectors = distinct_styles.withColumns(
            {"vector": _normalised_binary_vector("features"), "depth": lit(size)}
        )
        customers = materialise(
            _normalised_profiles(self.pairs, self.products), "profiles"
        )
        matches = find_top_k_matches(query_vectors, customers, "style", "customer_id")
        return product_styles.join(matches, "style").select(
            "product_id", "rank", "customer_id", "score"
        )


def unsold_products(catalog: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the ids of catalog products that have no transactions."""
    sold = transactions.select("product_id").distinct()
    return catalog.select("product_id").join(sold, "product_id", "anti")
