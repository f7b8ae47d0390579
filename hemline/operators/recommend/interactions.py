"""Weighted customer-product interactions derived from transactions.

Spend is log-scaled so that one expensive order does not outweigh many ordinary ones. Outlet lines
are down-weighted because they reflect price sensitivity more than product preference.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, log1p, when

from hemline.functions import purchases
from hemline.operators.history import Aggregates, aggregate
from hemline.operators.ranking import number_large_groups
from hemline.schemas import TRANSACTIONS
from hemline.settings import RecommenderSettings

PAIR_KEY = ("customer_id", "product_id")
COLLABORATIVE = "collaborative"
CONTENT_BASED = "content_based"


def get_valid_purchase_lines(transactions: DataFrame) -> DataFrame:
    """Conform transactions to the schema and drop lines with a null customer or product id."""
    return (
        TRANSACTIONS.requiring(*PAIR_KEY, "revenue")
        .conform(transactions)
        .dropna(subset=PAIR_KEY)
    )


def pair_weight_aggregates(
    lines: DataFrame, settings: RecommenderSettings = RecommenderSettings()
) -> Aggregates:
    """Build aggregates for ``weight`` (collaborative filtering) and ``taste_weight`` (profiles).

    ``weight`` is based on net spend and ``taste_weight`` on positive gross spend. Without a
    ``discount_rate`` column, ``taste_weight`` uses line revenue as is and ignores quantity.
    """
    is_outlet = purchases.is_outlet_priced(lines, settings.outlet_discount)
    outlet_factor = when(is_outlet, settings.outlet_weight).otherwise(1.0)
    net_spend = (
        purchases.quantity(lines) * col("revenue") * (1 - purchases.discount(lines))
    )
    gross_spend = col("revenue")
    if "discount_rate" in lines.columns:
        gross_spend = gross_spend * purchases.quantity(lines)

    def sum_log_spend(spend: Column, above: float) -> Column:
        return F.sum(when(spend > above, log1p(spend) * outlet_factor).otherwise(0.0))

    return {
        "weight": sum_log_spend(net_spend, above=-1),
        "taste_weight": sum_log_spend(gross_spend, above=0),
    }


def build_interactions(
    transactions: DataFrame,
    settings: RecommenderSettings = RecommenderSettings(),
    extra_aggregates: Aggregates | None = None,
) -> DataFrame:
    """Return one row per customer-product pair with both weights, which may be zero or negative."""
    lines = get_valid_purchase_lines(transactions)
    return aggregate(
        lines,
        PAIR_KEY,
        {**pair_weight_aggregates(lines, settings), **(extra_aggregates or {})},
    )


def baskets(interactions: DataFrame) -> DataFrame:
    """Collect each customer's products into a ``bought`` array.

    Array size is bounded by the number of products, not the number of transactions.
    """
    return aggregate(
        interactions, ["customer_id"], {"bought": collect_list("product_id")}
    )


def build_id_index(
    df: DataFrame, kinds: Sequence[str] = ("customer", "product")
) -> DataFrame:
    """Assign a dense, zero-based index to the ids of each ``kind``, in ascending order."""
    id_columns = [f"{kind}_id" for kind in kinds]
    ids = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            df.select(column).dropna().distinct().withColumn("kind", lit(kind))
            for kind, column in zip(kinds, id_columns)
        ),
    )
    numbered = number_large_groups(ids, ["kind"], id_columns)
    return numbered.select("kind", (col("position") - 1).alias("idx"), *id_columns)


def assign_routes(
    interactions: DataFrame, settings: RecommenderSettings = RecommenderSettings()
) -> DataFrame:
    """Compute each customer's ``n_products`` and ``route`` from distinct customer-product pairs.

    Customers with too few products for collaborative filtering use the content-based model.
    """
    n_products = count("product_id")
    route = when(n_products >= settings.min_products, COLLABORATIVE).otherwise(
        CONTENT_BASED
    )
    valid_interactions = interactions.where("customer_id IS NOT NULL")
    return aggregate(
        valid_interactions, ["customer_id"], {"n_products": n_products, "route": route}
    )
