"""Lifetime value (LTV): training labels, and tiers and summaries of predicted values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, log1p, when

from hemline.functions import purchases
from hemline.functions.columns import first_match
from hemline.functions.dates import DateLike, instant
from hemline.functions.numbers import (
    round_half_even,
    money_sum,
    rounded_mean,
    rounded_sum,
)
from hemline.operators.history import (
    Aggregates,
    aggregate,
    customer_lines,
    default_snapshot,
)
from hemline.operators.quantiles import (
    exact_cut_points,
    interpolate_quantile,
    quantile_neighbours,
)
from hemline.schemas import LABELS, TRANSACTIONS
from hemline.settings import LtvSettings

TIERS = ("bronze", "silver", "gold", "platinum")
_HORIZON = "INTERVAL 12 MONTHS"


def proxy_label_aggregates(lines: DataFrame) -> Aggregates:
    """Return the aggregate for net revenue to date, a proxy label when forward revenue is unknown.

    It comes from the same lines as the features, so target leakage inflates the model's metrics.
    """
    return {"proxy_label": money_sum(purchases.net_revenue(lines))}


def proxy_labels(transactions: DataFrame) -> DataFrame:
    """Compute each customer's ``proxy_label``."""
    lines = customer_lines(transactions)
    return aggregate(lines, ["customer_id"], proxy_label_aggregates(lines))


def label_cutoff(transactions: DataFrame) -> datetime | None:
    """Return the latest cutoff that leaves a full 12-month label window."""
    cutoff = default_snapshot() - expr(_HORIZON)
    return TRANSACTIONS.conform(transactions).agg(cutoff).first()[0]


def forward_labels(transactions: DataFrame, cutoff: DateLike | None) -> DataFrame:
    """Sum all net revenue from ``cutoff`` onwards for each customer who ordered before it."""
    lines = customer_lines(transactions)
    order_date = col("order_date")
    cutoff_at = instant(cutoff)
    forward_revenue = when(order_date >= cutoff_at, purchases.net_revenue(lines))
    aggs = {
        "first_order_at": F.min(order_date),
        "forward_revenue_12m": money_sum(forward_revenue),
    }
    return (
        aggregate(lines, ["customer_id"], aggs)
        .where(col("first_order_at") < cutoff_at)
        .select("customer_id", cutoff_at.alias("cutoff_at"), "forward_revenue_12m")
    )


def with_target(customers: DataFrame, revenue_col: str) -> DataFrame:
    """Add ``label``, ``label_status`` and the log-scale ``target`` from ``revenue_col``.

    A missing label is treated as zero revenue. A label of -1 or less is rejected because ``log1p``
    is undefined there, and its null target excludes the customer from training.
    """
    revenue = col(revenue_col)
    label = coalesce(revenue, lit(0.0))
    status = (
        when(revenue.isNull(), "missing")
        .when(revenue <= -1, "rejected")
        .otherwise("given")
    )
    return customers.withColumns(
        {"label": label, "label_status": status, "target": log1p(label)}
    )


def with_labels(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join ``labels`` and apply ``with_target``. Unmatched labels are dropped."""
    conformed_labels = LABELS.conform(labels).select(*LABELS.required)
    joined = customers.join(conformed_labels, "customer_id", "left")
    return with_target(joined, "forward_revenue_12m").drop("forward_revenue_12m")


def labels_as_predictions(labels: DataFrame) -> DataFrame:
    """Use known forward revenue in place of a model's ``predicted_ltv_12m``."""
    non_null_labels = LABELS.conform(labels).where("forward_revenue_12m IS NOT NULL")
    return non_null_labels.selectExpr(
        "customer_id", "forward_revenue_12m AS predicted_ltv_12m"
    )


def assign_tier(value: Column, cut_points: Sequence[float | None]) -> Column:
    """Assign a tier using three cut points as inclusive upper bounds. Null values are bronze."""
    tier_rules = [
        (value > cut_point, tier) for cut_point, tier in zip(cut_points, TIERS[1:])
    ]
    return first_match(reversed(tier_rules), TIERS[0])


def with_tiers(
    predictions: DataFrame,
    settings: LtvSettings = LtvSettings(),
    n_customers: int | None = None,
) -> DataFrame:
    """Add ``ltv_tier`` by binning ``predicted_ltv_12m`` at exact percentiles."""
    cut_points = exact_cut_points(
        predictions, "predicted_ltv_12m", settings.tier_cuts, "lower", n_customers
    )
    return predictions.withColumn(
        "ltv_tier", assign_tier(col("predicted_ltv_12m"), cut_points)
    )


def segment_summary(predictions: DataFrame) -> DataFrame:
    """Compute mean, median, total and 90th percentile LTV per segment, highest mean first."""
    ltv_col = "predicted_ltv_12m"
    valid_predictions = predictions.select("segment", ltv_col).dropna()
    aggs = {
        "customers": count("*"),
        "avg_ltv": rounded_mean(ltv_col),
        "total_ltv": rounded_sum(ltv_col),
    }

    def get_percentile(index: int) -> Column:
        return round_half_even(
            interpolate_quantile(col("quantiles")[index], ltv_col), 2, guard_digits=6
        )

    return (
        aggregate(valid_predictions, ["segment"], aggs)
        .join(
            quantile_neighbours(valid_predictions, ["segment"], [ltv_col], [0.5, 0.9]),
            "segment",
        )
        .withColumns({"median_ltv": get_percentile(0), "p90_ltv": get_percentile(1)})
        .select("segment", "customers", "avg_ltv", "median_ltv", "total_ltv", "p90_ltv")
        .orderBy(desc("avg_ltv"), "segment")
    )
