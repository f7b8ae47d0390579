"""Aggregate order lines to one row per customer.

Each analysis declares the per-customer aggregates it needs. A run computes them all together, so
the transactions are scanned and shuffled once. Spark's map-side partial aggregation prevents task
skew when a single account has a large share of the lines.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from hemline.functions import purchases
from hemline.functions.columns import column_or_default
from hemline.functions.dates import DateLike, to_datetime, days, instant, season_of
from hemline.schemas import TRANSACTIONS
from hemline.settings import OUTLET_DISCOUNT, SEASON_MONTHS
from hemline.sources.storage import materialise

Aggregates = Mapping[str, Column]


@dataclass(frozen=True)
class CustomerHistory:
    """Materialised per-customer aggregates, with their snapshot time and row counts."""

    customers: DataFrame
    snapshot: datetime | None
    n_customers: int
    n_transactions: int


def aggregate(
    df: DataFrame, group_by: Collection[Column | str], aggs: Aggregates
) -> DataFrame:
    """Group by ``group_by`` and compute the named aggregates."""
    return df.groupBy(*group_by).agg(*(expr.alias(name) for name, expr in aggs.items()))


def customer_lines(transactions: DataFrame) -> DataFrame:
    """Return the conformed order lines with a non-null ``customer_id``."""
    return TRANSACTIONS.conform(transactions).where("customer_id IS NOT NULL")


def default_snapshot(date_col: str = "order_date") -> Column:
    """Return an aggregate expression for 24 hours after the latest order."""
    return F.max(date_col) + days(1)


def resolve_snapshot(
    transactions: DataFrame, snapshot: DateLike | None = None
) -> Column:
    """Return the given snapshot, or the default as a scalar subquery that includes guest orders."""
    if snapshot is not None:
        return instant(snapshot)
    return TRANSACTIONS.conform(transactions).agg(default_snapshot()).scalar()


def build_customer_history(
    lines: DataFrame, aggs: Aggregates, snapshot: DateLike | None = None
) -> CustomerHistory:
    """Compute and materialise ``aggs`` for each customer in the conformed ``lines``."""
    return history_from_totals(
        materialise(
            aggregate(lines, ["customer_id"], {**aggs, **coverage_aggregates()}),
            "history",
        ),
        snapshot,
    )


def coverage_aggregates() -> Aggregates:
    """Return the aggregates used to derive a run's snapshot and row count."""
    return {"last_order_at": F.max("order_date"), "n_lines": count("*")}


def history_from_totals(
    totals: DataFrame, snapshot: DateLike | None = None
) -> CustomerHistory:
    """Wrap materialised totals that include ``coverage_aggregates``; guests have a null id."""
    inferred_snapshot, n_customers, n_lines = totals.agg(
        default_snapshot("last_order_at"), count("customer_id"), F.sum("n_lines")
    ).first()
    return CustomerHistory(
        customers=totals.where("customer_id IS NOT NULL"),
        snapshot=inferred_snapshot if snapshot is None else to_datetime(snapshot),
        n_customers=n_customers,
        n_transactions=n_lines or 0,
    )


def run_coverage(transactions: DataFrame) -> DataFrame:
    """Return one row with the default snapshot and the customer and order line counts."""
    per_customer = aggregate(
        TRANSACTIONS.conform(transactions), ["customer_id"], coverage_aggregates()
    )
    snapshot = default_snapshot("last_order_at")
    return per_customer.agg(
        snapshot.alias("snapshot_at"),
        snapshot.cast("date").alias("snapshot_date"),
        count("customer_id").alias("n_customers"),
        coalesce(F.sum("n_lines"), lit(0)).alias("n_transactions"),
    )


def enrich(
    transactions: DataFrame,
    outlet_discount: float = OUTLET_DISCOUNT,
    seasons: Mapping[str, Collection[int]] = SEASON_MONTHS,
) -> DataFrame:
    """Add ``order_season``, ``is_outlet``, ``is_drop`` and ``net_revenue`` to every line.

    ``is_outlet`` is derived from the discount, overwriting any input value. An existing ``season``
    column is kept; otherwise it is derived from the order date. Supports streaming DataFrames.
    """
    lines = TRANSACTIONS.conform(transactions)
    order_season = season_of(col("order_date"), seasons)
    return lines.withColumns(
        {
            "season": column_or_default(lines, "season", order_season),
            "order_season": order_season,
            "is_outlet": purchases.is_outlet_priced(lines, outlet_discount),
            "is_drop": purchases.is_drop(lines),
            "net_revenue": purchases.net_revenue_or_null(lines),
        }
    )
