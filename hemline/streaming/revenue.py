"""Streaming revenue by day and category. Late rows update the totals for their order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from hemline.functions import purchases
from hemline.functions.columns import string_column_or_null
from hemline.functions.numbers import money_sum
from hemline.operators.costs import discount_cost
from hemline.operators.history import aggregate
from hemline.schemas import TRANSACTIONS
from hemline.settings import OUTLET_DISCOUNT
from hemline.streaming.runtime import start_upsert_stream, read_stored_table

_TABLE = "daily_revenue"


def daily_revenue(
    transactions: DataFrame, outlet_discount: float = OUTLET_DISCOUNT
) -> DataFrame:
    """Sum discounts and gross, outlet and drop revenue by day and category (batch or streaming)."""
    lines = TRANSACTIONS.conform(transactions).where("order_date IS NOT NULL")
    revenue = col("revenue")
    is_outlet = purchases.is_outlet_priced(lines, outlet_discount)
    keys = [
        col("order_date").cast("date").alias("order_day"),
        string_column_or_null(lines, "category").alias("category"),
    ]
    agg_exprs = {
        "n_rows": count("*"),
        "gross_revenue": money_sum(revenue),
        "cost_discounts": money_sum(discount_cost(lines)),
        "outlet_revenue": money_sum(when(is_outlet, revenue)),
        "drop_revenue": money_sum(when(purchases.is_drop(lines), revenue)),
    }
    return aggregate(lines, keys, agg_exprs)


def start_daily_revenue(
    transactions: DataFrame,
    folder: str,
    outlet_discount: float = OUTLET_DISCOUNT,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts ``daily_revenue`` results into a table under ``folder``."""
    totals = daily_revenue(transactions, outlet_discount)
    return start_upsert_stream(totals, folder, _TABLE, ["order_day", "category"], every)


def read_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current daily revenue totals."""
    return read_stored_table(spark, folder, _TABLE)
