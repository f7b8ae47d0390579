"""Streaming aggregation of per-customer costs from purchases and help-desk cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from hemline.functions.numbers import round_money, money_sum
from hemline.operators.costs import line_amounts, logged_service_cost
from hemline.operators.history import aggregate
from hemline.schemas import CONTACTS, TRANSACTIONS
from hemline.settings import CostRates
from hemline.streaming.runtime import start_upsert_stream, read_stored_table

_TABLE = "customer_costs"
_ACCRUED_COST_COLUMNS = (
    "cost_fulfilment",
    "cost_returns",
    "cost_service",
    "cost_discounts",
)


def start_cost_accrual(
    transactions: DataFrame,
    contacts: DataFrame,
    folder: str,
    rates: CostRates = CostRates(),
    every: str | None = None,
) -> StreamingQuery:
    """Start upserting per-customer costs. Streams are unioned, not joined, so neither blocks."""
    lines = TRANSACTIONS.conform(transactions)
    amounts = line_amounts(lines, rates)
    purchase_events = lines.withColumns({**amounts, "is_case": lit(False)})
    contact_events = CONTACTS.conform(contacts).withColumns(
        {"cost_logged": logged_service_cost(rates), "is_case": lit(True)}
    )
    agg_exprs = {name: money_sum(name) for name in (*amounts, "cost_logged")}
    agg_exprs.update(has_bought=bool_or(~col("is_case")), has_cases=bool_or("is_case"))
    events = purchase_events.unionByName(contact_events, allowMissingColumns=True)
    keys = ["customer_id"]
    return start_upsert_stream(
        aggregate(events, keys, agg_exprs), folder, _TABLE, keys, every
    )


def read_accrued_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Read accrued costs, excluding acquisition. Service cost is estimated until any case exists."""
    totals = read_stored_table(spark, folder, _TABLE)
    if not totals.where("has_cases").isEmpty():
        totals = totals.withColumn("cost_service", col("cost_logged"))
    return totals.where("customer_id IS NOT NULL").select(
        "customer_id",
        *_ACCRUED_COST_COLUMNS,
        round_money(expr(" + ".join(_ACCRUED_COST_COLUMNS))).alias("accrued_cost"),
        when(col("has_bought"), col("gross_revenue")).alias("gross_revenue"),
    )
