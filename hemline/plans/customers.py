"""Customer analyses that share one aggregation of the transaction log.

The operators can be chained through their stage tables, but each would then aggregate the log and
be joined to the others. These functions aggregate it once and add each analysis as columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from hemline.concurrency import run_concurrently
from hemline.functions.dates import DateLike, instant
from hemline.operators import costs, ltv, ltv_features, profit, rfm
from hemline.operators.history import (
    CustomerHistory,
    Aggregates,
    aggregate,
    coverage_aggregates,
    build_customer_history,
    history_from_totals,
)
from hemline.schemas import TRANSACTIONS
from hemline.settings import Settings
from hemline.sources.storage import materialise

AggregateBuilder = Callable[[DataFrame], Aggregates]


def _no_aggregates(lines: DataFrame) -> Aggregates:
    return {}


def feature_history(
    lines: DataFrame,
    extra_totals: Aggregates,
    snapshot: DateLike | None,
    settings: Settings,
) -> CustomerHistory:
    """Build an RFM-scored history with ``ltv_features.with_features`` inputs and ``extra_totals``.

    RFM frequency is taken from the order cadence features, so orders are only derived once.
    """
    aggs = {
        **rfm.rfm_aggregates(lines, settings.rfm),
        **ltv_features.feature_totals(lines, settings.ltv),
        **extra_totals,
        **coverage_aggregates(),
    }
    del aggs["frequency"]
    customers = (
        aggregate(lines, ["customer_id"], aggs)
        .join(
            ltv_features.order_rhythm(lines, settings.rfm.outlet_discount),
            "customer_id",
            "left",
        )
        .withColumnRenamed("n_core_orders", "frequency")
        .fillna({"frequency": 0})
    )
    return _scored(
        history_from_totals(materialise(customers, "history"), snapshot), settings
    )


def _scored(history: CustomerHistory, settings: Settings) -> CustomerHistory:
    return replace(history, customers=rfm.score_history(history, settings.rfm))


def customer_features(
    transactions: DataFrame,
    snapshot: DateLike | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute each customer's ``segment`` and LTV features directly from the transaction log."""
    lines = TRANSACTIONS.conform(transactions)
    history = feature_history(lines, {}, snapshot, settings)
    features = ltv_features.with_features(
        history.customers, lines, instant(history.snapshot)
    )
    return features.select(*ltv_features.FEATURE_TABLE_COLUMNS)


def costed_customers(
    transactions: DataFrame,
    contacts: DataFrame | None = None,
    snapshot: DateLike | None = None,
    settings: Settings = Settings(),
) -> CustomerHistory:
    """Compute RFM and cost columns for every customer with a purchase or service contact."""
    lines = TRANSACTIONS.conform(transactions)
    aggs = {
        **rfm.rfm_aggregates(lines, settings.rfm),
        **costs.cost_aggregates(lines, settings.costs),
    }
    history = _scored(build_customer_history(lines, aggs, snapshot), settings)
    return costs.add_costs(history, contacts, settings.costs)


def _assign_ltv_tiers(values: DataFrame, settings: Settings) -> DataFrame:
    return ltv.with_tiers(
        values.select("customer_id", "predicted_ltv_12m"), settings.ltv
    )


def build_customer_profit_map(
    transactions: DataFrame,
    values: DataFrame,
    snapshot: DateLike | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the profit map for all customers in the log, given a table of ``predicted_ltv_12m``.

    LTV tiers are computed over all of ``values``, including customers with no transactions.
    """
    history, tiers = run_concurrently(
        transactions.sparkSession,
        [
            partial(costed_customers, transactions, None, snapshot, settings),
            partial(_assign_ltv_tiers, values, settings),
        ],
    )
    with_ltv = history.customers.join(tiers, "customer_id", "left")
    return profit.build_profit_map(
        with_ltv, settings.playbook, settings.profit, history.n_customers
    )


def customer_quadrants(
    transactions: DataFrame,
    values: DataFrame,
    snapshot: DateLike | None = None,
    settings: Settings = Settings(),
    extra_totals: AggregateBuilder = _no_aggregates,
) -> CustomerHistory:
    """Compute each customer's costs, LTV, profit map ``quadrant`` and any ``extra_totals``.

    Quadrants do not depend on RFM, so this skips counting orders and ranking on three measures.
    """

    def build_banded_history() -> CustomerHistory:
        lines = TRANSACTIONS.conform(transactions)
        aggs = {**costs.cost_aggregates(lines, settings.costs), **extra_totals(lines)}
        history = costs.add_costs(
            build_customer_history(lines, aggs, snapshot), rates=settings.costs
        )
        customers = profit.with_bands(
            history.customers, settings=settings.profit, n_customers=history.n_customers
        )
        return replace(history, customers=customers)

    history, tiers = run_concurrently(
        transactions.sparkSession,
        [build_banded_history, partial(_assign_ltv_tiers, values, settings)],
    )
    with_ltv = history.customers.join(tiers, "customer_id", "left")
    return replace(history, customers=profit.with_quadrant(with_ltv))
