"""Profit map and campaign queries.

These queries use observed future revenue as lifetime value (LTV), so no model is fitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.functions.dates import instant
from hemline.operators import campaigns, costs, ltv, profit
from hemline.operators.history import CustomerHistory
from hemline.plans.customers import customer_quadrants, build_customer_profit_map
from hemline.plans.targeting import save_audiences
from hemline.settings import PLAYBOOK, Playbook, Settings
from hemline.sources.storage import scratch_path
from hemline.sources.tables import Tables


def map_by_labels(tables: Tables, playbook: Playbook = PLAYBOOK) -> DataFrame:
    """Build the profit map from the transaction log, using the labels as LTV predictions."""
    predictions = ltv.labels_as_predictions(tables.labels)
    return build_customer_profit_map(
        tables.transactions, predictions, settings=Settings(playbook=playbook)
    )


def quadrants_by_labels(tables: Tables) -> CustomerHistory:
    """Assign the same quadrants as ``map_by_labels``, without the RFM columns and scores."""
    return customer_quadrants(
        tables.transactions, ltv.labels_as_predictions(tables.labels)
    )


def profit_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's profitability band, quadrant, action and profit score."""
    tables = Tables(spark, data_dir)
    return map_by_labels(tables, tables.playbook)


def profit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer's gross margin as negative, low, medium or high."""
    history = costs.cost_history(Tables(spark, data_dir).transactions)
    margins = history.customers.select("customer_id", "gross_margin")
    return profit.with_bands(margins, n_customers=history.n_customers)


def approx_profit_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers, bands and quadrants using approximate quantiles to avoid a global sort."""
    tables = Tables(spark, data_dir)
    margins = costs.cost_history(tables.transactions).customers
    return profit.approximate_quadrants(
        margins, ltv.labels_as_predictions(tables.labels)
    )


def profit_quadrant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each quadrant's size, LTV, margin, cost to serve and recommended action."""
    return profit.quadrant_summary(profit_map(spark, data_dir))


def profit_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate RFM segments against profit quadrants."""
    return profit.segment_crosstab(map_by_labels(Tables(spark, data_dir)))


def profit_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 INVEST customers by profit score."""
    return profit.top_targets(profit_map(spark, data_dir))


def quadrant_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of customers in each quadrant."""
    return profit.quadrant_distribution(
        quadrants_by_labels(Tables(spark, data_dir)).customers
    )


def campaign_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quadrant's top 500 customers with its campaign objective, tactics and KPIs."""
    tables = Tables(spark, data_dir)
    return campaigns.campaign_briefs(map_by_labels(tables), playbook=tables.playbook)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the management report of profit and loss by segment and quadrant."""
    return campaigns.segment_report(map_by_labels(Tables(spark, data_dir)))


def quadrant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-campaign baseline KPIs for each quadrant."""
    tables = Tables(spark, data_dir)
    predictions = ltv.labels_as_predictions(tables.labels)
    history = customer_quadrants(
        tables.transactions, predictions, extra_totals=campaigns.kpi_totals
    )
    return campaigns.quadrant_kpis(history.customers)


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare LTV with customer acquisition cost (CAC) for each acquisition channel."""
    tables = Tables(spark, data_dir)
    channels = costs.first_channels(tables.transactions).select(
        "customer_id", "first_channel"
    )
    customers = quadrants_by_labels(tables).customers
    return campaigns.channel_value(customers.join(channels, "customer_id"))


def activation_audiences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the full loyalty, migration, reactivation and ad exclusion audiences."""
    history = quadrants_by_labels(Tables(spark, data_dir))
    audiences = campaigns.audiences(history.customers, instant(history.snapshot))
    return save_audiences(audiences, output or scratch_path(spark, "audiences"))
