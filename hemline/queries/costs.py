"""Cost-to-serve queries by customer and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import costs
from hemline.plans.customers import costed_customers
from hemline.schemas import CUSTOMER_COSTS
from hemline.sources.tables import Tables


def cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five costs and margin, estimating service cost from purchases."""
    history = costed_customers(Tables(spark, data_dir).transactions)
    return history.customers.select(*CUSTOMER_COSTS.types)


def cost_to_serve_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's costs and margin, taking service cost from the help-desk log.

    Includes customers who have service contacts but no purchases.
    """
    tables = Tables(spark, data_dir)
    history = costed_customers(tables.transactions, tables.contacts)
    return history.customers.select(*CUSTOMER_COSTS.types)


def cost_returns_by_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return costs per customer from recorded returns, category rates and a flat rate."""
    return costs.return_costs_by_basis(Tables(spark, data_dir).transactions)


def cost_service_by_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged and estimated service costs per customer."""
    tables = Tables(spark, data_dir)
    return costs.service_costs_by_basis(tables.transactions, tables.contacts)


def cost_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unamortised acquisition cost."""
    return costs.acquisition_costs(Tables(spark, data_dir).transactions)


def cost_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue, costs and margin per RFM segment."""
    return costs.segment_summary(cost_to_serve(spark, data_dir))


def segment_margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue-to-margin bridge for each segment."""
    return costs.margin_bridge(cost_to_serve_logged(spark, data_dir))


def return_rate_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual return rates with those assumed by the cost model."""
    return costs.return_rates(Tables(spark, data_dir).transactions)
