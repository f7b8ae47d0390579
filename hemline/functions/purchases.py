"""Derived columns for purchase lines and products, with defaults for missing optional columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hemline.functions.columns import is_true, column_or_default
from hemline.settings import FULL_PRICE_DISCOUNT, OUTLET_DISCOUNT


def discount(df: DataFrame) -> Column:
    """Return the discount rate, defaulting to 0 if it is null or the column is missing."""
    return coalesce(column_or_default(df, "discount_rate", None), lit(0.0))


def is_outlet_priced(df: DataFrame, threshold: float = OUTLET_DISCOUNT) -> Column:
    """Return whether the discount rate is known and at or above the outlet threshold."""
    return is_true(column_or_default(df, "discount_rate", None) >= threshold)


def is_full_price(df: DataFrame, threshold: float = FULL_PRICE_DISCOUNT) -> Column:
    """Return whether the discount rate is below ``threshold``, treating an unknown rate as 0."""
    return discount(df) < threshold


def is_drop(df: DataFrame) -> Column:
    """Return whether the product is flagged as a limited release, defaulting to false."""
    return is_true(column_or_default(df, "is_drop", False))


def quantity(df: DataFrame) -> Column:
    """Return the quantity purchased, defaulting to 1 per line if the column is missing."""
    return column_or_default(df, "quantity", 1)


def net_revenue(df: DataFrame) -> Column:
    """Return revenue after discount, treating an unknown discount rate as 0."""
    return col("revenue") * (1 - discount(df))


def net_revenue_or_null(df: DataFrame) -> Column:
    """Return revenue after discount, or null where ``discount_rate`` exists but is null."""
    return col("revenue") * (1 - column_or_default(df, "discount_rate", 0.0))
