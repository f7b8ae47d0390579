"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, row_number, struct, when


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression returning the first matching value, or ``default``."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def map_lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``key`` in a small mapping, returning ``default`` for null or unknown keys."""
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def column_or_default(df: DataFrame, name: str, default: Any) -> Column:
    """Return the named column, or ``default`` if it is missing. Existing nulls are preserved."""
    return col(name) if name in df.columns else lit(default)


def string_column_or_null(df: DataFrame, name: str) -> Column:
    """Return the named column cast to string, or a null string if it is missing."""
    return column_or_default(df, name, None).cast("string")


def is_true(condition: Column) -> Column:
    """Treat a null condition as false so that it can be negated safely."""
    return condition.eqNullSafe(True)


def row_number_within(
    keys: Iterable[Column | str], order_by: Iterable[Column | str]
) -> Column:
    """Return the row number within each window partition. Use only for small partitions."""
    return row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def grand_total(value: Column | str) -> Column:
    """Sum over all rows. This uses a single partition, so apply it only to small summaries."""
    return F.sum(value).over(Window.partitionBy())


def literal(value: Any) -> Column:
    """Convert a collected value to a literal column, including nested rows and lists."""
    if isinstance(value, Row):
        return struct(*map(literal, value))
    if isinstance(value, list):
        return array(*map(literal, value))
    return lit(value)
