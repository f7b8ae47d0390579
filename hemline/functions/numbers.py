"""Deterministic monetary arithmetic that is independent of partitioning.

Customers are ranked by their totals, so floating-point error in a sum would break ties differently
between runs. Amounts are therefore summed and divided as whole micro-units (millionths), which
doubles represent exactly up to nine billion euros and to 16 significant digits beyond that. Unlike
high-precision decimals, this uses primitive arithmetic and cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, try_divide, when

MONEY_DIGITS = 6
_MONEY_SCALE_FACTOR = 10.0**MONEY_DIGITS


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def round_to(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places. Adding zero normalises ``-0.0`` to ``0.0``."""
    scale = 10.0**digits
    return rint(value * scale) / scale + 0.0


def round_money(amount: Column) -> Column:
    """Round a monetary amount to ``MONEY_DIGITS`` decimal places."""
    return round_to(amount, MONEY_DIGITS)


def over_window(agg_expr: Column, window: WindowSpec | None) -> Column:
    """Apply an aggregate over ``window``, or return it unchanged if ``window`` is None."""
    return agg_expr if window is None else agg_expr.over(window)


def money_sum(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum amounts to six decimal places, ignoring nulls. Return 0 if there are no values."""
    scaled = _to_column(amount) * _MONEY_SCALE_FACTOR
    micros = rint(scaled)
    total = over_window(F.sum(micros), window) + rint(
        over_window(F.sum(scaled - micros), window)
    )
    return coalesce(total / _MONEY_SCALE_FACTOR, lit(0.0))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Divide two amounts with half-even rounding. Return null if the denominator is zero.

    Both operands are scaled to integers so that floating-point error cannot create a false tie.
    """
    scale = 10.0**digits
    scaled_numerator = rint(_to_column(numerator) * _MONEY_SCALE_FACTOR) * scale
    scaled_denominator = rint(_to_column(denominator) * _MONEY_SCALE_FACTOR)
    return rint(try_divide(scaled_numerator, scaled_denominator)) / scale + 0.0


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(_to_column(part) * 100, total, 1)


def rounded_sum(amount: str) -> Column:
    """Sum a column and round the result to two decimal places."""
    return rounded_ratio(money_sum(amount), lit(1), 2)


def rounded_mean(amount: str) -> Column:
    """Average the non-null values to two decimal places. Return null if there are none."""
    return rounded_ratio(money_sum(amount), count(amount), 2)


def round_half_even(value: Column, digits: int, guard_digits: int) -> Column:
    """Round half to even, first rounding to ``guard_digits`` extra places to absorb float error."""
    return rint(round_to(value * 10.0**digits, guard_digits)) / 10.0**digits + 0.0


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 for nulls or division by zero."""
    return coalesce(try_divide(numerator, denominator) + 0.0, lit(0.0))


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Rescale ``value`` from ``[low, high]`` to ``[0, 1]``. Return 0.5 if the bounds are equal."""
    return when(high > low, (value - low) / (high - low)).when(value.isNotNull(), 0.5)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
