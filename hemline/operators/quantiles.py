"""Exact quantiles for groups too large for a single task.

Spark's ``percentile`` collects a group's distinct values in one task. This module instead splits
each group into range buckets using a sample, finds the buckets containing the target positions from
exact counts, and sorts only those. Sampling affects performance, never the result. A hot key gets
its own bucket, which needs no sorting.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    percentile_approx,
    sort_array,
    struct,
)

from hemline.functions.columns import literal
from hemline.operators.ranking import number_large_groups, number_small_groups
from hemline.operators.skew import materialise_lookup, max_group_rows

_BINARY_SEARCH_STEPS = 8
_N_BUCKETS = 2**_BINARY_SEARCH_STEPS
_SAMPLE_ROWS = 16 * _N_BUCKETS

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def quantile_neighbours(
    df: DataFrame,
    by: Sequence[str],
    key: Sequence[str],
    shares: Sequence[Fraction | float],
    largest_group: int | None = None,
) -> DataFrame:
    """Return the two sort keys that bracket each quantile, per group.

    The quantile ``p`` of ``n`` rows lies at zero-based position ``(n - 1) * p``. The result has
    the ``by`` columns and ``quantiles``, with one ``(lower, upper, weight)`` per probability in
    ``shares``: the keys at the floor and ceiling of that position, and the interpolation weight.
    Rows with a null in ``by`` are dropped. Passing an upper bound on the group size as
    ``largest_group`` avoids an extra scan.
    """
    positions, quantiles = [], []
    for prob in shares:
        numerator, denominator = (
            Fraction(prob).limit_denominator(10**6).as_integer_ratio()
        )
        scaled = f"((group_size - 1) * {numerator})"
        lower = f"{scaled} DIV {denominator} + 1"
        upper = f"({scaled} + {denominator - 1}) DIV {denominator} + 1"
        positions += [lower, upper]
        quantiles.append(
            f"named_struct('lower', keys[{lower}], 'upper', keys[{upper}],"
            f" 'weight', {scaled} % {denominator} / {denominator})"
        )

    position_keys = keys_at_positions(df, by, key, positions, largest_group)
    return position_keys.selectExpr(*by, f"array({', '.join(quantiles)}) AS quantiles")


def keys_at_positions(
    df: DataFrame,
    by: Sequence[str],
    key: Sequence[str],
    positions: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Return each group's ``group_size`` and ``keys``, a map from target position to sort key.

    Positions are 1-based SQL expressions that may reference ``group_size``.
    """
    df = df.select(*by, *key).dropna(subset=list(by))
    if largest_group is None:
        largest_group = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    if largest_group <= max_group_rows(df):
        ranked = number_small_groups(df, by, key)
    else:
        bounds = _sample_bucket_bounds(df, by, key, largest_group)
        ranked = _rank_target_buckets(df, bounds, by, key, positions)
    keys = map_from_entries(collect_list(struct("position", struct(*key))))
    return (
        ranked.where(f"position IN ({', '.join(positions)})")
        .groupBy(*by, "group_size")
        .agg(keys.alias("keys"))
    )


def _sample_bucket_bounds(
    df: DataFrame, by: Sequence[str], key: Sequence[str], largest_group: int
) -> DataFrame:
    """Return each group's bucket bounds as ``starts``, evenly spaced over a sorted sample."""
    sample = df.sample(fraction=min(1.0, _SAMPLE_ROWS / largest_group), seed=0)
    sampled_keys = sample.groupBy(*by).agg(
        sort_array(collect_list(struct(*key))).alias("keys")
    )
    bounds_expr = f"transform(sequence(0, {_N_BUCKETS - 1}), n -> keys[int(n * size(keys) DIV {_N_BUCKETS})])"
    return materialise_lookup(sampled_keys.selectExpr(*by, f"{bounds_expr} AS starts"))


def _assign_buckets(
    df: DataFrame, bounds: DataFrame, by: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Add the bucket ID ``slice`` by binary search over the bounds.

    The ID is non-decreasing in the key: 2n at the n-th bound, and odd between bounds.
    """
    bucketed = df.join(bounds, list(by), "left")
    bucketed = bucketed.withColumns({"key": struct(*key), "slice": lit(0)})
    for step in (2**power for power in reversed(range(_BINARY_SEARCH_STEPS))):
        probe = f"slice + {step}"
        bucketed = bucketed.withColumn(
            "slice", expr(f"IF(key >= starts[{probe}], {probe}, slice)")
        )
    offset = "CASE WHEN key > starts[slice] THEN 1 WHEN key = starts[slice] THEN 0 ELSE -1 END"
    return bucketed.withColumn("slice", expr(f"2 * slice + {offset}")).drop(
        "key", "starts"
    )


def _rank_target_buckets(
    df: DataFrame,
    bounds: DataFrame,
    by: Sequence[str],
    key: Sequence[str],
    positions: Sequence[str],
) -> DataFrame:
    """Return a superset of the rows at ``positions``, with ``position`` and ``group_size``."""
    df = _assign_buckets(df, bounds, by, key)
    window = Window.partitionBy(*by)
    bucket_counts = df.groupBy(*by, "slice").count()
    bucket_stats = {
        "before": F.sum("count").over(window.orderBy("slice")) - col("count"),
        "group_size": F.sum("count").over(window),
    }
    has_target = " OR ".join(
        f"{position} - before BETWEEN 1 AND count" for position in positions
    )
    target_buckets = materialise_lookup(
        bucket_counts.withColumns(bucket_stats).where(has_target)
    )
    target_position = explode(array_distinct(array(*map(expr, positions))))
    single_key_rows = (
        target_buckets.where("slice % 2 = 0")
        .withColumn("position", target_position)
        .where("position - before BETWEEN 1 AND count")
        .join(bounds, list(by))
        .withColumn("key", expr("starts[int(slice DIV 2)]"))
        .select(*by, "key.*", "position", "group_size")
    )
    range_buckets = target_buckets.where("slice % 2 != 0")
    max_bucket_size = range_buckets.agg(F.max("count")).first()[0] or 0
    rank_fn = (
        number_small_groups
        if max_bucket_size <= max_group_rows(df)
        else number_large_groups
    )

    candidates = df.join(range_buckets, [*by, "slice"]).withColumnRenamed(
        "group_size", "whole_size"
    )
    ranked = rank_fn(candidates, [*by, "slice"], key).withColumns(
        {"position": col("before") + col("position"), "group_size": col("whole_size")}
    )
    return ranked.select(*single_key_rows.columns).union(single_key_rows)


def interpolate_quantile(quantile: Column, value_col: str) -> Column:
    """Linearly interpolate one ``quantiles`` element returned by ``quantile_neighbours``."""
    lower = quantile["lower"][value_col]
    upper = quantile["upper"][value_col]
    return lower + (upper - lower) * quantile["weight"]


def exact_cut_points(
    df: DataFrame,
    value_col: str,
    shares: Sequence[float],
    side: str,
    n_rows: int | None = None,
) -> list[float | None]:
    """Return cut points that split non-null values exactly as their interpolated quantiles do.

    No value lies between a quantile's neighbours, so ``value <= quantile`` is equivalent to
    ``value <= lower``, and ``value < quantile`` to ``value < upper``. Comparing against that
    ``side`` avoids rounding error. All cut points are None if there are no values.
    """
    values = df.unpivot([], value_col, "measure", "value").where("value IS NOT NULL")
    quantile_rows = quantile_neighbours(
        values, ["measure"], ["value"], shares, n_rows
    ).collect()
    if not quantile_rows:
        return [None] * len(shares)
    return [quantile[side].value for quantile in quantile_rows[0].quantiles]


def approximate_cut_points(value_col: Column | str, shares: Sequence[float]) -> Column:
    """Aggregate a column into an array of approximate quantiles, using a sketch to avoid a sort."""
    return percentile_approx(value_col, list(shares), _SKETCH_ACCURACY)


def with_statistics(
    df: DataFrame, statistics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``statistics``, which has one row per ``by`` group or one global row.

    The statistics are evaluated eagerly so that later actions do not recompute them.
    """
    if by:
        return df.join(materialise_lookup(statistics), list(by))
    (stats_row,) = statistics.collect()
    return df.withColumns(
        {
            field.name: literal(value).cast(field.dataType.simpleString())
            for field, value in zip(statistics.schema, stats_row)
        }
    )
