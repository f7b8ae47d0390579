"""Feature drift between the LTV model's training population and the current population."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    try_divide,
    when,
)

from hemline.functions.numbers import round_to
from hemline.operators.history import aggregate
from hemline.operators.ltv_features import FEATURES, categories_of, category_features
from hemline.operators.quantiles import keys_at_positions, with_statistics
from hemline.sources.storage import materialise

_N_BINS = 10
_DIGITS = 9
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_BIN_SHARE = 0.0001


def feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute both means and the population stability index (``psi``) for each baseline feature.

    PSI compares the populations over the baseline's deciles. By convention, below 0.1 is stable
    and above 0.25 calls for retraining. The baseline is read repeatedly, so materialise it first.
    """
    columns = {name: col(name) for name in FEATURES} | category_features(
        categories_of(baseline)
    )
    baseline_long, current_long = (
        _unpivot_features(df, columns.values()) for df in (baseline, current)
    )
    decile_positions = [
        f"(group_size * {k} + {_N_BINS - 1}) DIV {_N_BINS}" for k in range(1, _N_BINS)
    ]
    cut_points = keys_at_positions(
        baseline_long, ["feature"], ["value"], decile_positions, baseline.count()
    ).selectExpr(
        "feature",
        f"array({', '.join(f'keys[{pos}].value' for pos in decile_positions)}) AS cuts",
    )
    combined = baseline_long.withColumn("is_now", lit(False)).union(
        current_long.withColumn("is_now", lit(True))
    )
    bin_number = expr(
        " + ".join(f"int(cuts[{k}] < value)" for k in range(len(decile_positions)))
    )
    populations = {"baseline": ~col("is_now"), "current": col("is_now")}
    bin_aggs = {
        f"n_{name}": count_if(condition) for name, condition in populations.items()
    }
    bin_aggs |= {
        name: F.sum(when(condition, col("value")))
        for name, condition in populations.items()
    }
    bins = aggregate(
        with_statistics(combined, cut_points, ["feature"]),
        ["feature", bin_number],
        bin_aggs,
    )

    feature_window = Window.partitionBy("feature")
    baseline_share, current_share = (
        greatest(
            try_divide(f"n_{name}", F.sum(f"n_{name}").over(feature_window)),
            lit(_MIN_BIN_SHARE),
        )
        for name in populations
    )
    means = {
        f"{name}_mean": try_divide(F.sum(name), F.sum(f"n_{name}"))
        for name in populations
    }
    psi_terms = bins.withColumn(
        "shift", (current_share - baseline_share) * log(current_share / baseline_share)
    )
    drift = aggregate(psi_terms, ["feature"], {**means, "psi": F.sum("shift")})
    return drift.withColumn("feature", lit(list(columns))[col("feature")])


def _unpivot_features(features: DataFrame, columns: Iterable[Column]) -> DataFrame:
    """Unpivot to one row per customer and ``feature`` index, with its rounded ``value``.

    The values are materialised because computing the deciles takes several passes.
    """
    values = array(*(column.cast("double") for column in columns)).alias("values")
    materialised = materialise(features.select(values), "feature-values")
    exploded = materialised.select(posexplode("values").alias("feature", "value"))
    return exploded.withColumn("value", round_to(col("value"), _DIGITS))
