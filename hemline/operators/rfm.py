"""Recency, frequency and monetary value (RFM) scores and segments.

Deep markdowns say little about loyalty, so the three measures use only *core* lines, those that
were not sold at an outlet price. Lines with the same customer and timestamp count as one order.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    struct,
    when,
)

from hemline.functions import purchases
from hemline.functions.columns import first_match, is_true
from hemline.functions.dates import DateLike, days, instant, elapsed_days
from hemline.functions.numbers import (
    money_sum,
    rounded_mean,
    rounded_sum,
    round_to,
    ratio_or_zero,
    over_window,
)
from hemline.operators.history import (
    CustomerHistory,
    Aggregates,
    aggregate,
    build_customer_history,
    customer_lines,
    resolve_snapshot,
)
from hemline.operators.quantiles import (
    approximate_cut_points,
    quantile_neighbours,
    with_statistics,
)
from hemline.schemas import RFM_SCORES, TRANSACTIONS
from hemline.settings import RfmSettings, SegmentRule

MEASURE_COLUMNS = (
    "customer_id",
    "recency_days",
    "frequency",
    "monetary",
    "total_orders",
    "outlet_orders",
    "outlet_ratio",
)
_MEASURE_BY_SCORE = {"r": "recency_days", "f": "frequency", "m": "monetary"}


def rfm_aggregates(
    lines: DataFrame, settings: RfmSettings = RfmSettings()
) -> Aggregates:
    """Return the per-customer aggregate expressions for RFM. None depends on the snapshot."""
    is_outlet = purchases.is_outlet_priced(lines, settings.outlet_discount)
    is_core = ~is_outlet
    order_date = col("order_date")
    core_date = when(is_core, order_date)
    return {
        "has_core": bool_or(is_core),
        "last_core_at": F.max(core_date),
        "frequency": count_distinct(core_date),
        "monetary": money_sum(when(is_core, purchases.net_revenue_or_null(lines))),
        "total_orders": count(order_date),
        "outlet_orders": count(when(is_outlet, order_date)),
    }


def core_orders(lines: DataFrame, settings: RfmSettings = RfmSettings()) -> DataFrame:
    """Return the ``customer_id`` and ``order_date`` of each order that counts towards frequency."""
    core_lines = lines.where(
        ~purchases.is_outlet_priced(lines, settings.outlet_discount)
    )
    return core_lines.select("customer_id", "order_date").dropna().distinct()


def rfm_merge_aggregates(window: WindowSpec | None = None) -> Aggregates:
    """Return expressions to merge partial ``rfm_aggregates``, which must cover disjoint orders."""
    return {
        "has_core": over_window(bool_or("has_core"), window),
        "last_core_at": over_window(F.max("last_core_at"), window),
        "frequency": over_window(F.sum("frequency"), window),
        "monetary": money_sum("monetary", window),
        "total_orders": over_window(F.sum("total_orders"), window),
        "outlet_orders": over_window(F.sum("outlet_orders"), window),
    }


def with_measures(
    totals: DataFrame, snapshot: Column, settings: RfmSettings = RfmSettings()
) -> DataFrame:
    """Add ``recency_days``, ``outlet_ratio`` and ``lapsed`` to a table of ``rfm_aggregates``.

    Customers with no core order in the window are marked as lapsed and get a recency of 0.
    """
    last_core_at = col("last_core_at")
    is_active = is_true(last_core_at >= snapshot - days(settings.window_days))
    return totals.withColumns(
        {
            "recency_days": when(
                is_active, elapsed_days(last_core_at, snapshot)
            ).otherwise(0),
            "outlet_ratio": ratio_or_zero("outlet_orders", "total_orders"),
            "lapsed": ~is_active,
        }
    )


def with_scores(
    measures: DataFrame,
    settings: RfmSettings = RfmSettings(),
    by: Sequence[str] = (),
    n_customers: int | None = None,
) -> DataFrame:
    """Add ``r``, ``f``, ``m``, ``rfm_score`` and ``segment``, computed within each ``by`` group.

    Customers are ranked by each measure and split into equal-sized buckets. Ties are broken by
    status (active, then lapsed with a core line, then the rest) and then by customer id.
    Only the customers at the bucket boundaries are looked up; all other rows are compared with
    them in place. ``measures`` is read more than once, so it should be materialised.
    """
    values = {
        score: col(name).cast("double") for score, name in _MEASURE_BY_SCORE.items()
    }
    if settings.lapsed_last:
        values["r"] = when(col("lapsed"), float("inf")).otherwise(values["r"])
    status_rank = when(~col("lapsed"), 0).when(col("has_core"), 1).otherwise(2)
    with_sort_keys = measures.withColumns({**values, "standing": status_rank})

    tiebreakers = ["standing", "customer_id"]
    boundaries = quantile_neighbours(
        with_sort_keys.unpivot([*by, *tiebreakers], list(values), "score", "value"),
        by=[*by, "score"],
        key=["value", *tiebreakers],
        shares=[Fraction(i, settings.buckets) for i in range(1, settings.buckets)],
        largest_group=n_customers,
    )
    cut_points = boundaries.groupBy(*by).agg(
        *(
            expr(f"max(IF(score = '{s}', quantiles.lower, NULL)) AS {s}_cuts")
            for s in values
        )
    )
    sort_keys = {
        score: struct(col(score).alias("value"), *tiebreakers) for score in values
    }
    return _with_bucket_scores(
        with_statistics(with_sort_keys, cut_points, by), sort_keys, settings
    ).drop("standing")


def with_approximate_scores(
    measures: DataFrame, settings: RfmSettings = RfmSettings()
) -> DataFrame:
    """Like ``with_scores``, but use approximate quantiles to avoid a sort. Ties score equally."""
    values = {score: col(name) for score, name in _MEASURE_BY_SCORE.items()}
    if settings.lapsed_last:
        values["r"] = when(col("lapsed"), settings.window_days + 1).otherwise(
            values["r"]
        )
    probabilities = [i / settings.buckets for i in range(1, settings.buckets)]
    cut_points = measures.agg(
        *(
            approximate_cut_points(value, probabilities).alias(f"{s}_cuts")
            for s, value in values.items()
        )
    )
    return _with_bucket_scores(with_statistics(measures, cut_points), values, settings)


def _with_bucket_scores(
    measures: DataFrame, sort_keys: dict[str, Column], settings: RfmSettings
) -> DataFrame:
    """Bucket each sort key by its ``<score>_cuts``, then add the weighted score and segment."""
    buckets = {}
    for score, key in sort_keys.items():
        cut_points = col(f"{score}_cuts")
        cases = ((key <= cut_points[i], i + 1) for i in range(settings.buckets - 1))
        buckets[score] = first_match(cases, settings.buckets)
    buckets["r"] = settings.buckets + 1 - buckets["r"]
    return (
        measures.withColumns(buckets)
        .drop(*(f"{score}_cuts" for score in sort_keys))
        .withColumns(
            {"rfm_score": weighted_score(settings), "segment": segment(settings)}
        )
    )


def weighted_score(settings: RfmSettings = RfmSettings()) -> Column:
    """Return the weighted sum of ``r``, ``f`` and ``m``, rounded to remove floating-point error."""
    return round_to(
        col("r") * settings.recency_weight
        + col("f") * settings.frequency_weight
        + col("m") * settings.monetary_weight,
        12,
    )


def segment(settings: RfmSettings = RfmSettings()) -> Column:
    """Return ``outlet_only`` if it applies, else the first matching RFM segment, else ``other``."""

    def matches_rule(rule: SegmentRule) -> Column:
        ranges = {"r": rule.r, "f": rule.f, "m": rule.m}
        conditions = [
            col(score).between(*bounds) for score, bounds in ranges.items() if bounds
        ]
        return reduce(operator.and_, conditions) if conditions else lit(True)

    outlet_only = (col("outlet_ratio") >= settings.outlet_only_ratio, "outlet_only")
    rules = [(matches_rule(rule), rule.name) for rule in settings.segments]
    return first_match([outlet_only, *rules], "other")


def score_history(
    history: CustomerHistory, settings: RfmSettings = RfmSettings()
) -> DataFrame:
    """Add measures and scores to a history containing ``rfm_aggregates``, keeping all columns."""
    measures = with_measures(history.customers, instant(history.snapshot), settings)
    return with_scores(measures, settings, n_customers=history.n_customers)


def rfm_history(
    transactions: DataFrame,
    snapshot: DateLike | None = None,
    settings: RfmSettings = RfmSettings(),
) -> CustomerHistory:
    """Compute ``rfm_aggregates`` per customer from the transactions."""
    lines = TRANSACTIONS.conform(transactions)
    return build_customer_history(lines, rfm_aggregates(lines, settings), snapshot)


def compute_rfm_measures(
    transactions: DataFrame,
    snapshot: DateLike | None = None,
    settings: RfmSettings = RfmSettings(),
) -> DataFrame:
    """Return each customer's recency, frequency, monetary value and outlet ratio, without scores."""
    lines = customer_lines(transactions)
    totals = aggregate(lines, ["customer_id"], rfm_aggregates(lines, settings))
    measures = with_measures(totals, resolve_snapshot(transactions, snapshot), settings)
    return measures.select(*MEASURE_COLUMNS)


def score_customers(
    transactions: DataFrame,
    snapshot: DateLike | None = None,
    settings: RfmSettings = RfmSettings(),
) -> DataFrame:
    """Build the RFM table with each customer's measures, scores and segment.

    The snapshot defaults to one day after the latest order. Lines after it are still included.
    """
    history = rfm_history(transactions, snapshot, settings)
    return score_history(history, settings).select(*RFM_SCORES.types)


def segment_summary(scores: DataFrame) -> DataFrame:
    """Return each segment's size, mean measures and core net revenue, highest mean score first."""
    aggregates = {
        "customers": count("*"),
        "avg_rfm_score": rounded_mean("rfm_score"),
        "avg_recency_days": rounded_mean("recency_days"),
        "avg_frequency": rounded_mean("frequency"),
        "avg_monetary": rounded_mean("monetary"),
        "total_revenue": rounded_sum("monetary"),
    }
    return aggregate(scores, ["segment"], aggregates).orderBy(
        desc("avg_rfm_score"), "segment"
    )
