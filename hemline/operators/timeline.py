"""Customer analyses over time: by selling season, historical snapshot and cohort."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    sequence,
    when,
)

from hemline.functions import purchases
from hemline.functions.columns import first_match, row_number_within
from hemline.functions.dates import (
    UNKNOWN_SEASON,
    DateLike,
    to_datetime,
    instant,
    season_of,
    season_start,
)
from hemline.functions.numbers import money_sum
from hemline.operators import rfm
from hemline.operators.history import aggregate, customer_lines, default_snapshot
from hemline.schemas import TRANSACTIONS
from hemline.settings import OUTLET_DISCOUNT, SEASON_MONTHS, RfmSettings
from hemline.sources.storage import materialise

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def _with_season_start(lines: DataFrame) -> DataFrame:
    dated_lines = lines.where("order_date IS NOT NULL")
    return dated_lines.withColumn("season_start", season_start(col("order_date")))


def scores_by_season(
    transactions: DataFrame, settings: RfmSettings = RfmSettings()
) -> DataFrame:
    """Compute RFM scores for each selling season, using only that season's transactions."""
    lines = _with_season_start(TRANSACTIONS.conform(transactions))
    aggs = {**rfm.rfm_aggregates(lines, settings), "last_order_at": F.max("order_date")}
    totals = materialise(
        aggregate(lines, ["season_start", "customer_id"], aggs), "seasons"
    )
    snapshots = aggregate(
        totals, ["season_start"], {"snapshot": default_snapshot("last_order_at")}
    )
    # Safe to broadcast: there are only two snapshot rows per year.
    customers = totals.where("customer_id IS NOT NULL").join(
        broadcast(snapshots), "season_start"
    )
    measures = rfm.with_measures(customers, col("snapshot"), settings)
    scores = rfm.with_scores(measures, settings, by=["season_start"])
    return scores.withColumn("season", season_of(col("season_start")))


def season_profiles(
    transactions: DataFrame, seasons: Mapping[str, Collection[int]] = SEASON_MONTHS
) -> DataFrame:
    """Aggregate orders and net revenue by customer and calendar season, across all years.

    A customer's main season is the known season with the most orders. Ties go to the season with
    the most recent order.
    """
    lines = customer_lines(transactions)
    aggs = {
        "n_orders": count_distinct("order_date"),
        "last_order_at": F.max("order_date"),
        "net_revenue": money_sum(purchases.net_revenue(lines)),
    }
    season = season_of(col("order_date"), seasons).alias("order_season")
    is_known = col("order_season") != UNKNOWN_SEASON
    sort_order = [is_known.desc(), desc("n_orders"), desc("last_order_at")]
    is_main = is_known & (row_number_within(["customer_id"], sort_order) == 1)
    return aggregate(lines, ["customer_id", season], aggs).withColumn(
        "is_main_season", is_main
    )


def _cumulative_scores(
    lines: DataFrame,
    first_step: Column,
    snapshots: Sequence[DateLike | None],
    settings: RfmSettings,
) -> DataFrame:
    """Compute RFM scores at each snapshot, including each line from ``first_step`` onwards.

    ``step`` is an index into ``snapshots``. Lines are aggregated once, by customer and first step.
    Running totals are then forward-filled to the customer's next step with transactions, so no
    task has to hold a row per customer and snapshot.
    """
    included = lines.withColumn("step", first_step).where("step IS NOT NULL")
    step_totals = aggregate(
        included, ["customer_id", "step"], rfm.rfm_aggregates(lines, settings)
    )
    step_window = Window.partitionBy("customer_id").orderBy("step")
    running_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_step = lead("step", default=len(snapshots)).over(step_window) - 1
    running_totals = step_totals.withColumns(
        {**rfm.rfm_merge_aggregates(running_window), "until": last_step}
    )
    totals = running_totals.withColumn("step", explode(sequence("step", "until"))).drop(
        "until"
    )
    snapshot_totals = totals.withColumn(
        "snapshot", array(*map(instant, snapshots))[col("step")]
    )
    measures = materialise(
        rfm.with_measures(snapshot_totals, col("snapshot"), settings), "snapshots"
    )
    n_customers = measures.where(col("step") == len(snapshots) - 1).count()
    return rfm.with_scores(measures, settings, by=["step"], n_customers=n_customers)


def scores_as_of(
    transactions: DataFrame,
    snapshots: Sequence[DateLike],
    settings: RfmSettings = RfmSettings(),
) -> DataFrame:
    """Compute RFM scores at each ``snapshot`` from the lines dated strictly before it."""
    cutoffs = sorted({to_datetime(snapshot) for snapshot in snapshots}) or [None]
    order_date = col("order_date")
    first_step = first_match(
        (order_date < instant(ts), step) for step, ts in enumerate(cutoffs)
    )
    return _cumulative_scores(
        customer_lines(transactions), first_step, cutoffs, settings
    )


def monthly_segment_sizes(
    transactions: DataFrame, months: int = 12, settings: RfmSettings = RfmSettings()
) -> DataFrame:
    """Return segment sizes and revenue at the start of each of the log's last ``months`` months."""
    latest = TRANSACTIONS.conform(transactions).agg(F.max("order_date")).first()[0]
    month_starts = []
    if latest is not None:
        month_index = latest.year * 12 + latest.month - 1
        month_starts = [
            datetime(n // 12, n % 12 + 1, 1)
            for n in range(month_index, month_index - months, -1)
        ]
    aggs = {
        "customers": count("*"),
        "active_customers": count_if(~col("lapsed")),
        "total_revenue": money_sum("monetary"),
    }
    snapshot_date = col("snapshot").cast("date").alias("snapshot_date")
    scores = scores_as_of(transactions, month_starts, settings)
    return aggregate(scores, [snapshot_date, "segment"], aggs)


def segment_migration(
    transactions: DataFrame,
    period_days: int = 90,
    settings: RfmSettings = RfmSettings(),
) -> DataFrame:
    """Count customer transitions from each previous segment, or ``new``, to each current one."""
    period_end = TRANSACTIONS.conform(transactions).agg(default_snapshot()).first()[0]
    period_start = (
        None if period_end is None else period_end - timedelta(days=period_days)
    )
    first_step = when(col("order_date") < instant(period_start), 0).otherwise(1)
    scores = _cumulative_scores(
        customer_lines(transactions), first_step, [period_start, period_end], settings
    )

    def segment_at(step: int) -> Column:
        return F.max(when(col("step") == step, col("segment")))

    aggs = {
        "from_segment": coalesce(segment_at(0), lit("new")),
        "to_segment": segment_at(1),
    }
    transitions = aggregate(
        aggregate(scores, ["customer_id"], aggs), aggs, {"customers": count("*")}
    )
    from_segment_size = F.sum("customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn("share_of_from", col("customers") / from_segment_size)


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute retention and net revenue by acquisition cohort and selling season."""
    lines = _with_season_start(customer_lines(transactions))
    aggs = {"net_revenue": money_sum(purchases.net_revenue(lines))}
    cohort_start = F.min("season_start").over(Window.partitionBy("customer_id"))
    customer_seasons = aggregate(lines, ["customer_id", "season_start"], aggs)
    cohort_seasons = aggregate(
        customer_seasons.withColumn("cohort_start", cohort_start),
        ["cohort_start", "season_start"],
        {"active_customers": count("*"), "net_revenue": money_sum("net_revenue")},
    )
    # The whole cohort is active in its first season, so the maximum count is the cohort size.
    cohort_customers = F.max("active_customers").over(
        Window.partitionBy("cohort_start")
    )
    return cohort_seasons.select(
        "cohort_start",
        "season_start",
        cohort_customers.alias("cohort_customers"),
        "active_customers",
        (col("active_customers") / cohort_customers).alias("retention"),
        "net_revenue",
    )


def customer_reach(
    transactions: DataFrame, outlet_discount: float = OUTLET_DISCOUNT
) -> DataFrame:
    """Estimate distinct customers by selling season and category, with totals under null keys.

    HyperLogLog sketches are built once per season and category and merged for the totals, which
    avoids shuffling customer IDs.
    """
    lines = _with_season_start(customer_lines(transactions)).where(
        "category IS NOT NULL"
    )
    customer_id = col("customer_id")
    id_columns = {
        "customers": customer_id,
        "outlet_customers": when(
            purchases.is_outlet_priced(lines, outlet_discount), customer_id
        ),
    }
    aggs = {
        name: hll_sketch_agg(column, _SKETCH_LOG_SIZE)
        for name, column in id_columns.items()
    }
    sketches = aggregate(
        lines, ["season_start", "category"], {"n_rows": count("*"), **aggs}
    )
    return sketches.cube("season_start", "category").agg(
        F.sum("n_rows").alias("n_rows"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns),
    )
