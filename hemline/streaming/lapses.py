"""Lapse alerts for customers who leave the recency window, corrected as late data arrives.

Time is divided into periods the length of the window. A lapse cannot fit within one period, so
only a customer's first and last core purchase per period (a *span*) is stored: four rows a year,
regardless of purchase volume. A lapse is a gap longer than the window between a span and the next
span or the snapshot.

Spans and alerts are bucketed by customer, with a secondary index of customers by span end date.
Each batch therefore reads only the buckets for its customers and for dates whose window expires.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hemline.functions import purchases
from hemline.functions.dates import days, instant
from hemline.operators.history import aggregate, default_snapshot
from hemline.schemas import TRANSACTIONS
from hemline.settings import RfmSettings
from hemline.sources.batch_store import BatchStore, Replace, Upsert
from hemline.sources.storage import materialise, scratch_scope
from hemline.streaming.runtime import start_commit_stream, read_stored_table

_SPAN_KEY = ["customer_id", "period"]


def start_lapse_alerts(
    transactions: DataFrame,
    folder: str,
    settings: RfmSettings = RfmSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that stores lapse alerts and updates or retracts them as late data arrives."""
    lines = TRANSACTIONS.conform(transactions).where("order_date IS NOT NULL")
    is_core = ~purchases.is_outlet_priced(lines, settings.outlet_discount)
    epoch_day = unix_date(col("order_date").cast("date"))
    # Outlet and guest lines are grouped under a null customer ID and only advance the snapshot.
    keys = [
        when(is_core, col("customer_id")).alias("customer_id"),
        floor(epoch_day / settings.window_days).alias("period"),
    ]
    spans = aggregate(
        lines, keys, {"first": F.min("order_date"), "last": F.max("order_date")}
    )

    def commit_batch(
        store: BatchStore, batch_id: int, changed_spans: DataFrame
    ) -> None:
        with scratch_scope(transactions.sparkSession):
            _upsert_spans_and_alerts(
                store, batch_id, changed_spans, settings.window_days
            )

    return start_commit_stream(spans, folder, commit_batch, every)


def _upsert_spans_and_alerts(
    store: BatchStore, batch_id: int, changed_spans: DataFrame, window_days: int
) -> None:
    """Upsert changed spans and recompute alerts for the customers affected by the batch."""
    changed_spans.persist()
    try:
        clock = store.read("clock")
        previous_snapshot = None if clock is None else clock.first().snapshot
        snapshot = changed_spans.agg(
            greatest(default_snapshot("last"), instant(previous_snapshot))
        ).first()[0]
        spans = changed_spans.where("customer_id IS NOT NULL")
        if clock is None:
            alerts = _compute_gaps(spans, snapshot, window_days).where("is_lapse")
        else:
            alerts = _recompute_alerts(
                store, spans, previous_snapshot, snapshot, window_days
            )
        span_ends = spans.select(
            col("last").cast("date").alias("day"), "last", "customer_id"
        )
        store.commit(
            batch_id,
            spans=Upsert(spans, _SPAN_KEY, bucketed=True),
            span_ends=Upsert(span_ends, span_ends.columns, bucketed=True),
            alerts=Upsert(alerts, _SPAN_KEY, bucketed=True),
            clock=Replace(
                store.spark.range(0, 1, 1, 1).select(
                    instant(snapshot).alias("snapshot")
                )
            ),
        )
    finally:
        changed_spans.unpersist()


def _recompute_alerts(
    store: BatchStore,
    spans: DataFrame,
    previous_snapshot: datetime | None,
    snapshot: datetime | None,
    window_days: int,
) -> DataFrame:
    """Recompute alerts for customers with changed ``spans`` or a newly expired recency window.

    A stored alert that is no longer valid is returned with ``is_lapse`` false, which retracts it.
    """
    start = instant(previous_snapshot) - days(window_days)
    end = instant(snapshot) - days(window_days)
    due_days = explode(sequence(start.cast("date"), end.cast("date"))).alias("day")
    span_ends = store.read_unmerged(
        "span_ends", store.spark.range(0, 1, 1, 1).select(due_days)
    )
    expired_ids = span_ends.where(col("last").between(start, end)).select("customer_id")
    affected_ids = materialise(
        spans.select("customer_id").union(expired_ids).distinct(), "affected"
    )
    alert_flags = store.read_unmerged("alerts", affected_ids).select(
        *_SPAN_KEY, lit(True).alias("alerted")
    )
    stored_spans = store.read_unmerged("spans", affected_ids)
    span_versions = spans.unionByName(stored_spans).unionByName(
        alert_flags, allowMissingColumns=True
    )
    # Spans never shrink, so min/max across all versions gives the latest bounds.
    agg_exprs = {
        "first": F.min("first"),
        "last": F.max("last"),
        "alerted": bool_or("alerted"),
    }
    current_spans = aggregate(
        span_versions.repartition("customer_id"), _SPAN_KEY, agg_exprs
    )
    return (
        _compute_gaps(current_spans, snapshot, window_days)
        .where("is_lapse OR alerted")
        .drop("alerted")
    )


def _compute_gaps(
    spans: DataFrame, snapshot: datetime | None, window_days: int
) -> DataFrame:
    """Compute the gap after each span and set ``is_lapse`` if it exceeds the recency window."""
    came_back_at = lead("first").over(
        Window.partitionBy("customer_id").orderBy("period")
    )
    lapsed_at = col("last") + days(window_days)
    gap_columns = {
        "last_purchase_at": col("last"),
        "lapsed_at": lapsed_at,
        "came_back_at": came_back_at,
        "is_lapse": coalesce(came_back_at, instant(snapshot)) > lapsed_at,
    }
    return spans.withColumns(gap_columns).drop("first", "last")


def read_lapse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-retracted alerts. ``came_back_at`` is null while the customer is still lapsed."""
    return (
        read_stored_table(spark, folder, "alerts")
        .where("is_lapse")
        .drop("period", "is_lapse")
    )
