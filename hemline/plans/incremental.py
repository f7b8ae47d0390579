"""Nightly jobs that fold one increment into stored state, without rereading earlier raw rows.

An increment has a name, such as its load date. Each job returns whether it applied the increment:
one that the store already has is skipped, and one that was interrupted can be offered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hemline.functions.columns import column_or_default
from hemline.functions.dates import instant
from hemline.operators import rfm
from hemline.operators.history import (
    aggregate,
    coverage_aggregates,
    history_from_totals,
)
from hemline.operators.recommend.interactions import PAIR_KEY, build_interactions
from hemline.schemas import RFM_SCORES, TRANSACTIONS
from hemline.settings import RecommenderSettings, RfmSettings
from hemline.sources.batch_store import BatchStore, Replace, Upsert
from hemline.sources.storage import materialise

_ORDER_KEY = ["customer_id", "order_date"]
_MASTER_HISTORY_COLUMNS = ("previous_segment", "previous_quadrant", "change_type")


def refresh_rfm(
    store: BatchStore,
    name: str,
    increment: DataFrame,
    settings: RfmSettings = RfmSettings(),
) -> bool:
    """Merge new lines into the customers' totals, and replace ``rfm_scores`` for everyone.

    Lines of one order may arrive on different days. The store therefore also keeps the key of
    every core order, and only orders that it has not seen add to a customer's frequency.
    """
    if store.has(name):
        return False
    lines = TRANSACTIONS.conform(increment)
    new_orders = _find_new_orders(store, lines, settings)
    line_totals = {
        **rfm.rfm_aggregates(lines, settings),
        **coverage_aggregates(),
        "frequency": lit(0),
    }
    parts = aggregate(lines, ["customer_id"], line_totals).unionByName(
        new_orders.select("customer_id", lit(1).alias("frequency")),
        allowMissingColumns=True,
    )
    stored = store.read("customer_totals")
    merged = {
        **rfm.rfm_merge_aggregates(),
        "last_order_at": F.max("last_order_at"),
        "n_lines": F.sum("n_lines"),
    }
    everything = parts if stored is None else parts.unionByName(stored)
    totals = materialise(aggregate(everything, ["customer_id"], merged), "history")
    scores = rfm.score_history(history_from_totals(totals), settings)
    store.commit(
        name,
        core_orders=Upsert(new_orders, _ORDER_KEY),
        customer_totals=Replace(totals),
        rfm_scores=Replace(scores.select(*RFM_SCORES.types)),
    )
    return True


def _find_new_orders(
    store: BatchStore, lines: DataFrame, settings: RfmSettings
) -> DataFrame:
    orders = materialise(rfm.core_orders(lines, settings), "orders")
    stored = store.read_unmerged("core_orders")
    if stored is None:
        return orders
    # The date bound skips old files, and the semi-join lets the small side be the one that moves.
    earliest = instant(orders.agg(F.min("order_date")).first()[0])
    seen = stored.where(col("order_date") >= earliest).join(orders, _ORDER_KEY, "semi")
    return materialise(orders.join(seen, _ORDER_KEY, "anti"), "new-orders")


def upsert_interactions(
    store: BatchStore,
    name: str,
    increment: DataFrame,
    settings: RecommenderSettings = RecommenderSettings(),
) -> bool:
    """Add new lines to the purchase weights in ``interactions``. Only their pairs are written."""
    if store.has(name):
        return False
    loaded = {
        "last_loaded_at": F.max(
            column_or_default(increment, "loaded_at", instant(None))
        )
    }
    pairs = materialise(
        build_interactions(increment, settings, loaded).drop("taste_weight"), "pairs"
    )
    known = store.read("interactions", matching=pairs.select(*PAIR_KEY))
    if known is not None:
        merged = {"weight": F.sum("weight"), "last_loaded_at": F.max("last_loaded_at")}
        pairs = aggregate(pairs.unionByName(known), PAIR_KEY, merged)
    store.commit(name, interactions=Upsert(pairs, PAIR_KEY, bucketed=True))
    return True


def upsert_master(store: BatchStore, name: str, master: DataFrame) -> bool:
    """Merge a run's profit map into ``customer_master``, and list who is new or has moved.

    That list, ``changes``, is all that campaign tools need to read after a run. A run scores nearly
    everyone anew, so the master is replaced as a whole. Customers that it lacks stay as they were.
    """
    if store.has(name):
        return False
    run = master.select(
        "customer_id", struct("segment", "quadrant", "profit_score").alias("now")
    )
    stored = store.read("customer_master")
    if stored is None:
        history = dict.fromkeys(_MASTER_HISTORY_COLUMNS, lit(None).cast("string"))
        stored = run.limit(0).select("customer_id", "now.*").withColumns(history)
    earlier = stored.select("customer_id", struct(*stored.columns[1:]).alias("before"))
    now, before = col("now"), col("before")
    stayed = now.segment.eqNullSafe(before.segment) & now.quadrant.eqNullSafe(
        before.quadrant
    )
    change_type = when(before.isNull(), "new").when(stayed, "stayed").otherwise("moved")
    for column, value in zip(
        _MASTER_HISTORY_COLUMNS, (before.segment, before.quadrant, change_type)
    ):
        now = now.withField(column, value)
    merged = run.join(earlier, "customer_id", "full").select(
        "customer_id",
        coalesce(now, before).alias("row"),
        (now.change_type != "stayed").alias("has_changed"),
    )
    rows = materialise(merged.select("customer_id", "row.*", "has_changed"), "master")
    store.commit(
        name,
        customer_master=Replace(rows.drop("has_changed")),
        changes=Replace(rows.where("has_changed").drop("has_changed")),
    )
    return True
