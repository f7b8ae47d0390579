"""Per-customer RFM measures, updated incrementally from a transaction stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from hemline.functions.dates import instant
from hemline.operators import rfm
from hemline.operators.history import aggregate, default_snapshot
from hemline.schemas import TRANSACTIONS
from hemline.settings import RfmSettings
from hemline.streaming.runtime import start_upsert_stream, read_stored_table

_TABLE = "customer_totals"


def start_rfm_measures(
    transactions: DataFrame,
    folder: str,
    settings: RfmSettings = RfmSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts per-customer RFM totals into a table under ``folder``.

    Streaming does not support distinct counts, so each core order emits one marker row when first
    seen. The deduplication state is keyed by order, which avoids skew from high-volume customers.
    """
    lines = TRANSACTIONS.conform(transactions)
    markers = rfm.core_orders(lines, settings).select(
        "customer_id", lit(True).alias("is_marker")
    )
    agg_exprs = {
        **rfm.rfm_aggregates(lines, settings),
        "frequency": count("is_marker"),
        "last_order_at": F.max("order_date"),
    }
    events = lines.unionByName(markers, allowMissingColumns=True)
    keys = ["customer_id"]
    return start_upsert_stream(
        aggregate(events, keys, agg_exprs), folder, _TABLE, keys, every
    )


def read_rfm_measures(
    spark: SparkSession, folder: str, settings: RfmSettings = RfmSettings()
) -> DataFrame:
    """Read RFM measures. Recency is computed on read, as new orders shift it for all customers."""
    totals = read_stored_table(spark, folder, _TABLE)
    snapshot = instant(totals.agg(default_snapshot("last_order_at")).first()[0])
    measures = rfm.with_measures(
        totals.where("customer_id IS NOT NULL"), snapshot, settings
    )
    return measures.select(*rfm.MEASURE_COLUMNS)
