"""Exactly-once ingestion of purchase lines into an enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hemline.operators.history import enrich
from hemline.settings import Settings
from hemline.streaming.runtime import start


def start_ingest(
    transactions: DataFrame,
    folder: str,
    every: str | None = None,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Start a query that deduplicates on ``line_id`` and appends the enriched lines.

    A line may be redelivered at any time, so the state store retains every key. The file sink's
    metadata log guarantees exactly-once appends across restarts.
    """
    deduplicated = transactions.dropDuplicates(["line_id"])
    lines = enrich(deduplicated, settings.rfm.outlet_discount, settings.seasons)
    writer = lines.writeStream.format("parquet").option("path", f"{folder}/lines")
    return start(transactions.sparkSession, writer, folder, every)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the purchase lines ingested so far."""
    return spark.read.parquet(f"{folder}/lines")
