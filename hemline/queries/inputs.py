"""Queries that ingest, validate and enrich the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.operators import history, quality
from hemline.plans.ingest import ingest_lines
from hemline.schemas import CATALOG
from hemline.sources.csv import read_csv, write_csv
from hemline.sources.storage import scratch_path
from hemline.sources.tables import Tables

ENRICHED_COLUMNS = (
    "line_id",
    "customer_id",
    "order_date",
    "season",
    "order_season",
    "is_outlet",
    "is_drop",
    "net_revenue",
)


def _read_ingested_table(
    spark: SparkSession, data_dir: str, output: str | None, table: str
) -> DataFrame:
    output_dir = output or scratch_path(spark, "ingest")
    lines = Tables(spark, data_dir).export_lines
    paths = ingest_lines(
        lines, f"{output_dir}/transactions", f"{output_dir}/quarantine"
    ).paths
    return spark.read.parquet(paths[table])


def ingest_transaction_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the shop exports and return the valid transactions as one typed table."""
    return _read_ingested_table(spark, data_dir, output, "transactions")


def ingest_csv_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return quarantined export lines with rejection reasons, for shops to fix and resubmit."""
    return _read_ingested_table(spark, data_dir, output, "quarantine")


def load_catalog_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the catalog through CSV, converting empty strings to null."""
    path = output or scratch_path(spark, "catalog")
    write_csv(CATALOG.conform(Tables(spark, data_dir).catalog), path)
    return read_csv(spark, path, CATALOG).replace("", None)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that would be ignored, be double-counted or distort a run's results."""
    tables = Tables(spark, data_dir)
    return quality.quality_report(
        tables.transactions, tables.catalog, tables.labels, tables.contacts
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction line with calendar season, outlet and drop flags, and net revenue."""
    return history.enrich(Tables(spark, data_dir).transactions).select(
        *ENRICHED_COLUMNS
    )


def run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot a run would use, with its customer and transaction line counts."""
    return history.run_coverage(Tables(spark, data_dir).transactions)
