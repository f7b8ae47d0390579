"""Readers for a retailer's input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hemline.schemas import TableSchema
from hemline.settings import QUADRANTS, Campaign, Playbook, Settings
from hemline.sources.csv import read_csv


def is_parquet(path: str) -> bool:
    """Return whether a file or directory path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession, path: str, schema: TableSchema, settings: Settings = Settings()
) -> DataFrame:
    """Read a table as Parquet (``.parquet`` paths) or CSV, and conform it to ``schema``."""
    if is_parquet(path):
        return schema.conform(spark.read.parquet(path))
    csv_schema = schema.with_customer_ids(settings.customer_id_type)
    return read_csv(spark, path, csv_schema, settings.multiline_csv.get(schema.name))


class Tables:
    """Lazily loads each table from ``<folder>/<table>.parquet`` on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}.parquet")

    @cached_property
    def transactions(self) -> DataFrame:
        """One row per purchase line."""
        return self._read("transaction_log")

    @cached_property
    def partner_transactions(self) -> DataFrame:
        """One row per purchase line from a partner shop, with string customer IDs."""
        return self._read("partner_log")

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per listed product."""
        return self._read("product_catalog")

    @cached_property
    def labels(self) -> DataFrame:
        """Each customer's net revenue in the 12 months after the transaction log ends."""
        return self._read("ltv_labels")

    @cached_property
    def contacts(self) -> DataFrame:
        """One row per help-desk case."""
        return self._read("service_contacts")

    @cached_property
    def candidates(self) -> DataFrame:
        """Scored recommendation candidates from the web shop's own widgets."""
        return self._read("rec_candidates")

    @cached_property
    def requests(self) -> DataFrame:
        """One row per recommendation request."""
        return self._read("rec_requests")

    @cached_property
    def export_lines(self) -> DataFrame:
        """Raw text lines from the shops' CSV exports."""
        return self._read("export_lines")

    @cached_property
    def playbook(self) -> Playbook:
        """The retailer's campaign text for each quadrant."""
        return playbook_from_table(self._read("campaign_playbook"))


def playbook_from_table(df: DataFrame) -> Playbook:
    """Build a playbook from a table with one row per quadrant, ignoring unknown quadrants."""

    def drop_nulls(values: list[str | None]) -> tuple[str, ...]:
        return tuple(value for value in values if value is not None)

    return {
        row.quadrant: Campaign(
            row.quadrant_action,
            row.objective,
            drop_nulls(row.tactics),
            drop_nulls(row.kpis),
        )
        for row in df.where(col("quadrant").isin(*QUADRANTS)).collect()
    }
