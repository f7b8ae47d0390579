"""Ingest shop exports into a typed table and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.plans.report import JobReport, report
from hemline.sources import exports
from hemline.sources.storage import materialise, validate_output_path


def ingest_lines(lines: DataFrame, output: str, quarantine: str) -> JobReport:
    """Parse export lines and overwrite the Parquet tables of accepted and rejected lines."""
    parsed = materialise(exports.parse_export_lines(lines), "parsed")
    exports.accepted_lines(parsed).write.parquet(output, mode="overwrite")
    exports.rejected_lines(parsed).write.parquet(quarantine, mode="overwrite")
    outcomes = parsed.selectExpr("coalesce(reason, 'accepted') AS outcome").groupBy(
        "outcome"
    )
    paths = {"transactions": output, "quarantine": quarantine}
    return report(lines.sparkSession, paths, dict(sorted(outcomes.count().collect())))


def run_ingest_job(
    spark: SparkSession, folder: str, output: str, quarantine: str
) -> JobReport:
    """Ingest every CSV export under ``folder`` and quarantine invalid lines."""
    validate_output_path(spark, output, folder, quarantine)
    validate_output_path(spark, quarantine, folder, output)
    return ingest_lines(exports.read_export_lines(spark, folder), output, quarantine)
