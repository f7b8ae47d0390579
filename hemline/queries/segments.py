"""Queries for current and historical RFM segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemline.functions.dates import instant
from hemline.operators import rfm, timeline
from hemline.settings import RfmSettings, SegmentRule, Settings
from hemline.sources.tables import Tables

_MEASURE_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary")
_SCORE_COLUMNS = ("r", "f", "m", "rfm_score", "segment")

# Settings for a retailer with a slower purchase cycle: 180-day window, quartiles, custom segments.
HALF_YEAR_RULES = RfmSettings(
    window_days=180,
    outlet_discount=0.30,
    buckets=4,
    recency_weight=0.5,
    frequency_weight=0.2,
    monetary_weight=0.3,
    outlet_only_ratio=0.60,
    segments=(
        SegmentRule("champions", r=(3, 4), f=(3, 4), m=(3, 4)),
        SegmentRule("big_spenders", m=(4, 4)),
        SegmentRule("fading", r=(1, 1)),
    ),
)

# Custom calendar in which HOLIDAY overrides AW for November and December, and August is unassigned.
HOLIDAY_CALENDAR = Settings(
    seasons={"SS": (2, 3, 4, 5, 6, 7), "AW": (9, 10, 11, 12, 1), "HOLIDAY": (11, 12)}
)


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, monetary value and outlet ratio."""
    return rfm.compute_rfm_measures(Tables(spark, data_dir).transactions)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM measures, quintile scores and segment."""
    return rfm.score_customers(Tables(spark, data_dir).transactions)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer counts and revenue by RFM segment."""
    return rfm.segment_summary(rfm_scores(spark, data_dir))


def rfm_lapsed_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores with lapsed customers ranked last on recency instead of first."""
    history = rfm.rfm_history(Tables(spark, data_dir).transactions)
    scores = rfm.score_history(history, RfmSettings(lapsed_last=True))
    return scores.select("customer_id", "lapsed", *_SCORE_COLUMNS)


def rfm_custom_rules(
    spark: SparkSession,
    data_dir: str,
    snapshot: str = "2025-06-10",
    settings: RfmSettings = HALF_YEAR_RULES,
) -> DataFrame:
    """Compute RFM scores for the given snapshot date using custom rules."""
    return rfm.score_customers(Tables(spark, data_dir).transactions, snapshot, settings)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores using approximate quintile boundaries to avoid a global sort."""
    history = rfm.rfm_history(Tables(spark, data_dir).transactions)
    measures = rfm.with_measures(history.customers, instant(history.snapshot))
    return rfm.with_approximate_scores(measures).select(
        *_MEASURE_COLUMNS, "outlet_ratio", *_SCORE_COLUMNS
    )


def rfm_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores by ranking customers within each selling season."""
    scores = timeline.scores_by_season(Tables(spark, data_dir).transactions)
    return scores.select("season_start", "season", *_MEASURE_COLUMNS, *_SCORE_COLUMNS)


def rfm_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment sizes as of the start of each of the last 12 months."""
    return timeline.monthly_segment_sizes(Tables(spark, data_dir).transactions)


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments over the last 90 days."""
    return timeline.segment_migration(Tables(spark, data_dir).transactions)


def season_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and net revenue by acquisition cohort and season."""
    return timeline.cohort_retention(Tables(spark, data_dir).transactions)


def customer_season_profile(
    spark: SparkSession, data_dir: str, settings: Settings = HOLIDAY_CALENDAR
) -> DataFrame:
    """Summarise each customer's orders by season using a custom season calendar."""
    return timeline.season_profiles(
        Tables(spark, data_dir).transactions, settings.seasons
    )


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate campaign reach as approximate distinct customer counts by season and category."""
    return timeline.customer_reach(Tables(spark, data_dir).transactions)
