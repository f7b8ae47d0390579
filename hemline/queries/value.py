"""Lifetime value (LTV) queries: features, labels, model evaluation and tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hemline.operators import ltv, ltv_model, rfm
from hemline.operators.history import customer_lines
from hemline.operators.ltv_features import (
    FEATURES,
    category_affinity,
    category_features,
)
from hemline.plans.customers import customer_features
from hemline.plans.value_model import (
    drift_since_last_year,
    score_with_saved_model,
    train_on_last_year,
)
from hemline.settings import RETURN_RATES
from hemline.sources.storage import materialise, scratch_path
from hemline.sources.tables import Tables

MAIN_CATEGORIES = tuple(sorted(RETURN_RATES))


def ltv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LTV features as a flat table, with revenue shares for the main categories."""
    features = customer_features(Tables(spark, data_dir).transactions)
    share_cols = category_features(MAIN_CATEGORIES)
    return features.withColumns(share_cols).select(
        "customer_id", *FEATURES, *share_cols
    )


def ltv_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's revenue and revenue share per purchased category."""
    return category_affinity(Tables(spark, data_dir).transactions)


def ltv_proxy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's net revenue to date, used as a fallback label."""
    return ltv.proxy_labels(Tables(spark, data_dir).transactions)


def ltv_forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12-month forward revenue for customers acquired before the cutoff a year ago."""
    transactions = Tables(spark, data_dir).transactions
    return ltv.forward_labels(transactions, ltv.label_cutoff(transactions))


def ltv_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's label and log-transformed training target."""
    tables = Tables(spark, data_dir)
    customers = customer_lines(tables.transactions).select("customer_id").distinct()
    return ltv.with_labels(customers, tables.labels)


def ltv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign bronze, silver, gold and platinum tiers by observed forward revenue."""
    return ltv.with_tiers(ltv.labels_as_predictions(Tables(spark, data_dir).labels))


def ltv_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise observed forward revenue by RFM segment."""
    tables = Tables(spark, data_dir)
    segments = rfm.score_customers(tables.transactions).select("customer_id", "segment")
    customer_ltv = segments.join(
        ltv.labels_as_predictions(tables.labels), "customer_id"
    )
    return ltv.segment_summary(materialise(customer_ltv.drop("customer_id"), "values"))


def _training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    labelled = ltv.with_labels(customer_features(tables.transactions), tables.labels)
    return materialise(labelled, "features")


def ltv_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions per customer, with the overall log-scale MAE."""
    predictions = ltv_model.cross_validate(_training_table(spark, data_dir))
    return predictions.withColumn(
        "cv_mae_log", lit(ltv_model.cross_validation_mae(predictions))
    )


def ltv_tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare out-of-fold predictions with actual revenue for each LTV tier."""
    return ltv_model.tier_backtest(
        ltv_model.cross_validate(_training_table(spark, data_dir))
    )


def ltv_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's in-sample fit with a baseline that uses only the RFM segment."""
    training = _training_table(spark, data_dir)
    return ltv_model.fit_metrics(ltv_model.train(training).with_value(training))


def ltv_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by importance."""
    return ltv_model.train(_training_table(spark, data_dir)).importances(spark)


def ltv_score_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model on last year's customers, then use it to score current customers."""
    transactions = Tables(spark, data_dir).transactions
    model_path = output or scratch_path(spark, "ltv-model")
    train_on_last_year(transactions).save(spark, model_path)
    return score_with_saved_model(transactions, model_path)


def ltv_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift since last year, to help decide whether the model needs retraining."""
    return drift_since_last_year(Tables(spark, data_dir).transactions)
