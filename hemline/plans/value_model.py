"""Train and apply a reusable lifetime value (LTV) model that needs no external labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hemline.concurrency import run_concurrently
from hemline.functions.dates import DateLike, instant
from hemline.operators import drift, ltv, ltv_model
from hemline.operators.ltv_model import LtvModel
from hemline.plans.customers import customer_features
from hemline.schemas import LTV_PREDICTIONS, TRANSACTIONS
from hemline.settings import Settings
from hemline.sources.storage import materialise


def _features_as_of(
    transactions: DataFrame, cutoff: DateLike | None, settings: Settings
) -> DataFrame:
    before_cutoff = TRANSACTIONS.conform(transactions).where(
        col("order_date") < instant(cutoff)
    )
    return customer_features(before_cutoff, cutoff, settings)


def drift_since_last_year(
    transactions: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Measure drift between the current features and those used by ``train_on_last_year``."""
    cutoff = ltv.label_cutoff(transactions)
    feature_tasks = [
        lambda: materialise(
            _features_as_of(transactions, cutoff, settings), "features"
        ),
        lambda: customer_features(transactions, settings=settings),
    ]
    return drift.feature_drift(
        *run_concurrently(transactions.sparkSession, feature_tasks)
    )


def train_on_last_year(
    transactions: DataFrame, settings: Settings = Settings()
) -> LtvModel:
    """Train on labels from the log's last 12 months and features from before that period."""
    cutoff = ltv.label_cutoff(transactions)
    features = _features_as_of(transactions, cutoff, settings)
    labelled = ltv.with_labels(features, ltv.forward_labels(transactions, cutoff))
    return ltv_model.train(materialise(labelled, "features"), settings.ltv)


def score_with_saved_model(
    transactions: DataFrame,
    model_path: str,
    snapshot: DateLike | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each customer's predicted LTV, tier and segment, without retraining the model."""
    model = LtvModel.load(transactions.sparkSession, model_path)
    features = customer_features(transactions, snapshot, settings)
    return ltv_model.predict(model, features, settings.ltv).select(
        *LTV_PREDICTIONS.types
    )
