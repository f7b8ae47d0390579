from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from hemline.operators import ltv, ltv_model, rfm
from hemline.plans import value_model
from hemline.settings import LtvSettings, Settings
from hemline.sources.storage import materialise
from tests.frames import collect_by_key

SMALL_MODEL_SETTINGS = LtvSettings(max_trees=4, folds=3)


def collect_predicted_ltv(customers) -> dict:
    return collect_by_key(customers, "customer_id", "predicted_ltv_12m")


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([9, 9, 9, 1], 3),
        ([9, 10, 5, 6, 4.5, 1], 5),
        ([9, 7, 5, 3], None),
        ([9, 9], None),
    ],
    ids=["flat", "one poor tree is waited out", "still gaining", "too short to tell"],
)
def test_early_stopping_respects_patience(errors, expected):
    assert ltv_model.trees_needed(errors, patience=2, min_gain=1) == expected


def test_train_on_last_year_does_not_leak_future_features(spark, awkward, tmp_path):
    category_expr = expr("IF(order_date >= '2025-01-01', 'launched later', category)")
    transactions = awkward.transactions.withColumn("category", category_expr)
    model = value_model.train_on_last_year(
        transactions, Settings(ltv=SMALL_MODEL_SETTINGS)
    )
    assert "tops" in model.categories and "launched later" not in model.categories
    model.save(spark, str(tmp_path))
    predictions = collect_predicted_ltv(
        value_model.score_with_saved_model(transactions, str(tmp_path))
    )
    assert (
        len(predictions)
        == transactions.select("customer_id").dropna().distinct().count()
    )
    assert all(map(math.isfinite, predictions.values()))
