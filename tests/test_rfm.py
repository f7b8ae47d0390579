from __future__ import annotations

from datetime import date, datetime

import pandas as pd
import pytest

from hemline.operators import history, rfm, timeline
from hemline.queries import segments, segments_sql
from hemline.schemas import RFM_SCORES, MissingColumnsError
from hemline.settings import RfmSettings, SegmentRule
from tests.compare import assert_same_rows, run_sql
from tests.frames import collect_by_key, create_dataframe

SNAPSHOT_DATE = date(2024, 10, 1)
PURCHASE_LOG_SCHEMA = "customer_id string, order_date, revenue, discount_rate"
PURCHASE_LINES = [
    ("ana", "2024-09-21", 300.0, 0.10),
    ("ana", "2024-09-21", 100.0, 0.0),
    ("ana", "2024-02-01", 50.0, None),
    ("bo", "2024-07-03", 90.0, 0.0),
    ("cy", "2024-07-02 23:59:59", 200.0, 0.25),
    ("di", "2024-09-30", 500.0, 0.40),
    ("ed", None, 10.0, 0.0),
]


@pytest.fixture(scope="module")
def log(spark):
    return create_dataframe(spark, PURCHASE_LOG_SCHEMA, PURCHASE_LINES)


def test_measures_exclude_outlet_lines_and_count_distinct_orders(log):
    measures_df = rfm.compute_rfm_measures(log, SNAPSHOT_DATE)
    assert collect_by_key(measures_df, *rfm.MEASURE_COLUMNS) == {
        "ana": (10, 2, 370.0, 3, 0, 0.0),
        "bo": (90, 1, 90.0, 1, 0, 0.0),
        "cy": (0, 1, 150.0, 1, 0, 0.0),
        "di": (0, 0, 0.0, 1, 1, 1.0),
        "ed": (0, 0, 10.0, 0, 0, 0.0),
    }


def test_scores_and_segments_with_lapsed_customers_first(log):
    scores_df = rfm.score_customers(log, SNAPSHOT_DATE)
    assert scores_df.columns == list(RFM_SCORES.types)
    assert collect_by_key(
        scores_df, "customer_id", "r", "f", "m", "rfm_score", "segment"
    ) == {
        "ana": (2, 5, 5, 3.95, "at_risk"),
        "bo": (1, 3, 3, 2.3, "at_risk"),
        "cy": (5, 4, 4, 4.35, "champions"),
        "di": (3, 2, 1, 2.05, "outlet_only"),
        "ed": (4, 1, 2, 2.35, "other"),
    }


def test_lapsed_customers_can_rank_last(log):
    scores_df = rfm.score_customers(log, SNAPSHOT_DATE, RfmSettings(lapsed_last=True))
    assert collect_by_key(scores_df, "customer_id", "r") == {
        "ana": 5,
        "bo": 4,
        "cy": 3,
        "ed": 2,
        "di": 1,
    }


def test_segment_rules_apply_in_order_after_outlet_override(spark):
    settings = RfmSettings(
        segments=(SegmentRule("rich", m=(5, 5)), SegmentRule("anyone"))
    )
    scores_df = create_dataframe(
        spark,
        "customer_id, outlet_ratio double, r int, f int, m int",
        [(1, 0.8, 1, 1, 5), (2, 0.79, 1, 1, 5), (3, 0.0, 5, 5, 4)],
    )
    segmented_df = scores_df.withColumn("segment", rfm.segment(settings))
    assert collect_by_key(segmented_df, "customer_id", "segment") == {
        1: "outlet_only",
        2: "rich",
        3: "anyone",
    }


@pytest.mark.parametrize("size", [2, 7, 23])
def test_buckets_match_rank_quantiles(spark, size):
    rows = [(f"c{n:02d}", "2024-09-01", float(n // 3), 0.0) for n in range(size)]
    scores = collect_by_key(
        rfm.score_customers(create_dataframe(spark, PURCHASE_LOG_SCHEMA, rows)),
        "customer_id",
        "m",
    )
    expected = pd.qcut(range(size), 5, labels=False) + 1
    assert [scores[customer] for customer in sorted(scores)] == expected.tolist()


def test_scoring_handles_single_customer_and_empty_input(spark):
    scores_df = rfm.score_customers(
        create_dataframe(spark, PURCHASE_LOG_SCHEMA, PURCHASE_LINES[:1])
    )
    assert collect_by_key(scores_df, "customer_id", "recency_days", "r", "f", "m") == {
        "ana": (1, 5, 1, 1)
    }
    assert rfm.score_customers(
        create_dataframe(spark, PURCHASE_LOG_SCHEMA, [])
    ).isEmpty()


def test_null_order_dates_yield_customers_but_no_history(spark):
    undated_df = create_dataframe(spark, PURCHASE_LOG_SCHEMA, PURCHASE_LINES[-1:])
    assert history.run_coverage(undated_df).first() == (None, None, 1, 1)
    assert timeline.monthly_segment_sizes(undated_df).isEmpty()
    assert timeline.segment_migration(undated_df).collect() == [
        ("new", "other", 1, 1.0)
    ]


def test_missing_columns_fail_fast(log):
    with pytest.raises(MissingColumnsError, match="order_date, revenue"):
        rfm.score_customers(log.drop("order_date", "revenue"))


def test_scores_are_independent_of_row_order_and_partitioning(awkward):
    shuffled_df = awkward.transactions.repartition(5).sortWithinPartitions("channel")
    assert_same_rows(
        rfm.score_customers(shuffled_df), rfm.score_customers(awkward.transactions)
    )


def test_enrich_casts_string_dates_and_numeric_flags(spark):
    raw_df = create_dataframe(
        spark,
        "customer_id, order_date string, revenue int, is_drop double",
        [(1, "2024-03-15T10:00:00", 40, 1.0), (2, "2024-10-01", 60, float("nan"))],
    )
    columns = ["order_date", "season", "is_outlet", "is_drop", "net_revenue"]
    assert collect_by_key(history.enrich(raw_df), "customer_id", *columns) == {
        1: (datetime(2024, 3, 15, 10), "SS", False, True, 40.0),
        2: (datetime(2024, 10, 1), "AW", False, False, 60.0),
    }


def test_approximate_buckets_are_within_tolerance_and_keep_ties_together(
    spark, sample_dir
):
    scores = segments.approx_rfm_scores(spark, sample_dir).toPandas()
    tolerance = 0.001 + 1 / len(scores)
    buckets = {
        "recency_days": 6 - scores.r,
        "frequency": scores.f,
        "monetary": scores.m,
    }
    for measure, bucket in buckets.items():
        lower_quantile = (scores[measure].rank(method="min") - 1) / len(scores)
        upper_quantile = scores[measure].rank(method="max") / len(scores)
        assert (lower_quantile - tolerance <= bucket / 5).all() and (
            upper_quantile + tolerance >= (bucket - 1) / 5
        ).all()
        assert bucket.groupby(scores[measure]).nunique().max() == 1


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_reach_estimates_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = {
        row[:2]: row
        for row in segments.approx_customer_reach(spark, data_dir).collect()
    }
    exact_rows = run_sql(segments_sql.EXACT_CUSTOMER_REACH, data_dir).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        estimate = estimates[exact["season_start"], exact["category"]]
        assert estimate.n_rows == exact["n_rows"]
        assert estimate.customers == pytest.approx(exact["customers"], rel=0.03)
        assert estimate.outlet_customers == pytest.approx(
            exact["outlet_customers"], rel=0.03
        )
