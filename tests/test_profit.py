from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hemline.operators import ltv, profit
from hemline.queries import profit as profit_queries
from tests.frames import collect_by_key, create_dataframe


@pytest.fixture(scope="module")
def customer_map(spark):
    scores = create_dataframe(
        spark,
        "customer_id string, rfm_score double, segment string, R int, F int, M int",
        [
            (customer_id, score, "loyal", 3, 3, 3)
            for customer_id, score in zip("abcd", (5.0, 1.0, 1.05, 1.15))
        ],
    )
    ltv_predictions = create_dataframe(
        spark,
        "customer_id string, predicted_ltv_12m double, ltv_tier string",
        [("a", 800.0, "platinum"), ("b", 400.0, "gold"), ("stranger", 9e9, "platinum")],
    )
    costs = create_dataframe(
        spark,
        "customer_id string, gross_revenue double, gross_margin double,"
        " total_cost_to_serve double, cts_pct_revenue double",
        [("a", 300.0, 100.0, 200.0, 66.7), ("b", 50.0, -100.0, 150.0, 300.0)],
    )
    return profit.profit_map(scores, ltv_predictions, costs)


def test_customers_missing_ltv_and_costs_get_defaults(customer_map):
    columns = ["ltv_tier", "profitability_band", "quadrant", "profit_score"]
    assert collect_by_key(customer_map, "customer_id", *columns) == {
        "a": ("platinum", "high", "PROTECT", 100.0),
        "b": ("gold", "negative", "INVEST", 20.0),
        "c": ("bronze", "medium", "HARVEST", 20.2),
        "d": ("bronze", "medium", "HARVEST", 20.8),
    }


@pytest.mark.parametrize(
    "bands",
    [
        {-10.0: "negative", 50.0: "low", 100.0: "medium", 200.0: "high", None: "low"},
        {float(n): ("low", "medium", "high")[(n >= 3) + (n >= 7)] for n in range(11)},
        {-1.0: "negative", -2.0: "negative"},
        {0.0: "high"},
    ],
)
def test_margin_at_cut_point_gets_higher_band(spark, bands):
    margins = create_dataframe(
        spark, "gross_margin double", [(margin,) for margin in bands]
    )
    assert (
        collect_by_key(profit.with_bands(margins), "gross_margin", "profitability_band")
        == bands
    )


@pytest.mark.parametrize(
    ("values", "tiers"),
    [
        (range(11), ["bronze"] * 5 + ["silver"] * 3 + ["gold"] * 2 + ["platinum"]),
        ([0] * 10 + [1], ["bronze"] * 10 + ["platinum"]),
    ],
)
def test_ltv_at_cut_point_gets_lower_tier(spark, values, tiers):
    tiers_df = ltv.with_tiers(
        create_dataframe(spark, "predicted_ltv_12m double", [(v,) for v in values])
    )
    assert [row.ltv_tier for row in sorted(tiers_df.collect())] == tiers


def test_assigns_quadrant_for_every_tier_and_band(spark):
    bands = ["negative", "low", "medium", "high", "unheard of"]
    expected = {
        "platinum": ["INVEST", "INVEST", "PROTECT", "PROTECT", "REDUCE"],
        "gold": ["INVEST", "INVEST", "PROTECT", "PROTECT", "REDUCE"],
        "silver": ["REDUCE", "REDUCE", "HARVEST", "HARVEST", "REDUCE"],
        "bronze": ["REDUCE", "REDUCE", "HARVEST", "HARVEST", "REDUCE"],
        "tin": ["REDUCE"] * 5,
    }
    cases = [
        (tier, *case)
        for tier, quadrants in expected.items()
        for case in zip(bands, quadrants)
    ]
    cases_df = create_dataframe(
        spark, "ltv_tier string, profitability_band string, expected string", cases
    )
    assert profit.with_quadrant(cases_df).where("quadrant != expected").collect() == []


def test_distribution_includes_empty_quadrants(customer_map):
    def collect_distribution(customers):
        distribution_df = profit.quadrant_distribution(customers)
        return collect_by_key(distribution_df, "quadrant", "customers", "pct_of_base")

    assert collect_distribution(customer_map) == {
        "PROTECT": (1, 25.0),
        "INVEST": (1, 25.0),
        "HARVEST": (2, 50.0),
        "REDUCE": (0, 0.0),
    }
    assert list(collect_distribution(customer_map.limit(0)).values()) == [(0, None)] * 4


def test_approximate_cut_points_are_close_to_target_percentiles(spark, sample_dir):
    approx_df = profit_queries.approx_profit_quadrants(spark, sample_dir)
    approx_pdf = approx_df.toPandas()
    margins = approx_pdf.gross_margin[approx_pdf.gross_margin >= 0]
    assert (margins <= approx_pdf.margin_p30[0]).mean() == pytest.approx(0.3, abs=0.005)
    assert (margins <= approx_pdf.margin_p70[0]).mean() == pytest.approx(0.7, abs=0.005)
    assert (
        (approx_pdf.predicted_ltv_12m > approx_pdf.ltv_p90)
        == (approx_pdf.ltv_tier == "platinum")
    ).all()
    exact_quadrants = collect_by_key(
        profit_queries.profit_map(spark, sample_dir), "customer_id", "quadrant"
    )
    assert (
        approx_pdf.quadrant == approx_pdf.customer_id.map(exact_quadrants)
    ).mean() > 0.99
