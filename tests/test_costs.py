from __future__ import annotations

import pytest

from hemline.operators import costs, rfm
from hemline.operators.history import aggregate
from hemline.queries import costs_sql
from hemline.schemas import CONTACTS, TRANSACTIONS
from hemline.settings import CostRates
from tests.compare import assert_same_rows, run_sql
from tests.frames import collect_by_key, create_dataframe

SNAPSHOT_DATE = "2024-10-01"


@pytest.fixture(scope="module")
def log(spark):
    return create_dataframe(
        spark,
        "customer_id, order_date, revenue, discount_rate, quantity, returns int, category, channel,"
        " is_drop, is_outlet",
        [
            (1, "2024-10-01", 200.0, 0.5, 2, 1, "dresses", "email", True, False),
            (1, "2024-10-02", 100.0, 0.4, 1, None, "hats", "store", None, None),
        ],
    )


@pytest.mark.parametrize(
    ("absent", "expected"),
    [
        ([], (14.45, 14.4, 6.825, 12.0, 140.0)),
        (["returns", "is_outlet", "channel"], (11.9, 13.944, 6.825, 35.0, 140.0)),
        (
            ["returns", "category", "is_drop", "discount_rate"],
            (17.0, 9.0, 3.9, 12.0, 0.0),
        ),
        (["returns", "quantity"], (14.45, 8.472, 6.825, 12.0, 140.0)),
        (["category"], (14.45, 12.0, 6.825, 12.0, 140.0)),
    ],
)
def test_cost_formulas_depend_on_available_columns(log, absent, expected):
    customers = costs.cost_history(log.drop(*absent), SNAPSHOT_DATE).customers
    assert collect_by_key(customers, "customer_id", *costs.COST_COMPONENTS) == {
        1: expected
    }


def test_acquisition_cost_is_amortised_over_one_year(spark):
    rows = [
        (1, "2024-09-01", 1.0),
        (2, "2023-09-30", 1.0),
        (3, "2025-01-01", 1.0),
        (4, None, 1.0),
    ]
    transactions = create_dataframe(spark, "customer_id, order_date, revenue", rows)
    costs_df = costs.acquisition_costs(
        transactions, SNAPSHOT_DATE, CostRates(default_cac=36)
    )
    assert collect_by_key(
        costs_df, "customer_id", "tenure_days", "cost_acquisition"
    ) == {
        1: (30, 33.043364),
        2: (367, 0.0),
        3: (-92, 36.0),
        4: (None, 0.0),
    }


def test_first_channel_supports_custom_ordering(log):
    by_revenue = costs.acquisition_costs(log, SNAPSHOT_DATE, channel_order="revenue")
    assert collect_by_key(by_revenue, "customer_id", "first_channel", "cac") == {
        1: ("store", 25.0)
    }


@pytest.mark.parametrize(
    "priced", [{}, {f"{letter}mail": ord(letter) for letter in "aEez"}]
)
def test_cost_history_uses_first_channel_cac(awkward, priced):
    rates = CostRates(cac_by_channel=priced)
    actual = costs.cost_history(awkward.transactions, rates=rates).customers
    expected = costs.acquisition_costs(awkward.transactions, rates=rates)
    assert_same_rows(
        actual.select("customer_id", "cac"), expected.select("customer_id", "cac")
    )


@pytest.mark.parametrize(
    ("cases", "expected"),
    [
        ([], {1: (6.825, 300.0)}),
        ([(None, 4, None, None)], {1: (0.0, 300.0)}),
        ([(1, 2, None, None), (9, 1, None, None)], {1: (13.0, 300.0), 9: (6.5, None)}),
    ],
)
def test_non_empty_contact_log_overrides_service_cost_estimate(
    spark, log, cases, expected
):
    customers = costs.cost_history(
        log, SNAPSHOT_DATE, create_dataframe(spark, CONTACTS.ddl, cases)
    ).customers
    assert (
        collect_by_key(customers, "customer_id", "cost_service", "gross_revenue")
        == expected
    )


def test_cost_percentage_is_null_when_revenue_sums_to_zero(spark):
    rows = [(1, SNAPSHOT_DATE, amount) for amount in (0.1, 0.2, -0.3)]
    transactions = create_dataframe(spark, "customer_id, order_date, revenue", rows)
    customers = costs.cost_history(transactions).customers
    assert collect_by_key(
        customers, "customer_id", "gross_revenue", "cts_pct_revenue"
    ) == {1: (0.0, None)}


def test_cost_to_serve_with_precomputed_scores_matches_sql(awkward, awkward_dir):
    scores = rfm.score_customers(awkward.transactions)
    costs_df = costs.cost_to_serve(
        awkward.transactions, scores, contacts=awkward.contacts
    )
    assert_same_rows(costs_df, run_sql(costs_sql.LOGGED_CUSTOMER_COSTS, awkward_dir))
    assert None not in collect_by_key(
        costs.segment_summary(costs_df), "segment", "customers"
    )


def test_aggregates_use_single_scan_without_sort(awkward, capsys):
    transactions = TRANSACTIONS.conform(awkward.transactions)
    agg_exprs = {
        **rfm.rfm_aggregates(transactions),
        **costs.cost_aggregates(transactions),
    }
    aggregate(transactions, ["customer_id"], agg_exprs).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert "Sort" not in plan and "Expand" not in plan and "product_id" not in plan
