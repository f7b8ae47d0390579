from __future__ import annotations

from hemline.operators.quality import quality_report
from tests.frames import collect_by_key, create_dataframe


def test_quality_report_runs_only_checks_for_available_columns(spark):
    rows = [
        (None, None, float("nan")),
        (1, None, -5.0),
        (1, "2024-01-01", float("-inf")),
    ]
    report = quality_report(
        create_dataframe(spark, "customer_id, order_date, revenue", rows)
    )
    assert collect_by_key(report, "check_name", "rows_checked", "rows_failed") == {
        "missing_customer": (3, 1),
        "missing_date": (3, 2),
        "missing_revenue": (3, 2),
        "negative_revenue": (3, 1),
    }
