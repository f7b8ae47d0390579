from __future__ import annotations

from hemline.operators import timeline
from tests.frames import create_dataframe


def test_totals_are_forward_filled_across_snapshots_only_after_aggregation(
    spark, monkeypatch, capsys
):
    original_materialise = timeline.materialise

    def explain_and_materialise(df, label):
        df.explain()
        return original_materialise(df, label)

    monkeypatch.setattr(timeline, "materialise", explain_and_materialise)
    rows = [(1, "2024-01-05", 10.0), (1, "2024-03-05", 5.0), (2, "2024-02-05", 7.0)]
    transactions_df = create_dataframe(spark, "customer_id, order_date, revenue", rows)
    scores_df = timeline.scores_as_of(
        transactions_df, [f"2024-0{month}-01" for month in range(1, 6)]
    )
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition("Generate")
    assert (
        generate_node
        and "Aggregate" not in downstream_plan
        and "Sort" not in downstream_plan
    )
    assert sorted(
        scores_df.select("customer_id", "step", "frequency", "monetary").collect()
    ) == [
        *((1, step, 1, 10.0) for step in (1, 2)),
        *((1, step, 2, 15.0) for step in (3, 4)),
        *((2, step, 1, 7.0) for step in (2, 3, 4)),
    ]
