from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc, transform

from hemline.operators.quantiles import (
    exact_cut_points,
    interpolate_quantile,
    quantile_neighbours,
)
from hemline.operators.ranking import (
    number_large_groups,
    number_small_groups,
    top_n_per_group,
)
from hemline.operators.skew import find_hot_keys, skew_safe_join, split_by_hot_keys
from tests.compare import assert_same_rows
from tests.frames import collect_by_key, create_dataframe, collect_ranked_lists

SCHEMA = "shop string, amount double"
_random = Random(3)
ROWS = [
    (
        _random.choice(["hot"] * 40 + ["warm"] * 5 + ["cold", None]),
        float(_random.randrange(40)),
    )
    for _ in range(300)
]


def get_sorted_amounts(shop: str | None) -> list[float]:
    return sorted(amount for name, amount in ROWS if name == shop)


@pytest.fixture(params=["spark", "strained_spark"])
def sales(request):
    return create_dataframe(request.getfixturevalue(request.param), SCHEMA, ROWS)


def test_distributed_row_numbering_matches_window_function(sales):
    order_by = [desc("amount")]
    assert_same_rows(
        number_large_groups(sales, ["shop"], order_by).select(
            "shop", "amount", "position"
        ),
        number_small_groups(sales, ["shop"], order_by).drop("group_size"),
    )


def test_duplicate_rows_get_distinct_positions_across_partitions(strained_spark):
    duplicates_df = strained_spark.range(900, numPartitions=9).selectExpr(
        "'a' AS shop", "1 AS amount"
    )
    numbered_df = number_large_groups(duplicates_df, ["shop"], ["amount"])
    assert sorted(row.position for row in numbered_df.collect()) == list(range(1, 901))
    assert len([path for path in numbered_df.inputFiles() if "sorted" in path]) > 1


def test_quantiles_match_numpy(sales):
    probabilities = [0.0, 0.3, 0.5, 0.9, 1.0]
    values = transform(
        "quantiles", lambda quantile: interpolate_quantile(quantile, "amount")
    )
    quantiles_df = quantile_neighbours(
        sales, ["shop"], ["amount"], probabilities
    ).withColumn("values", values)
    shops = {shop for shop, _ in ROWS} - {None}
    assert collect_by_key(quantiles_df, "shop", "values") == {
        shop: pytest.approx(
            np.quantile(get_sorted_amounts(shop), probabilities).tolist()
        )
        for shop in shops
    }


def test_exact_cut_points_handle_single_value_and_empty_input(spark):
    single_value_df = create_dataframe(spark, SCHEMA, [("a", 5.0), ("a", None)])
    assert exact_cut_points(single_value_df, "amount", [0.3, 0.7], "upper") == [
        5.0,
        5.0,
    ]
    assert exact_cut_points(
        single_value_df.limit(0), "amount", [0.3, 0.7], "lower"
    ) == [None, None]


def test_top_n_per_group(sales):
    top_df = top_n_per_group(sales, ["shop"], [desc("amount")], 9)
    shops = {shop for shop, _ in ROWS}
    assert collect_ranked_lists(top_df, "shop", "amount") == {
        shop: get_sorted_amounts(shop)[::-1][:9] for shop in shops
    }


def test_top_n_limit_is_applied_before_shuffle(spark, capsys):
    top_n_per_group(
        create_dataframe(spark, SCHEMA, ROWS), ["shop"], ["amount"], 9
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_find_hot_keys_returns_keys_above_threshold(strained_spark):
    assert Counter(shop for shop, _ in ROWS)["cold"] <= 12
    hot_keys = find_hot_keys(create_dataframe(strained_spark, SCHEMA, ROWS), "shop")
    assert sorted(row.shop for row in hot_keys.collect()) == ["hot", "warm"]


def test_split_by_hot_keys_handles_many_hot_keys(strained_spark):
    df = strained_spark.range(1_500 * 13 + 5).selectExpr("id DIV 13 AS shop")
    non_hot_df, hot_df = split_by_hot_keys(df, "shop", find_hot_keys(df, "shop"))
    assert (non_hot_df.count(), hot_df.count()) == (5, 1_500 * 13)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_matches_regular_join(sales, how):
    towns = create_dataframe(
        sales.sparkSession, "shop string, town string", [("hot", "A"), ("cold", "B")]
    )
    assert_same_rows(
        skew_safe_join(sales, towns, "shop", how), sales.join(towns, "shop", how)
    )


def test_exact_cut_points_avoid_distributed_sort_for_repeated_values(
    strained_spark, monkeypatch
):
    def fail_if_called(*_):
        pytest.fail("equal values were sorted across tasks")

    monkeypatch.setattr(
        "hemline.operators.quantiles.number_large_groups", fail_if_called
    )
    amounts = strained_spark.range(1000).selectExpr(
        "double(IF(id < 800, id % 2, id)) AS amount"
    )
    cut_points = exact_cut_points(amounts, "amount", [0, 0.4, 0.5, 0.9, 1], "lower")
    assert cut_points == [0, 0, 1, 899, 999]
