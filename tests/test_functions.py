from __future__ import annotations

from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hemline.functions.dates import instant, season_of, season_start, elapsed_days
from hemline.functions.numbers import (
    round_half_even,
    min_max_scale,
    money_sum,
    rounded_ratio,
)
from tests.frames import create_dataframe


def evaluate(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**8), 10**8), st.integers(-40, 40)), min_size=200
    )
)
def test_rounded_ratio_matches_exact_fractions(spark, pairs):
    amounts = create_dataframe(
        spark,
        "top double, bottom int",
        [(thousandths / 1000, n) for thousandths, n in pairs],
    )
    actual = [
        row[0] for row in amounts.select(rounded_ratio("top", "bottom", 2)).collect()
    ]
    assert actual == [
        float(round(Fraction(m, 1000 * n), 2)) if n else None for m, n in pairs
    ]


def test_decimal_ties_round_to_even_despite_floating_point_error(spark):
    ties = [lit(value) for value in (1.005, 1.015, 2.675, -0.125, -0.004)]
    expected = [1.0, 1.02, 2.68, -0.12, 0.0]
    assert evaluate(spark, *(rounded_ratio(tie, lit(1), 2) for tie in ties)) == expected
    assert (
        evaluate(spark, *(round_half_even(tie, 2, guard_digits=6) for tie in ties))
        == expected
    )


def test_money_sum_is_exact_under_any_partitioning(spark):
    amount = (col("id") % 977) * 7.01 * 0.8766
    exact = sum(n % 977 for n in range(300_000)) * Fraction("7.01") * Fraction("0.8766")
    for num_partitions in (1, 7):
        df = spark.range(300_000, numPartitions=num_partitions)
        assert df.agg(money_sum(amount)).first()[0] == float(exact)


def test_money_sum_handles_small_large_and_null_values(spark):
    terms = [lit(4e-7), lit(1e15), lit(None).cast("double")]
    assert list(spark.range(1000).agg(*map(money_sum, terms)).first()) == [
        0.0004,
        pytest.approx(1e18),
        0.0,
    ]


def test_min_max_scale_maps_constant_to_midpoint_and_preserves_null(spark):
    two = lit(2.0)
    four = lit(4.0)
    null = lit(None).cast("double")
    cases = [
        (lit(2.5), two, four),
        (two, two, two),
        (null, two, two),
        (null, two, four),
    ]
    assert evaluate(spark, *(min_max_scale(*case) for case in cases)) == [
        0.25,
        0.5,
        None,
        None,
    ]


def test_elapsed_days_rounds_down(spark):
    expected_by_interval = {
        ("2025-01-01 23:00", "2025-01-02 01:00"): 0,
        ("2025-01-01 12:00", "2025-01-02 12:00"): 1,
        ("2025-01-01 00:00:00.000001", "2025-01-01"): -1,
        ("2025-01-03", "2025-01-01"): -2,
        ("2025-03-29 12:00", "2025-03-30 12:00"): 1,
        ("2025-03-30 02:30", "2025-03-31 02:45"): 1,
    }
    columns = (
        elapsed_days(instant(start), instant(end))
        for start, end in expected_by_interval
    )
    assert evaluate(spark, *columns) == list(expected_by_interval.values())


def test_seasons_start_in_february_and_august(spark):
    timestamps = [
        instant(day) for day in ("2026-01-31", "2026-02-01", "2026-08-01", None)
    ]
    assert evaluate(spark, *map(season_of, timestamps)) == ["AW", "SS", "AW", "UNKNOWN"]
    assert evaluate(spark, *map(season_start, timestamps)) == [
        date(2025, 8, 1),
        date(2026, 2, 1),
        date(2026, 8, 1),
        None,
    ]


def test_last_season_takes_precedence_when_months_overlap(spark):
    seasons = {"spring": (3, 4, 5), "sale": (5,)}
    timestamps = (instant(date(2026, month, 1)) for month in (4, 5, 6))
    actual = evaluate(
        spark, *(season_of(timestamp, seasons) for timestamp in timestamps)
    )
    assert actual == ["spring", "sale", "UNKNOWN"]
