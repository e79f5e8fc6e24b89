"""Tests for volatility operators: hand-checked values and invariants that hold for any series."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import create_df, make_tick, make_ticks, random_walk
from tickloom.operators import volatility


def collect_column(df, name: str) -> list:
    return [row[name] for row in sorted(df.select("seq", name).collect())]


def compute_volatilities(spark, prices: list[float]) -> list[float | None]:
    return collect_column(
        volatility.realized_volatility(create_df(spark, make_ticks(prices))),
        "realized_volatility",
    )


def test_volatility_is_population_stddev(spark):
    assert compute_volatilities(spark, [100, 110, 99, 99, 120]) == [
        0,
        0,
        0.100335,
        0.081958,
        0.110546,
    ]


def test_window_contains_exactly_100_prices(spark):
    assert compute_volatilities(spark, [200] + [100] * 101)[98:] == [
        0.069660,
        0.069311,
        0,
        0,
    ]


def test_volatility_is_null_while_window_contains_zero_price(spark):
    assert compute_volatilities(spark, [100, 0] + [100] * 100) == [0] + [None] * 100 + [
        0
    ]


def test_first_tick_has_zero_volatility_even_with_negative_price(spark):
    assert compute_volatilities(spark, [-1, 5]) == [0, None]


def test_large_constant_returns_have_zero_volatility(spark):
    assert compute_volatilities(
        spark, [2.0**-600, 2.0**-200, 2.0**200, 2.0**600]
    ) == [0, 0, 0, 0]


def test_outliers_have_no_effect_after_leaving_window(spark):
    stable_prices = random_walk(120, seed=1, step=1e-6)
    assert (
        compute_volatilities(spark, [1e-300, 1e300] * 20 + stable_prices)[-21:]
        == compute_volatilities(spark, stable_prices)[-21:]
    )


def test_volatility_is_independent_of_scale_later_ticks_and_other_symbols(spark):
    prices = random_walk(150, seed=2)
    mixed_ticks = make_ticks(
        [price * 1024 for price in prices] + [1.0, 9.0]
    ) + make_ticks(random_walk(50, seed=3), "a", 1000)
    actual_df = volatility.realized_volatility(create_df(spark, mixed_ticks)).filter(
        F.col("seq") < 150
    )
    assert collect_column(actual_df, "realized_volatility") == compute_volatilities(
        spark, prices
    )


def test_trailing_hour_includes_both_bounds_and_timestamp_ties(spark):
    times = [0, 1, 3601, 3601, 3601.001, 99_999]
    ticks_df = create_df(
        spark,
        [
            make_tick(seq, 2.0**seq, seconds=seconds)
            for seq, seconds in enumerate(times)
        ],
    )
    actual_df = volatility.time_window_volatility(ticks_df).select(
        "seq", "return_count", "hour_volatility"
    )
    counts = [0, 1, 3, 3, 3, 1]
    expected = [
        {"seq": seq, "return_count": n, "hour_volatility": 0.0 if n else None}
        for seq, n in enumerate(counts)
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.usefixtures("small_blocks")
def test_ewma_matches_recurrence_across_spans_and_blocks(spark):
    prices = random_walk(6000, seed=4)
    prices[2370] = 1e200
    ticks_df = create_df(spark, make_ticks(prices))
    returns = collect_column(volatility.log_returns(ticks_df), "log_return")
    expected, variance = [], returns[1] ** 2
    for log_return in returns[1:]:
        variance = 0.94 * variance + 0.06 * log_return**2
        expected.append(variance**0.5)
    first, *rest = collect_column(
        volatility.ewma_volatility(ticks_df), "ewma_volatility"
    )
    assert first is None and rest == pytest.approx(expected, rel=1e-10)


@pytest.mark.usefixtures("small_blocks")
def test_ewma_decay_is_not_truncated_after_thousands_of_ticks(spark):
    ticks_df = create_df(spark, make_ticks([1.0] + [math.e] * 5000))
    last = collect_column(volatility.ewma_volatility(ticks_df), "ewma_volatility")[-1]
    assert last == pytest.approx(math.sqrt(0.94**4999), rel=1e-9, abs=0)
