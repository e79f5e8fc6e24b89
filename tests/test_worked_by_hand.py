"""Boundary-case tests for queries, using small inputs and hand-computed expected results."""

import math
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import (
    NAN,
    create_arrow_table,
    timestamp_at,
    record,
    stored_row,
    make_tick,
    make_ticks,
    trade_message,
    random_walk,
)
from tickloom.queries.catalog import QUERIES
from tickloom.settings import MART_SYMBOL
from tickloom.sources.datasets import TABLES, get_table_path

MIDNIGHT = 7200  # Seconds after the start time of the synthetic ticks
WEDNESDAY = date(2026, 3, 4)
THURSDAY = date(2026, 3, 5)
E = math.e


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares the result with expected row tuples."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for table, rows in tables.items():
            pq.write_table(
                create_arrow_table(rows, TABLES[table]),
                get_table_path(str(tmp_path), table),
            )
        actual_df = QUERIES[query_name](spark, str(tmp_path))
        assert_same_rows(
            actual_df,
            [dict(zip(actual_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def make_timed_ticks(
    *trades: tuple, symbol: str = "A", first_seq: int = 0
) -> list[dict]:
    """Build ticks from (seconds, price) tuples, assigning seq in input order."""
    return [
        make_tick(seq, price, symbol, seconds)
        for seq, (seconds, price) in enumerate(trades, first_seq)
    ]


def make_stored_rows(ticks: list[dict], **overrides: list) -> list[dict]:
    """Build enriched rows from ticks, overriding the given columns with per-row values."""
    return [
        stored_row(row, **{name: values[n] for name, values in overrides.items()})
        for n, row in enumerate(ticks)
    ]


def make_feed_frames(*messages: tuple) -> list[dict]:
    """Build feed frames from (connection_id, seconds, message) tuples."""
    return [
        {
            "frame_id": n,
            "connection_id": connection_id,
            "received_at": timestamp_at(seconds),
            "message": message,
        }
        for n, (connection_id, seconds, message) in enumerate(messages)
    ]


BAR_TICKS = make_timed_ticks(
    (59.999, 4.0), (0, 2.0), (0, 1.0), (60, 8.0), (59.999, 5.0)
)


def test_bar_end_is_exclusive_and_ties_break_by_seq(check):
    starts = {
        5: timestamp_at(0),
        60: timestamp_at(0),
        1440: timestamp_at(MIDNIGHT - 86_400),
    }
    longer_bars = [
        ("A", length, start, 2.0, 8.0, 1.0, 8.0, 5.0, 5, 4.0)
        for length, start in starts.items()
    ]
    minute_bars = [
        ("A", 1, timestamp_at(0), 2.0, 5.0, 1.0, 5.0, 4.0, 4, 3.0),
        ("A", 1, timestamp_at(60), 8.0, 8.0, 8.0, 8.0, 1.0, 1, 8.0),
    ]
    check("ohlcv_bars", minute_bars + longer_bars, trade_ticks=BAR_TICKS * 2)


def test_streaming_bar_is_updated_by_later_batch(check):
    expected = [
        ("A", timestamp_at(0), 2.0, 5.0, 1.0, 5.0, 4.0, 4),
        ("A", timestamp_at(60), 8.0, 8.0, 8.0, 8.0, 1.0, 1),
    ]
    check("stream_ohlcv_bars", expected, topic_records=list(map(record, BAR_TICKS)))


def test_burst_spans_exact_one_minute_gap_and_late_tick_merges_bursts(check):
    ticks = make_timed_ticks(
        (MIDNIGHT - 70, 1.0),
        (MIDNIGHT + 50, 2.0),
        (MIDNIGHT + 110.001, 4.0),
        (MIDNIGHT - 10, 3.0),
    )
    merged_burst = (
        "A",
        timestamp_at(MIDNIGHT - 70),
        timestamp_at(MIDNIGHT + 50),
        3,
        3.0,
        1.0,
        3.0,
    )
    single_tick_burst = (
        "A",
        timestamp_at(MIDNIGHT + 110.001),
        timestamp_at(MIDNIGHT + 110.001),
        1,
        1.0,
        4.0,
        4.0,
    )
    check(
        "stream_trade_bursts",
        [merged_burst, single_tick_burst],
        topic_records=list(map(record, ticks)),
    )


def test_bars_are_forward_filled_only_within_a_day(check):
    bars = [
        (0, 1, 1.0, 899.999),
        (900, 0, 1.0, 899.999),
        (1800, 1, 2.0, 1800),
        (9000, 1, 3.0, 9000),
    ]
    expected = [
        ("A", timestamp_at(start), trades, close, timestamp_at(last))
        for start, trades, close, last in bars
    ]
    check(
        "filled_bars",
        expected,
        trade_ticks=make_timed_ticks((899.999, 1.0), (1800, 2.0), (9000, 3.0)),
    )


def test_asof_join_matches_later_arriving_price_with_same_timestamp(check):
    ticks = make_timed_ticks((9.999, 1.0), (10, 2.0)) + make_timed_ticks(
        (10, 5.0), (10, 4.0), (10.001, 9.0), symbol=MART_SYMBOL, first_seq=2
    )
    expected = [
        (0, "A", timestamp_at(9.999), 1.0, None, None, None),
        (1, "A", timestamp_at(10), 2.0, 4.0, timestamp_at(10), 0.5),
    ]
    check("asof_mart_price", expected, trade_ticks=ticks)


def test_beta_requires_five_paired_hourly_returns(check):
    def make_hourly_ticks(
        symbol: str, power: int, first_seq: int, hours: int = 6
    ) -> list[dict]:
        closes = enumerate([1.0, 2.0, 1.0, 4.0, 8.0, 2.0][:hours])
        return make_timed_ticks(
            *((3600 * hour, close**power) for hour, close in closes),
            symbol=symbol,
            first_seq=first_seq,
        )

    ticks = (
        make_hourly_ticks(MART_SYMBOL, 1, 0)
        + make_hourly_ticks("INVERSE", -2, 10)
        + make_hourly_ticks("FLAT", 0, 20)
        + make_hourly_ticks("FEW", 1, 30, 5)
    )
    expected = [
        (MART_SYMBOL, 5, 1.0, 1.0),
        ("INVERSE", 5, -2.0, -1.0),
        ("FLAT", 5, 0.0, None),
    ]
    check("beta_to_mart_symbol", expected, trade_ticks=ticks)


def test_direction_is_scored_only_when_forecast_and_price_both_move(check):
    rows = make_stored_rows(
        make_ticks([10.0, 12.0, 12.0, 11.0, 9.0, 9.0]),
        final_forecast=[11.0, 13.0, 14.0, 11.0, NAN, 1.0],
    )
    check(
        "forecast_accuracy",
        [("A", WEDNESDAY, 4, 1.25, 1.75, math.sqrt(15 / 4), 1.25, 2, 1)],
        stored_ticks=rows * 2,
    )


def test_volatility_deciles_break_ties_by_seq(check):
    rows = make_stored_rows(
        make_ticks([1.0, 2.0, 4.0, 5.0]), final_forecast=[3.0, 3.0, 3.0, 3.0]
    )
    expected = [
        (1, 1, 0.001, 0.001, 0.5, 0.5),
        (4, 1, 0.001, 0.001, 0.25, 0.5),
        (7, 1, 0.001, 0.001, 0.4, 0.2),
    ]
    check("forecast_error_by_volatility", expected, stored_ticks=rows)


def test_interval_calibration_requires_nine_forecast_errors(check):
    def make_two_day_rows(
        symbol: str, errors: list[float], first_seq: int
    ) -> list[dict]:
        times = [*range(len(errors) - 2), MIDNIGHT, MIDNIGHT, MIDNIGHT]
        ticks = make_timed_ticks(
            *((seconds, 1.0) for seconds in times), symbol=symbol, first_seq=first_seq
        )
        return make_stored_rows(
            ticks, final_forecast=[1 + error for error in [*errors, 0.0]]
        )

    rows = make_two_day_rows("NINE", [*range(1, 10), 9.0, 9.5], 0) + make_two_day_rows(
        "EIGHT", [*range(1, 9), 1.0, 1.0], 20
    )
    check(
        "forecast_intervals", [("NINE", THURSDAY, 9, 9.0, 2, 1, 0.5)], stored_ticks=rows
    )


def test_ensemble_weights_require_ten_samples(check):
    """Each price rise is twice the linear model's predicted change, and each fall is half the residual correction."""
    components = {"arima_pred": [1.5, 2.0] * 6, "xgboost_resid": [0.0, -2.0] * 6}
    rows = make_stored_rows(
        make_ticks([1.0, 2.0] * 5 + [1.0]), **components
    ) + make_stored_rows(make_ticks([1.0, 2.0] * 5, "NINE", 20), **components)
    check("ensemble_weights", [("A", 10, 2.0, 0.5, 0.0, 0.5)], stored_ticks=rows)


def test_ar_order_requires_thirty_differences_and_is_zero_for_single_jump(check):
    ticks = make_ticks([1.0] * 15 + [4.0] * 16) + make_ticks(
        [1.0] * 15 + [4.0] * 15, "SHORT", 40
    )
    expected = [
        ("A", order, 30, 0.3, 30 * math.log(0.3) + 2 * order, order == 0)
        for order in range(11)
    ]
    check("ar_order_selection", expected, trade_ticks=ticks)


def test_each_history_length_is_scored_on_the_same_ticks(check):
    prices = random_walk(60, seed=1)

    def compute_mape(forecasts: list[float]) -> float:
        return float(np.mean(np.abs(np.subtract(forecasts, prices[10:])) / prices[10:]))

    def compute_forecasts(length: int) -> list[float]:
        return [
            brute_force.linear_forecast(brute_force.window(prices, index, length))
            for index in range(9, 59)
        ]

    expected = [
        (
            "A",
            length,
            50,
            compute_mape(compute_forecasts(length)),
            compute_mape(prices[9:59]),
        )
        for length in (25, 50, 100, 200)
    ]
    check("history_length_sweep", expected, trade_ticks=make_ticks(prices))


def test_ten_step_forecast_requires_ten_ticks(check):
    prices = random_walk(10, seed=1)
    ticks = make_ticks(prices) + make_ticks(random_walk(9, seed=2), "NINE", 20)
    coefficients = brute_force.coefficients(prices)
    for _ in range(10):
        prices.append(brute_force.linear_forecast(prices, coefficients))
    check(
        "multi_step_forecast",
        [("A", step, 9, prices[9], prices[9 + step]) for step in range(1, 11)],
        trade_ticks=ticks,
    )


def test_null_volatility_ends_episode(check):
    """Log returns of 1, -1, 1, -1, 10 and -10 give volatilities of 0, 0, 1, 0.942809, 1, 4.09878 and 5.830952."""
    ticks = make_ticks([1.0, E, 1.0, E, 1.0, E**10, 1.0, 0.0]) + make_ticks(
        [1.0, 1.0, 1.0, 9.0], "CALM", 20
    )
    check(
        "volatility_episodes",
        [("A", 5, timestamp_at(5), timestamp_at(6), 2, 5.830952, 1.0)],
        trade_ticks=ticks,
    )


def test_daily_leaders_require_ten_ticks_and_break_ties_by_symbol(check):
    prices = [1.0] * 8 + [E**3, E**7]
    ticks = (
        make_ticks(prices, "b")
        + make_ticks(prices, "C", 10)
        + make_ticks(prices, "SPLIT", MIDNIGHT - 1)
    )
    check(
        "daily_volatility_leaders",
        [(WEDNESDAY, 1, "C", 10, 5.0), (WEDNESDAY, 2, "b", 10, 5.0)],
        trade_ticks=ticks,
    )


def test_late_tick_reorders_and_changes_two_rows(check):
    check(
        "arrival_order_drift",
        [("A", 3, 2, 2, 2.5)],
        trade_ticks=make_timed_ticks((0, 1.0), (2, E**3), (1, E)),
    )


def test_latest_valid_fetch_restates_subsequent_ticks(check):
    fetched_ticks = [
        make_tick(1, 9.0),
        make_tick(1, E),
        make_tick(1, NAN),
        make_tick(7, 1.0, "B"),
    ]
    fetches = [row | {"fetch_id": n} for n, row in enumerate(fetched_ticks)]
    expected = [
        (2, "A", timestamp_at(2), "restated", 0.0, 1.0),
        (7, "B", timestamp_at(7), "added", None, 0.0),
    ]
    check(
        "restate_volatility",
        expected,
        trade_ticks=make_ticks([1.0] * 3),
        recovered_ticks=fetches,
    )


def test_unmodelled_runs_report_first_matching_cause(check):
    columns = {
        "arima_pred": [0.0, 0.0, None, 0.0, 1.0, 0.0],
        "realized_volatility": [0.0, 0.1, 0.1, 0.0, 0.0, 0.1],
    }
    runs = [(0, 1, "start"), (3, 3, "restart"), (5, 5, "failed_fit")]
    expected = [
        (
            "A",
            first,
            last,
            last - first + 1,
            timestamp_at(first),
            timestamp_at(last),
            cause,
        )
        for first, last, cause in runs
    ]
    check(
        "unmodelled_runs",
        expected,
        stored_ticks=make_stored_rows(make_ticks([1.0] * 6), **columns),
    )


def test_stored_row_audit_returns_one_row_per_violation(check):
    rows = [
        stored_row(
            make_tick(0, 1.0), final_forecast=1 + 0.9e-9, realized_volatility=0.0
        ),
        stored_row(make_tick(1, 1.0), final_forecast=1 + 1.1e-9),
        stored_row(make_tick(2, 0.0)),
        stored_row(make_tick(3, 1.0), high=None, realized_volatility=NAN),
    ]
    violations = [
        (1, "forecast_consistent"),
        (2, "close_positive"),
        (3, "ohlc_equal"),
        (3, "volatility_valid"),
    ]
    check(
        "stored_row_audit",
        [(seq, rule, "A", timestamp_at(seq)) for seq, rule in violations],
        stored_ticks=rows * 2,
    )


def test_declared_checks_count_nulls_nans_and_zeros_as_one_value_each(check):
    reports = [
        ("A", "close", "unique", 7, 3, "fail"),
        ("A", "close", "not_null", 7, 2, "fail"),
        ("ABSENT", "close", "unique", 0, 0, "pass"),
        ("A", "Close", "unique", None, None, "invalid"),
    ]
    expected = [(n, *report) for n, report in enumerate(reports)]
    declared_checks = [
        dict(zip(["check_id", "symbol", "column_name", "check_name"], row))
        for row in expected
    ]
    rows = make_stored_rows(make_ticks([None, None, NAN, NAN, 0.0, -0.0, 1.0]))
    check(
        "declared_checks_report",
        expected,
        declared_checks=declared_checks,
        stored_ticks=rows,
    )


def test_unchanged_price_carries_forward_trade_side(check):
    trades = [(None, 2.0), (None, 2.0), ("buy", 3.0), ("buy", 3.0), ("sell", 1.0)]
    expected = [
        (timestamp_at(n), MART_SYMBOL, side, price, 1.0, price)
        for n, (side, price) in enumerate(trades)
    ]
    check(
        "sided_trade_mart",
        expected,
        stored_ticks=make_stored_rows(
            make_ticks([price for _, price in trades], MART_SYMBOL)
        ),
    )


def test_symbols_are_active_silent_or_unsubscribed(check):
    requests = [
        {"symbol": symbol, "sent_at": timestamp_at(seconds)}
        for symbol, seconds in [("A", 9), ("A", 9), ("A", 8), ("a", 1)]
    ]
    frames = make_feed_frames(
        (
            1,
            5,
            trade_message(make_tick(0, None), make_tick(0, 1.0), make_tick(0, 1.0, "")),
        )
    )
    expected = [
        ("A", 2, timestamp_at(8), 2, timestamp_at(5), "active"),
        ("a", 1, timestamp_at(1), 0, None, "silent"),
        ("", 0, None, 1, timestamp_at(5), "unsubscribed"),
    ]
    check("subscription_coverage", expected, subscriptions=requests, feed_frames=frames)


def test_longest_connection_gap_uses_timestamp_order(check):
    message = trade_message(make_tick(0, 1.0), make_tick(1, 1.0))
    frames = make_feed_frames(
        (1, 3600.5, '{"type":"ping"}'),
        (1, 0, message),
        (1, 3599, None),
        (2, 7, '{"type":"error"}'),
    )
    expected = [
        (1, 3, 1, 1, 0, 2, timestamp_at(0), timestamp_at(3600.5), 3599.0),
        (2, 1, 0, 0, 1, 0, timestamp_at(7), timestamp_at(7), None),
    ]
    check("connection_health", expected, feed_frames=frames)


def test_offset_gaps_are_detected_per_partition(check):
    records = [
        record(make_tick(seq, 1.0)) for seq in (10, 12, 20, 15)
    ]  # Offsets 5, 6 and 10 in one partition, 7 in another
    check(
        "topic_offset_audit",
        [(0, 6, 10, 3, timestamp_at(12), timestamp_at(20))],
        topic_records=records,
    )


def test_reconciliation_matches_duplicates_one_to_one(check):
    tick_a = make_tick(0, 1.0)
    tick_b = make_tick(0, 2.0)
    records = [record(row, seq) for seq, row in enumerate([tick_a, tick_b, tick_b])]
    frames = make_feed_frames((1, 0, trade_message(tick_a, tick_a, tick_a, tick_b)))
    check(
        "feed_topic_reconciliation",
        [("A", WEDNESDAY, 2, 2, 1)],
        feed_frames=frames,
        topic_records=records,
    )


def test_minute_and_hour_lateness_thresholds_are_exclusive(check):
    ticks = make_timed_ticks(
        *((-delay, None) for delay in (0, 0, 60, 60.001, 3600, 3600.001))
    )
    check("late_tick_profile", [("A", 6, 4, 3, 1, 3600.001)], trade_ticks=ticks)


def test_feed_gap_of_exactly_five_minutes_is_not_reported(check):
    ticks = make_timed_ticks((0, None), (600.001, 1.0)) + make_timed_ticks(
        (300, 1.0), symbol=None, first_seq=2
    )
    check(
        "feed_silences",
        [(timestamp_at(300), timestamp_at(600.001), 300.001)],
        trade_ticks=ticks,
    )


def test_reject_rate_of_exactly_one_percent_does_not_alert(check):
    initial_ticks = make_timed_ticks((-60, 1.0), (-60.001, 0.0), *[(0, 1.0)] * 97)
    records = [record(row, appended_at=timestamp_at(0)) for row in initial_ticks] + [
        record(make_tick(99, None), appended_at=timestamp_at(900))
    ]
    full_windows = [
        (timestamp_at(start), 100, 1, 1, 1, False) for start in (-1800, -900, 0)
    ]
    expected = [
        (timestamp_at(-2700), 99, 0, 1, 1, False),
        *full_windows,
        (timestamp_at(900), 1, 1, 0, 0, True),
    ]
    check("stream_quality_monitor", expected, topic_records=records)


REVISIONS = make_stored_rows(make_timed_ticks((5, 1.0), (5, NAN), (4, 3.0), (6, None)))


def test_latest_forecast_is_last_complete_row_by_timestamp_and_seq(check):
    check(
        "stream_latest_forecast",
        [("A", 1, timestamp_at(5), NAN, 1.0, 0.001, NAN)],
        stored_ticks=REVISIONS * 2,
    )


def test_mart_merge_keeps_row_with_highest_seq_per_timestamp(check):
    expected = [
        (timestamp_at(5), "A", NAN, 1.0, NAN, 1),
        (timestamp_at(4), "A", 3.0, 1.0, 3.0, 2),
        (timestamp_at(6), "A", None, 1.0, None, 3),
    ]
    check("incremental_mart_merge", expected, stored_ticks=REVISIONS * 2)


def test_trading_backtest_handles_long_short_and_flat_positions(check):
    rows = make_stored_rows(
        make_ticks([1.0, E**2, E**5, E**4]), final_forecast=[2.0, 1.0, NAN, 1.0]
    )
    check(
        "forecast_trading_backtest",
        [("A", 4, -1.0, 4.0, 3.0, 5, -0.2)],
        stored_ticks=rows * 2,
    )


def test_value_at_risk_backtest_starts_at_hundredth_tick(check):
    """100 equal prices are followed by losses of 1, 1 and 0. A loss equal to the VaR limit is not a breach."""
    ticks = make_ticks([1.0] * 100 + [E**-1, E**-2, E**-2]) + make_ticks(
        [1.0] * 99 + [0.5], "SHORT", 200
    )
    expected = [
        ("A", "historical", 3, 1, 0, 1 / 3, 2 / 3),
        ("A", "realized", 3, 2, 1, 2 / 3, 2.326348 * (0.099995 + 0.140691) / 3),
        (
            "A",
            "ewma",
            3,
            2,
            1,
            2 / 3,
            2.326348 * (math.sqrt(0.06) + math.sqrt(0.06 * 1.94)) / 3,
        ),
    ]
    check("value_at_risk_backtest", expected, trade_ticks=ticks)
