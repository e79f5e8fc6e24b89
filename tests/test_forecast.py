"""Test forecast operators and backtests against brute-force references, with long series split into blocks."""

import statistics
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import window
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import NAN, create_df, make_tick, make_ticks, random_walk
from tickloom import schemas
from tickloom.operators import backtests, forecast
from tickloom.operators.rolling_fit import fit_rolling
from tickloom.operators.series import Series
from tickloom.settings import ForecastModel

pytestmark = pytest.mark.usefixtures("small_blocks")


def make_archive_ticks() -> list[dict]:
    busy_prices = random_walk(520, seed=1, price=50_000)
    overflow_prices = random_walk(135, seed=2, price=3, step=0.01)
    busy_prices[130], busy_prices[400], overflow_prices[20] = (
        0.0,
        busy_prices[400] * 10,
        1e200,
    )
    ticks = [
        make_tick(10_000 - index, price, "BUSY", index * 100)
        for index, price in enumerate(busy_prices)
    ]
    ticks += (
        make_ticks(overflow_prices, "円")
        + make_ticks([7.0] * 12, "", 200)
        + make_ticks(random_walk(9, seed=3), "SHORT", 300)
    )
    return (
        ticks
        + ticks[::50]
        + [
            make_tick(400, NAN, "BUSY"),
            make_tick(401, None, "BUSY"),
            make_tick(402, 1.0, None),
        ]
    )


TICKS = make_archive_ticks()
SERIES = brute_force.group_ticks_by_symbol(TICKS)
PRICES = {symbol: [row["price"] for row in rows] for symbol, rows in SERIES.items()}
WINDOWS = [
    (row, window(PRICES[s], i))
    for s, rows in SERIES.items()
    for i, row in enumerate(rows)
    if i >= 9
]


@pytest.fixture
def ticks(spark):
    return create_df(spark, TICKS)


@pytest.fixture(scope="module")
def enriched() -> dict[str, list[dict]]:
    return {
        s: [row | f for row, f in zip(rows, brute_force.forecasts(PRICES[s]))]
        for s, rows in SERIES.items()
    }


def select_columns(rows, columns) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def test_enriched_table(ticks, enriched, configured):
    rows = [
        row | dict.fromkeys(["open", "high", "low", "close"], row["price"])
        for row in sum(enriched.values(), [])
    ]
    assert {row["forecast_status"] for row in rows} == {"warmup", "ok", "fallback"}
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", 70):
        assert_same_rows(
            forecast.enrich(ticks),
            select_columns(rows, schemas.names(schemas.ENRICHED_TICK_SCHEMA)),
        )


def test_boosted_residual(ticks, enriched):
    rows = [row for rows in enriched.values() for row in rows[9:]]
    rows = [
        row if row["forecast_status"] == "ok" else row | {"xgboost_resid": None}
        for row in rows
    ]
    assert_same_rows(
        forecast.boosted_residual(ticks),
        select_columns(rows, ["seq", "symbol", "xgboost_resid"]),
    )


@pytest.mark.parametrize("history", [100, 20])
def test_debiased_ensemble(ticks, history):
    actual = forecast.ensemble_forecast(
        ticks, ForecastModel(history=history, drop_first_residual=True)
    )
    rows = [
        row | f
        for s in SERIES
        for row, f in zip(SERIES[s], brute_force.forecasts(PRICES[s], True, history))
    ]
    actual, expected = collect_rows(actual), select_columns(rows, actual.columns)
    assert_same_rows(actual, expected)
    assert {row["final_forecast"] for row in actual if row["symbol"] == ""} == {7.0}


def test_bar_forecast(ticks):
    def get_bar_start(row):
        return row["timestamp"].replace(
            minute=row["timestamp"].minute // 5 * 5, second=0, microsecond=0
        )

    expected = []
    for symbol, rows in brute_force.group_ticks_by_symbol(TICKS, positive=True).items():
        closes = {
            start: list(bar)[-1]["price"] for start, bar in groupby(rows, get_bar_start)
        }
        for (start, close), values in zip(
            closes.items(), brute_force.forecasts(list(closes.values()))
        ):
            expected.append(
                {"symbol": symbol, "bar_start": start, "close": close, **values}
            )
    assert_same_rows(forecast.bar_forecast(ticks), expected)


def test_arima_residuals(ticks):
    actual_df = forecast.arima_residuals(ticks)
    expected = []
    for row, prices in WINDOWS:
        summary = [None] * 4
        if brute_force.linear_forecast(prices) is not None:
            first, *rest = brute_force.residuals(prices)
            summary = [
                first,
                rest[-1],
                statistics.fmean(rest),
                statistics.fmean(map(abs, rest)),
            ]
        expected.append(
            dict(
                zip(
                    actual_df.columns,
                    [row["seq"], row["symbol"], len(prices), *summary],
                )
            )
        )
    assert_same_rows(actual_df, expected)


def test_residual_features(spark):
    series = {
        "LONG": PRICES["BUSY"][:260],
        "SHORT": PRICES["円"][:15],
        "FAILED": PRICES["円"][:30],
        "NEW": [1.0] * 9,
    }
    ticks = [
        row
        for index, symbol in enumerate(series)
        for row in make_ticks(series[symbol], symbol, 1000 * index)
    ]
    actual_df, expected = forecast.residual_features(create_df(spark, ticks * 2)), []
    for symbol, prices in list(series.items())[:3]:
        volatilities = brute_force.rolling_volatility(prices)[-100:]
        residuals = (
            [None] * len(volatilities)
            if symbol == "FAILED"
            else brute_force.residuals(prices[-100:])
        )
        expected += [
            (symbol, position, "train", *pair)
            for position, pair in enumerate(zip(volatilities, residuals))
        ]
        expected.append((symbol, len(volatilities), "score", volatilities[-1], None))
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, values)) for values in expected]
    )


def test_likelihood_forecast(ticks):
    actual_by_seq = {
        row["seq"]: row
        for row in collect_rows(forecast.arima_likelihood_forecast(ticks))
    }
    assert len(actual_by_seq) == len(WINDOWS)
    for row, prices in (
        (actual_by_seq[tick["seq"]], prices) for tick, prices in WINDOWS
    ):
        fitted, closed_form = [
            row[f"ar{lag}"] for lag in range(1, 6)
        ], brute_force.coefficients(prices)
        if closed_form is None or len(set(prices)) == 1:
            assert (row["log_likelihood"], row["converged"]) == (None, False)
            assert [*fitted, row["arima_pred"]] == (
                [None] * 6 if closed_form is None else [0] * 5 + prices[-1:]
            )
            continue
        expected, lower_bound = (
            brute_force.gaussian_log_likelihood(np.diff(prices), np.array(coefs))
            for coefs in (fitted, closed_form)
        )
        assert (
            lower_bound - 1e-9
            <= row["log_likelihood"]
            == pytest.approx(expected, abs=1e-6)
        )
        assert row["arima_pred"] == pytest.approx(
            brute_force.linear_forecast(prices, np.array(fitted)), rel=1e-12
        )
        assert row["converged"] or len(prices) < 30


def test_backtest(ticks, enriched):
    actual_df = backtests.forecast_backtest(ticks)
    expected = []
    models = {
        "last_price": "price",
        "arima": "arima_pred",
        "ensemble": "final_forecast",
    }
    for (symbol, rows), (model, column) in product(enriched.items(), models.items()):
        pairs = [
            (a, b["price"])
            for a, b in pairwise(rows)
            if a["forecast_status"] == "ok" and b["price"] > 0
        ]
        if errors := [
            (row[column] - next_price) / next_price for row, next_price in pairs
        ]:
            abs_errors = list(map(abs, errors))
            values = (
                symbol,
                model,
                len(errors),
                statistics.fmean(errors),
                statistics.fmean(abs_errors),
            )
            expected.append(
                dict(zip(actual_df.columns, [*values, statistics.median(abs_errors)]))
            )
    assert_same_rows(actual_df, expected)


def test_booster_tuning(ticks, enriched):
    actual_df = backtests.booster_tuning(ticks)
    expected = []
    for (symbol, rows), depth in product(enriched.items(), (1, 3)):
        volatilities = [row["realized_volatility"] for row in rows]
        errors = []
        for index, (row, next_price) in enumerate(zip(rows, PRICES[symbol][1:])):
            if row["forecast_status"] == "ok" and next_price > 0:
                targets = brute_force.residuals(window(PRICES[symbol], index))
                staged_predictions = np.array(
                    brute_force.staged_boosting_predictions(
                        targets, window(volatilities, index), depth=depth
                    )
                )
                errors.append(
                    abs(row["arima_pred"] + staged_predictions - next_price)
                    / next_price
                )
        for num_trees in (5, 10, 20) if errors else ():
            values = (
                symbol,
                depth,
                num_trees,
                len(errors),
                float(np.mean(errors, axis=0)[num_trees - 1]),
            )
            expected.append(dict(zip(actual_df.columns, values)))
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "operator",
    [
        forecast.arima_likelihood_forecast,
        forecast.arima_residuals,
        forecast.residual_features,
        forecast.multi_step_forecast,
        backtests.history_length_sweep,
        backtests.booster_tuning,
    ],
)
def test_returns_no_rows_during_warmup(spark, operator):
    assert not operator(create_df(spark, make_ticks(random_walk(9, seed=1)))).collect()


@pytest.mark.parametrize(
    "settings", [{"min_history": 6}, {"history": 9}, {"trees": 0}, {"ar_order": 0}]
)
def test_rejects_invalid_model_settings(settings):
    with pytest.raises(ValueError):
        ForecastModel(**settings)


def test_fit_rolling_limits_windows_per_batch(spark):
    df = spark.range(5000).selectExpr(
        "'A' AS symbol", "id AS seq", "double(id) AS price"
    )

    def fit(window_sizes, prices):
        return np.full(len(window_sizes), len(window_sizes)), prices[:, 0]

    fit_options = {
        "inputs": ["price"],
        "outputs": "windows bigint, oldest double",
        "keep": ["seq"],
    }
    fitted_df = fit_rolling(
        Series(df, ("symbol",), ("seq",)),
        df,
        fit,
        history=100,
        min_history=100,
        **fit_options,
    )
    actual = fitted_df.dropna().collect()
    assert max(row.windows for row in actual) <= 1024
    assert {row.seq: row.oldest for row in actual} == {
        seq: seq - 99 for seq in range(99, 5000)
    }


def test_fit_rolling_yields_large_results_in_small_zero_copy_batches(
    spark, monkeypatch
):
    df = spark.range(5000).selectExpr(
        "'A' AS symbol", "id AS seq", "double(id) AS price"
    )
    result = np.arange(5000.0)
    series = Series(df, ("symbol",), ("seq",))
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda df, func, _: list(func(df.toArrow().to_batches())),
    )
    fit_options = {
        "inputs": ["price"],
        "outputs": "fitted double",
        "keep": ["seq"],
        "rows_at_once": 5000,
    }
    batches = fit_rolling(
        series, df, lambda *_: [result], history=10, min_history=1, **fit_options
    )
    assert max(map(len, batches)) <= 1024
    assert all(
        np.shares_memory(batch["fitted"].to_numpy(), result) for batch in batches
    )
    assert [
        (row["seq"], row["fitted"]) for batch in batches for row in batch.to_pylist()
    ] == list(enumerate(result))
