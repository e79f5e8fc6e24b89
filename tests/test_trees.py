"""Tests that the boosted trees UDF returns correct values and that each job fits its trees once, in the JVM."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import create_df, record, stored_row, make_ticks, random_walk
from tickloom import schemas
from tickloom.functions import trees
from tickloom.kernels import autoregression
from tickloom.operators import backtests, forecast
from tickloom.operators.volatility import with_volatility
from tickloom.settings import ForecastModel
from tickloom.streaming.enrichment import enrich_topic

TICKS = make_ticks(random_walk(30, seed=1))


def count_tree_udf_calls(df) -> int:
    """Count the calls to the boosted trees Java UDF in the DataFrame's physical plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("tickloom_boosted_trees(")
    )


def test_likelihood_ensemble_fits_trees_once(spark):
    assert (
        count_tree_udf_calls(
            forecast.enrich(create_df(spark, TICKS), ForecastModel(by_likelihood=True))
        )
        == 1
    )


def fit_and_predict(
    spark, targets: np.ndarray, volatilities: np.ndarray, sizes: np.ndarray, depth: int
) -> np.ndarray:
    windows = pa.table(
        {
            "window": trees.pack_windows(targets, volatilities, sizes > 0),
            "size": sizes.astype("int32"),
        }
    )
    corrections_col = trees.corrections(
        spark, F.col("window"), F.col("size"), 20, depth
    )
    return np.array(
        [
            row[0]
            for row in spark.createDataFrame(windows).select(corrections_col).collect()
        ]
    )


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_every_stage_matches_brute_force(spark, depth):
    rng = np.random.default_rng(depth)
    sizes = np.array([9, 37, 99, 100] * 6 + [260])
    targets = rng.standard_t(3, (25, 260)) * np.geomspace(1e-4, 3, 25)[:, None]
    targets[np.arange(25), -sizes] += rng.choice([0, 0, 1, -100], 25)
    volatilities = (
        rng.integers(0, rng.choice([1, 4, 1000], (25, 1)), targets.shape) / 1e6
    )
    windows = zip(targets.tolist(), volatilities.tolist(), sizes)
    expected = [
        brute_force.staged_boosting_predictions(
            row[-size:], feature[-size:], depth=depth
        )
        for row, feature, size in windows
    ]
    np.testing.assert_allclose(
        fit_and_predict(spark, targets, volatilities, sizes, depth),
        expected,
        rtol=1e-9,
        atol=1e-10,
    )


def test_split_tie_prefers_position_over_earlier_volatility_split(spark):
    # Isolating the last row by position has the same gain as isolating the second row by volatility.
    targets = np.array([[0.0, 8, 0, 0, -8]])
    volatilities = np.array([[0.2, 0.1, 0.2, 0.2, 0.2]])
    assert fit_and_predict(spark, targets, volatilities, np.array([5]), 1)[
        0, 0
    ] == pytest.approx(-0.4)


def test_debiased_ensemble_fits_trees_once(spark):
    assert (
        count_tree_udf_calls(
            forecast.ensemble_forecast(
                create_df(spark, TICKS), ForecastModel(drop_first_residual=True)
            )
        )
        == 1
    )


def test_filtering_on_forecast_does_not_refit_trees(spark):
    assert (
        count_tree_udf_calls(
            forecast.ensemble_forecast(create_df(spark, TICKS)).filter(
                "final_forecast > price"
            )
        )
        == 1
    )


def test_numpy_fallback_matches_compiled_forecasts(spark, monkeypatch):
    ticks_df = create_df(
        spark,
        make_ticks([*random_walk(130, seed=2), 0.0, *random_walk(20, seed=3), 1e200]),
    )
    compiled_df = forecast.ensemble_forecast(ticks_df)
    monkeypatch.setattr(trees, "_compiled_jar", lambda: None)
    fallback_df = forecast.ensemble_forecast(ticks_df)
    assert count_tree_udf_calls(fallback_df) == 0
    assert_same_rows(fallback_df, compiled_df)


def test_backtest_fits_trees_once_for_all_models_and_metrics(spark, monkeypatch):
    materialize = backtests.materialize
    captured_dfs = []
    monkeypatch.setattr(
        backtests,
        "materialize",
        lambda df, name: captured_dfs.append(df) or materialize(df, name),
    )
    scores_df = backtests.forecast_backtest(create_df(spark, TICKS))
    assert [count_tree_udf_calls(df) for df in (*captured_dfs, scores_df)] == [1, 0]


def test_tuning_fits_trees_once_per_depth(spark):
    assert count_tree_udf_calls(backtests.booster_tuning(create_df(spark, TICKS))) == 2


def test_warm_start_fits_trees_once_per_batch(spark, table, run, deliver):
    stored_df = create_df(
        spark, list(map(stored_row, TICKS[:20])), schemas.STORED_TICK_SCHEMA
    )
    udf_counts = []
    mock_sink = SimpleNamespace(
        exists=lambda: False,
        append=lambda df, _: udf_counts.append(count_tree_udf_calls(df)),
    )
    stream_df = deliver(list(map(record, TICKS[20:])))
    enrich_topic(
        stream_df,
        run,
        mock_sink,
        table("rejects"),
        warm_start=stored_df,
        count_stored=True,
    ).awaitTermination()
    assert udf_counts == [1]


def test_boosted_residual_fits_trees_once(spark):
    assert count_tree_udf_calls(forecast.boosted_residual(create_df(spark, TICKS))) == 1


def test_staged_predictions_do_not_depend_on_total_tree_count(spark):
    rng = np.random.default_rng(5)
    targets = rng.standard_t(3, (60, 99))
    volatilities = rng.integers(0, 40, (60, 99)) / 1e6
    windows = pa.table(
        {"window": trees.pack_windows(targets, volatilities, np.ones(60, bool))}
    )
    correction_cols = [
        trees.corrections(spark, F.col("window"), F.lit(99), num_trees, 3)
        for num_trees in (1, 7, 20)
    ]
    for stages_1, stages_7, stages_20 in (
        spark.createDataFrame(windows).select(*correction_cols).collect()
    ):
        assert (stages_1, stages_7) == (stages_20[:1], stages_20[:7])


def test_fit_residuals_does_not_copy_each_window(spark):
    model = ForecastModel(drop_first_residual=True)
    series = forecast.split_for_ensemble(
        create_df(spark, make_ticks(random_walk(1500, seed=7))), model
    )
    residuals = forecast.fit_residuals(
        series, with_volatility(series), ["seq"], model
    ).toArrow()
    assert residuals.nbytes < 1500 * 200


@pytest.mark.parametrize("compiled", [True, False])
@pytest.mark.parametrize("skipped", [0, 1])
def test_overlapping_windows_exactly_match_independent_fits(
    spark, monkeypatch, skipped, compiled
):
    if not compiled:
        monkeypatch.setattr(trees, "_compiled_jar", lambda: None)
    ticks_df = create_df(
        spark, make_ticks([*random_walk(1000, seed=8), 0.0, *random_walk(299, seed=9)])
    )
    actual = (
        forecast.enrich(ticks_df, ForecastModel(drop_first_residual=bool(skipped)))
        .toArrow()
        .sort_by("seq")
    )
    columns = (
        np.append(np.zeros(99), actual[name].to_numpy())
        for name in ("close", "realized_volatility")
    )
    prices, volatilities = (
        sliding_window_view(column, 100)[9:].copy() for column in columns
    )
    sizes = np.minimum(np.arange(10, 1301), 100)
    residuals = autoregression.residuals(
        prices, sizes, autoregression.fit_windows(prices, sizes, 5)
    )
    expected = fit_and_predict(spark, residuals, volatilities, sizes - skipped, 3)[
        :, -1
    ]
    assert np.array_equal(actual["xgboost_resid"].to_numpy()[9:], expected)


@pytest.mark.parametrize("compiled", [True, False])
def test_fit_corrections_returns_only_requested_stages(spark, monkeypatch, compiled):
    if not compiled:
        monkeypatch.setattr(trees, "_compiled_jar", lambda: None)
    model = ForecastModel()
    series = forecast.split_for_ensemble(create_df(spark, TICKS), model)
    residuals_df = forecast.fit_residuals(
        series, with_volatility(series), ["seq"], model
    )

    def get_latest_corrections(**options):
        return (
            forecast.fit_corrections(residuals_df, model, **options)
            .filter("seq = 29")
            .first()
            .corrections[0]
        )

    assert get_latest_corrections() == [
        forecast.boosted_residual(create_df(spark, TICKS))
        .filter("seq = 29")
        .first()
        .xgboost_resid
    ]
    all_stages = get_latest_corrections(stages=range(1, 21))
    assert get_latest_corrections(stages=[10, 20, 5]) == [
        all_stages[9],
        *get_latest_corrections(),
        all_stages[4],
    ]
