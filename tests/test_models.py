"""Validate fitted models and sketches against brute-force references or held-out accuracy."""

import statistics
from bisect import bisect_left, bisect_right
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import edge_case_ticks, create_df, make_tick, make_ticks, random_walk
from tickloom.operators import direction, garch, regimes, sketches, volatility_reports
from tickloom.operators.blocks import BLOCK_ROWS_SETTING
from tickloom.operators.forecast import arima_likelihood_forecast, enrich
from tickloom.queries.forecasts import TRAINING_CUTOFF
from tickloom.settings import ForecastModel

TICKS = edge_case_ticks() + make_ticks([3.0] * 120, "STILL")
CUTOFF = TRAINING_CUTOFF.replace(tzinfo=None)


@pytest.mark.usefixtures("small_blocks")
def test_garch_fit_maximizes_likelihood_over_grid_and_nearby_params(spark):
    returns = {
        s: r
        for s, r in brute_force.log_returns_by_symbol(TICKS).items()
        if len(r) >= 100 and any(r)
    }
    fits = garch.garch_volatility_fit(create_df(spark, TICKS)).collect()
    assert {fit.symbol: fit.return_count for fit in fits} == {
        symbol: len(r) for symbol, r in returns.items()
    }
    for fit in fits:
        symbol_returns = returns[fit.symbol]
        assert fit.long_run_variance == pytest.approx(
            np.mean(np.square(symbol_returns))
        )
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit[-2:] == pytest.approx(
            brute_force.garch(symbol_returns, fit.alpha, fit.beta), rel=1e-9
        )
        nearby_params = [
            (fit.alpha + a, fit.beta + b)
            for a, b in product((-0.001, 0, 0.001), repeat=2)
        ]
        for alpha, beta in [*nearby_params, *product(np.arange(10) / 10, repeat=2)]:
            if min(alpha, beta) >= 0 and alpha + beta <= 0.999:
                assert (
                    brute_force.garch(symbol_returns, alpha, beta)[0]
                    <= fit.mean_log_likelihood + 1e-6
                )


def test_segmented_garch_fit_matches_single_segment_fit(spark):
    long_ticks = make_ticks(
        random_walk(2 * garch.SEGMENT_RETURNS + 500, seed=1), "LONG"
    )
    ticks_df = create_df(
        spark,
        long_ticks + make_ticks(random_walk(300, seed=2), "SHORT", len(long_ticks)),
    )
    assert_same_rows(
        garch.garch_volatility_fit(ticks_df),
        garch.garch_volatility_fit(ticks_df, segment_returns=len(long_ticks)),
    )


def test_garch_state_propagates_exactly_across_short_segments(spark):
    ticks_df = create_df(spark, make_ticks(random_walk(400, seed=1)))
    assert_same_rows(
        garch.garch_volatility_fit(ticks_df, segment_returns=3),
        garch.garch_volatility_fit(ticks_df),
        rel=1e-12,
    )


def assert_well_clustered(rows: list[dict]) -> None:
    levels = np.sort([row["level"] for row in rows])
    centroids = {
        row["regime"]: row["centre"]
        for row in sorted(rows, key=lambda row: row["centre"])
    }
    assert list(centroids) == list(range(1, min(3, len(set(levels))) + 1))
    for regime, centroid in centroids.items():
        assert centroid == pytest.approx(
            statistics.fmean(row["level"] for row in rows if row["regime"] == regime)
        )
    for row in rows:
        assert (
            abs(row["level"] - row["centre"])
            <= min(abs(row["level"] - c) for c in centroids.values()) + 0.01
        )
    splits = combinations(range(1, len(levels)), len(centroids) - 1)
    min_inertia = min(
        sum(cluster.var() * len(cluster) for cluster in np.split(levels, indices))
        for indices in splits
    )
    assert (
        sum((row["level"] - row["centre"]) ** 2 for row in rows)
        <= 1.02 * min_inertia + 1e-24
    )


def test_regimes_are_near_optimal_clusters_of_hourly_levels(spark):
    log_volatilities = {}
    for symbol, rows in brute_force.group_ticks_by_symbol(TICKS).items():
        for row, volatility in zip(
            rows, brute_force.rolling_volatility([row["price"] for row in rows])
        ):
            if volatility:
                hour = row["timestamp"].replace(minute=0, second=0, microsecond=0)
                log_volatilities.setdefault((symbol, hour), []).append(
                    np.log(volatility)
                )
    actual = collect_rows(regimes.volatility_regimes(create_df(spark, TICKS)))
    levels = {(row["symbol"], row["hour_start"]): row["level"] for row in actual}
    assert levels == pytest.approx(
        {key: np.mean(values) for key, values in log_volatilities.items()}
    )
    assert_well_clustered(actual)


@pytest.mark.parametrize(
    "levels",
    [[-5] * 3, [-5, -5, 2], [-9, -9 + 1e-7, -9 + 9e-7, 4], [0, 1e-5, 2e-5, 9e-5]],
)
def test_clustering_handles_few_or_nearly_equal_levels(spark, levels):
    df = create_df(spark, [{"level": level} for level in levels], "level double")
    assert_well_clustered(collect_rows(regimes.cluster_levels(df, 3)))


def mean_reverting_ticks() -> list[dict]:
    """Generate ticks that span the training cutoff and whose price moves tend to reverse."""
    rng = np.random.default_rng(0)
    price = 100.0
    move = 1
    ticks = []
    for seq in range(2400):
        move = -move if rng.random() < 0.75 else move
        price += move * rng.choice([0, 0.25, 0.5])
        ticks.append(make_tick(seq, price, seconds=seq * 65))
    return ticks


@pytest.mark.usefixtures("small_blocks")
def test_direction_model_predicts_held_out_moves(spark):
    ticks = mean_reverting_ticks() + edge_case_ticks()
    training_labels = {}
    held_out = {}
    for rows in brute_force.group_ticks_by_symbol(ticks, positive=True).values():
        for prev_row, row, next_row in zip(rows[8:], rows[9:], rows[10:]):
            last_move = np.sign(row["price"] - prev_row["price"])
            next_move = next_row["price"] - row["price"]
            if next_move and next_row["timestamp"] < CUTOFF:
                training_labels.setdefault(last_move, []).append(next_move > 0)
            elif next_move and row["timestamp"] >= CUTOFF:
                held_out[row["seq"]] = last_move, next_move > 0

    def brier_score(rows: list[dict]) -> float:
        return statistics.fmean(
            (row["up_probability"] - row["went_up"]) ** 2 for row in rows
        )

    predictions = collect_rows(
        direction.pooled_direction_model(create_df(spark, ticks), TRAINING_CUTOFF)
    )
    assert {row["seq"]: row["went_up"] for row in predictions} == {
        seq: went_up for seq, (_, went_up) in held_out.items()
    }
    baseline = [
        row | {"up_probability": np.mean(training_labels[held_out[row["seq"]][0]])}
        for row in predictions
    ]
    assert (
        brier_score(predictions)
        <= brier_score(baseline) + 0.4 / len(predictions) ** 0.5
    )
    # The other symbols are random walks, on which no model can beat a Brier score of 0.25.
    assert brier_score([row for row in predictions if row["symbol"] == "A"]) < 0.22


def test_direction_features_are_independent_of_block_boundaries(spark, configured):
    ticks_df = create_df(spark, mean_reverting_ticks())
    with configured(BLOCK_ROWS_SETTING, 40):
        small_blocks_df = direction.build_direction_examples(ticks_df)
    assert_same_rows(small_blocks_df, direction.build_direction_examples(ticks_df))


def test_direction_model_has_no_lookahead_bias(spark):
    ticks = mean_reverting_ticks()
    truncated_df = direction.pooled_direction_model(
        create_df(spark, ticks[:1600]), TRAINING_CUTOFF
    )
    full_df = direction.pooled_direction_model(create_df(spark, ticks), TRAINING_CUTOFF)
    assert_same_rows(truncated_df, full_df.filter("seq < 1599"), rel=1e-6)


def test_direction_model_predicts_one_half_without_training_data(spark):
    actual_df = direction.pooled_direction_model(
        create_df(spark, mean_reverting_ticks()[1500:1550]), TRAINING_CUTOFF
    )
    assert {row.up_probability for row in actual_df.collect()} == {0.5}


def test_approx_return_quantiles_are_within_rank_tolerance(spark):
    ticks = TICKS + make_ticks(random_walk(60_000, seed=6), "LONG", 1000)
    returns = {
        symbol: sorted(values)
        for symbol, values in brute_force.log_returns_by_symbol(ticks).items()
        if values
    }
    actual = volatility_reports.approx_return_quantiles(
        create_df(spark, ticks)
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        product(returns, (0.01, 0.05, 0.5, 0.95, 0.99))
    )
    for symbol, probability, count, quantile in actual:
        min_rank = bisect_left(returns[symbol], quantile - 1e-12) + 1
        max_rank = bisect_right(returns[symbol], quantile + 1e-12)
        tolerance = 0.001 * count + 1
        assert count == len(returns[symbol]) and min_rank <= max_rank
        assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_approx_unique_timestamps_are_within_tolerance(spark):
    stored_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 997 = 0 THEN NULL WHEN id % 500 = 1 THEN concat('S', id % 7) ELSE 'HOT' END AS symbol",
        "if(id % 991 = 0, NULL, timestamp_micros(id DIV 3 + id DIV 80000 * 86400000000)) AS timestamp",
        "date_from_unix_date(CAST(id DIV 80000 AS INT)) AS day",
    )
    exact = (
        stored_df.dropna()
        .rollup("symbol", "day")
        .agg(F.count("*"), F.count_distinct("timestamp"))
    )
    exact = {row[:2]: row[2:] for row in exact.filter("symbol IS NOT NULL").collect()}
    estimates = {
        row[:2]: row[2:]
        for row in sketches.approx_unique_timestamps(stored_df).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, (row_count, distinct_count, duplicate_count) in estimates.items():
        assert (
            row_count == exact[key][0] == distinct_count + duplicate_count
            and 1 <= distinct_count <= row_count
        )
        assert distinct_count == pytest.approx(exact[key][1], rel=0.03)


def test_detects_hot_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    ticks_df = spark.range(400_400, numPartitions=7).selectExpr(
        """CASE WHEN id >= 400000 THEN NULL WHEN id < 4000 THEN 'EARLY' WHEN id % 4 = 0 THEN ''
                WHEN id % 120 = 1 THEN 'ALMOST' ELSE concat('S', id) END AS symbol"""
    )
    actual = sketches.approx_hot_symbols(ticks_df).collect()
    assert {row.symbol: row.estimated_ticks for row in actual} == pytest.approx(
        {"EARLY": 4000, "": 99_000}, abs=400
    )
    assert all(
        row.total_ticks == 400_000
        and row.estimated_share == row.estimated_ticks / 400_000
        for row in actual
    )


@pytest.mark.usefixtures("small_blocks")
def test_likelihood_ensemble_trains_booster_on_arima_innovations(spark):
    series = {
        "A": random_walk(130, seed=1),
        "FLAT": [2.0] * 11,
        "HUGE": [1.0] * 9 + [1e200],
    }
    ticks_df = create_df(
        spark,
        [
            row
            for n, symbol in enumerate(series)
            for row in make_ticks(series[symbol], symbol, 200 * n)
        ],
    )
    actual_df = enrich(ticks_df, ForecastModel(by_likelihood=True))
    arima_df = arima_likelihood_forecast(ticks_df).drop("arima_pred")
    assert_same_rows(
        actual_df.filter("forecast_status != 'warmup'").select(arima_df.columns),
        arima_df,
    )
    volatilities = {
        symbol: brute_force.rolling_volatility(prices)
        for symbol, prices in series.items()
    }
    for row in actual_df.collect():
        prices, coefficients = (
            brute_force.window(series[row.symbol], row.seq % 200),
            row[-7:-2],
        )
        if len(prices) < 10 or row.symbol == "HUGE":
            status, converged = (
                ("warmup", None) if len(prices) < 10 else ("fallback", False)
            )
            assert row[8:] == (row.close, 0, 0, row.seq, status, *[None] * 6, converged)
            continue
        targets = brute_force.innovations(prices, np.array(coefficients))
        correction = brute_force.staged_boosting_predictions(
            targets, brute_force.window(volatilities[row.symbol], row.seq % 200)
        )[-1]
        prediction = brute_force.linear_forecast(prices, np.array(coefficients))
        assert row[8:11] == pytest.approx(
            (prediction + correction, prediction, correction), rel=1e-8
        )
