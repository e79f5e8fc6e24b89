"""Walk-forward backtests of the forecast and its hyperparameters over an archive of raw ticks.

Each tick is forecast from its own rolling window and scored if the symbol's next price is positive.
Errors are relative to that price: (forecast - actual) / actual.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_finite
from tickloom.kernels import autoregression
from tickloom.operators.forecast import (
    fit_corrections,
    fit_residuals,
    split_for_ensemble,
    with_forecast,
)
from tickloom.operators.medians import medians
from tickloom.operators.rolling_fit import fit_rolling
from tickloom.operators.series import split_series
from tickloom.operators.ticks import filter_usable
from tickloom.operators.volatility import with_volatility
from tickloom.settings import DEFAULT_MODEL, ForecastModel
from tickloom.sources.scratch import materialize


def forecast_backtest(
    ticks: DataFrame, model: ForecastModel = DEFAULT_MODEL
) -> DataFrame:
    """Compare per-symbol errors of the last-price baseline, linear model and ensemble on the same ticks."""
    series = split_for_ensemble(filter_usable(ticks), model, after=1)
    rows = with_volatility(series, model.history).withColumn(
        "actual", series.next("price")
    )
    forecasts = with_forecast(series, rows, ["symbol", "seq", "price", "actual"], model)
    scored = forecasts.where((F.col("forecast_status") == "ok") & (F.col("actual") > 0))
    forecast_cols = {
        "last_price": "price",
        "arima": "arima_pred",
        "ensemble": "final_forecast",
    }
    errors = scored.select(
        "symbol",
        "seq",
        *[
            _relative_error(forecast).alias(name)
            for name, forecast in forecast_cols.items()
        ],
    )
    errors = materialize(errors, "errors").unpivot(
        ["symbol", "seq"], list(forecast_cols), "model", "error"
    )

    errors = errors.withColumn("size", F.abs("error"))
    keys = ["symbol", "model"]
    mean_errors = errors.groupBy(keys).agg(
        F.count("*").alias("scored"),
        F.avg("error").alias("mean_error"),
        F.avg("size").alias("mean_abs_error"),
    )
    median_errors = medians(errors, keys, "size").withColumnRenamed(
        "median", "median_abs_error"
    )
    return mean_errors.join(median_errors.hint("merge"), keys)


def history_length_sweep(
    ticks: DataFrame,
    lengths: Sequence[int] = (25, 50, 100, 200),
    model: ForecastModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the linear forecast error per symbol and window length, fitting all lengths in one pass."""

    def fit_all_lengths(sizes, prices):
        fits = [
            autoregression.fit_windows(
                prices[:, -n:], np.minimum(sizes, n), model.ar_order
            )
            for n in lengths
        ]
        return [np.column_stack([ar_fit.forecast for ar_fit in fits])]

    series = split_series(filter_usable(ticks), before=max(lengths) - 1, after=1)
    forecasts = fit_rolling(
        series,
        series.rows.withColumn("actual", series.next("price")),
        fit_all_lengths,
        inputs=["price"],
        outputs="forecasts array<double>",
        keep=["symbol", "price", "actual"],
        history=max(lengths),
        min_history=model.min_history,
    )
    last_price_error = F.avg(F.abs(_relative_error("price"))).alias("last_price_error")
    return _score_settings(
        forecasts,
        ["history_length"],
        [(length,) for length in lengths],
        last_price_error,
    )


def booster_tuning(
    ticks: DataFrame,
    depths: Sequence[int] = (1, 3),
    tree_counts: Sequence[int] = (5, 10, 20),
    model: ForecastModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the ensemble error per symbol, tree depth and tree count.

    Smaller tree counts use staged predictions from the largest model, so each depth is fitted once.
    """
    variants = [
        replace(model, tree_depth=depth, trees=max(tree_counts)) for depth in depths
    ]
    series = split_for_ensemble(filter_usable(ticks), model, after=1)
    rows = with_volatility(series, model.history).withColumn(
        "actual", series.next("price")
    )
    fitted = fit_corrections(
        fit_residuals(series, rows, ["symbol", "actual"], model),
        *variants,
        stages=tree_counts,
    )
    corrections = [
        F.col("corrections")[depth_idx][stage_idx]
        for depth_idx, stage_idx in np.ndindex(len(depths), len(tree_counts))
    ]
    predictions = F.array(
        *[F.col("arima_pred") + correction for correction in corrections]
    )
    forecasts = fitted.select("symbol", "actual", predictions.alias("forecasts"))
    return _score_settings(
        forecasts, ["max_depth", "trees"], list(product(depths, tree_counts))
    )


def ar_order_selection(
    ticks: DataFrame, max_order: int = 10, min_differences: int = 30
) -> DataFrame:
    """Compute noise variance and AIC per symbol and autoregressive order; ``chosen`` marks the lowest AIC.

    Spark aggregates each symbol's full history into sums of lagged products, from which all orders are fitted.
    """

    @F.pandas_udf("array<double>")
    def compute_noise_variance_ratios(product_sums: pd.Series) -> pd.Series:
        pacf = [
            coefficients[:, -1]
            for coefficients in autoregression.yule_walker(np.stack(product_sums))[1:]
        ]
        return pd.Series(
            list(
                (
                    1 - np.column_stack([np.zeros(len(product_sums)), *pacf]) ** 2
                ).cumprod(axis=1)
            )
        )

    series = split_series(filter_usable(ticks), before=max_order + 1)
    rows = series.rows.withColumn("move", F.col("price") - series.previous("price"))
    lagged_products = {
        f"product_{lag}": F.col("move") * series.previous("move", lag)
        for lag in range(max_order + 1)
    }
    product_sums = F.array(
        *[F.coalesce(F.sum(name), F.lit(0.0)) for name in lagged_products]
    )
    diff_count = F.col("differences")
    sum_of_squares = F.col("sums")[0]
    symbol_stats = (
        rows.withColumns(lagged_products)
        .where(series.own)
        .groupBy("symbol")
        .agg(F.count("move").alias("differences"), product_sums.alias("sums"))
        .where(
            (diff_count >= min_differences)
            & (sum_of_squares > 0)
            & is_finite(sum_of_squares)
        )
    )
    fits = symbol_stats.select(
        "*",
        F.posexplode(compute_noise_variance_ratios("sums")).alias("ar_order", "share"),
    )
    variance = (F.col("share") * (sum_of_squares / diff_count)).alias("noise_variance")
    aic = (diff_count * F.log(variance) + 2 * F.col("ar_order")).alias("aic")
    is_best = (
        F.row_number().over(Window.partitionBy("symbol").orderBy("aic", "ar_order"))
        == 1
    )  # Small window: one row per order
    return fits.select("symbol", "ar_order", "differences", variance, aic).withColumn(
        "chosen", is_best
    )


def _relative_error(forecast: str) -> Column:
    return (F.expr(forecast) - F.col("actual")) / F.col("actual")


def _score_settings(
    forecasts: DataFrame,
    param_names: Sequence[str],
    param_grid: Sequence[tuple],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute mean absolute error per symbol and setting, using only ticks with a forecast for every setting."""
    forecast_exprs = [f"forecasts[{index}]" for index in range(len(param_grid))]
    scored = forecasts.where(
        reduce(
            and_,
            [is_finite(F.expr(expr)) for expr in forecast_exprs],
            F.col("actual") > 0,
        )
    )
    mean_errors = F.array(
        *[F.avg(F.abs(_relative_error(expr))) for expr in forecast_exprs]
    )
    symbol_stats = scored.groupBy("symbol").agg(
        F.count("*").alias("scored"), mean_errors.alias("means"), *extra_aggs
    )
    param_cols = [
        F.get(F.lit(list(values)), "setting").alias(name)
        for name, values in zip(param_names, zip(*param_grid))
    ]
    scores = symbol_stats.select(
        "*", F.posexplode("means").alias("setting", "mean_abs_error")
    )
    return scores.select(
        "symbol", *param_cols, "scored", "mean_abs_error", *symbol_stats.columns[3:]
    )
