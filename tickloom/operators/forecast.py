"""Next-price forecasts, refitted at every tick on that tick's trailing window.

The linear component is an autoregression on price differences, fitted by Yule-Walker or by maximum likelihood.
Boosted trees learn its in-sample residuals from position and volatility, and their prediction corrects it.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.numeric import is_finite
from tickloom.functions.trees import pack_rows, stretch_corrections
from tickloom.kernels import autoregression, likelihood
from tickloom.kernels.autoregression import LinearFit
from tickloom.operators.bars import interval_closes
from tickloom.operators.rolling_fit import FIT_BATCH_SIZE, fit_rolling
from tickloom.operators.series import TRADE_ORDER, Series, get_latest_rows, split_series
from tickloom.operators.ticks import filter_usable, with_tick_ohlc
from tickloom.operators.volatility import with_volatility
from tickloom.settings import DEFAULT_MODEL, ForecastModel
from tickloom.sources.scratch import materialize

FORECAST_COLUMNS = ("final_forecast", "arima_pred", "xgboost_resid", "forecast_status")

_SEARCH_BATCH_SIZE = 10_000  # a likelihood search runs as long as its slowest window; large batches amortize that


def split_for_ensemble(
    ticks: DataFrame,
    model: ForecastModel,
    order: Sequence[str] = TRADE_ORDER,
    after: int = 0,
    distinct: bool = True,
) -> Series:
    """Partition usable ticks with the lookback the ensemble needs, sizing tasks for its compute cost."""
    return split_series(
        ticks, order, before=model.reach, after=after, distinct=distinct, costly=True
    )


def fit_linear(
    sizes: np.ndarray, prices: np.ndarray, model: ForecastModel
) -> tuple[LinearFit, list[np.ndarray]]:
    """Return each window's linear fit and the values of the model's ``diagnostic_fields``."""
    linear_fit = autoregression.fit_windows(prices, sizes, model.ar_order)
    if not model.by_likelihood:
        return linear_fit, []
    linear_fit, log_likelihood, converged = likelihood.refit(prices, sizes, linear_fit)
    return linear_fit, [*linear_fit.coefficients[-1].T, log_likelihood, converged]


def diagnostic_fields(model: ForecastModel) -> list[str]:
    """Return the DDL fields for the diagnostics of a maximum likelihood fit; empty for the closed-form fit."""
    fields = [*_coefficient_fields(model), "log_likelihood double", "converged boolean"]
    return fields if model.by_likelihood else []


def fit_residuals(
    series: Series, rows: DataFrame, keep: Sequence[str], model: ForecastModel
) -> DataFrame:
    """Return ``arima_pred``, ``residual_terms`` and any diagnostics in chunks. Requires the volatility column."""

    def fit(sizes, prices, _):
        linear_fit, diagnostics = fit_linear(sizes, prices, model)
        terms = autoregression.residual_terms(prices, sizes, linear_fit)
        return (
            linear_fit.forecast,
            pack_rows(terms, np.isfinite(linear_fit.forecast)),
            *diagnostics,
        )

    outputs = ", ".join(
        ["arima_pred double", "residual_terms binary", *diagnostic_fields(model)]
    )
    return _fit(
        series,
        rows,
        fit,
        outputs,
        keep,
        model,
        "realized_volatility",
        in_stretches=True,
    )


def fit_corrections(
    residuals: DataFrame, *models: ForecastModel, stages: Sequence[int] = ()
) -> DataFrame:
    """Explode the chunks from ``fit_residuals`` into rows and add ``corrections``, indexed by model and stage.

    A stage is a number of trees and defaults to the model's tree count. A model's array is null where the linear
    fit failed.
    """
    window_cols = [
        F.col(name)
        for name in (
            "values",
            "rows.window_end",
            "rows.window_size",
            "rows.residual_terms",
        )
    ]
    fit = partial(stretch_corrections, residuals.sparkSession, *window_cols)
    fits = [
        fit(int(model.drop_first_residual), stages or [model.trees], model.tree_depth)
        for model in models
    ]
    fit_names = [f"fit_{index}" for index in range(len(fits))]
    # As a plain column, each fit expression would be duplicated into every filter on its result.
    rows = residuals.select(
        F.inline(F.arrays_zip("rows", *fits)).alias("row", *fit_names)
    )
    return rows.select("row.*", F.array(*fit_names).alias("corrections")).drop(
        "window_end", "residual_terms"
    )


def fit_ensemble(
    series: Series, rows: DataFrame, keep: Sequence[str], model: ForecastModel
) -> DataFrame:
    """Compute ``arima_pred``, ``xgboost_resid`` and any diagnostics for rows with volatility; null without a fit."""
    fitted = fit_corrections(fit_residuals(series, rows, keep, model), model)
    raw_correction = F.col("corrections")[0][0]
    correction = F.when(is_finite(raw_correction), raw_correction).alias(
        "xgboost_resid"
    )
    return fitted.select(
        *keep, "window_size", "arima_pred", correction, *_diagnostic_names(model)
    )


def with_forecast(
    series: Series, rows: DataFrame, keep: Sequence[str], model: ForecastModel
) -> DataFrame:
    """Return the ``keep`` columns and ``FORECAST_COLUMNS`` of non-overlap rows. Requires the volatility column.

    If a window is too short ("warmup") or its fit fails ("fallback"), the forecast is its last price
    and both components are 0.
    """
    fitted = fit_ensemble(series, rows, list(dict.fromkeys([*keep, "price"])), model)
    is_ok = F.col("xgboost_resid").isNotNull()
    status = (
        F.when(is_ok, "ok")
        .when(F.col("window_size") < model.min_history, "warmup")
        .otherwise("fallback")
    )
    return fitted.select(
        *keep,
        F.coalesce(F.col("arima_pred") + F.col("xgboost_resid"), "price").alias(
            "final_forecast"
        ),
        F.when(is_ok, F.col("arima_pred")).otherwise(0.0).alias("arima_pred"),
        F.coalesce("xgboost_resid", F.lit(0.0)).alias("xgboost_resid"),
        status.alias("forecast_status"),
        *_diagnostic_names(model),
    )


def enrich_series(
    series: Series, model: ForecastModel, extra: Sequence[str] = ()
) -> DataFrame:
    """Return the non-overlap rows with the enriched table's columns, followed by the ``extra`` columns."""
    keep = [
        "seq",
        *extra,
        "symbol",
        "price",
        "volume",
        "timestamp",
        "realized_volatility",
    ]
    rows = with_tick_ohlc(
        with_forecast(
            series, with_volatility(series, model.history, numbered=True), keep, model
        )
    )
    value_cols = schemas.names(schemas.ENRICHED_VALUES_SCHEMA)
    return rows.select(
        *value_cols, "seq", "forecast_status", *_diagnostic_names(model), *extra
    )


def enrich(ticks: DataFrame, model: ForecastModel = DEFAULT_MODEL) -> DataFrame:
    """Build the enriched table from an archive: OHLC fields, volatility and forecast per distinct usable tick."""
    return enrich_series(split_for_ensemble(filter_usable(ticks), model), model)


def ensemble_forecast(
    ticks: DataFrame, model: ForecastModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the forecast and its two components for each distinct usable tick."""
    return enrich(ticks, model).select(
        "seq", "symbol", "timestamp", F.col("close").alias("price"), *FORECAST_COLUMNS
    )


def bar_forecast(
    ticks: DataFrame, seconds: int = 300, model: ForecastModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute volatility and forecasts over each symbol's bar closes. Intervals without ticks are skipped."""
    closes = interval_closes(ticks, seconds).select(
        "symbol", "bar_start", F.col("close").alias("price")
    )
    series = split_for_ensemble(
        materialize(closes, "closes"), model, ["bar_start"], distinct=False
    )
    keep = ["symbol", "bar_start", "price", "realized_volatility"]
    forecasts = with_forecast(
        series, with_volatility(series, model.history, numbered=True), keep, model
    )
    return forecasts.withColumnRenamed("price", "close")


def boosted_residual(
    ticks: DataFrame, model: ForecastModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the boosted-tree correction for every tick after the warm-up; null where the fit fails."""
    series = split_for_ensemble(filter_usable(ticks), model)
    fitted = fit_ensemble(
        series,
        with_volatility(series, model.history, numbered=True),
        ["seq", "symbol"],
        model,
    )
    return fitted.filter(F.col("window_size") >= model.min_history).select(
        "seq", "symbol", "xgboost_resid"
    )


def warmup_ticks(ticks: DataFrame, model: ForecastModel = DEFAULT_MODEL) -> DataFrame:
    """Return the ticks whose window is too short to fit a model, using their price as the forecast."""
    series = split_series(filter_usable(ticks), before=model.min_history - 1)
    rows = series.rows.withColumn("window_size", series.depth(model.min_history))
    return _select_naive_forecast(
        rows.filter(series.own & (F.col("window_size") < model.min_history))
    )


def fallback_ticks(ticks: DataFrame, model: ForecastModel = DEFAULT_MODEL) -> DataFrame:
    """Return the ticks after the warm-up whose linear fit fails, using their price as the forecast."""

    def fit(sizes, prices):
        return [autoregression.fit_windows(prices, sizes, model.ar_order).forecast]

    fitted = _fit_every_tick(
        ticks, fit, "linear double", model, keep=["seq", "symbol", "timestamp", "price"]
    )
    return _select_naive_forecast(fitted.filter(F.col("linear").isNull()))


def arima_forecast(ticks: DataFrame, model: ForecastModel = DEFAULT_MODEL) -> DataFrame:
    """Return the coefficients and linear forecast for every tick after the warm-up; null where the fit fails."""

    def fit(sizes, prices):
        linear_fit = autoregression.fit_windows(prices, sizes, model.ar_order)
        return (
            *_mask_failed_fits(linear_fit, linear_fit.coefficients[-1]).T,
            linear_fit.forecast,
        )

    outputs = ", ".join([*_coefficient_fields(model), "arima_pred double"])
    return _fit_every_tick(ticks, fit, outputs, model).drop("window_size")


def arima_likelihood_forecast(
    ticks: DataFrame, model: ForecastModel = DEFAULT_MODEL
) -> DataFrame:
    """Like ``arima_forecast``, but fitted by exact maximum likelihood instead of the closed form."""
    model = replace(model, by_likelihood=True)

    def fit(sizes, prices):
        linear_fit, diagnostics = fit_linear(sizes, prices, model)
        return *diagnostics, linear_fit.forecast

    outputs = ", ".join([*diagnostic_fields(model), "arima_pred double"])
    return _fit_every_tick(ticks, fit, outputs, model, costly=True).drop("window_size")


def arima_residuals(
    ticks: DataFrame, model: ForecastModel = DEFAULT_MODEL
) -> DataFrame:
    """Summarize the in-sample residuals of each tick's linear fit. The means exclude the first residual."""

    def fit(sizes, prices):
        linear_fit = autoregression.fit_windows(prices, sizes, model.ar_order)
        errors = _mask_failed_fits(
            linear_fit, autoregression.residuals(prices, sizes, linear_fit)
        )
        first_index = np.arange(len(sizes)), model.history - sizes
        first_error = errors[first_index]
        errors[first_index] = 0
        return (
            first_error,
            errors[:, -1],
            errors.sum(axis=1) / (sizes - 1),
            np.abs(errors).sum(axis=1) / (sizes - 1),
        )

    outputs = "first_residual double, last_residual double, mean_residual double, mean_abs_residual double"
    return _fit_every_tick(ticks, fit, outputs, model)


def residual_features(
    ticks: DataFrame, model: ForecastModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the boosted trees' training rows and scoring row for each symbol's latest forecast."""

    def fit(sizes, prices, volatilities):
        linear_fit = autoregression.fit_windows(prices, sizes, model.ar_order)
        return volatilities, _mask_failed_fits(
            linear_fit, autoregression.residuals(prices, sizes, linear_fit)
        )

    series = get_latest_rows(filter_usable(ticks), model.reach + 1)
    rows = with_volatility(series, model.history)
    outputs = "volatilities array<double>, residuals array<double>"
    windows = _fit(
        series,
        rows,
        fit,
        outputs,
        ["symbol"],
        model,
        "realized_volatility",
        only=_is_latest(series),
    )
    size = F.col("window_size")
    position = F.col("position")
    array_index = model.history - size + position
    return (
        windows.filter(F.col("residuals").isNotNull())
        .withColumn("position", F.explode(F.sequence(F.lit(0), size)))
        .select(
            "symbol",
            "position",
            F.when(position < size, "train").otherwise("score").alias("role"),
            F.get("volatilities", F.least(array_index, F.lit(model.history - 1))).alias(
                "volatility"
            ),
            F.get("residuals", array_index).alias("residual"),
        )
    )


def multi_step_forecast(
    ticks: DataFrame, steps: int = 10, model: ForecastModel = DEFAULT_MODEL
) -> DataFrame:
    """Recursively forecast each symbol's price up to ``steps`` ticks ahead with its latest linear model."""

    def fit(sizes, prices):
        linear_fit = autoregression.fit_windows(prices, sizes, model.ar_order)
        coefficients = _mask_failed_fits(linear_fit, linear_fit.coefficients[-1])
        diffs = linear_fit.differences
        for _ in range(steps):
            diffs = np.column_stack(
                [diffs, autoregression.predict_next_difference(diffs, coefficients)]
            )
        return [prices[:, -1:] + diffs[:, -steps:].cumsum(axis=1)]

    series = get_latest_rows(filter_usable(ticks), model.history)
    keep = ["symbol", "seq", "price"]
    paths = _fit(
        series,
        series.rows,
        fit,
        "path array<double>",
        keep,
        model,
        only=_is_latest(series),
    )
    return (
        paths.filter(F.get("path", 0).isNotNull())
        .select(*keep, F.posexplode("path").alias("index", "forecast"))
        .selectExpr(
            "symbol",
            "index + 1 AS step",
            "seq AS last_seq",
            "price AS last_price",
            "forecast",
        )
    )


def _fit(
    series: Series,
    rows: DataFrame,
    fit: Callable,
    outputs: str,
    keep: Sequence[str],
    model: ForecastModel,
    *features: str,
    **options,
) -> DataFrame:
    batch_size = _SEARCH_BATCH_SIZE if model.by_likelihood else FIT_BATCH_SIZE
    sizes = {
        "history": model.history,
        "min_history": model.min_history,
        "rows_at_once": batch_size,
    }
    return fit_rolling(
        series,
        rows,
        fit,
        inputs=["price", *features],
        outputs=outputs,
        keep=keep,
        **sizes,
        **options,
    )


def _fit_every_tick(
    ticks: DataFrame,
    fit: Callable,
    outputs: str,
    model: ForecastModel,
    keep: Sequence[str] = ("seq", "symbol"),
    costly: bool = False,
) -> DataFrame:
    series = split_series(filter_usable(ticks), before=model.history - 1, costly=costly)
    return _fit(series, series.rows, fit, outputs, keep, model).filter(
        F.col("window_size") >= model.min_history
    )


def _is_latest(series: Series) -> Column:
    return series.next("seq").isNull()


def _mask_failed_fits(linear_fit: LinearFit, matrix: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(linear_fit.forecast)[:, None], np.nan, matrix)


def _coefficient_fields(model: ForecastModel) -> list[str]:
    return [f"ar{lag} double" for lag in range(1, model.ar_order + 1)]


def _diagnostic_names(model: ForecastModel) -> list[str]:
    return [field.split()[0] for field in diagnostic_fields(model)]


def _select_naive_forecast(rows: DataFrame) -> DataFrame:
    forecast_exprs = [
        "price AS final_forecast",
        "0d AS arima_pred",
        "0d AS xgboost_resid",
    ]
    return rows.selectExpr("seq", "symbol", "timestamp", "window_size", *forecast_exprs)
