"""Forecast accuracy metrics that compare the enriched table's forecasts with the next observed price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_finite, root_mean_square
from tickloom.functions.times import utc_date
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import ARRIVAL_ORDER, split_series, value_at_rank
from tickloom.operators.ticks import all_not_null
from tickloom.sources.scratch import materialize

_MAX_SQUARED_COSINE = 0.999999


def filter_scorable(enriched: DataFrame) -> DataFrame:
    """Keep rows usable for scoring: those with a symbol, a timestamp and a finite positive close."""
    return enriched.filter(
        all_not_null("symbol", "timestamp") & is_finite("close") & (F.col("close") > 0)
    )


def with_actual(enriched: DataFrame) -> DataFrame:
    """Deduplicate scorable rows and add the next close in ``seq`` order as ``actual``, dropping rows without one."""
    series = split_series(filter_scorable(enriched), ARRIVAL_ORDER, after=1)
    rows = series.rows.withColumn("actual", series.next("close"))
    return rows.filter(series.own & F.col("actual").isNotNull()).select(
        *enriched.columns, "actual"
    )


def score_forecasts(enriched: DataFrame) -> DataFrame:
    """Keep rows with an actual and a finite forecast, and add ``error`` and ``trade_date``."""
    scored = with_actual(enriched).filter(is_finite("final_forecast"))
    return scored.withColumns(
        {
            "error": F.col("final_forecast") - F.col("actual"),
            "trade_date": utc_date("timestamp"),
        }
    )


def forecast_accuracy(enriched: DataFrame) -> DataFrame:
    """Compute error metrics, the last-price baseline MAE and directional hit counts per symbol and day."""
    sign_product = F.signum(F.col("final_forecast") - F.col("close")) * F.signum(
        F.col("actual") - F.col("close")
    )
    return (
        score_forecasts(enriched)
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("scored"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mae"),
            root_mean_square(F.col("error")).alias("rmse"),
            F.avg(F.abs(F.col("close") - F.col("actual"))).alias("last_price_mae"),
            F.count_if(sign_product != 0).alias("direction_calls"),
            F.count_if(sign_product > 0).alias("direction_hits"),
        )
    )


def error_by_volatility(enriched: DataFrame) -> DataFrame:
    """Compute mean relative errors by exact decile of realized volatility, across all symbols."""
    has_volatility = is_finite("realized_volatility")
    errors = score_forecasts(enriched).select(
        "realized_volatility",
        "seq",
        (F.abs("error") / F.col("actual")).alias("forecast_error"),
        (F.abs(F.col("close") - F.col("actual")) / F.col("actual")).alias(
            "last_price_error"
        ),
    )
    errors = materialize(errors.filter(has_volatility), "errors")
    return (
        split_series(errors, ["realized_volatility", "seq"], keys=[], distinct=False)
        .ranked()
        .groupBy(F.expr("CAST(10 * (rank - 1) DIV rank_overall + 1 AS INT) AS decile"))
        .agg(
            F.count("*").alias("scored"),
            F.min("realized_volatility").alias("min_volatility"),
            F.max("realized_volatility").alias("max_volatility"),
            *[
                F.avg(name).alias(name)
                for name in ("forecast_error", "last_price_error")
            ],
        )
    )


def forecast_intervals(enriched: DataFrame, coverage_percent: int = 90) -> DataFrame:
    """Compute split-conformal prediction intervals, calibrated on each symbol's previous-day relative errors.

    A day with too few rows for the target coverage yields no interval; 90% coverage needs at least 9.
    """
    relative_error = (F.abs("error") / F.col("close")).alias("miss")
    errors = materialize(
        score_forecasts(enriched).select("symbol", "trade_date", "seq", relative_error),
        "misses",
    )
    quantile_rank = F.expr(f"({coverage_percent} * (rank_overall + 1) + 99) DIV 100")
    intervals = (
        split_series(errors, ["miss", "seq"], ["symbol", "trade_date"], distinct=False)
        .ranked()
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("calibration_rows"),
            value_at_rank("miss", quantile_rank).alias("half_width"),
        )
        .filter(F.col("half_width").isNotNull())
        .withColumn("trade_date", F.date_add("trade_date", 1))
    )
    return (
        join_lookup(errors, intervals, ["symbol", "trade_date"])
        .groupBy("symbol", "trade_date", "calibration_rows", "half_width")
        .agg(
            F.count("*").alias("scored"),
            F.count_if(F.col("miss") <= F.col("half_width")).alias("covered"),
        )
        .withColumn("coverage", F.col("covered") / F.col("scored"))
    )


def ensemble_weights(enriched: DataFrame, min_examples: int = 10) -> DataFrame:
    """Fit per-symbol least-squares weights for the ARIMA-predicted price change and the residual correction.

    All terms are relative to the close. A single aggregation builds the normal equations. The weights
    are null if the two predictors are collinear or one is always 0.
    """
    close = F.col("close")
    is_modelled = (F.col("arima_pred") != 0) | (F.col("xgboost_resid") != 0)
    examples = with_actual(enriched).filter(
        is_finite("arima_pred") & is_finite("xgboost_resid") & is_modelled
    )
    a = (F.col("arima_pred") - close) / close
    r = F.col("xgboost_resid") / close
    y = (F.col("actual") - close) / close
    products = {"aa": a * a, "ar": a * r, "rr": r * r, "ay": a * y, "ry": r * y}
    means = examples.groupBy("symbol").agg(
        F.count("*").alias("examples"),
        root_mean_square(y).alias("target_rms"),
        root_mean_square(y - a - r).alias("plain_rmse"),
        *[F.avg(product).alias(name) for name, product in products.items()],
    )

    aa, ar, rr, ay, ry, target_rms = map(F.col, [*products, "target_rms"])
    normalized_determinant = F.when((aa > 0) & (rr > 0), 1 - (ar / aa) * (ar / rr))
    is_solvable = normalized_determinant >= 1 - _MAX_SQUARED_COSINE
    fits = means.filter(F.col("examples") >= min_examples).withColumns(
        {
            "arima_weight": F.when(
                is_solvable, (ay - ar / rr * ry) / aa / normalized_determinant
            ),
            "resid_weight": F.when(
                is_solvable, (ry - ar / aa * ay) / rr / normalized_determinant
            ),
        }
    )
    scale = F.when(target_rms > 0, target_rms).otherwise(1.0)
    r_squared = F.col("arima_weight") / scale * (ay / scale) + F.col(
        "resid_weight"
    ) / scale * (ry / scale)
    fitted_rmse = F.when(
        is_solvable, target_rms * F.sqrt(F.greatest(1 - r_squared, F.lit(0.0)))
    ).alias("fitted_rmse")
    return fits.select(
        "symbol", "examples", "arima_weight", "resid_weight", fitted_rmse, "plain_rmse"
    )
