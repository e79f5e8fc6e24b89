"""Next-price forecasts and their model components, computed over the tick archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import direction, forecast
from tickloom.plans.storage import backfill_enriched
from tickloom.queries.sql import TICKS_CTES, with_linear_forecast
from tickloom.settings import ForecastModel
from tickloom.sources.datasets import load
from tickloom.sources.tables import create_scratch_table

TRAINING_CUTOFF = datetime(2026, 3, 6, tzinfo=UTC)


def enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full enriched table from the tick archive and return its contents."""
    enriched_table = create_scratch_table(spark, "enriched")
    backfill_enriched(
        load(spark, data_dir, "trade_ticks"),
        enriched_table,
        create_scratch_table(spark, "rejects"),
    )
    return enriched_table.read()


def likelihood_ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill with a maximum-likelihood linear model and boosted trees trained on its residuals."""
    enriched_table = create_scratch_table(spark, "enriched")
    model = ForecastModel(by_likelihood=True)
    backfill_enriched(
        load(spark, data_dir, "trade_ticks"),
        enriched_table,
        create_scratch_table(spark, "rejects"),
        model,
    )
    return enriched_table.read()


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's forecast as the linear forecast plus the boosted residual correction."""
    return forecast.ensemble_forecast(load(spark, data_dir, "trade_ticks"))


def debiased_ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ensemble without the first residual, which is as large as the price and biases the forecast upward."""
    return forecast.ensemble_forecast(
        load(spark, data_dir, "trade_ticks"), ForecastModel(drop_first_residual=True)
    )


def forecast_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's warm-up ticks (the first nine), which use the current price as the forecast."""
    return forecast.warmup_ticks(load(spark, data_dir, "trade_ticks"))


FORECAST_WARMUP_SQL = f"""
WITH {TICKS_CTES}
SELECT seq, symbol, timestamp, row_number() OVER (PARTITION BY symbol ORDER BY timestamp, seq)::INT AS window_size,
       price AS final_forecast, 0::DOUBLE AS arima_pred, 0::DOUBLE AS xgboost_resid
FROM usable QUALIFY window_size < 10
"""


def forecast_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks where the model fit fails and the forecast falls back to the current price."""
    return forecast.fallback_ticks(load(spark, data_dir, "trade_ticks"))


FORECAST_FALLBACK_SQL = f"""
WITH {TICKS_CTES}
SELECT seq, symbol, timestamp, least(tick_no, 100)::INT AS window_size,
       price AS final_forecast, 0::DOUBLE AS arima_pred, 0::DOUBLE AS xgboost_resid
FROM ({with_linear_forecast("usable")}) fits WHERE tick_no >= 10 AND fits.arima_pred IS NULL
"""


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit ARIMA(5,1,0) on each tick's rolling price window and forecast the next price."""
    return forecast.arima_forecast(load(spark, data_dir, "trade_ticks"))


ARIMA_FORECAST_SQL = f"""
WITH {TICKS_CTES}
SELECT seq, symbol, ar1, ar2, ar3, ar4, ar5, arima_pred FROM ({with_linear_forecast("usable")}) WHERE tick_no >= 10
"""


def arima_likelihood_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast at each tick with ARIMA(5,1,0) fitted by maximum likelihood instead of in closed form."""
    return forecast.arima_likelihood_forecast(load(spark, data_dir, "trade_ticks"))


def arima_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-sample residuals of each tick's linear fit, used to train the boosted trees."""
    return forecast.arima_residuals(load(spark, data_dir, "trade_ticks"))


def residual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set and scoring row for each symbol's latest forecast."""
    return forecast.residual_features(load(spark, data_dir, "trade_ticks"))


def boosted_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tick's residual correction with 20 boosted trees trained on the linear model's residuals."""
    return forecast.boosted_residual(load(spark, data_dir, "trade_ticks"))


def multi_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's price for the next ten ticks using its latest linear model."""
    return forecast.multi_step_forecast(load(spark, data_dir, "trade_ticks"))


MULTI_STEP_FORECAST_SQL = f"""
WITH RECURSIVE {TICKS_CTES},
models AS MATERIALIZED (
    FROM ({with_linear_forecast("usable")})
    QUALIFY tick_no = max(tick_no) OVER (PARTITION BY symbol) AND tick_no >= 10 AND arima_pred IS NOT NULL
),
paths AS (
    SELECT symbol, 0 AS step, price AS forecast, [d0, d1, d2, d3, d4] AS moves FROM models
    UNION ALL
    SELECT symbol, step + 1, forecast + change, [change] || moves[:4]
    FROM (SELECT *, list_dot_product([ar1, ar2, ar3, ar4, ar5], moves) AS change FROM paths JOIN models USING (symbol))
    WHERE step < 10
)
SELECT symbol, step, seq AS last_seq, price AS last_price, forecast FROM paths JOIN models USING (symbol) WHERE step > 0
"""


def bar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility and the ensemble forecast on five-minute bar closes instead of individual ticks."""
    return forecast.bar_forecast(load(spark, data_dir, "trade_ticks"))


def pooled_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next move is up, using one model trained on all symbols before the cutoff."""
    return direction.pooled_direction_model(
        load(spark, data_dir, "trade_ticks"), TRAINING_CUTOFF
    )
