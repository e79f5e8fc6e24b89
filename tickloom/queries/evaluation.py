"""Forecast evaluation queries: backtests on the tick archive and accuracy metrics for stored forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import backtests, risk, scoring
from tickloom.queries.sql import (
    EWMA_CTES,
    STORED_CTES,
    TICKS_CTES,
    with_coefficients,
    with_linear_forecast,
    with_volatility,
)
from tickloom.sources.datasets import load


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model and the ensemble against a naive last-price baseline."""
    return backtests.forecast_backtest(load(spark, data_dir, "trade_ticks"))


def booster_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosters with fewer or shallower trees against the default of 20 trees of depth 3."""
    return backtests.booster_tuning(load(spark, data_dir, "trade_ticks"))


def history_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four lookback window lengths to evaluate the default of 100 ticks."""
    return backtests.history_length_sweep(load(spark, data_dir, "trade_ticks"))


_FORECASTS_BY_LENGTH = " UNION ALL ".join(
    f"SELECT {length} AS history_length, seq, symbol, price, actual, tick_no, arima_pred "
    f"FROM ({with_linear_forecast('followed', length)})"
    for length in (25, 50, 100, 200)
)
HISTORY_LENGTH_SWEEP_SQL = f"""
WITH {TICKS_CTES},
followed AS (SELECT *, lead(price) OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS actual FROM usable),
judged AS (
    FROM ({_FORECASTS_BY_LENGTH}) WHERE tick_no >= 10 AND actual > 0
    QUALIFY count(arima_pred) OVER (PARTITION BY seq) = 4
)
SELECT symbol, history_length, count(*) AS scored, avg(abs(arima_pred - actual) / actual) AS mean_abs_error,
       avg(abs(price - actual) / actual) AS last_price_error
FROM judged GROUP BY ALL
"""


def ar_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's autoregressive order by AIC over its full history, to validate the fixed order of 5."""
    return backtests.ar_order_selection(load(spark, data_dir, "trade_ticks"))


_NOISE_BY_ORDER = ", ".join(
    "c0" + "".join(f" - f{m}_{j} * c{j}" for j in range(1, m + 1)) for m in range(11)
)
AR_ORDER_SELECTION_SQL = f"""
WITH {TICKS_CTES},
moves AS (SELECT *, price - lag(price) OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS d FROM usable),
products AS (
    SELECT symbol, d, {", ".join(f"d * lag(d, {k}) OVER w AS p{k}" for k in range(11))}
    FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY timestamp, seq)
),
sums AS (
    SELECT symbol, count(d) AS n, {", ".join(f"sum(p{k}) AS c{k}" for k in range(11))}
    FROM products GROUP BY symbol HAVING n >= 30 AND c0 > 0 AND isfinite(c0)
),
fits AS (
    SELECT symbol, unnest(range(11))::INT AS ar_order, n AS differences,
           unnest([{_NOISE_BY_ORDER}]) / n AS noise_variance
    FROM ({with_coefficients("SELECT * FROM sums", 10)})
)
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY aic, ar_order) = 1 AS chosen
FROM (SELECT *, differences * ln(noise_variance) + 2 * ar_order AS aic FROM fits)
"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stored forecasts against the next observed price, per symbol and day."""
    return scoring.forecast_accuracy(load(spark, data_dir, "stored_ticks"))


FORECAST_ACCURACY_SQL = f"""
WITH {STORED_CTES}
SELECT symbol, trade_date, count(*) AS scored, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(abs(close - actual)) AS last_price_mae,
       count(*) FILTER (final_forecast <> close AND actual <> close) AS direction_calls,
       count(*) FILTER (least(final_forecast, actual) > close OR greatest(final_forecast, actual) < close)
           AS direction_hits
FROM scored GROUP BY ALL
"""


def forecast_error_by_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored forecast errors by volatility decile across all symbols."""
    return scoring.error_by_volatility(load(spark, data_dir, "stored_ticks"))


FORECAST_ERROR_BY_VOLATILITY_SQL = f"""
WITH {STORED_CTES},
deciles AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY realized_volatility, seq) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM scored WHERE isfinite(realized_volatility)
)
SELECT decile, count(*) AS scored, min(realized_volatility) AS min_volatility,
       max(realized_volatility) AS max_volatility, avg(abs(error) / actual) AS forecast_error,
       avg(abs(close - actual) / actual) AS last_price_error
FROM deciles GROUP BY decile
"""


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate 90% prediction intervals for stored forecasts on the previous day and report their coverage."""
    return scoring.forecast_intervals(load(spark, data_dir, "stored_ticks"))


FORECAST_INTERVALS_SQL = f"""
WITH {STORED_CTES},
misses AS (SELECT symbol, trade_date, abs(error) / close AS miss FROM scored),
bands AS (
    SELECT symbol, trade_date + 1 AS trade_date, count(*) AS calibration_rows,
           list(miss ORDER BY miss)[ceil(9 * (count(*) + 1) / 10)::INT] AS half_width
    FROM misses GROUP BY 1, 2 HAVING count(*) >= 9
)
SELECT symbol, trade_date, calibration_rows, half_width, count(*) AS scored,
       count(*) FILTER (miss <= half_width) AS covered, covered / count(*) AS coverage
FROM misses JOIN bands USING (symbol, trade_date) GROUP BY 1, 2, 3, 4
"""


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-symbol least-squares weights for the stored linear forecast and its residual correction."""
    return scoring.ensemble_weights(load(spark, data_dir, "stored_ticks"))


ENSEMBLE_WEIGHTS_SQL = f"""
WITH {STORED_CTES},
samples AS (
    SELECT symbol, (arima_pred - close) / close AS a, xgboost_resid / close AS r, (actual - close) / close AS y
    FROM followed WHERE isfinite(arima_pred) AND isfinite(xgboost_resid) AND (arima_pred <> 0 OR xgboost_resid <> 0)
),
weights AS (
    SELECT symbol, sum(a * a) AS aa, sum(a * r) AS ar, sum(r * r) AS rr,
           CASE WHEN aa > 0 AND rr > 0 AND ar * ar <= 0.999999 * aa * rr THEN aa * rr - ar * ar END AS determinant,
           (rr * sum(a * y) - ar * sum(r * y)) / determinant AS arima_weight,
           (aa * sum(r * y) - ar * sum(a * y)) / determinant AS resid_weight
    FROM samples GROUP BY symbol HAVING count(*) >= 10
)
SELECT symbol, count(*) AS examples, arima_weight, resid_weight,
       sqrt(avg((y - arima_weight * a - resid_weight * r) ** 2)) AS fitted_rmse,
       sqrt(avg((y - a - r) ** 2)) AS plain_rmse
FROM samples JOIN weights USING (symbol) GROUP BY symbol, arima_weight, resid_weight
"""


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rolling volatility as a risk measure by counting 99% value-at-risk breaches under three models."""
    return risk.value_at_risk_backtest(load(spark, data_dir, "trade_ticks"))


VALUE_AT_RISK_BACKTEST_SQL = f"""
WITH RECURSIVE {TICKS_CTES}, {EWMA_CTES},
losses AS (
    SELECT t.symbol, n, v, volatility, ln(price / lead(price) OVER (PARTITION BY t.symbol ORDER BY n)) AS loss
    FROM ({with_volatility("priced")}) t JOIN smoothed USING (seq)
),
limits AS (
    SELECT symbol, n, loss, 2.326348 * volatility AS realized, 2.326348 * sqrt(v) AS ewma,
           max(loss) OVER (PARTITION BY symbol ORDER BY n ROWS BETWEEN 99 PRECEDING AND 1 PRECEDING) AS historical
    FROM losses QUALIFY n >= 100 AND loss IS NOT NULL
),
judged AS (
    SELECT *, loss - bound > 1e-12 AS breach, lag(breach) OVER (PARTITION BY symbol, model ORDER BY n) AS after_breach
    FROM limits UNPIVOT (bound FOR model IN (realized, ewma, historical))
)
SELECT symbol, model, count(*) AS scored, count(*) FILTER (breach) AS breaches,
       count(*) FILTER (breach AND after_breach) AS repeat_breaches, breaches / scored AS breach_rate,
       avg(bound) AS mean_limit
FROM judged GROUP BY symbol, model
"""


def forecast_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a trading strategy on the stored forecasts and report its return and break-even cost per trade."""
    return risk.forecast_trading_backtest(load(spark, data_dir, "stored_ticks"))


FORECAST_TRADING_BACKTEST_SQL = f"""
WITH {STORED_CTES},
positions AS (
    SELECT symbol, seq, coalesce(ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY seq)), 0) AS move,
           if(isfinite(final_forecast), sign(final_forecast - close), 0) AS side
    FROM stored_once WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(close) AND close > 0
),
holdings AS (SELECT *, lag(side, 1, 0) OVER (PARTITION BY symbol ORDER BY seq) AS held FROM positions),
equities AS (SELECT *, sum(held * move) OVER (PARTITION BY symbol ORDER BY seq) AS equity FROM holdings),
peaks AS (SELECT *, max(equity) OVER (PARTITION BY symbol ORDER BY seq) AS peak FROM equities)
SELECT symbol, count(*) AS ticks, arg_max(equity, seq) AS strategy_return, sum(move) AS hold_return,
       max(peak - equity) AS max_drawdown, sum(abs(side - held))::BIGINT AS turnover,
       strategy_return / nullif(turnover, 0) AS break_even_cost
FROM peaks GROUP BY symbol
"""
