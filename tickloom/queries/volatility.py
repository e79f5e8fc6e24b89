"""Queries for log returns and volatility over the tick archive."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import numeric
from tickloom.operators import garch, regimes, volatility, volatility_reports
from tickloom.operators.ticks import filter_usable
from tickloom.queries.sql import EWMA_CTES, LOG_PRICE, TICKS_CTES, with_volatility
from tickloom.sources.datasets import load


def log_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log price of each distinct usable tick, or null if the price is not positive."""
    ticks = (
        filter_usable(load(spark, data_dir, "trade_ticks"))
        .select("seq", "symbol", "price")
        .distinct()
    )
    return ticks.withColumn("log_price", numeric.log_price("price"))


LOG_PRICE_SQL = (
    f"WITH {TICKS_CTES} SELECT seq, symbol, price, {LOG_PRICE} AS log_price FROM usable"
)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's log price and its log return since the symbol's previous tick."""
    return volatility.log_returns(load(spark, data_dir, "trade_ticks"))


LOG_RETURNS_SQL = f"""
WITH {TICKS_CTES}
SELECT seq, symbol, timestamp, price, {LOG_PRICE} AS log_price,
       log_price - lag({LOG_PRICE}) OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS log_return
FROM usable
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility at each tick over the symbol's last 100 prices."""
    return volatility.realized_volatility(load(spark, data_dir, "trade_ticks"))


REALIZED_VOLATILITY_SQL = f"""
WITH {TICKS_CTES}
SELECT seq, symbol, timestamp, price, window_size, volatility AS realized_volatility FROM ({with_volatility("usable")})
"""


def round_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks by symbol and rounded volatility. These values determine the trees' candidate splits."""
    counts = (
        realized_volatility(spark, data_dir)
        .groupBy("symbol", "realized_volatility")
        .count()
    )
    return counts.withColumnRenamed("count", "ticks")


ROUND_VOLATILITY_SQL = f"""
SELECT symbol, realized_volatility, count(*) AS ticks FROM ({REALIZED_VOLATILITY_SQL}) GROUP BY ALL
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aligned price and volatility histories used as forecast inputs at each tick."""
    return volatility.price_history(load(spark, data_dir, "trade_ticks"))


PRICE_HISTORY_SQL = f"""
WITH {TICKS_CTES}
SELECT seq, symbol, timestamp, list(price) OVER recent AS prices, list(volatility) OVER recent AS volatilities
FROM ({with_volatility("usable")}) WINDOW recent AS (PARTITION BY symbol ORDER BY timestamp, seq ROWS 99 PRECEDING)
"""


def volatility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time volatilities of the symbol's last 100 ticks at each tick."""
    return price_history(spark, data_dir).drop("prices")


VOLATILITY_HISTORY_SQL = f"SELECT * EXCLUDE (prices) FROM ({PRICE_HISTORY_SQL})"


def multi_window_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility at each tick over rolling windows of 20, 100 and 1,000 prices."""
    return volatility.multi_window_volatility(load(spark, data_dir, "trade_ticks"))


MULTI_WINDOW_VOLATILITY_SQL = f"""
WITH {TICKS_CTES}
SELECT seq, a.symbol, a.timestamp, a.volatility AS volatility_20, b.volatility AS volatility_100,
       c.volatility AS volatility_1000, a.volatility / nullif(c.volatility, 0) AS short_long_ratio
FROM ({with_volatility("usable", prices=20)}) a
JOIN ({with_volatility("usable")}) b USING (seq)
JOIN ({with_volatility("usable", prices=1000)}) c USING (seq)
"""


def time_window_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility over the trailing hour, so window duration does not depend on a symbol's tick rate."""
    return volatility.time_window_volatility(load(spark, data_dir, "trade_ticks"))


TIME_WINDOW_VOLATILITY_SQL = f"""
WITH {TICKS_CTES}
SELECT seq, symbol, timestamp, count(r) OVER w AS return_count, round(stddev_pop(r) OVER w, 6) AS hour_volatility
FROM tick_returns WINDOW w AS (PARTITION BY symbol ORDER BY timestamp RANGE INTERVAL 1 HOUR PRECEDING)
"""


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility, which downweights older returns instead of dropping them."""
    return volatility.ewma_volatility(load(spark, data_dir, "trade_ticks"))


EWMA_VOLATILITY_SQL = f"""
WITH RECURSIVE {TICKS_CTES}, {EWMA_CTES}
SELECT seq, symbol, timestamp, sqrt(v) AS ewma_volatility FROM smoothed
"""


def daily_volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most volatile symbols for each day."""
    return volatility_reports.daily_volatility_leaders(
        load(spark, data_dir, "trade_ticks")
    )


DAILY_VOLATILITY_LEADERS_SQL = f"""
WITH {TICKS_CTES},
moves AS (
    SELECT symbol, timestamp::DATE AS trade_date,
           ln(price / lag(price) OVER (PARTITION BY symbol, timestamp::DATE ORDER BY timestamp, seq)) AS r
    FROM priced
),
daily AS (
    SELECT trade_date, symbol, count(*) AS ticks, round(sqrt(sum(r * r)), 6) AS daily_volatility
    FROM moves GROUP BY ALL HAVING ticks >= 10
)
SELECT trade_date, row_number() OVER (PARTITION BY trade_date ORDER BY daily_volatility DESC, symbol)::INT AS place,
       symbol, ticks, daily_volatility
FROM daily QUALIFY place <= 10
"""


def volatility_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a symbol's volatility stayed above twice its median."""
    return volatility_reports.volatility_episodes(load(spark, data_dir, "trade_ticks"))


VOLATILITY_EPISODES_SQL = f"""
WITH {TICKS_CTES},
levels AS (
    SELECT *, quantile_disc(volatility, 0.5) OVER (PARTITION BY symbol) AS usual FROM ({with_volatility("usable")})
),
runs AS (
    SELECT *, count(*) FILTER (volatility IS NULL OR volatility <= 2 * usual)
                  OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS run
    FROM levels WHERE usual > 0
)
SELECT symbol, first(seq ORDER BY timestamp, seq) AS first_seq, min(timestamp) AS started_at,
       max(timestamp) AS ended_at, count(*) AS ticks, max(volatility) AS peak_volatility, usual AS usual_volatility
FROM runs WHERE volatility > 2 * usual GROUP BY symbol, usual, run
"""


def arrival_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volatility in arrival order, as the stream computes it, with volatility in event-time order."""
    return volatility_reports.arrival_order_drift(load(spark, data_dir, "trade_ticks"))


ARRIVAL_ORDER_DRIFT_SQL = f"""
WITH {TICKS_CTES},
ranks AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq)
              <> row_number() OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS moved
    FROM usable
)
SELECT a.symbol, count(*) AS ticks, count(*) FILTER (a.moved) AS moved_ticks,
       count(*) FILTER (a.volatility IS DISTINCT FROM b.volatility) AS changed_ticks,
       coalesce(max(abs(a.volatility - b.volatility)), 0) AS max_difference
FROM ({with_volatility("ranks")}) a JOIN ({with_volatility("usable", "seq")}) b USING (seq) GROUP BY a.symbol
"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail quantiles of each symbol's tick returns for risk limits and alert thresholds."""
    return volatility_reports.approx_return_quantiles(
        load(spark, data_dir, "trade_ticks")
    )


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each symbol's tick returns and forecast volatility one step ahead."""
    return garch.garch_volatility_fit(load(spark, data_dir, "trade_ticks"))


def volatility_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's trading hours with one of three market-wide volatility regimes."""
    return regimes.volatility_regimes(load(spark, data_dir, "trade_ticks"))
