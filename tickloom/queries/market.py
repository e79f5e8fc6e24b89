"""Price bar aggregations and benchmark comparisons against the mart symbol."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, benchmark
from tickloom.queries.sql import TICKS_CTES
from tickloom.settings import MART_SYMBOL
from tickloom.sources.datasets import load


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into OHLCV bars at four resolutions, from one minute to one day."""
    return bars.ohlcv_bars(load(spark, data_dir, "trade_ticks"))


OHLCV_BARS_SQL = f"""
WITH {TICKS_CTES}
SELECT symbol, bar_minutes, time_bucket(to_minutes(bar_minutes), timestamp) AS bar_start,
       first(price ORDER BY timestamp, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, seq) AS close, sum(volume) AS volume, count(*) AS trades,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) END AS vwap
FROM (SELECT *, unnest([1, 5, 60, 1440]) AS bar_minutes FROM priced WHERE isfinite(volume)) GROUP BY 1, 2, 3
"""


def filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to 15-minute bars per symbol and day, forward-filling gaps with the last price."""
    return bars.filled_bars(load(spark, data_dir, "trade_ticks"))


FILLED_BARS_SQL = f"""
WITH {TICKS_CTES},
traded AS (
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, timestamp) AS bar_start, count(*) AS trades,
           last(price ORDER BY timestamp, seq) AS close, max(timestamp) AS last_trade_at
    FROM priced GROUP BY 1, 2
),
grid AS (
    SELECT symbol, unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 15 MINUTE)) AS slot
    FROM traded GROUP BY symbol, bar_start::DATE
)
SELECT grid.symbol, slot AS bar_start, if(slot = traded.bar_start, trades, 0) AS trades, close, last_trade_at
FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND slot >= traded.bar_start
"""


def asof_mart_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the mart symbol's price to all other symbols' ticks and compute the relative price."""
    return benchmark.asof_price(load(spark, data_dir, "trade_ticks"))


ASOF_MART_PRICE_SQL = f"""
WITH {TICKS_CTES},
quotes AS (
    SELECT timestamp AS mart_timestamp, arg_max(price, seq) AS mart_price
    FROM priced WHERE symbol = '{MART_SYMBOL}' GROUP BY timestamp
)
SELECT seq, symbol, timestamp, price, mart_price, mart_timestamp, price / mart_price AS relative_price
FROM priced ASOF LEFT JOIN quotes ON timestamp >= mart_timestamp WHERE symbol <> '{MART_SYMBOL}'
"""


def beta_to_mart_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation to the mart symbol from hourly returns."""
    return benchmark.beta(load(spark, data_dir, "trade_ticks"))


BETA_TO_MART_SYMBOL_SQL = f"""
WITH {TICKS_CTES},
closes AS (
    SELECT symbol, date_trunc('hour', timestamp) AS hour_start, last(price ORDER BY timestamp, seq) AS close
    FROM priced GROUP BY 1, 2
),
hourly AS (
    SELECT symbol, hour_start, ln(close / lag(close) OVER w) AS r FROM closes
    WINDOW w AS (PARTITION BY symbol ORDER BY hour_start) QUALIFY lag(hour_start) OVER w = hour_start - INTERVAL 1 HOUR
)
SELECT a.symbol, count(*) AS hours,
       CASE WHEN count(DISTINCT m.r) > 1 THEN regr_slope(a.r, m.r) END AS beta,
       CASE WHEN count(DISTINCT m.r) > 1 AND count(DISTINCT a.r) > 1 THEN corr(a.r, m.r) END AS correlation
FROM hourly a JOIN hourly m ON a.hour_start = m.hour_start AND m.symbol = '{MART_SYMBOL}'
GROUP BY a.symbol HAVING count(*) >= 5
"""
