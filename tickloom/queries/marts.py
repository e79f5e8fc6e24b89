"""Data marts built from the enriched table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.marts import filter_by_symbol
from tickloom.plans import end_to_end, marts
from tickloom.queries.sql import STORED_CTES
from tickloom.settings import MART_SYMBOL
from tickloom.sources.datasets import load, get_table_path
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import create_scratch_table
from tickloom.streaming.runner import replay
from tickloom.streaming.upserts import maintain_mart, read_mart


def feed_to_checked_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the captured feed and return the price mart with its quality gate result."""
    frames = load(spark, data_dir, "feed_frames")
    subscriptions = load(spark, data_dir, "subscriptions")
    tables = end_to_end.run_feed_to_mart(
        frames, subscriptions, new_scratch_path(spark, "warehouse")
    )
    gate_passed = tables.quality_report.read().agg(F.bool_and("passed")).scalar()
    return tables.price_mart.read().withColumn("gate_passed", gate_passed)


def filter_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stored rows to the mart symbol, keeping all columns."""
    return filter_by_symbol(load(spark, data_dir, "stored_ticks"))


FILTER_SYMBOL_SQL = (
    f"WITH {STORED_CTES} SELECT * FROM stored_rows WHERE symbol = '{MART_SYMBOL}'"
)


def price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly rebuild of the single-symbol price mart and return its contents."""
    mart_table = create_scratch_table(spark, "mart")
    marts.refresh_price_mart(load(spark, data_dir, "stored_ticks"), mart_table)
    return mart_table.read()


PRICE_MART_SQL = f"WITH {STORED_CTES} SELECT * FROM mart"


def trade_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the trade mart, using the stored table's side, price and amount columns if present."""
    mart_table = create_scratch_table(spark, "mart")
    marts.refresh_trade_mart(
        spark.read.parquet(get_table_path(data_dir, "stored_ticks")), mart_table
    )
    return mart_table.read()


TRADE_MART_SQL = f"""
WITH {STORED_CTES}
SELECT timestamp, symbol, NULL::VARCHAR AS side, close AS price, volume AS amount, final_forecast FROM mart
"""


def sided_trade_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade mart with the trade side inferred by the tick rule, since the feed does not provide it."""
    mart_table = create_scratch_table(spark, "mart")
    marts.refresh_trade_mart(
        load(spark, data_dir, "stored_ticks"), mart_table, infer_sides=True
    )
    return mart_table.read()


SIDED_TRADE_MART_SQL = f"""
WITH {STORED_CTES},
moves AS (
    SELECT *, CASE sign(close - lag(close) OVER (ORDER BY timestamp, seq))
              WHEN 1 THEN 'buy' WHEN -1 THEN 'sell' END AS m
    FROM stored_once WHERE symbol = '{MART_SYMBOL}' AND timestamp IS NOT NULL AND isfinite(close)
)
SELECT timestamp, symbol, last_value(m IGNORE NULLS) OVER (ORDER BY timestamp, seq) AS side,
       close AS price, volume AS amount, final_forecast
FROM moves
"""


def unique_timestamp_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price mart that passes all four checks: deduplicated, no incomplete rows, one row per timestamp."""
    mart_table = create_scratch_table(spark, "mart")
    marts.refresh_unique_timestamp_mart(
        load(spark, data_dir, "stored_ticks"),
        mart_table,
        create_scratch_table(spark, "rejects"),
    )
    return mart_table.read()


UNIQUE_TIMESTAMP_MART_SQL = f"""
WITH {STORED_CTES}
SELECT timestamp, symbol, arg_max(close, seq) AS close, sum(volume) AS volume,
       arg_max(final_forecast, seq) AS final_forecast, count(*) AS trades
FROM stored_once
WHERE symbol = '{MART_SYMBOL}' AND timestamp IS NOT NULL AND close IS NOT NULL AND final_forecast IS NOT NULL
GROUP BY timestamp, symbol
"""


def gated_symbol_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four quality checks per subscribed symbol, refresh the price marts that pass and return the report."""
    stored_ticks = load(spark, data_dir, "stored_ticks")
    subscriptions = load(spark, data_dir, "subscriptions")
    report_table = create_scratch_table(spark, "report")
    marts.refresh_symbol_marts(
        stored_ticks, subscriptions, create_scratch_table(spark, "marts"), report_table
    )
    return report_table.read()


GATED_SYMBOL_MARTS_SQL = f"""
WITH {STORED_CTES},
counted AS (SELECT *, row_number() OVER (PARTITION BY symbol, timestamp) AS occurrence FROM stored_once)
SELECT symbol, count(seq) AS row_count, row_count - count(timestamp) AS null_timestamps,
       row_count - count(close) AS null_closes, row_count - count(final_forecast) AS null_forecasts,
       count(*) FILTER (occurrence = 2) AS repeated_timestamps,
       null_timestamps + null_closes + null_forecasts + repeated_timestamps = 0 AS published
FROM (SELECT DISTINCT symbol FROM subscriptions WHERE symbol IS NOT NULL) LEFT JOIN counted USING (symbol)
GROUP BY symbol
"""


def incremental_mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price mart for all symbols by incrementally upserting the stored rows."""
    path = new_scratch_path(spark, "mart")
    replay(load(spark, data_dir, "stored_ticks"), maintain_mart, path)
    return read_mart(spark, path)


INCREMENTAL_MART_MERGE_SQL = f"""
WITH {STORED_CTES}
SELECT timestamp, symbol, close, volume, final_forecast, seq
FROM stored_once WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, timestamp)
"""
