"""Streaming queries. Each replays a full table in micro-batches, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries.sql import (
    IS_USABLE,
    RECORDS_CTES,
    STORED_CTES,
    TICKS_CTES,
    with_volatility,
)
from tickloom.sources.datasets import load
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import ParquetTable, create_scratch_table
from tickloom.streaming import history, reordering, signals, topic_jobs, upserts
from tickloom.streaming.enrichment import enrich_topic
from tickloom.streaming.runner import replay


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main enrichment job and return the topic's ticks with volatility and forecast columns."""
    enriched_table = create_scratch_table(spark, "enriched")
    replay(
        load(spark, data_dir, "topic_records"),
        enrich_topic,
        enriched_table,
        create_scratch_table(spark, "rejects"),
    )
    return enriched_table.read()


def warm_start_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job after state loss, first rebuilding histories from the stored table."""
    records = load(spark, data_dir, "topic_records")
    stored = load(spark, data_dir, "stored_ticks")
    sink = create_scratch_table(spark, "enriched")
    replay(
        records,
        enrich_topic,
        sink,
        create_scratch_table(spark, "rejects"),
        warm_start=stored,
        count_stored=True,
    )
    return sink.read()


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last 100 prices and volatilities, persisted across batches and restarts."""
    path = new_scratch_path(spark, "history")
    replay(load(spark, data_dir, "topic_records"), history.track_history, path)
    return history.read_windows(spark, path)


STREAM_HISTORY_SQL = f"""
WITH {RECORDS_CTES}
SELECT symbol, count(*) AS ticks_seen, max(seq) AS last_seq,
       list(price ORDER BY seq)[-100:] AS prices, list(volatility ORDER BY seq)[-100:] AS volatilities
FROM ({with_volatility("accepted", "seq")}) GROUP BY symbol
"""


def stream_reordered_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming volatility in event-time order, allowing ticks to arrive up to five minutes late."""
    output_table = create_scratch_table(spark, "volatility")
    run = replay(
        load(spark, data_dir, "trade_ticks"),
        reordering.reorder_volatility,
        output_table,
    )
    reordering.release_waiting(spark, run, output_table)
    return output_table.read()


STREAM_REORDERED_VOLATILITY_SQL = f"""
WITH {TICKS_CTES},
judged AS (
    SELECT seq, symbol, timestamp, price,
           timestamp < max(timestamp) OVER (PARTITION BY symbol ORDER BY seq) - INTERVAL 300 SECOND AS too_late
    FROM usable
),
on_time AS (SELECT * FROM judged WHERE NOT too_late)
SELECT judged.*, volatility AS realized_volatility FROM judged LEFT JOIN ({with_volatility("on_time")}) USING (seq)
"""


def stream_ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic into one-minute OHLCV bars, updating them as late ticks arrive."""
    path = new_scratch_path(spark, "bars")
    replay(load(spark, data_dir, "topic_records"), upserts.maintain_bars, path)
    return upserts.read_bars(spark, path)


STREAM_OHLCV_BARS_SQL = f"""
WITH {RECORDS_CTES}
SELECT symbol, date_trunc('minute', timestamp) AS bar_start, first(price ORDER BY timestamp, seq) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY timestamp, seq) AS close,
       sum(volume) AS volume, count(*) AS trades
FROM accepted WHERE price > 0 AND isfinite(volume) GROUP BY 1, 2
"""


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts separated by gaps of more than one minute."""
    path = new_scratch_path(spark, "bursts")
    replay(load(spark, data_dir, "topic_records"), upserts.maintain_bursts, path)
    return upserts.read_bursts(spark, path)


STREAM_TRADE_BURSTS_SQL = f"""
WITH {RECORDS_CTES},
paced AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) + INTERVAL 60 SECOND AS is_new
    FROM accepted WHERE price > 0 AND isfinite(volume)
)
SELECT symbol, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS trades, sum(volume) AS volume,
       min(price) AS low, max(price) AS high
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY symbol ORDER BY timestamp) AS burst FROM paced)
GROUP BY symbol, burst
"""


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's accepted ticks so producer retries do not add a tick to a history twice."""
    deduplicated_table = create_scratch_table(spark, "ticks")
    replay(
        load(spark, data_dir, "topic_records"),
        topic_jobs.drop_retries,
        deduplicated_table,
    )
    return deduplicated_table.read()


STREAM_DEDUP_TICKS_SQL = f"""
WITH {RECORDS_CTES}
SELECT seq, appended_at, symbol, price, volume, timestamp FROM accepted
QUALIFY (abs(epoch_us(appended_at) - lag(epoch_us(appended_at)) OVER (PARTITION BY value ORDER BY seq)) <= 600e6)
    IS NOT TRUE
"""


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price, volatility and forecast, upserted as enriched rows arrive."""
    path = new_scratch_path(spark, "latest")
    replay(
        load(spark, data_dir, "stored_ticks"), upserts.maintain_latest_forecast, path
    )
    return ParquetTable(spark, path, upserts.LATEST_FORECAST_SCHEMA).read()


STREAM_LATEST_FORECAST_SQL = f"""
WITH {STORED_CTES}
SELECT symbol, seq, timestamp, close, volume, realized_volatility, final_forecast FROM stored_rows
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND close IS NOT NULL AND final_forecast IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, seq DESC) = 1
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's rejected records, non-positive prices and delayed ticks over a one-hour sliding window."""
    path = new_scratch_path(spark, "quality")
    replay(load(spark, data_dir, "topic_records"), topic_jobs.monitor_quality, path)
    return ParquetTable(spark, path, topic_jobs.QUALITY_WINDOW_SCHEMA).read()


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {RECORDS_CTES},
windowed AS (
    SELECT *, ({IS_USABLE}) IS TRUE AS ok,
           time_bucket(INTERVAL 15 MINUTE, appended_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM decoded
)
SELECT window_start, count(*) AS records, count(*) FILTER (NOT ok) AS rejected,
       count(*) FILTER (ok AND price <= 0) AS not_positive,
       count(*) FILTER (ok AND appended_at > timestamp + INTERVAL 60 SECOND) AS delayed,
       rejected * 100 > records AS alert
FROM windowed GROUP BY window_start
"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price move that exceeds five times the symbol's prior volatility."""
    alerts_table = create_scratch_table(spark, "alerts")
    replay(load(spark, data_dir, "trade_ticks"), signals.alert_on_spikes, alerts_table)
    return alerts_table.read()


STREAM_SPIKE_ALERTS_SQL = f"""
WITH {TICKS_CTES}
SELECT seq, symbol, timestamp, price, lag(price) OVER arrival AS previous_price,
       ln(price / previous_price) AS log_return, lag(volatility) OVER arrival AS prior_volatility
FROM ({with_volatility("priced", "seq")}) WINDOW arrival AS (PARTITION BY symbol ORDER BY seq)
QUALIFY window_size > 10 AND prior_volatility > 0 AND abs(log_return) > 5 * prior_volatility
"""


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored forecast as soon as the symbol's next tick arrives."""
    scores_table = create_scratch_table(spark, "scores")
    replay(load(spark, data_dir, "stored_ticks"), signals.score_forecasts, scores_table)
    return scores_table.read()


STREAM_FORECAST_SCORING_SQL = f"""
WITH {STORED_CTES}
SELECT seq, symbol, timestamp, final_forecast, next_seq, actual, error,
       avg(abs(error)) OVER (PARTITION BY symbol ORDER BY seq) AS running_mae
FROM scored
"""
