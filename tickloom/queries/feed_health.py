"""Audits of the feed, the topic and the archive."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feed_health
from tickloom.queries.sql import (
    FRAMES_CTES,
    EPOCH_MS_TO_TIMESTAMP,
    IS_USABLE,
    RECORDS_CTES,
    TICKS_CTES,
)
from tickloom.sources.datasets import load


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify symbols as active, silent or unsubscribed by comparing subscriptions with received trades."""
    subscriptions = load(spark, data_dir, "subscriptions")
    frames = load(spark, data_dir, "feed_frames")
    return feed_health.subscription_coverage(subscriptions, frames)


SUBSCRIPTION_COVERAGE_SQL = f"""
WITH {FRAMES_CTES},
mentions AS (
    SELECT DISTINCT symbol, make_timestamp(epoch_us(sent_at)) AS sent_at FROM subscriptions
    UNION ALL BY NAME SELECT symbol, received_at FROM trades
)
SELECT symbol, count(sent_at) AS requests, min(sent_at) AS first_requested_at,
       count(received_at) AS trades, max(received_at) AS last_received_at,
       CASE WHEN count(received_at) = 0 THEN 'silent' WHEN requests = 0 THEN 'unsubscribed' ELSE 'active' END AS status
FROM mentions WHERE symbol IS NOT NULL GROUP BY symbol
"""


def connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed connection's lifetime, message counts by type and longest gap between frames."""
    return feed_health.connection_health(load(spark, data_dir, "feed_frames"))


CONNECTION_HEALTH_SQL = f"""
WITH {FRAMES_CTES},
paced AS (SELECT *, lag(received_at) OVER (PARTITION BY connection_id ORDER BY received_at) AS earlier FROM frames)
SELECT connection_id, count(*) AS frames, count(*) FILTER (kind = 'unreadable') AS unreadable,
       count(*) FILTER (frame_type = 'ping') AS pings, count(*) FILTER (frame_type = 'error') AS errors,
       sum(trade_count)::BIGINT AS trades, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       max(epoch_us(received_at) - epoch_us(earlier)) / 1e6 AS longest_pause_seconds
FROM paced GROUP BY connection_id
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each topic partition, which indicate records skipped by a consumer."""
    return feed_health.find_offset_gaps(load(spark, data_dir, "topic_records"))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT partition_no, lag(offset_no) OVER w AS offset_before, offset_no AS offset_after,
       offset_after - offset_before - 1 AS missing_records,
       make_timestamp(epoch_us(lag(appended_at) OVER w)) AS appended_before,
       make_timestamp(epoch_us(appended_at)) AS appended_after
FROM topic_records WINDOW w AS (PARTITION BY partition_no ORDER BY offset_no, seq) QUALIFY missing_records > 0
"""


def feed_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile captured trades with topic records to catch otherwise undetected lost or duplicate deliveries."""
    frames = load(spark, data_dir, "feed_frames")
    records = load(spark, data_dir, "topic_records")
    return feed_health.reconcile_feed_and_topic(frames, records)


FEED_TOPIC_RECONCILIATION_SQL = f"""
WITH {FRAMES_CTES}, {RECORDS_CTES},
fed AS (SELECT symbol, price, volume, {EPOCH_MS_TO_TIMESTAMP} AS timestamp FROM trades WHERE {IS_USABLE}),
sent AS (SELECT symbol, price, volume, timestamp FROM accepted),
sides AS (
    SELECT *, 'both' AS side FROM (FROM fed INTERSECT ALL FROM sent)
    UNION ALL SELECT *, 'feed' FROM (FROM fed EXCEPT ALL FROM sent)
    UNION ALL SELECT *, 'topic' FROM (FROM sent EXCEPT ALL FROM fed)
)
SELECT symbol, timestamp::DATE AS trade_date, count(*) FILTER (side = 'both') AS matched,
       count(*) FILTER (side = 'feed') AS feed_only, count(*) FILTER (side = 'topic') AS topic_only
FROM sides GROUP BY ALL
"""


def late_tick_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and lateness of out-of-order ticks per symbol."""
    return feed_health.late_tick_profile(load(spark, data_dir, "trade_ticks"))


LATE_TICK_PROFILE_SQL = f"""
WITH {TICKS_CTES},
delays AS (
    SELECT symbol, (max(epoch_us(timestamp)) OVER (PARTITION BY symbol ORDER BY seq) - epoch_us(timestamp)) / 1e6 AS s
    FROM archive WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
)
SELECT symbol, count(*) AS ticks, count(*) FILTER (s > 0) AS late_ticks, count(*) FILTER (s > 60) AS late_over_minute,
       count(*) FILTER (s > 3600) AS late_over_hour, max(s) AS max_late_seconds
FROM delays GROUP BY symbol
"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over five minutes with no trades in any symbol, which indicate outages to backfill."""
    return feed_health.feed_silences(load(spark, data_dir, "trade_ticks"))


FEED_SILENCES_SQL = f"""
WITH {TICKS_CTES}
SELECT lag(timestamp) OVER (ORDER BY timestamp) AS silent_from, timestamp AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM archive WHERE timestamp IS NOT NULL QUALIFY silent_seconds > 300
"""
