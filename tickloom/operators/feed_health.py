"""Ingestion audits from feed to archive: subscription coverage, connection health, data loss and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    MINUTE,
    interval_start,
    seconds_between,
    utc_date,
)
from tickloom.operators.frames import normalize_trades, parse_frames, timed_trades
from tickloom.operators.series import ARRIVAL_ORDER, split_series
from tickloom.operators.ticks import (
    TICK_FIELDS,
    all_not_null,
    decode_records,
    filter_usable,
)

_BUCKETS_PER_RANGE = 10_000


def subscription_coverage(subscriptions: DataFrame, frames: DataFrame) -> DataFrame:
    """Count requests and trades per symbol. Status is "silent" (no trades), "unsubscribed" (no requests) or "active"."""
    request_stats = (
        subscriptions.distinct()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("requests"), F.min("sent_at").alias("first_requested_at")
        )
    )
    trade_stats = (
        normalize_trades(parse_frames(frames))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trades"), F.max("received_at").alias("last_received_at")
        )
    )
    status = (
        F.when(F.col("trades") == 0, "silent")
        .when(F.col("requests") == 0, "unsubscribed")
        .otherwise("active")
    )
    coverage = request_stats.join(trade_stats, "symbol", "full").filter(
        F.col("symbol").isNotNull()
    )
    return coverage.fillna(0, ["requests", "trades"]).withColumn("status", status)


def connection_health(frames: DataFrame) -> DataFrame:
    """Summarize each feed connection's message counts, lifetime and longest gap between frames."""
    frame_metadata = parse_frames(frames).drop("message", "data")
    sort_keys = ["received_at", "frame_id"]
    series = split_series(
        frame_metadata,
        sort_keys,
        ["connection_id"],
        before=1,
        distinct=False,
        like=frames,
    )
    return (
        series.rows.withColumn(
            "pause", seconds_between(series.previous("received_at"), "received_at")
        )
        .filter(series.own)
        .groupBy("connection_id")
        .agg(
            F.count("*").alias("frames"),
            F.count_if(F.col("kind") == "unreadable").alias("unreadable"),
            F.count_if(F.col("frame_type") == "ping").alias("pings"),
            F.count_if(F.col("frame_type") == "error").alias("errors"),
            F.sum("trade_count").alias("trades"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.max("pause").alias("longest_pause_seconds"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find offset gaps in each topic partition, which indicate records the consumer never received."""
    series = split_series(
        records, ["offset_no", "seq"], ["partition_no"], before=1, distinct=False
    )
    lagged = series.rows.withColumns(
        {
            "offset_before": series.previous("offset_no"),
            "appended_before": series.previous("appended_at"),
        }
    )
    missing_count = F.col("offset_no") - F.col("offset_before") - 1
    return lagged.filter(series.own & (missing_count > 0)).select(
        "partition_no",
        "offset_before",
        F.col("offset_no").alias("offset_after"),
        missing_count.alias("missing_records"),
        "appended_before",
        F.col("appended_at").alias("appended_after"),
    )


def reconcile_feed_and_topic(frames: DataFrame, records: DataFrame) -> DataFrame:
    """Count matched, feed-only and topic-only usable ticks per symbol and day.

    The sources share no tick ID, so identical ticks are counted on each side instead of joined row by row.
    """
    feed_ticks = filter_usable(timed_trades(parse_frames(frames))).select(
        *TICK_FIELDS, F.lit(True).alias("is_fed")
    )
    topic_ticks = filter_usable(decode_records(records)).select(
        *TICK_FIELDS, F.lit(False).alias("is_fed")
    )
    matched_count = F.least("feed", "topic")
    return (
        feed_ticks.unionByName(topic_ticks)
        .groupBy(*TICK_FIELDS)
        .agg(
            F.count_if("is_fed").alias("feed"),
            F.count_if(~F.col("is_fed")).alias("topic"),
        )
        .groupBy("symbol", utc_date("timestamp").alias("trade_date"))
        .agg(
            F.sum(matched_count).alias("matched"),
            F.sum(F.col("feed") - matched_count).alias("feed_only"),
            F.sum(F.col("topic") - matched_count).alias("topic_only"),
        )
    )


def late_tick_profile(ticks: DataFrame) -> DataFrame:
    """Summarize late-arriving ticks per symbol, measuring lateness against the maximum event time seen so far."""
    series = split_series(
        ticks.filter(all_not_null("symbol", "timestamp")), ARRIVAL_ORDER
    )
    lateness = seconds_between("timestamp", "latest")
    return (
        series.running_maxima({"latest": F.col("timestamp")})
        .groupBy("symbol")
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(lateness > 0).alias("late_ticks"),
            F.count_if(lateness > MINUTE).alias("late_over_minute"),
            F.count_if(lateness > HOUR).alias("late_over_hour"),
            F.max(lateness).alias("max_late_seconds"),
        )
    )


def feed_silences(ticks: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    """Find gaps longer than ``seconds`` in which no symbol traded.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last timestamps matter.
    Gaps are detected between the buckets within a range, then between ranges. The unpartitioned window
    over all ranges has about ten rows per calendar year, regardless of the tick count.
    """

    def aggregate_bounds(df: DataFrame, interval_seconds: int) -> DataFrame:
        grouped = df.groupBy(interval_start("first", interval_seconds))
        return grouped.agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        ).select("first", "last")

    def find_gaps(df: DataFrame, *partition_cols) -> DataFrame:
        previous_end = F.lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("first")
        )
        return df.select(
            previous_end.alias("silent_from"), F.col("first").alias("silent_until")
        )

    range_seconds = seconds * _BUCKETS_PER_RANGE
    buckets = aggregate_bounds(
        ticks.filter(all_not_null("timestamp")).selectExpr(
            "timestamp AS first", "timestamp AS last"
        ),
        seconds,
    )
    return (
        find_gaps(buckets, interval_start("first", range_seconds))
        .unionByName(find_gaps(aggregate_bounds(buckets, range_seconds)))
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .filter(F.col("silent_seconds") > seconds)
    )
