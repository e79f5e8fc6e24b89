"""Time bars and bursts (activity sessions), built from partial aggregates so that busy intervals do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_finite
from tickloom.functions.times import (
    DAY,
    MINUTE,
    interval_start,
    seconds_between,
    add_seconds,
    utc_date,
)
from tickloom.operators.ticks import filter_positive_price

# A partial bar stores its first and last ticks so that more ticks can be merged into it later.
_TICK_STRUCT = "struct<timestamp: timestamp, seq: bigint, price: double>"
PARTIAL_BAR_SCHEMA = (
    f"symbol string, bar_start timestamp, first_tick {_TICK_STRUCT}, last_tick {_TICK_STRUCT}, "
    "high double, low double, volume double, turnover double, trades bigint"
)
BURST_SCHEMA = "symbol string, started_at timestamp, ended_at timestamp, trades bigint, volume double, low double, high double"


def filter_tradable(ticks: DataFrame) -> DataFrame:
    """Return the ticks eligible for bars: usable, with a positive price and a finite volume."""
    return filter_positive_price(ticks).filter(is_finite("volume"))


def partial_bars(ticks: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Aggregate tradable ticks into ``PARTIAL_BAR_SCHEMA`` rows."""
    tick = F.struct("timestamp", "seq", "price")
    return merge_bars(
        ticks.withColumns(
            {
                "bar_start": interval_start("timestamp", seconds),
                "first_tick": tick,
                "last_tick": tick,
                "high": F.col("price"),
                "low": F.col("price"),
                "turnover": F.col("price") * F.col("volume"),
                "trades": F.lit(1),
            }
        )
    )


def merge_bars(parts: DataFrame, *keys: str) -> DataFrame:
    """Merge partial bars by symbol, bar start and any additional keys. Input order doesn't matter."""
    return parts.groupBy("symbol", *keys, "bar_start").agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *[F.sum(name).alias(name) for name in ("volume", "turnover", "trades")],
    )


def ohlcv_columns() -> list[Column | str]:
    """Return the open, high, low, close, volume and trade count columns of a partial bar."""
    open_price = F.col("first_tick.price").alias("open")
    close_price = F.col("last_tick.price").alias("close")
    return [open_price, "high", "low", close_price, "volume", "trades"]


def ohlcv_bars(
    ticks: DataFrame, minutes: Sequence[int] = (1, 5, 60, 1440)
) -> DataFrame:
    """Build bars at several intervals in one scan of archived ticks. Longer bars are rolled up from minute bars."""
    minute_bars = partial_bars(filter_tradable(ticks).distinct())
    partials = minute_bars.withColumn("bar_minutes", F.explode(F.lit(list(minutes))))
    partials = partials.withColumn(
        "bar_start", interval_start("bar_start", F.col("bar_minutes") * MINUTE)
    )
    vwap = F.when(F.col("volume") > 0, F.col("turnover") / F.col("volume")).alias(
        "vwap"
    )
    return merge_bars(partials, "bar_minutes").select(
        "symbol", "bar_minutes", "bar_start", *ohlcv_columns(), vwap
    )


def interval_closes(ticks: DataFrame, seconds: int) -> DataFrame:
    """Return the last positive price per symbol and non-empty interval. Replayed ticks do not affect the result."""
    grouped = filter_positive_price(ticks).groupBy(
        "symbol", interval_start("timestamp", seconds).alias("bar_start")
    )
    return grouped.agg(F.max_by("price", F.struct("timestamp", "seq")).alias("close"))


def filled_bars(ticks: DataFrame, seconds: int = 15 * MINUTE) -> DataFrame:
    """Build a gap-filled price series between each symbol's first and last tick of each UTC day.

    Empty intervals have 0 trades and forward-fill the previous close.
    """
    if DAY % seconds:
        raise ValueError("The interval must divide a day.")
    bars = (
        filter_positive_price(ticks)
        .select("symbol", "timestamp", "seq", "price")
        .distinct()
        .groupBy("symbol", interval_start("timestamp", seconds).alias("bar_start"))
        .agg(
            F.count("*").alias("trades"),
            F.max(F.struct("timestamp", "seq", "price")).alias("last_tick"),
        )
    )
    day_window = Window.partitionBy("symbol", utc_date("bar_start")).orderBy(
        "bar_start"
    )
    empty_bar_count = (
        seconds_between("bar_start", F.lead("bar_start").over(day_window)) / seconds - 1
    )
    bars = bars.withColumn(
        "empty_bars", F.coalesce(empty_bar_count.cast("int"), F.lit(0))
    )
    return bars.withColumn(
        "step", F.explode(F.sequence(F.lit(0), "empty_bars"))
    ).select(
        "symbol",
        add_seconds("bar_start", F.col("step") * seconds).alias("bar_start"),
        F.when(F.col("step") == 0, F.col("trades")).otherwise(0).alias("trades"),
        F.col("last_tick.price").alias("close"),
        F.col("last_tick.timestamp").alias("last_trade_at"),
    )


def burst_pieces(ticks: DataFrame, pause: int = MINUTE) -> DataFrame:
    """Aggregate tradable ticks into ``BURST_SCHEMA`` rows by ``pause``-second bucket. A bucket cannot span two bursts."""
    if DAY % pause:
        raise ValueError("The pause must divide a day.")
    timestamp = F.col("timestamp")
    price = F.col("price")
    tick_bursts = ticks.withColumns(
        {
            "started_at": timestamp,
            "ended_at": timestamp,
            "trades": F.lit(1),
            "low": price,
            "high": price,
        }
    )
    return _merge_partial_bursts(
        tick_bursts.withColumn("burst", interval_start("timestamp", pause))
    )


def join_bursts_by_day(pieces: DataFrame, pause: int = MINUTE) -> DataFrame:
    """Merge partial bursts that overlap or are at most ``pause`` seconds apart, per symbol and UTC day."""
    return _sessionize_bursts(pieces, pause, utc_date("started_at"))


def merge_bursts_across_days(bursts: DataFrame, pause: int = MINUTE) -> DataFrame:
    """Merge daily bursts across midnight. Only a day's first and last can qualify, so window partitions stay small."""
    near_midnight = utc_date(add_seconds("started_at", -pause)) != utc_date(
        add_seconds("ended_at", pause)
    )
    return bursts.filter(~near_midnight).unionByName(
        _sessionize_bursts(bursts.filter(near_midnight), pause)
    )


def _sessionize_bursts(
    pieces: DataFrame, pause: int, *partition_cols: Column
) -> DataFrame:
    window = Window.partitionBy("symbol", *partition_cols).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pieces = pieces.withColumn(
        "is_new", seconds_between(max_previous_end, "started_at") > pause
    )
    return _merge_partial_bursts(
        pieces.withColumn(
            "burst", F.struct(*partition_cols, F.count_if("is_new").over(window))
        )
    )


def _merge_partial_bursts(pieces: DataFrame) -> DataFrame:
    agg_funcs = {
        "started_at": F.min,
        "ended_at": F.max,
        "trades": F.sum,
        "volume": F.sum,
        "low": F.min,
        "high": F.max,
    }
    bursts = pieces.groupBy("symbol", "burst").agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    return bursts.drop("burst")
