"""Tick serialization and deserialization, and the validation rules for inclusion in a price history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_finite
from tickloom.functions.times import epoch_ms_to_timestamp
from tickloom.functions.wire import decode_tick, encode_tick, is_json_object

TICK_FIELDS = ("symbol", "price", "volume", "timestamp")


def all_not_null(*columns: str) -> Column:
    """Return true where none of the columns is null. Unlike ``dropna``, this does not treat NaN as missing."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def encode_records(trades: DataFrame, *origin_columns: str) -> DataFrame:
    """Serialize rows with ``symbol``, ``price``, ``volume`` and ``epoch_ms`` as topic records.

    Records are keyed by symbol so that a partitioned topic keeps each symbol's ticks in order.
    """
    value = encode_tick(
        F.col("symbol"), F.col("price"), F.col("volume"), F.col("epoch_ms")
    )
    return trades.select(
        *origin_columns,
        F.col("symbol").cast("binary").alias("key"),
        value.alias("value"),
    )


def archive_records(ticks: DataFrame) -> DataFrame:
    """Serialize each distinct archived tick as a strictly valid JSON record. NaN and infinities become null."""
    finite_columns = {
        name: F.when(is_finite(name), F.col(name)) for name in ("price", "volume")
    }
    ticks = ticks.distinct().withColumns(
        {**finite_columns, "epoch_ms": F.unix_millis("timestamp")}
    )
    return encode_records(ticks, "seq")


def flatten_records(records: DataFrame) -> DataFrame:
    """Parse each record's ``value`` and add ``symbol``, ``price``, ``volume`` and ``epoch_ms`` columns."""
    # Filters are not pushed through a generator, so each value is parsed and validated once however it is used.
    parsed = records.withColumn(
        "_tick", F.explode(F.array(decode_tick(F.col("value"))))
    )
    tick = F.when(
        is_json_object(F.col("value").cast("string"), F.col("_tick")),
        F.col("_tick").dropFields("flawed"),
    )
    return parsed.select(
        *records.columns,
        F.inline(F.array(tick)).alias("symbol", "price", "volume", "epoch_ms"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Flatten records and derive ``timestamp`` from ``epoch_ms``. Malformed values yield nulls instead of errors."""
    return flatten_records(records).withColumn(
        "timestamp", epoch_ms_to_timestamp(F.col("epoch_ms"))
    )


def reject_reason() -> Column:
    """Return a tick's first validation failure, or null if it is valid."""
    symbol_is_null, price_is_null, volume_is_null, timestamp_is_null = (
        F.col(name).isNull() for name in TICK_FIELDS
    )
    return (
        F.when(
            symbol_is_null & price_is_null & volume_is_null & timestamp_is_null,
            "unreadable",
        )
        .when(symbol_is_null, "no_symbol")
        .when(price_is_null, "no_price")
        .when(~is_finite("price"), "price_not_finite")
        .when(volume_is_null, "no_volume")
        .when(timestamp_is_null, "no_timestamp")
    )


def filter_usable(ticks: DataFrame) -> DataFrame:
    """Keep ticks with all four fields and a finite price: exactly those without a ``reject_reason``."""
    return ticks.filter(all_not_null(*TICK_FIELDS) & is_finite("price"))


def filter_rejected(ticks: DataFrame) -> DataFrame:
    """Return the ticks that fail validation, with their ``reject_reason``."""
    return ticks.withColumn("reject_reason", reject_reason()).filter(
        F.col("reject_reason").isNotNull()
    )


def filter_positive_price(ticks: DataFrame) -> DataFrame:
    """Keep valid ticks with a positive price, for which returns and ratios are defined."""
    return filter_usable(ticks).filter(F.col("price") > 0)


def with_tick_ohlc(ticks: DataFrame) -> DataFrame:
    """Treat each tick as a single-tick bar, setting ``open``, ``high``, ``low`` and ``close`` to its price."""
    return ticks.withColumns(
        dict.fromkeys(("open", "high", "low", "close"), F.col("price"))
    )
