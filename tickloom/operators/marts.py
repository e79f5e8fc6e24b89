"""Data mart definitions: narrow views of the enriched table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.numeric import is_finite
from tickloom.operators.series import split_series
from tickloom.operators.ticks import all_not_null
from tickloom.settings import MART_SYMBOL

PRICE_MART_COLUMNS = schemas.names(schemas.PRICE_MART_SCHEMA)
REQUIRED_COLUMNS = ("timestamp", "close", "final_forecast")


def filter_by_symbol(enriched: DataFrame, symbol: str = MART_SYMBOL) -> DataFrame:
    """Return the rows that match ``symbol`` exactly."""
    return enriched.filter(F.col("symbol") == symbol)


def price_mart(
    enriched: DataFrame, symbol: str = MART_SYMBOL, extra: Sequence[str] = ()
) -> DataFrame:
    """Select one symbol's timestamp, close, volume and forecast, without aggregation or cleaning."""
    return filter_by_symbol(enriched, symbol).select(*extra, *PRICE_MART_COLUMNS)


def trade_mart(enriched: DataFrame, symbol: str = MART_SYMBOL) -> DataFrame:
    """Build the trade mart. Missing ``side``, ``price`` and ``amount`` columns default to null, close and volume."""
    defaults = {
        "side": F.lit(None).cast("string"),
        "price": F.col("close"),
        "amount": F.col("volume"),
    }
    missing = {
        name: column
        for name, column in defaults.items()
        if name not in enriched.columns
    }
    return (
        filter_by_symbol(enriched, symbol)
        .withColumns(missing)
        .select("timestamp", "symbol", *defaults, "final_forecast")
    )


def with_trade_side(enriched: DataFrame) -> DataFrame:
    """Return distinct rows with a usable close, inferring ``side`` by the tick rule because the feed omits it.

    A trade above the symbol's previous price is a "buy" and one below it a "sell". At an unchanged price it
    takes the side of the last price change, or null if there has been none.
    """
    series = split_series(
        enriched.filter(all_not_null("symbol", "timestamp") & is_finite("close")),
        before=1,
    )
    rows = series.rows.withColumn(
        "_rose", F.col("close") > F.nullif(series.previous("close"), F.col("close"))
    )
    price_move = F.when(F.col("_rose").isNotNull(), F.struct(*series.order, "_rose"))
    side = F.when(F.col("_move._rose"), "buy").when(~F.col("_move._rose"), "sell")
    return series.running_maxima({"_move": price_move}, rows).select(
        *enriched.columns, side.alias("side")
    )


def is_complete() -> Column:
    """Return whether a row passes the mart's not-null checks."""
    return all_not_null(*REQUIRED_COLUMNS)


def aggregate_by_timestamp(enriched: DataFrame) -> DataFrame:
    """Aggregate distinct trades by symbol and timestamp: last close and forecast, total volume and trade count."""
    return (
        enriched.select("seq", *PRICE_MART_COLUMNS)
        .distinct()
        .groupBy("timestamp", "symbol")
        .agg(
            F.max_by("close", "seq").alias("close"),
            F.sum("volume").alias("volume"),
            F.max_by("final_forecast", "seq").alias("final_forecast"),
            F.count("*").alias("trades"),
        )
    )


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``, with all its columns."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(rows.columns)
