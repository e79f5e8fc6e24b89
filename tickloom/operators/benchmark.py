"""Per-symbol metrics relative to a benchmark symbol, which defaults to the mart symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import log_ratio
from tickloom.functions.times import HOUR, add_seconds
from tickloom.operators.bars import interval_closes
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import split_series
from tickloom.operators.ticks import all_not_null, filter_positive_price
from tickloom.settings import MART_SYMBOL


def asof_price(ticks: DataFrame, benchmark: str = MART_SYMBOL) -> DataFrame:
    """Return non-benchmark ticks with the latest benchmark price at or before each tick.

    This as-of join avoids generating candidate pairs: all ticks are ordered as one time series, with
    benchmark ticks first on ties, and the latest benchmark tick is forward-filled.
    """
    ticks = filter_positive_price(ticks).withColumn(
        "is_other", F.col("symbol") != benchmark
    )
    series = split_series(ticks, ["timestamp", "is_other", "seq"], keys=[])
    benchmark_quote = F.when(~F.col("is_other"), F.struct("timestamp", "seq", "price"))
    return (
        series.running_maxima({"quote": benchmark_quote})
        .filter("is_other")
        .select(
            "seq",
            "symbol",
            "timestamp",
            "price",
            F.col("quote.price").alias("mart_price"),
            F.col("quote.timestamp").alias("mart_timestamp"),
            (F.col("price") / F.col("quote.price")).alias("relative_price"),
        )
    )


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute close-to-close log returns for each pair of consecutive UTC hours in which a symbol traded."""
    # Explode each close into its own hour and the next so that the ticks are scanned only once.
    closes = interval_closes(ticks, HOUR).withColumn(
        "hours_ago", F.explode(F.lit([0, 1]))
    )
    close, previous_close = (
        F.max(F.when(F.col("hours_ago") == lag, F.col("close"))) for lag in (0, 1)
    )
    close_pairs = (
        closes.groupBy(
            "symbol",
            add_seconds("bar_start", F.col("hours_ago") * HOUR).alias("bar_start"),
        )
        .agg(close.alias("close"), previous_close.alias("earlier"))
        .filter(all_not_null("close", "earlier"))
    )
    return close_pairs.select(
        "symbol",
        "bar_start",
        log_ratio(F.col("close"), F.col("earlier")).alias("log_return"),
    )


def beta(
    ticks: DataFrame, benchmark: str = MART_SYMBOL, min_hours: int = 5
) -> DataFrame:
    """Compute each symbol's hourly-return beta and correlation to the benchmark; null where undefined due to zero variance."""
    market_returns = hourly_returns(
        ticks.filter(F.col("symbol") == benchmark)
    ).selectExpr("bar_start", "log_return AS market")
    symbol_varies, market_varies = (
        F.min(name) < F.max(name) for name in ("log_return", "market")
    )
    covariance = F.covar_pop("log_return", "market")
    stddev_product = F.stddev_pop("log_return") * F.stddev_pop("market")
    return (
        join_lookup(hourly_returns(ticks), market_returns, ["bar_start"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("hours"),
            F.when(market_varies, F.try_divide(covariance, F.var_pop("market"))).alias(
                "beta"
            ),
            F.when(
                market_varies & symbol_varies, F.try_divide(covariance, stddev_product)
            ).alias("correlation"),
        )
        .filter(F.col("hours") >= min_hours)
    )
