"""Summaries of volatility and returns per symbol, from an archive of raw ticks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import round_volatility
from tickloom.functions.times import utc_date
from tickloom.operators.joins import join_lookup
from tickloom.operators.series import ARRIVAL_ORDER, split_series
from tickloom.operators.ticks import filter_positive_price, filter_usable
from tickloom.operators.volatility import with_price_ratios, with_volatilities
from tickloom.settings import HISTORY_LENGTH
from tickloom.sources.scratch import materialize


def daily_volatility_leaders(
    ticks: DataFrame, top_n: int = 10, min_ticks: int = 10
) -> DataFrame:
    """Return each UTC day's ``top_n`` most volatile symbols, by the square root of the sum of squared returns."""
    dated = filter_positive_price(ticks).withColumn("trade_date", utc_date("timestamp"))
    series = split_series(dated, keys=["symbol", "trade_date"], before=1)
    volatility = round_volatility(F.sqrt(F.sum(F.col("log_return") ** 2)))
    daily_stats = (
        with_price_ratios(series)
        .filter(series.own)
        .groupBy("symbol", "trade_date")
        .agg(F.count("*").alias("ticks"), volatility.alias("daily_volatility"))
        .filter(F.col("ticks") >= min_ticks)
    )
    # Spark also applies the top-N limit before the shuffle, so no task processes a whole day.
    rank = F.row_number().over(
        Window.partitionBy("trade_date").orderBy(F.desc("daily_volatility"), "symbol")
    )
    ranked = daily_stats.select(
        "trade_date", rank.alias("place"), "symbol", "ticks", "daily_volatility"
    )
    return ranked.filter(F.col("place") <= top_n)


def volatility_episodes(
    ticks: DataFrame, factor: float = 2.0, window_size: int = HISTORY_LENGTH
) -> DataFrame:
    """Find runs of consecutive ticks whose volatility exceeds ``factor`` times the symbol's exact median."""
    series = split_series(filter_usable(ticks), before=window_size)
    rows = with_volatilities(series, {"volatility": window_size}).withColumn(
        "earlier", series.previous("volatility")
    )
    rows = rows.filter(series.own & F.col("volatility").isNotNull())
    vol_rows = materialize(
        rows.select("symbol", "seq", "timestamp", "volatility", "earlier"), "volatility"
    )

    threshold = factor * F.col("usual_volatility")
    high_vol = join_lookup(vol_rows, _median_volatility(vol_rows), ["symbol"]).filter(
        F.col("volatility") > threshold
    )
    run_start_flag = F.when(F.col("earlier") > threshold, 0).otherwise(1)
    return (
        split_series(materialize(high_vol, "high"), distinct=False)
        .running_sums({"run": run_start_flag})
        .groupBy("symbol", "run")
        .agg(
            F.min(F.struct("timestamp", "seq"))["seq"].alias("first_seq"),
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("ticks"),
            F.max("volatility").alias("peak_volatility"),
            F.max("usual_volatility").alias("usual_volatility"),
        )
        .drop("run")
    )


def _median_volatility(rows: DataFrame) -> DataFrame:
    """Return each symbol's lower median, if positive. Rounded values repeat often, so a histogram saves a full sort."""
    histogram = split_series(
        rows.groupBy("symbol", "volatility").count(), ["volatility"], distinct=False
    )
    upper_half = histogram.running_sums({"count": F.col("count")}).filter(
        2 * F.col("count") >= F.col("count_overall")
    )
    medians = upper_half.groupBy("symbol").agg(
        F.min("volatility").alias("usual_volatility")
    )
    return medians.filter(F.col("usual_volatility") > 0)


def arrival_order_drift(
    ticks: DataFrame, window_size: int = HISTORY_LENGTH
) -> DataFrame:
    """Compare each symbol's volatility in arrival order, as computed by a stream, with that in trade-time order."""
    ticks = filter_usable(ticks)
    arrival_series = split_series(ticks, ARRIVAL_ORDER, before=window_size - 1)
    arrivals = arrival_series.ranked(
        with_volatilities(arrival_series, {"live": window_size})
    )
    arrivals = arrivals.select(
        "symbol",
        "timestamp",
        "seq",
        "price",
        "live",
        F.col("rank").alias("arrival_rank"),
    )
    if arrival_series.cuts:  # ranking a split series reads its input twice
        arrivals = materialize(arrivals, "arrivals")
    trade_series = split_series(
        arrivals, before=window_size - 1, distinct=False, like=ticks
    )
    return (
        trade_series.ranked(with_volatilities(trade_series, {"settled": window_size}))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(F.col("rank") != F.col("arrival_rank")).alias("moved_ticks"),
            F.count_if(~F.equal_null("live", "settled")).alias("changed_ticks"),
            F.coalesce(
                F.max(F.abs(F.col("live") - F.col("settled"))), F.lit(0.0)
            ).alias("max_difference"),
        )
    )


def approx_return_quantiles(
    ticks: DataFrame,
    probabilities: Sequence[float] = (0.01, 0.05, 0.5, 0.95, 0.99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate return quantiles per symbol with a mergeable sketch. Relative rank error is at most 1/``accuracy``."""
    series = split_series(filter_positive_price(ticks), before=1)
    returns = with_price_ratios(series).filter(
        series.own & F.col("log_return").isNotNull()
    )
    quantiles = returns.groupBy("symbol").agg(
        F.count("*").alias("return_count"),
        F.lit(list(probabilities)).alias("probability"),
        F.percentile_approx("log_return", list(probabilities), accuracy).alias(
            "quantile"
        ),
    )
    rows = quantiles.select(
        "symbol", "return_count", F.inline(F.arrays_zip("probability", "quantile"))
    )
    return rows.select("symbol", "probability", "return_count", "quantile")
