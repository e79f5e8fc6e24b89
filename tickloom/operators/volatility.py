"""Per-tick log returns and volatility.

The ``with_`` functions add columns to a ``Series`` and are shared by batch and streaming jobs. The others
take an archive of raw ticks and return one row per distinct valid tick, computed in trade-time order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import moments
from tickloom.functions.numeric import log_price, log_ratio, round_volatility
from tickloom.functions.times import HOUR, add_seconds
from tickloom.operators.recurrence import with_decayed_sum
from tickloom.operators.series import ROW_NUMBER, Series, split_series
from tickloom.operators.ticks import filter_positive_price, filter_usable
from tickloom.settings import HISTORY_LENGTH
from tickloom.sources.scratch import materialize

EWMA_DECAY = 0.94


def with_log_returns(series: Series) -> DataFrame:
    """Add ``log_price`` and ``log_return``, null where they depend on a non-positive price. Looks back 1 row."""
    rows = series.rows.withColumn("log_price", log_price("price"))
    return rows.withColumn(
        "log_return", F.col("log_price") - series.previous("log_price")
    )


def with_price_ratios(series: Series) -> DataFrame:
    """Add ``log_return`` for positive prices, keeping full precision even for tiny changes. Looks back 1 row."""
    return series.rows.withColumn(
        "log_return", log_ratio(F.col("price"), series.previous("price"))
    )


def with_volatilities(
    series: Series, windows: Mapping[str, int], numbered: bool = False
) -> DataFrame:
    """Add a rounded rolling volatility for each column name and window size (in prices) in ``windows``.

    Volatility is the population standard deviation of the window's log returns: 0 on the first tick, and
    otherwise null while the window contains a non-positive price. Looks back one row fewer than the
    largest window size. ``numbered`` adds ``ROW_NUMBER``.
    """
    terms = moments.moment_terms("log_return")
    totals = {
        f"{name}_so_far": F.sum(term).over(series.so_far)
        for name, term in terms.items()
    }
    rows = with_log_returns(series).withColumns(
        {**totals, ROW_NUMBER: F.row_number().over(series.window)}
    )
    lagged_totals = {
        f"{total}_{size}": F.lag(total, size - 1, 0)
        for total in totals
        for size in windows.values()
    }
    rows = rows.withColumns(
        {name: lag.over(series.window) for name, lag in lagged_totals.items()}
    )
    volatility = F.coalesce(round_volatility(moments.population_stddev()), F.lit(0.0))
    for column, size in windows.items():
        rows = rows.withColumns(
            {
                name: F.expr(f"{name}_so_far - {name}_so_far_{size}")
                for name in moments.COLUMNS
            }
        )
        has_all_returns = (
            F.col(moments.COUNT_COLUMN) == F.least(ROW_NUMBER, F.lit(size)) - 1
        )
        rows = rows.withColumn(column, F.when(has_all_returns, volatility))
    return rows.select(
        *series.rows.columns, *windows, *([ROW_NUMBER] if numbered else [])
    )


def with_volatility(
    series: Series, window_size: int = HISTORY_LENGTH, numbered: bool = False
) -> DataFrame:
    """Add ``realized_volatility`` over the last ``window_size`` prices, plus ``ROW_NUMBER`` if ``numbered``."""
    return with_volatilities(series, {"realized_volatility": window_size}, numbered)


def log_returns(ticks: DataFrame) -> DataFrame:
    """Compute each tick's log price and its log return since the symbol's previous tick."""
    series = split_series(filter_usable(ticks), before=1)
    rows = with_log_returns(series).filter(series.own)
    return rows.select("seq", "symbol", "timestamp", "price", "log_price", "log_return")


def realized_volatility(
    ticks: DataFrame, window_size: int = HISTORY_LENGTH
) -> DataFrame:
    """Compute rolling volatility per symbol. The ``window_size`` column holds the number of prices actually used."""
    series = split_series(filter_usable(ticks), before=window_size - 1)
    rows = (
        with_volatility(series, window_size)
        .withColumn("window_size", series.depth(window_size))
        .filter(series.own)
    )
    return rows.select(
        "seq", "symbol", "timestamp", "price", "window_size", "realized_volatility"
    )


def multi_window_volatility(
    ticks: DataFrame, window_sizes: Sequence[int] = (20, 100, 1000)
) -> DataFrame:
    """Compute volatility over several window sizes, and the ratio of the shortest window's to the longest's."""
    windows = {f"volatility_{size}": size for size in sorted(window_sizes)}
    series = split_series(filter_usable(ticks), before=max(window_sizes) - 1)
    ratio = F.try_divide(
        f"volatility_{min(window_sizes)}", f"volatility_{max(window_sizes)}"
    )
    rows = with_volatilities(series, windows).filter(series.own)
    return rows.select(
        "seq", "symbol", "timestamp", *windows, ratio.alias("short_long_ratio")
    )


def price_history(ticks: DataFrame, window_size: int = HISTORY_LENGTH) -> DataFrame:
    """Collect each tick's trailing window into aligned ``prices`` and ``volatilities`` arrays, oldest first."""
    series = split_series(filter_usable(ticks), before=2 * (window_size - 1))
    frame = series.window.rowsBetween(1 - window_size, Window.currentRow)
    # collect_list drops nulls, so use -1 as a sentinel for missing volatility.
    cols = {
        "prices": F.col("price"),
        "volatilities": F.coalesce("realized_volatility", F.lit(-1.0)),
    }
    rows = with_volatility(series, window_size).withColumns(
        {n: F.collect_list(c).over(frame) for n, c in cols.items()}
    )
    nulls_restored = F.transform(
        "volatilities", lambda value: F.when(value >= 0, value)
    )
    volatilities = F.when(F.array_min("volatilities") < 0, nulls_restored).otherwise(
        F.col("volatilities")
    )
    return rows.filter(series.own).select(
        "seq", "symbol", "timestamp", "prices", volatilities.alias("volatilities")
    )


def time_window_volatility(ticks: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Compute the volatility of all returns in the trailing ``seconds``, with both bounds inclusive.

    Each tick is exploded into three events on its symbol's timeline: its return enters the window, the
    window is read, and its return leaves ``seconds`` later. A running sum over the events then always
    equals the sum over the sliding window.
    """
    enter, read, leave = -1, 0, 1

    def explode_events(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("event", F.explode(F.lit([enter, read, leave])))
        return rows.withColumn(
            "at",
            add_seconds(
                "timestamp", F.when(F.col("event") == leave, seconds).otherwise(0)
            ),
        )

    ticks = filter_positive_price(ticks)
    prices = split_series(ticks, before=1)
    returns = (
        with_price_ratios(prices)
        .filter(prices.own)
        .select("seq", "symbol", "timestamp", "log_return")
    )
    if prices.cuts:  # running sums over a split series read their input twice
        returns = materialize(returns, "returns")
    events = split_series(
        explode_events(returns),
        ["at", "event", "seq"],
        distinct=False,
        like=explode_events(ticks),
    )
    deltas = {
        name: term * -F.col("event")
        for name, term in moments.moment_terms("log_return").items()
    }
    window_sums = events.running_sums(deltas).filter(F.col("event") == read)
    return window_sums.select(
        "seq",
        "symbol",
        F.col("at").alias("timestamp"),
        F.col(moments.COUNT_COLUMN).alias("return_count"),
        round_volatility(moments.population_stddev()).alias("hour_volatility"),
    )


def ewma_term(series: Series, decay: float) -> Column:
    """Return a row's contribution to the EWMA variance. The first ``log_return`` has weight 1. Looks back 2 rows."""
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1.")
    return (
        F.when(series.depth(3) == 2, 1.0).otherwise(1 - decay)
        * F.col("log_return") ** 2
    )


def ewma_volatility(ticks: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute exponentially weighted volatility over each symbol's full history, applying ``decay`` per tick."""
    series = split_series(filter_positive_price(ticks).drop("volume"), before=2)
    rows = with_decayed_sum(
        series, with_price_ratios(series), "variance", ewma_term(series, decay), decay
    )
    volatility = F.when(F.col("log_return").isNotNull(), F.sqrt("variance"))
    return rows.select(
        "seq", "symbol", "timestamp", volatility.alias("ewma_volatility")
    )
