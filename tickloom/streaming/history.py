"""Per-symbol price history persisted across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.identity import composite_seq, seq_type
from tickloom.operators.series import ARRIVAL_ORDER, Series, get_latest_rows
from tickloom.operators.ticks import decode_records, filter_usable
from tickloom.operators.volatility import with_volatility
from tickloom.settings import HISTORY_LENGTH
from tickloom.sources.scratch import cached
from tickloom.sources.tables import ParquetTable
from tickloom.streaming.runner import StreamRun
from tickloom.streaming.state import SymbolState

PRICE_HISTORY_SCHEMA = (
    "symbol string, ticks_seen bigint, last_seq bigint, prices array<double>"
)


def get_latest_prices(
    ticks: DataFrame, max_length: int, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each symbol's last ``max_length`` prices as ``prices``, oldest first, ignoring duplicate ticks."""
    sorted_prices = F.sort_array(F.collect_list(F.struct(*order, "price")))["price"]
    return (
        get_latest_rows(ticks, max_length, order)
        .rows.groupBy("symbol")
        .agg(sorted_prices.alias("prices"))
    )


def advance(
    history: DataFrame,
    ticks: DataFrame,
    max_length: int,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the history updated with ``ticks``, retaining at most ``max_length`` prices per symbol."""
    new_prices = get_latest_prices(ticks, max_length, order).withColumnRenamed(
        "prices", "new_prices"
    )
    tick_stats = ticks.groupBy("symbol").agg(
        F.count("*").alias("new_ticks"), F.max("seq").alias("new_seq")
    )
    all_prices = F.concat(
        *[F.coalesce(name, F.array()) for name in ("prices", "new_prices")]
    )
    return history.join(new_prices.join(tick_stats, "symbol"), "symbol", "full").select(
        "symbol",
        (F.zeroifnull("ticks_seen") + F.zeroifnull("new_ticks")).alias("ticks_seen"),
        F.greatest("last_seq", "new_seq").alias("last_seq"),
        F.slice(
            all_prices, -F.least(F.size(all_prices), F.lit(max_length)), max_length
        ).alias("prices"),
    )


def prepend_history(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Union the ticks with one row for each price in their symbols' history.

    Sorting by ``is_new`` first and ``seq`` last puts historical prices before new ticks, oldest first.
    ``is_seed`` flags the prices used to initialize the history.
    """
    position = F.col("place")
    seq = composite_seq(position) if seq_type(ticks) == "string" else position
    history_rows = (
        history.withColumn("seeds", F.size("prices") - F.col("ticks_seen"))
        .select("symbol", "seeds", F.posexplode("prices").alias("place", "price"))
        .withColumns(
            {"seq": seq, "is_new": F.lit(False), "is_seed": position < F.col("seeds")}
        )
        .drop("seeds", "place")
    )
    new_ticks = ticks.withColumns({"is_new": F.lit(True), "is_seed": F.lit(False)})
    return new_ticks.unionByName(history_rows, allowMissingColumns=True)


def track_history(
    records: DataFrame, run: StreamRun, path: str, window: int = HISTORY_LENGTH
) -> StreamingQuery:
    """Maintain a ``PRICE_HISTORY_SCHEMA`` table from the topic. Symbols never expire.

    Each symbol retains one window of prices, plus the lookback needed to compute their volatilities.
    """
    history_state = SymbolState(records, path, PRICE_HISTORY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        valid_ticks = filter_usable(decode_records(batch_df)).select(
            "symbol", "seq", "price"
        )
        with cached(valid_ticks) as ticks, history_state.of(ticks, batch_id) as history:
            history_state.update(advance(history, ticks, 2 * window - 1), batch_id)

    return run.each_batch(records, process_batch)


def read_windows(
    spark: SparkSession, path: str, window: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each symbol's last ``window`` prices and their ``volatilities`` from a ``track_history`` table."""
    history = ParquetTable(spark, path).read()
    prices = history.select(
        "symbol",
        "ticks_seen",
        "last_seq",
        F.posexplode("prices").alias("place", "price"),
    )
    volatility_df = with_volatility(Series(prices, ("symbol",), ("place",)), window)
    entries = F.sort_array(
        F.collect_list(F.struct("place", "price", "realized_volatility"))
    )
    latest = F.slice(entries, -F.least(F.size(entries), F.lit(window)), window)
    return volatility_df.groupBy("symbol", "ticks_seen", "last_seq").agg(
        latest["price"].alias("prices"),
        latest["realized_volatility"].alias("volatilities"),
    )
