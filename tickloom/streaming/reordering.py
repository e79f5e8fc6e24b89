"""Streaming volatility in trade-time order, buffering ticks so that late arrivals can be reordered.

Event-time progress is tracked per symbol as its maximum trade time so far. Spark's watermark cannot be
used for this because it is global across all symbols.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MINUTE, seconds_between
from tickloom.operators.series import ARRIVAL_ORDER, TRADE_ORDER, split_series
from tickloom.operators.ticks import filter_usable
from tickloom.operators.volatility import with_volatility
from tickloom.settings import HISTORY_LENGTH
from tickloom.sources.scratch import cached
from tickloom.sources.tables import ParquetTable, Table, write_concurrently
from tickloom.streaming.history import PRICE_HISTORY_SCHEMA, advance, prepend_history
from tickloom.streaming.runner import StreamRun
from tickloom.streaming.state import SymbolState, split_by_high_water_mark

_TICK_COLUMNS = ["seq", "symbol", "timestamp", "price"]
_BUFFERED_TICK_SCHEMA = (
    "seq bigint, symbol string, timestamp timestamp, price double, last_seq bigint"
)
_TICK_STATUSES = ("released", "too_late", "waiting")
_FINAL_BATCH = "final"


def reorder_volatility(
    ticks: DataFrame,
    run: StreamRun,
    output: Table,
    rejects: Table | None = None,
    wait: int = 5 * MINUTE,
) -> StreamingQuery:
    """Append each tick of a ``seq``-ordered stream once, with volatility computed in trade-time order.

    A tick is buffered until its symbol's maximum trade time is ``wait`` seconds past it. Ticks that arrive more
    than ``wait`` seconds behind are flagged ``too_late`` and excluded from all windows. Ticks with a ``seq`` at or
    below their symbol's high-water mark from earlier batches go to ``rejects`` (default: ``StreamRun.skipped_rows``).
    """
    if wait <= 0:
        raise ValueError("wait must be positive.")
    (buffer_state, history_state), rejects = _open_state_tables(
        ticks, run
    ), rejects or run.skipped_rows(ticks.sparkSession)
    if buffer_state.table.has_batch(_FINAL_BATCH):
        raise RuntimeError(
            "This stream has ended: its waiting ticks were already released."
        )

    def write_batch(classified: DataFrame, skipped: DataFrame, batch_id: str) -> None:
        released, too_late, buffered = (
            classified.filter(F.col("verdict") == status).drop("verdict")
            for status in _TICK_STATUSES
        )
        with history_state.of(released, batch_id) as history:
            # Sizing the series materializes the caches up front, so the concurrent writes don't each compute them.
            output_df = _build_output_rows(released, too_late, history)
            write_concurrently(
                classified.sparkSession,
                lambda: output.append(output_df, batch_id),
                lambda: rejects.append(skipped, batch_id),
                lambda: buffer_state.update(buffered, batch_id),
                lambda: history_state.update(
                    advance(history, released, HISTORY_LENGTH - 1, TRADE_ORDER),
                    batch_id,
                ),
            )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df), buffer_state.of(batch_df, batch_id) as buffered:
            new_ticks, skipped = split_by_high_water_mark(
                batch_df, buffered.select("symbol", "last_seq").distinct()
            )
            with cached(_classify_ticks(new_ticks, buffered, wait)) as classified:
                write_batch(classified, skipped, batch_id)

    return run.each_batch(filter_usable(ticks), process_batch)


def release_waiting(spark: SparkSession, run: StreamRun, output: Table) -> None:
    """Flush the remaining buffered ticks to ``output``. Call this only after the input has permanently ended."""
    buffer_table = ParquetTable(
        spark, run.state_path("waiting"), f"{_BUFFERED_TICK_SCHEMA}, version bigint"
    )
    buffered = buffer_table.read_before(_FINAL_BATCH)
    buffer_state, history_state = _open_state_tables(buffered, run)
    buffer_state.update(buffered.limit(0), _FINAL_BATCH)
    with cached(buffered), history_state.of(buffered, _FINAL_BATCH) as history:
        output.append(
            _build_output_rows(buffered, buffered.limit(0), history),
            run.label(spark, _FINAL_BATCH),
        )


def _open_state_tables(
    ticks: DataFrame, run: StreamRun
) -> tuple[SymbolState, SymbolState]:
    buffer_state = SymbolState(
        ticks, run.state_path("waiting"), _BUFFERED_TICK_SCHEMA, many_rows=True
    )
    return buffer_state, SymbolState(
        ticks, run.state_path("history"), PRICE_HISTORY_SCHEMA
    )


def _classify_ticks(new_ticks: DataFrame, buffered: DataFrame, wait: int) -> DataFrame:
    """Assign a status to new and buffered ticks. These always include the tick with the symbol's maximum trade time."""
    series = split_series(
        new_ticks.select(*_TICK_COLUMNS, F.col("seq").alias("last_seq")).unionByName(
            buffered
        ),
        ARRIVAL_ORDER,
    )
    with_maxima = series.running_maxima(
        {"clock": F.col("timestamp"), "last_seq": F.col("last_seq")}
    )
    status = (
        F.when(seconds_between("timestamp", "clock") > wait, "too_late")
        .when(seconds_between("timestamp", "clock_overall") >= wait, "released")
        .otherwise("waiting")
    )
    return with_maxima.select(
        *_TICK_COLUMNS,
        status.alias("verdict"),
        F.col("last_seq_overall").alias("last_seq"),
    )


def _build_output_rows(
    released: DataFrame, too_late: DataFrame, history: DataFrame
) -> DataFrame:
    ticks = prepend_history(released.select(_TICK_COLUMNS), history)
    series = split_series(
        ticks, ["is_new", *TRADE_ORDER], before=HISTORY_LENGTH - 1, distinct=False
    )
    on_time = with_volatility(series).filter(series.own & F.col("is_new"))
    on_time = on_time.select(
        *_TICK_COLUMNS, F.lit(False).alias("too_late"), "realized_volatility"
    )
    return on_time.unionByName(
        too_late.select(*_TICK_COLUMNS, F.lit(True).alias("too_late")),
        allowMissingColumns=True,
    )
