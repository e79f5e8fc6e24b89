"""Main streaming job: enrich each tick in the topic with volatility and a next-price forecast."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.numeric import is_finite
from tickloom.operators.archive import unseen_rows
from tickloom.operators.forecast import enrich_series, split_for_ensemble
from tickloom.operators.series import Series
from tickloom.operators.ticks import TICK_FIELDS, decode_records, filter_usable
from tickloom.plans.ingest import rejected_records
from tickloom.settings import DEFAULT_MODEL, ForecastModel
from tickloom.sources.scratch import cached
from tickloom.sources.tables import ParquetTable, Table, write_concurrently
from tickloom.streaming.history import (
    PRICE_HISTORY_SCHEMA,
    advance,
    prepend_history,
    get_latest_prices,
)
from tickloom.streaming.runner import StreamRun, repartition_large_batch
from tickloom.streaming.state import SymbolState


def enrich_topic(
    records: DataFrame,
    run: StreamRun,
    enriched: Table,
    rejects: Table,
    model: ForecastModel = DEFAULT_MODEL,
    warm_start: DataFrame | None = None,
    count_stored: bool = False,
) -> StreamingQuery:
    """Enrich valid records and append them to ``enriched``. Append invalid records to ``rejects``.

    Windows use arrival order: late ticks are appended like any other, and existing rows are never updated.

    To recover from a lost checkpoint, pass the stored enriched rows as ``warm_start``. Each symbol's history
    is rebuilt from them before the first batch, avoiding another warm-up, and records already in either
    target table are skipped. ``count_stored`` adds a ``stored_in_window`` column with the number of
    warm-start ticks remaining in each row's window.
    """
    spark = records.sparkSession
    history_state = SymbolState(
        records, run.state_path("history"), PRICE_HISTORY_SCHEMA
    )
    processed_table = ParquetTable(spark, run.state_path("done_before"))
    if warm_start is not None and not history_state.table.exists():
        if seq_dfs := [
            table.read().select("seq")
            for table in (enriched, rejects)
            if table.exists()
        ]:
            processed_table.replace(
                reduce(lambda acc, df: acc.union(df), seq_dfs).orderBy("seq")
            )
        history_state.update(
            _rebuild_history(warm_start, history_state.table.empty(), model)
        )
    processed_seqs = processed_table.read() if processed_table.exists() else None

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = repartition_large_batch(batch_df.select("seq", "value"), "seq")
        with cached(
            decode_records(
                batch_df
                if processed_seqs is None
                else unseen_rows(batch_df, processed_seqs)
            )
        ) as decoded:
            ticks = filter_usable(decoded).select("seq", *TICK_FIELDS)
            with history_state.of(ticks, batch_id) as history:
                write_concurrently(
                    spark,
                    lambda: enriched.append(
                        _enrich_batch(ticks, history, model, count_stored), batch_id
                    ),
                    lambda: rejects.append(rejected_records(decoded, "seq"), batch_id),
                    lambda: history_state.update(
                        advance(history, ticks, model.reach), batch_id
                    ),
                )

    return run.each_batch(records, process_batch)


def _rebuild_history(
    stored: DataFrame, empty_history: DataFrame, model: ForecastModel
) -> DataFrame:
    """Seed history from stored prices. They predate this stream, so ``ticks_seen`` is 0 and ``last_seq`` is null."""
    valid_closes = stored.filter(F.col("symbol").isNotNull() & is_finite("close"))
    prices = get_latest_prices(
        valid_closes.select("symbol", "seq", F.col("close").alias("price")), model.reach
    )
    return empty_history.unionByName(
        prices.withColumn("ticks_seen", F.lit(0)), allowMissingColumns=True
    )


def _enrich_batch(
    ticks: DataFrame, history: DataFrame, model: ForecastModel, count_stored: bool
) -> DataFrame:
    series = split_for_ensemble(
        prepend_history(ticks, history), model, ["is_new", "seq"], distinct=False
    )
    series = series.narrowed(F.col("is_new"))
    if not count_stored:
        return enrich_series(series, model)
    return enrich_series(
        _with_stored_count(series, model.history), model, extra=["stored_in_window"]
    )


def _with_stored_count(series: Series, window: int) -> Series:
    """Count the warm-start ticks in each window. They precede all other ticks, so they are evicted first."""
    evicted_count = F.row_number().over(series.window) - series.depth(window)
    stored_count = F.greatest(
        F.count_if("is_seed").over(series.so_far) - evicted_count, F.lit(0)
    ).cast("int")
    return replace(
        series, rows=series.rows.withColumn("stored_in_window", stored_count)
    )
