"""Consume a topic without keys or sequence numbers, where each symbol's ticks span all partitions."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.joins import join_lookup
from tickloom.operators.series import split_series
from tickloom.operators.ticks import TICK_FIELDS, decode_records, filter_usable
from tickloom.operators.volatility import with_volatility
from tickloom.plans.ingest import rejected_records
from tickloom.settings import HISTORY_LENGTH
from tickloom.sources.scratch import cached
from tickloom.sources.tables import ParquetTable, Table, write_concurrently
from tickloom.sources.topics import arrival_seq
from tickloom.streaming.history import PRICE_HISTORY_SCHEMA, advance, prepend_history
from tickloom.streaming.runner import StreamRun
from tickloom.streaming.state import SymbolState

_RECORD_KEY_COLUMNS = ["partition_no", "offset_no"]
_ORIGIN_COLUMNS = ["seq", *_RECORD_KEY_COLUMNS, "appended_at"]
_NUM_RANGES = 64


def assign_tick_numbers(
    records: DataFrame, run: StreamRun, ticks: Table, rejects: Table
) -> StreamingQuery:
    """Append valid records to ``ticks``, with ``tick_no`` and volatility computed in arrival order.

    Records are ordered by ``arrival_seq`` and deduplicated on partition and offset, keeping the first arrival.
    Invalid records are written to ``rejects``.
    """
    records = records.select(
        arrival_seq().alias("seq"), *_RECORD_KEY_COLUMNS, "appended_at", "value"
    )
    history_state = SymbolState(
        records, run.state_path("history"), PRICE_HISTORY_SCHEMA
    )
    consumed_offsets = ParquetTable(
        records.sparkSession,
        run.state_path("consumed"),
        "partition_no bigint, offset_no bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            decode_records(
                _drop_consumed_records(batch_df, consumed_offsets.read_before(batch_id))
            )
        ) as decoded:
            valid_ticks = filter_usable(decoded).select(*_ORIGIN_COLUMNS, *TICK_FIELDS)
            with history_state.of(valid_ticks, batch_id) as history:
                write_concurrently(
                    batch_df.sparkSession,
                    lambda: ticks.append(_numbered(valid_ticks, history), batch_id),
                    lambda: rejects.append(
                        rejected_records(decoded, *_ORIGIN_COLUMNS), batch_id
                    ),
                    lambda: history_state.update(
                        advance(history, valid_ticks, HISTORY_LENGTH - 1), batch_id
                    ),
                    lambda: consumed_offsets.merge(
                        decoded.select(_RECORD_KEY_COLUMNS), "offsets", batch_id
                    ),
                )

    return run.each_batch(records, process_batch)


def _drop_consumed_records(
    records: DataFrame, consumed_offsets: DataFrame
) -> DataFrame:
    """Deduplicate records and drop those already consumed. Only this batch's offset ranges are looked up."""
    bounds = [agg_fn(name) for name in _RECORD_KEY_COLUMNS for agg_fn in (F.min, F.max)]
    ranges = (
        records.groupBy(F.pmod("partition_no", F.lit(_NUM_RANGES)))
        .agg(*bounds)
        .collect()
    )
    range_filters = (
        F.col("partition_no").between(*row[1:3]) & F.col("offset_no").between(*row[3:])
        for row in ranges
    )
    deduplicated = records.groupBy(_RECORD_KEY_COLUMNS).agg(
        F.min(F.struct("seq", "appended_at", "value")).alias("first")
    )
    consumed_in_range = consumed_offsets.filter(
        reduce(or_, range_filters, F.lit(False))
    )
    return deduplicated.join(consumed_in_range, _RECORD_KEY_COLUMNS, "anti").select(
        *_RECORD_KEY_COLUMNS, "first.*"
    )


def _numbered(ticks: DataFrame, history: DataFrame) -> DataFrame:
    series = split_series(
        prepend_history(ticks, history),
        ["is_new", "seq"],
        before=HISTORY_LENGTH - 1,
        distinct=False,
    )
    ranked = series.narrowed(F.col("is_new")).ranked(with_volatility(series))
    with_prior_counts = join_lookup(
        ranked, history.select("symbol", "ticks_seen"), ["symbol"], "left"
    )
    tick_no = F.col("rank") + F.zeroifnull("ticks_seen")
    return with_prior_counts.select(
        *ticks.columns, tick_no.alias("tick_no"), "realized_volatility"
    )
