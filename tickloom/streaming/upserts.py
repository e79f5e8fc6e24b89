"""Tables maintained by upserting each micro-batch.

Late ticks are never dropped, so a watermark cannot bound the state store. The output table serves as the
state instead: each batch is aggregated independently and written as a new part, and parts are merged on
read or during compaction. A batch therefore writes only its own keys, and batch order does not matter.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.operators import bars
from tickloom.operators.marts import is_complete
from tickloom.operators.ticks import all_not_null, decode_records
from tickloom.sources.merge_rules import MERGE_RULES
from tickloom.sources.tables import ParquetTable
from tickloom.streaming.runner import StreamRun

MERGED_MART_SCHEMA = f"{schemas.PRICE_MART_SCHEMA}, seq bigint"
LATEST_FORECAST_SCHEMA = (
    "symbol string, seq bigint, timestamp timestamp, close double, volume double, "
    "realized_volatility double, final_forecast double"
)


def maintain_bars(records: DataFrame, run: StreamRun, path: str) -> StreamingQuery:
    """Maintain one-minute OHLCV bars from the topic. A late tick updates its bar regardless of age."""
    return _merge_batches(
        bars.filter_tradable(decode_records(records)),
        run,
        path,
        "bars",
        bars.partial_bars,
    )


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the bars written by ``maintain_bars``."""
    return (
        ParquetTable(spark, path)
        .read()
        .select("symbol", "bar_start", *bars.ohlcv_columns())
    )


def maintain_bursts(records: DataFrame, run: StreamRun, path: str) -> StreamingQuery:
    """Maintain per-symbol trading bursts from the topic. A late tick may extend a burst or merge two."""
    return _merge_batches(
        bars.filter_tradable(decode_records(records)),
        run,
        path,
        "bursts",
        bars.burst_pieces,
    )


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Read the bursts written by ``maintain_bursts``, including those still open."""
    return bars.merge_bursts_across_days(ParquetTable(spark, path).read())


def maintain_mart(stored: DataFrame, run: StreamRun, path: str) -> StreamingQuery:
    """Upsert newly stored rows into an all-symbol price mart, keeping the highest ``seq`` per symbol and timestamp.

    The checkpoint tracks processed increments, so an hourly run reads only new data.
    """
    valid_rows = stored.filter(all_not_null("symbol", "timestamp")).select(
        schemas.names(MERGED_MART_SCHEMA)
    )
    return _merge_batches(valid_rows, run, path, "mart")


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read the price mart written by ``maintain_mart``."""
    return ParquetTable(spark, path).read()


def maintain_latest_forecast(
    stored: DataFrame, run: StreamRun, path: str
) -> StreamingQuery:
    """Maintain the latest complete enriched row for each symbol. A late row never overwrites a newer one."""
    complete_rows = stored.filter(all_not_null("symbol") & is_complete())
    return _merge_batches(
        complete_rows.select(schemas.names(LATEST_FORECAST_SCHEMA)), run, path, "latest"
    )


def _merge_batches(
    stream: DataFrame,
    run: StreamRun,
    path: str,
    rule: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    table = ParquetTable(stream.sparkSession, path)
    combine = MERGE_RULES[rule].combine
    return run.each_batch(
        stream,
        lambda batch_df, batch_id: table.merge(
            combine(transform(batch_df)), rule, batch_id
        ),
    )
