"""End-to-end pipeline from a captured feed to tick records, enriched table, price mart and quality report."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.functions.identity import composite_seq
from tickloom.operators.checks import quality_report
from tickloom.operators.delivery import ORIGIN_COLUMNS
from tickloom.operators.forecast import enrich_series, split_for_ensemble
from tickloom.operators.frames import subscribed_trades
from tickloom.operators.marts import price_mart
from tickloom.operators.ticks import decode_records, encode_records, filter_usable
from tickloom.plans.ingest import rejected_records
from tickloom.settings import MART_SYMBOL, DEFAULT_MODEL, ForecastModel
from tickloom.sources.scratch import cached
from tickloom.sources.tables import ParquetTable, write_concurrently


class Warehouse(NamedTuple):
    """The job's output tables, each stored in a subdirectory named after its field."""

    records: ParquetTable
    rejects: ParquetTable
    enriched: ParquetTable
    price_mart: ParquetTable
    quality_report: ParquetTable


def run_feed_to_mart(
    frames: DataFrame,
    subscriptions: DataFrame,
    output_dir: str,
    symbol: str = MART_SYMBOL,
    model: ForecastModel = DEFAULT_MODEL,
) -> Warehouse:
    """Run every pipeline stage on a captured feed.

    Each stage reads the previous stage's output and overwrites its own table, so reruns are idempotent
    after an interruption at any point. Failed quality checks are reported but do not drop rows.
    """
    spark = frames.sparkSession
    tables = Warehouse(
        *(ParquetTable(spark, f"{output_dir}/{name}") for name in Warehouse._fields)
    )
    tables.records.replace(
        encode_records(subscribed_trades(frames, subscriptions), *ORIGIN_COLUMNS)
    )

    with cached(
        decode_records(
            tables.records.read().withColumn("seq", composite_seq(*ORIGIN_COLUMNS))
        )
    ) as decoded:
        series = split_for_ensemble(
            filter_usable(decoded), model, ORIGIN_COLUMNS, distinct=False
        )
        write_concurrently(
            spark,
            lambda: tables.enriched.replace(
                enrich_series(series, model, ORIGIN_COLUMNS)
            ),
            lambda: tables.rejects.replace(
                rejected_records(decoded, "seq", *ORIGIN_COLUMNS)
            ),
        )

    tables.price_mart.replace(
        price_mart(tables.enriched.read(), symbol, extra=ORIGIN_COLUMNS)
    )
    tables.quality_report.replace(quality_report(tables.price_mart.read()))
    return tables
