"""CLI commands. Each parameter after ``spark`` maps to a command-line option of the same name."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators.checks import quality_report
from tickloom.plans import end_to_end, ingest, marts, storage
from tickloom.queries.catalog import QUERIES
from tickloom.settings import MART_SYMBOL, ForecastModel
from tickloom.sources.locations import open_table, open_topic
from tickloom.sources.scratch import cached
from tickloom.sources.tables import ParquetTable, Table
from tickloom.streaming import (
    arrivals,
    enrichment,
    reordering,
    signals,
    topic_jobs,
    upserts,
)
from tickloom.streaming.runner import StreamRun


def _read_table(spark: SparkSession, location: str, schema: str | None) -> DataFrame:
    return open_table(spark, location, schema).read()


def _read_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return ParquetTable(spark, folder, schema).read_stream()


def _open_optional_table(spark: SparkSession, location: str) -> Table | None:
    return open_table(spark, location) if location else None


def _show_and_enforce_checks(report: DataFrame) -> None:
    with cached(report):
        report.show()
        marts.require_passed(report)


def run_all(
    spark: SparkSession,
    frames: str,
    subscriptions: str,
    warehouse: str,
    symbol: str = MART_SYMBOL,
):
    """Run the full pipeline from a captured feed to a validated mart; fail if any quality check fails."""
    inputs = _read_table(spark, frames, schemas.FEED_FRAME_SCHEMA), _read_table(
        spark, subscriptions, schemas.SUBSCRIPTION_SCHEMA
    )
    marts.require_passed(
        end_to_end.run_feed_to_mart(*inputs, warehouse, symbol).quality_report.read()
    )


def publish_feed(
    spark: SparkSession, source: str, subscriptions: str, topic: str, run: StreamRun
):
    """Publish trades for subscribed symbols from a directory of feed frames to a topic."""
    frames_df = _read_stream(spark, source, schemas.FEED_FRAME_SCHEMA)
    subscriptions_df = _read_table(spark, subscriptions, schemas.SUBSCRIPTION_SCHEMA)
    topic_jobs.publish_feed(
        frames_df, run, subscriptions_df, open_topic(spark, topic)
    ).awaitTermination()


def enrich(
    spark: SparkSession,
    topic: str,
    target: str,
    rejects: str,
    run: StreamRun,
    model: ForecastModel,
    warm_start: str = "",
):
    """Enrich each tick in the topic with volatility and a forecast; --warm-start seeds state from stored rows."""
    warm_start_df = (
        _read_table(spark, warm_start, schemas.STORED_TICK_SCHEMA)
        if warm_start
        else None
    )
    tables = open_table(spark, target), open_table(spark, rejects)
    enrichment.enrich_topic(
        open_topic(spark, topic).read_stream(), run, *tables, model, warm_start_df
    ).awaitTermination()


def backfill(
    spark: SparkSession, source: str, target: str, rejects: str, model: ForecastModel
):
    """Rebuild the enriched table from the tick archive."""
    tables = open_table(spark, target), open_table(spark, rejects)
    storage.backfill_enriched(
        _read_table(spark, source, schemas.TICK_SCHEMA), *tables, model
    )


def price_mart(
    spark: SparkSession, source: str, target: str, symbol: str = MART_SYMBOL
):
    """Rebuild one symbol's price mart from the enriched table; intended to run hourly."""
    marts.refresh_price_mart(
        _read_table(spark, source, schemas.STORED_TICK_SCHEMA),
        open_table(spark, target),
        symbol,
    )


def trade_mart(
    spark: SparkSession,
    source: str,
    target: str,
    symbol: str = MART_SYMBOL,
    infer_sides: bool = False,
):
    """Rebuild the trade mart (side, price and amount); use --infer-sides if the source has no trade side."""
    marts.refresh_trade_mart(
        _read_table(spark, source, None), open_table(spark, target), symbol, infer_sides
    )


def quality_gate(spark: SparkSession, mart: str):
    """Run the four data quality checks on a price mart; fail if any check fails."""
    _show_and_enforce_checks(
        quality_report(_read_table(spark, mart, schemas.PRICE_MART_SCHEMA))
    )


def unique_mart(
    spark: SparkSession,
    source: str,
    target: str,
    rejects: str,
    symbol: str = MART_SYMBOL,
):
    """Rebuild the price mart with one complete row per timestamp, so that it passes its quality checks."""
    stored_df = _read_table(spark, source, schemas.STORED_TICK_SCHEMA)
    marts.refresh_unique_timestamp_mart(
        stored_df, open_table(spark, target), open_table(spark, rejects), symbol
    )


def symbol_marts(
    spark: SparkSession, source: str, subscriptions: str, target: str, report: str
):
    """Refresh the price mart of every subscribed symbol that passes its quality checks."""
    inputs = _read_table(spark, source, schemas.STORED_TICK_SCHEMA), _read_table(
        spark, subscriptions, schemas.SUBSCRIPTION_SCHEMA
    )
    marts.refresh_symbol_marts(
        *inputs, ParquetTable(spark, target), open_table(spark, report)
    )


def merge_mart(spark: SparkSession, source: str, target: str, run: StreamRun):
    """Merge newly stored rows into the all-symbol price mart."""
    upserts.maintain_mart(
        _read_stream(spark, source, schemas.STORED_TICK_SCHEMA), run, target
    ).awaitTermination()


def load_frames(spark: SparkSession, source: str, target: str, rejects: str):
    """Load text files of feed messages into a tick table."""
    ingest.load_frame_files(
        spark, source, open_table(spark, target), open_table(spark, rejects)
    )


def republish(spark: SparkSession, source: str, topic: str):
    """Republish the tick archive to a topic."""
    ingest.republish_archive(
        _read_table(spark, source, schemas.TICK_SCHEMA), open_topic(spark, topic)
    )


def conform(spark: SparkSession, source: str, target: str, rejects: str):
    """Split a table of topic records into typed ticks and rejected records."""
    records_df = _read_table(spark, source, schemas.TOPIC_RECORD_SCHEMA)
    ingest.conform_records(
        records_df, open_table(spark, target), open_table(spark, rejects)
    )


def append(spark: SparkSession, source: str, target: str):
    """Append enriched rows that are not already in the target."""
    storage.append_unseen(_read_table(spark, source, None), open_table(spark, target))


def compact(spark: SparkSession, source: str, target: str):
    """Write a deduplicated copy of the enriched table, partitioned by trade date."""
    storage.compact_by_date(
        _read_table(spark, source, None), ParquetTable(spark, target)
    )


def filter_prints(spark: SparkSession, source: str, target: str, rejects: str):
    """Split the tick archive into clean ticks and bad prints."""
    storage.filter_bad_prints(
        _read_table(spark, source, schemas.TICK_SCHEMA),
        open_table(spark, target),
        open_table(spark, rejects),
    )


def merge_recovered(
    spark: SparkSession, source: str, recovered: str, target: str, rejects: str
):
    """Merge the tick archive with recovered ticks and write the result to the target."""
    inputs = _read_table(spark, source, schemas.TICK_SCHEMA), _read_table(
        spark, recovered, schemas.RECOVERED_TICK_SCHEMA
    )
    storage.merge_recovered_ticks(
        *inputs, open_table(spark, target), open_table(spark, rejects)
    )


def restate(
    spark: SparkSession, source: str, recovered: str, target: str, model: ForecastModel
):
    """Recompute only the rows affected by recovered ticks and upsert them into the enriched table."""
    inputs = _read_table(spark, source, schemas.TICK_SCHEMA), _read_table(
        spark, recovered, schemas.RECOVERED_TICK_SCHEMA
    )
    storage.restate(*inputs, open_table(spark, target), model)


def repair(
    spark: SparkSession,
    source: str,
    recovered: str,
    merged: str,
    rejects: str,
    enriched: str,
    mart: str,
    model: ForecastModel,
    symbol: str = MART_SYMBOL,
):
    """Merge recovered ticks, repair the enriched table and rebuild the price mart after an outage."""
    inputs = _read_table(spark, source, schemas.TICK_SCHEMA), _read_table(
        spark, recovered, schemas.RECOVERED_TICK_SCHEMA
    )
    tables = (
        open_table(spark, location) for location in (merged, rejects, enriched, mart)
    )
    storage.repair_enriched(*inputs, *tables, symbol, model)


def deliver(
    spark: SparkSession, source: str, target: str, mart: str, symbol: str = MART_SYMBOL
):
    """Append new enriched rows to the target, then rebuild and validate the mart; fail if any check fails."""
    tables = open_table(spark, target), open_table(spark, mart)
    _show_and_enforce_checks(
        storage.append_and_refresh(_read_table(spark, source, None), *tables, symbol)
    )


def redeliver(
    spark: SparkSession,
    frames: str,
    subscriptions: str,
    topic: str,
    report: str,
    send_to: str = "",
):
    """Publish undelivered captured trades to the topic (or --send-to) and write a report covering all trades."""
    inputs = _read_table(spark, frames, schemas.FEED_FRAME_SCHEMA), _read_table(
        spark, subscriptions, schemas.SUBSCRIPTION_SCHEMA
    )
    target = open_topic(spark, send_to or topic)
    records_df = open_topic(spark, topic).records()
    redelivered_df = target.records() if send_to else None
    open_table(spark, report).replace(
        ingest.redeliver_lost(*inputs, records_df, target, redelivered_df)
    )


def consume(spark: SparkSession, topic: str, target: str, rejects: str, run: StreamRun):
    """Append ticks from an unkeyed topic, assigning tick numbers and computing volatility in arrival order."""
    tables = open_table(spark, target), open_table(spark, rejects)
    arrivals.assign_tick_numbers(
        open_topic(spark, topic).read_stream(), run, *tables
    ).awaitTermination()


def drop_retries(spark: SparkSession, topic: str, target: str, run: StreamRun):
    """Append the topic's accepted ticks, dropping duplicates caused by producer retries."""
    topic_jobs.drop_retries(
        open_topic(spark, topic).read_stream(), run, open_table(spark, target)
    ).awaitTermination()


def monitor(spark: SparkSession, topic: str, target: str, run: StreamRun):
    """Count the topic's rejected records, invalid prices and delays over a one-hour sliding window."""
    spark.conf.set(
        "spark.sql.shuffle.partitions", "4"
    )  # State is small, and each partition has its own state files
    topic_jobs.monitor_quality(
        open_topic(spark, topic).read_stream(), run, target
    ).awaitTermination()


def bars(spark: SparkSession, topic: str, target: str, run: StreamRun):
    """Maintain one-minute OHLCV bars from the topic."""
    upserts.maintain_bars(
        open_topic(spark, topic).read_stream(), run, target
    ).awaitTermination()


def bursts(spark: SparkSession, topic: str, target: str, run: StreamRun):
    """Maintain a table of trading bursts per symbol from the topic."""
    upserts.maintain_bursts(
        open_topic(spark, topic).read_stream(), run, target
    ).awaitTermination()


def latest_forecast(spark: SparkSession, source: str, target: str, run: StreamRun):
    """Maintain a table of the latest enriched row per symbol."""
    upserts.maintain_latest_forecast(
        _read_stream(spark, source, schemas.STORED_TICK_SCHEMA), run, target
    ).awaitTermination()


def score_forecasts(
    spark: SparkSession, source: str, target: str, run: StreamRun, rejects: str = ""
):
    """Score each stored forecast when its symbol's next row arrives."""
    tables = open_table(spark, target), _open_optional_table(spark, rejects)
    signals.score_forecasts(
        _read_stream(spark, source, schemas.STORED_TICK_SCHEMA), run, *tables
    ).awaitTermination()


def spike_alerts(
    spark: SparkSession, source: str, target: str, run: StreamRun, rejects: str = ""
):
    """Append an alert for each tick whose price move exceeds five times the current volatility."""
    tables = open_table(spark, target), _open_optional_table(spark, rejects)
    signals.alert_on_spikes(
        _read_stream(spark, source, schemas.TICK_SCHEMA), run, *tables
    ).awaitTermination()


def reordered_volatility(
    spark: SparkSession,
    source: str,
    target: str,
    run: StreamRun,
    rejects: str = "",
    final: bool = False,
):
    """Append streaming volatility in event-time order; --final also flushes any ticks still buffered at the end."""
    ticks_df = _read_stream(spark, source, schemas.TICK_SCHEMA)
    target_table = open_table(spark, target)
    reordering.reorder_volatility(
        ticks_df, run, target_table, _open_optional_table(spark, rejects)
    ).awaitTermination()
    if final:
        reordering.release_waiting(spark, run, target_table)


def query(spark: SparkSession, name: str, data: str, target: str = ""):
    """Run a predefined query on a data directory and show the first rows, or write the full result to --target."""
    if name not in QUERIES:
        raise SystemExit(
            f"Unknown query {name}. There are: {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data)
    if target:
        open_table(spark, target).replace(result_df)
    else:
        result_df.show()


def superseded(spark: SparkSession, table: str):
    """List table subdirectories that readers no longer need, so a retention policy can delete them."""
    target = ParquetTable(spark, table)
    for name in target.superseded():
        print(target.folder.child(name))
