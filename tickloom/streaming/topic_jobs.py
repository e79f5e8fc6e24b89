"""Streaming jobs that publish to the tick topic, deduplicate retries and monitor data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.identity import seq_type
from tickloom.functions.times import MINUTE, seconds_between
from tickloom.operators.frames import subscribed_trades
from tickloom.operators.joins import filter_by_keys
from tickloom.operators.series import split_series
from tickloom.operators.ticks import (
    TICK_FIELDS,
    decode_records,
    encode_records,
    reject_reason,
    filter_usable,
)
from tickloom.sources.scratch import cached
from tickloom.sources.tables import ParquetTable, Table, write_concurrently
from tickloom.sources.topics import Topic
from tickloom.streaming.runner import StreamRun

QUALITY_WINDOW_SCHEMA = "window_start timestamp, records bigint, rejected bigint, not_positive bigint, delayed bigint, alert boolean"

_DEDUP_STATE_SCHEMA = "digest binary, seq bigint, micros bigint"


def publish_feed(
    frames: DataFrame, run: StreamRun, subscriptions: DataFrame, topic: Topic
) -> StreamingQuery:
    """Publish one record per subscribed trade in a stream of frames. Values are not validated."""
    records = encode_records(
        subscribed_trades(frames, subscriptions), "frame_id", "position"
    )
    return run.start(topic.stream_writer(records))


def drop_retries(
    records: DataFrame, run: StreamRun, ticks: Table, within: int = 10 * MINUTE
) -> StreamingQuery:
    """Append valid records, dropping any whose payload was last seen at most ``within`` seconds earlier or later.

    Deduplication state never expires, so ``appended_at`` may move backwards by any amount. Each batch reads
    only the state that could fall within the deduplication window of one of its records.
    """
    spark = records.sparkSession
    dedup_state = ParquetTable(
        spark,
        run.state_path("sightings"),
        schemas.with_seq_type(_DEDUP_STATE_SCHEMA, seq_type(records)),
    )
    within_micros = within * 1_000_000

    def filter_relevant_state(state: DataFrame, new_ticks: DataFrame) -> DataFrame:
        """Filter state to this batch's digests. Entries before the first recent one, and any they supersede, are too old."""
        cutoff_micros = new_ticks.agg(F.min("micros") - within_micros).first()[0]
        min_recent_seq = (
            state.filter(F.col("micros") >= F.lit(cutoff_micros))
            .agg(F.min("seq"))
            .first()[0]
        )
        return filter_by_keys(
            state.filter(F.col("seq") >= F.lit(min_recent_seq)),
            new_ticks.select("digest"),
        )

    def deduplicate(new_ticks: DataFrame, prior_state: DataFrame) -> DataFrame:
        combined = new_ticks.withColumn("is_new", F.lit(True)).unionByName(
            prior_state, allowMissingColumns=True
        )
        series = split_series(
            combined, ["is_new", "seq"], ["digest"], before=1, distinct=False
        )
        is_retry = (
            F.abs(F.col("micros") - series.previous("micros")) <= within_micros
        ).eqNullSafe(True)
        deduplicated = series.rows.withColumn("is_retry", is_retry).filter(
            series.own & F.col("is_new") & ~F.col("is_retry")
        )
        return deduplicated.select("seq", "appended_at", *TICK_FIELDS)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        dedup_columns = {
            "digest": F.unhex(F.sha2("value", 256)),
            "micros": F.unix_micros("appended_at"),
        }
        valid_ticks = filter_usable(decode_records(batch_df)).withColumns(dedup_columns)
        with cached(
            valid_ticks.select(*dedup_columns, "seq", "appended_at", *TICK_FIELDS)
        ) as new_ticks:
            prior_state = dedup_state.read_before(
                batch_id, lambda state: filter_relevant_state(state, new_ticks)
            )
            write_concurrently(
                spark,
                lambda: ticks.append(
                    deduplicate(
                        new_ticks, prior_state.withColumn("is_new", F.lit(False))
                    ),
                    batch_id,
                ),
                lambda: dedup_state.merge(
                    new_ticks.select(schemas.names(_DEDUP_STATE_SCHEMA)),
                    "sightings",
                    batch_id,
                ),
            )

    return run.each_batch(records, process_batch)


def monitor_quality(
    records: DataFrame,
    run: StreamRun,
    path: str,
    max_delay: int = MINUTE,
    alert_percent: int = 1,
) -> StreamingQuery:
    """Maintain a ``QUALITY_WINDOW_SCHEMA`` table of counts per one-hour ``appended_at`` window, sliding every 15 minutes.

    There is no watermark, so no records are dropped and the state grows by 96 small rows per day.
    """
    metrics_table = ParquetTable(records.sparkSession, path, QUALITY_WINDOW_SCHEMA)
    is_valid = reject_reason().isNull()
    counts = (
        decode_records(records)
        .groupBy(
            F.window("appended_at", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            )
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_valid).alias("rejected"),
            F.count_if(is_valid & (F.col("price") <= 0)).alias("not_positive"),
            F.count_if(
                is_valid & (seconds_between("timestamp", "appended_at") > max_delay)
            ).alias("delayed"),
        )
        .withColumn("alert", F.col("rejected") * 100 > F.col("records") * alert_percent)
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if metrics_table.has_batch(batch_id):
            batch_df.write.format("noop").mode(
                "append"
            ).save()  # Spark commits its state only if the batch is consumed
        else:
            metrics_table.merge(batch_df, "windows", batch_id)

    return run.each_batch(counts, process_batch, mode="update")
