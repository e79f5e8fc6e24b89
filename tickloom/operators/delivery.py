"""Reconcile captured trades against topic records to determine delivery status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_finite
from tickloom.functions.times import epoch_ms_to_timestamp
from tickloom.operators.frames import subscribed_trades
from tickloom.operators.series import ARRIVAL_ORDER, split_series
from tickloom.operators.ticks import decode_records, filter_usable
from tickloom.sources.scratch import materialize

ORIGIN_COLUMNS = (
    "frame_id",
    "position",
)  # Unique key and arrival order of a captured trade

_VALUE_COLUMNS = ["symbol", "price", "volume", "epoch_ms"]


def delivery_statuses(
    frames: DataFrame, subscriptions: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each valid subscribed trade with its ``status`` and the ``record_seq`` of its matching record, if any.

    A trade is "expired" if it was captured before the topic's oldest record, "delivered" if it matches a
    record, and "lost" otherwise.
    """
    trades = subscribed_trades(frames, subscriptions, "received_at")
    is_valid = (
        is_finite("price")
        & is_finite("volume")
        & epoch_ms_to_timestamp(F.col("epoch_ms")).isNotNull()
    )
    is_expired = (
        F.col("received_at") < records.agg(F.min("appended_at")).scalar()
    ).eqNullSafe(True)
    trades = materialize(
        trades.filter(is_valid).select(
            *ORIGIN_COLUMNS, *_VALUE_COLUMNS, is_expired.alias("expired")
        ),
        "trades",
    )
    reconciled = match_trades_to_records(trades.filter("NOT expired"), records)
    status = (
        F.when(F.col("expired"), "expired")
        .when(F.col("record_seq").isNotNull(), "delivered")
        .otherwise("lost")
    )
    all_trades = reconciled.unionByName(
        trades.filter("expired"), allowMissingColumns=True
    )
    return all_trades.select(
        *ORIGIN_COLUMNS, *_VALUE_COLUMNS, status.alias("status"), "record_seq"
    )


def match_trades_to_records(trades: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``record_seq`` by matching a trade's k-th occurrence to the k-th usable record with the same values, if any.

    The join key includes the rank, so heavily duplicated trades cause neither a many-to-many join nor skew.
    """
    ticks = filter_usable(decode_records(records.select("seq", "value"))).withColumn(
        "epoch_ms", F.unix_millis("timestamp")
    )
    ticks = materialize(ticks.select("seq", *_VALUE_COLUMNS), "ticks")
    ranked_ticks = split_series(
        ticks, ARRIVAL_ORDER, _VALUE_COLUMNS, distinct=False
    ).ranked()
    ranked_trades = split_series(
        trades, ORIGIN_COLUMNS, _VALUE_COLUMNS, distinct=False
    ).ranked()
    joined = ranked_trades.join(
        ranked_ticks.select(*_VALUE_COLUMNS, "rank", F.col("seq").alias("record_seq")),
        [*_VALUE_COLUMNS, "rank"],
        "left",
    )
    return joined.select(*trades.columns, "record_seq")
