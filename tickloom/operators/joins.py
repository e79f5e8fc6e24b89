"""Joins between a large table with skewed join keys and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES_SETTING = "spark.tickloom.broadcastBytes"
SALT_ROWS_SETTING = "spark.tickloom.saltRows"

_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 64  # minimum size of a row in a broadcast hash table
_MAX_HOT_KEYS = 100_000  # any remaining key has less than 1 / _MAX_HOT_KEYS of the rows
_ROWS_PER_SALT = 2_000_000
_MIN_ROWS_PER_SALT = 100
_STREAM_SALTS = 16
_MAX_FILTER_KEYS = 64
_SHORT_KEY_BYTES = 1024


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Join to a lookup table with one row per key. Supports inner, left, semi and anti joins.

    The lookup's size is estimated eagerly on the executors; it is collected and broadcast only if small enough.
    Otherwise this falls back to ``join_salted``. If the join key is unique, pass ``skewed=False`` to skip key counts.
    """
    if estimate_size_bytes(lookup) > get_broadcast_threshold(rows):
        return (
            join_salted(rows, lookup, on, how)
            if skewed
            else rows.join(lookup.hint("merge"), list(on), how)
        )
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(lookup.toArrow(), lookup.schema)),
        list(on),
        how,
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Sort-merge join to a lookup table, salting each hot key to spread its rows over several tasks.

    Hot keys are counted eagerly. Pass ``keys_from`` to count them in a cheaper source with the same keys as ``rows``.
    """
    on = list(on)
    if rows.isStreaming:
        rows, lookup = (
            side.withColumn("_salts", F.lit(_STREAM_SALTS)) for side in (rows, lookup)
        )
    else:
        hot_keys = _find_hot_keys(rows if keys_from is None else keys_from, on)
        if hot_keys is None:
            return rows.join(lookup.hint("merge"), on, how)
        rows, lookup = (
            side.join(F.broadcast(hot_keys), on, "left").fillna({"_salts": 1})
            for side in (rows, lookup)
        )
    # Use a deterministic salt so that task retries route each row the same way. The partition ID spreads duplicates.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), "_salts")
    rows = rows.withColumn("_salt", salt).drop("_salts")
    lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return rows.join(lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter rows by a column of string or binary keys. A small key set becomes an IN filter for predicate pushdown.

    Usually takes one job: the number and length of the collected keys are capped so that they fit in a broadcast.
    """
    [key_col], keys = keys.columns, keys.dropna().distinct()
    max_keys = get_broadcast_threshold(rows) // (_SHORT_KEY_BYTES + _BYTES_PER_ENTRY)
    short_keys = keys.select(
        F.when(F.octet_length(key_col) <= _SHORT_KEY_BYTES, F.col(key_col)).alias(
            key_col
        )
    )
    short_keys = short_keys.limit(max_keys + 1).toArrow()
    if short_keys.num_rows > max_keys or short_keys[key_col].null_count:
        return join_lookup(rows, keys, [key_col], "semi")
    if short_keys.num_rows <= _MAX_FILTER_KEYS:
        return rows.filter(F.col(key_col).isin(short_keys[key_col].to_pylist()))
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(short_keys)), key_col, "semi"
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of the rows as a broadcast table."""
    sizes = [
        _estimate_value_bytes(rows[field.name], field.dataType) for field in rows.schema
    ]
    return rows.agg(F.sum(sum(sizes, F.lit(_BYTES_PER_ENTRY)))).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    return slot_bytes


def _find_hot_keys(rows: DataFrame, on: list[str]) -> DataFrame | None:
    """Return the keys that exceed one task's share of the rows, with their salt counts, or None if there are none."""
    conf = rows.sparkSession.conf
    counts = rows.groupBy(*on).agg(F.count("*").alias("_rows"))
    rows_per_partition = counts.agg(
        F.sum("_rows") / int(conf.get("spark.sql.shuffle.partitions"))
    ).scalar()
    max_rows_per_salt = int(conf.get(SALT_ROWS_SETTING, str(_ROWS_PER_SALT)))
    rows_per_salt = F.least(
        F.greatest(rows_per_partition, F.lit(_MIN_ROWS_PER_SALT)),
        F.lit(max_rows_per_salt),
    )
    hot_keys = counts.select(
        *on, F.ceil(F.col("_rows") / rows_per_salt).alias("_salts")
    ).filter(F.col("_salts") > 1)
    top_keys = hot_keys.orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS).toArrow()
    return (
        rows.sparkSession.createDataFrame(top_keys, hot_keys.schema)
        if top_keys.num_rows
        else None
    )
