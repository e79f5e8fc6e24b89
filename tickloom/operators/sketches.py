"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.ticks import all_not_null

_TRACKED_SYMBOLS = 6000  # keeps the count error below one row in 2,000
_MERGE_GROUPS = 256


def approx_unique_timestamps(rows: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct timestamps per symbol and day, plus a per-symbol rollup with a null date.

    Each HyperLogLog sketch has 2^``precision`` registers; 14 gives a standard error below 1%.
    """
    dated = rows.filter(all_not_null("symbol", "timestamp")).withColumn(
        "trade_date", utc_date("timestamp")
    )
    daily_sketches = dated.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.unix_micros("timestamp"), precision).alias("sketch"),
    )
    estimate = F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("rows"))
    return (
        daily_sketches.groupingSets(
            [["symbol", "trade_date"], ["symbol"]], "symbol", "trade_date"
        )
        .agg(F.sum("rows").alias("row_count"), estimate.alias("distinct_timestamps"))
        .withColumn("surplus_rows", F.col("row_count") - F.col("distinct_timestamps"))
    )


def approx_hot_symbols(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find symbols with at least ``min_share`` of all rows. Those short by under 0.1% may also be included.

    Each input partition emits one frequent-items sketch, regardless of symbol cardinality. The sketches
    are merged in two stages so that no task has to read them all.
    """
    threshold = min_share - 3 / _TRACKED_SYMBOLS
    if threshold < 1 / _TRACKED_SYMBOLS:
        raise ValueError("The share is below what the sketch can resolve.")
    merged = (
        ticks.filter(all_not_null("symbol"))
        .select("symbol", (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(symbol, {_TRACKED_SYMBOLS}) AS sketch"),
        )
        .groupBy(
            F.lit(True)
        )  # a global aggregate would fail on an empty partition, which has no sketch
        .agg(
            F.sum("rows").alias("total_ticks"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_SYMBOLS}) AS sketch"),
        )
    )
    top_symbols = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / threshold)})")
    )
    return (
        merged.select(top_symbols.alias("symbol", "estimated_ticks"), "total_ticks")
        .selectExpr(
            "symbol",
            "estimated_ticks",
            "estimated_ticks / total_ticks AS estimated_share",
            "total_ticks",
        )
        .filter(F.col("estimated_share") >= threshold)
    )
