"""Exact linear recurrences, ``value = factor * previous value + term``, over series of any length."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.blocks import BLOCK_COLUMN
from tickloom.operators.series import Series
from tickloom.sources.scratch import materialize


def with_recurrence(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    factor: Column,
    term: Column,
) -> DataFrame:
    """Add the recurrence within each group of ``keys``, starting from 0, and the row number as ``_steps``.

    Each group is processed by a single task, one batch at a time.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    rows = rows.withColumns(
        {"_steps": row_num, name: F.coalesce(term, F.lit(0.0))}
    ).sortWithinPartitions(*keys, *order)
    rows = rows.withColumn(
        "_factor", F.when(F.col("_steps") > 1, factor).otherwise(0.0)
    )

    def prefix_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.zeros(1)
        for batch in batches:
            factors = np.append(0.0, batch["_factor"])
            values = np.append(values[-1], batch[name])
            for stride in 1 << np.arange(
                len(values).bit_length()
            ):  # each pass doubles the lookback
                values[stride:] += factors[stride:] * values[:-stride]
                factors[stride:] *= factors[:-stride]
            yield batch.set_column(
                batch.schema.get_field_index(name),
                batch.field(name),
                pa.array(values[1:]),
            )

    return rows.mapInArrow(prefix_scan, rows.schema).drop("_factor")


def with_decayed_sum(
    series: Series, rows: DataFrame, name: str, term: Column, decay: float
) -> DataFrame:
    """Return the non-overlap rows with a running sum of ``term`` that decays by a factor of ``decay`` per row.

    Each block runs the recurrence from 0. A second recurrence over the blocks' final values gives their carryovers.
    """
    owned_rows = rows.withColumn(name, term).filter(series.own)
    local_sums = with_recurrence(
        owned_rows, series.block, series.order, name, F.lit(decay), F.col(name)
    )
    if not series.cuts:
        return local_sums.drop("_steps")
    local_sums = materialize(local_sums, "faded-sums")
    decay_factor = F.pow(F.lit(decay), "_steps")
    totals = local_sums.filter(F.col(BLOCK_COLUMN).isNotNull()).groupBy(*series.block)
    totals = totals.agg(
        F.min(decay_factor).alias("_fade"), F.max_by(name, "_steps").alias("_end")
    )
    totals = with_recurrence(
        totals, series.keys, [BLOCK_COLUMN], "_end", F.col("_fade"), F.col("_end")
    )
    carryover = (
        F.lag("_end")
        .over(Window.partitionBy(*series.keys).orderBy(BLOCK_COLUMN))
        .alias("_inherited")
    )
    joined = local_sums.join(
        series.cuts.broadcast_if_few(totals.select(*series.block, carryover)),
        series.block,
        "left",
    )
    return joined.withColumn(
        name, F.col(name) + decay_factor * F.zeroifnull("_inherited")
    ).drop("_steps", "_inherited")
