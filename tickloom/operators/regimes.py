"""Market-wide volatility regimes: one-dimensional k-means over every symbol's trading hours.

Spark aggregates the hourly levels into a fine-grained histogram of bounded size. In one dimension, clusters are
intervals, so dynamic programming finds the globally optimal grouping of the bins without a random seed.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, interval_start
from tickloom.operators.volatility import realized_volatility
from tickloom.sources.scratch import materialize

_MAX_BINS = 8192
_FIRST_BIN_WIDTH = 0.003  # levels lie between ln(1e-6) and ln(1500), so the bin count stays below _MAX_BINS
_MAX_SPREAD_IN_BINS = 1e-4  # fraction of the within-cluster sum of squares; keeps the result within 2% of the optimum


def volatility_regimes(ticks: DataFrame, num_regimes: int = 3) -> DataFrame:
    """Compute ``level``, the mean log volatility, per symbol and hour, and assign regimes from low to high."""
    hourly_levels = (
        realized_volatility(ticks)
        .filter(F.col("realized_volatility") > 0)
        .groupBy("symbol", interval_start("timestamp", HOUR).alias("hour_start"))
        .agg(F.avg(F.log("realized_volatility")).alias("level"))
    )
    return cluster_levels(materialize(hourly_levels, "levels"), num_regimes)


def cluster_levels(rows: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``regime`` (from 1, by ascending ``level``) and its ``centre``. Too few levels yield fewer regimes."""
    bin_width = _FIRST_BIN_WIDTH
    while True:
        bin_mins, counts, means, bin_sse = _histogram(rows, bin_width)
        starts, cluster_sse = _best_intervals(
            means, counts, min(num_clusters, len(counts))
        )
        refinement = _MAX_BINS // max(len(counts), 1) - 1
        if (
            bin_sse.sum() <= _MAX_SPREAD_IN_BINS * cluster_sse
            or refinement < 2
            or bin_width < 1e-12
        ):
            break
        bin_width /= refinement

    intervals = [slice(start, end) for start, end in pairwise([*starts, len(means)])]
    centres = [
        float(np.average(means[bins], weights=counts[bins])) for bins in intervals
    ]
    regime = sum(
        (
            (F.col("level") >= float(bin_mins[start])).cast("int")
            for start in starts[1:]
        ),
        F.lit(1),
    )
    return rows.withColumns(
        {
            "regime": regime,
            "centre": F.get(F.lit(centres).cast("array<double>"), regime - 1),
        }
    )


def _histogram(rows: DataFrame, bin_width: float) -> np.ndarray:
    """Return the minimum level, count, mean and sum of squared errors (SSE) of non-empty bins, in ascending order."""
    bins = rows.groupBy(F.rint(F.col("level") / bin_width).alias("bin"))
    bins = bins.agg(
        F.min("level"), F.count("*"), F.avg("level"), F.var_pop("level") * F.count("*")
    ).drop("bin")
    return np.array(sorted(bins.collect()), float).reshape(-1, 4).T


def _best_intervals(
    means: np.ndarray, counts: np.ndarray, num_clusters: int
) -> tuple[list[int], float]:
    """Group the bins into intervals that minimize the SSE. Return each interval's first bin index and that SSE."""
    if not num_clusters:
        return [], 0.0
    centred = means - np.average(means, weights=counts)
    n, total, squares = (
        np.concatenate([[0], np.cumsum(counts * centred**power)]) for power in range(3)
    )
    min_sse = np.concatenate([[0], np.full(len(means), np.inf)])
    backpointers = []
    for _ in range(num_clusters):
        best_starts = np.zeros(len(min_sse), int)
        next_min_sse = np.full(len(min_sse), np.inf)
        for end in range(1, len(min_sse)):
            sse = (
                min_sse[:end]
                + squares[end]
                - squares[:end]
                - (total[end] - total[:end]) ** 2 / (n[end] - n[:end])
            )
            best_starts[end], next_min_sse[end] = sse.argmin(), sse.min()
        min_sse = next_min_sse
        backpointers.append(best_starts)
    edges = [len(means)]
    for best_starts in reversed(backpointers):
        edges.insert(0, int(best_starts[edges[0]]))
    return edges[:-1], max(min_sse[-1], 0.0)
