"""Exact medians for groups of any size, without a full sort of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import join_lookup
from tickloom.operators.series import split_series, value_at_rank
from tickloom.sources.scratch import materialize

_BUCKETS_PER_LOG_UNIT = (
    8  # covers the full range of doubles in fewer than 12,000 buckets
)


def medians(
    rows: DataFrame, keys: Sequence[str], value: str, tiebreaker: str = "seq"
) -> DataFrame:
    """Compute each group's ``median`` of a non-null, non-negative column. Scans the input twice.

    Values are counted in log-scale buckets, and only those in the one or two middle buckets are ranked.
    ``tiebreaker`` distinguishes rows with equal values, so that even a very frequent value is spread over tasks.
    """
    bucket = F.coalesce(
        F.rint(F.log(value) * _BUCKETS_PER_LOG_UNIT), F.lit(float("-inf"))
    )
    rows = rows.select(*keys, value, tiebreaker, bucket.alias("_band"))
    joined = join_lookup(
        rows, materialize(_find_median_buckets(rows, keys), "bands"), keys
    )
    candidates = joined.filter(
        F.col("_band").between(F.col("_low"), F.col("_high"))
    ).select(*keys, value, tiebreaker, "_middle")
    ranked = split_series(
        materialize(candidates, "middle"), [value, tiebreaker], keys, distinct=False
    ).ranked()
    median = (
        value_at_rank(value, F.floor("_middle"))
        + value_at_rank(value, F.ceil("_middle"))
    ) / 2
    return ranked.groupBy(*keys).agg(median.alias("median"))


def _find_median_buckets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each group's ``_low`` and ``_high`` median buckets, and ``_middle``, the median's rank within them."""
    window = Window.partitionBy(*keys)
    count = F.col("count")
    cumulative_count = F.col("_through")
    ranks = {
        "_through": F.sum(count).over(window.orderBy("_band")),
        "_middle": (F.sum(count).over(window) + 1) / 2,
    }
    return (
        rows.groupBy(*keys, "_band")
        .count()
        .withColumns(ranks)
        .filter(
            (cumulative_count >= F.floor("_middle"))
            & (cumulative_count - count < F.ceil("_middle"))
        )
        .groupBy(*keys)
        .agg(
            F.min("_band").alias("_low"),
            F.max("_band").alias("_high"),
            F.max(F.col("_middle") - (cumulative_count - count)).alias("_middle"),
        )
    )
