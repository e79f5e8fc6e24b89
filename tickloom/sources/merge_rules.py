"""Merge-on-read rules that combine the commits of a stream-updated table into its current rows.

Each rule gives the same result however its input is grouped. It can therefore be applied to some commits during
compaction, then again to that result and the remaining commits at read time.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.bars import join_bursts_by_day, merge_bars
from tickloom.operators.marts import latest_rows


class MergeRule(NamedTuple):
    """A merge function and the storage sort order that enables data skipping on lookups."""

    combine: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]


def _get_latest_version_rows(rows: DataFrame) -> DataFrame:
    """Return all rows of each symbol's latest version. Uses a join, as a window would send a hot key to one task."""
    latest_versions = rows.groupBy("symbol").agg(F.max("version").alias("version"))
    return rows.join(latest_versions, ["symbol", "version"], "semi").select(
        rows.columns
    )


MERGE_RULES = {
    "bars": MergeRule(merge_bars, ("bar_start", "symbol")),
    "bursts": MergeRule(join_bursts_by_day, ("started_at", "symbol")),
    "mart": MergeRule(
        partial(latest_rows, keys=["symbol", "timestamp"], order=["seq"]),
        ("symbol", "timestamp"),
    ),
    "latest": MergeRule(
        partial(latest_rows, keys=["symbol"], order=["timestamp", "seq"]), ("symbol",)
    ),
    "windows": MergeRule(
        partial(latest_rows, keys=["window_start"], order=["records"]),
        ("window_start",),
    ),
    "state": MergeRule(
        partial(latest_rows, keys=["symbol"], order=["version"]), ("symbol",)
    ),
    "queues": MergeRule(_get_latest_version_rows, ("symbol",)),
    "sightings": MergeRule(lambda rows: rows, ("seq",)),
    "offsets": MergeRule(lambda rows: rows, ("partition_no", "offset_no")),
}
