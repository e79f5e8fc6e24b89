"""Skew-resistant window functions over ordered series of any length.

``Window.partitionBy("symbol")`` processes a whole symbol in one task, and one symbol can hold a third
of all rows. ``split_series`` splits long series into blocks of consecutive rows and replicates the rows
near each boundary into the adjacent block as context. Standard window functions then run per block and
return the same values as on the unsplit series.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.blocks import (
    BLOCK_COLUMN,
    IS_OWNED_COLUMN,
    TASK_COLUMN,
    Cuts,
    Sizes,
)
from tickloom.sources.scratch import cached, materialize

TRADE_ORDER = ("timestamp", "seq")
ARRIVAL_ORDER = ("seq",)

ROW_NUMBER = "_row_number"  # 1-based within each block; keeping it saves a downstream pass over the rows

_PARTITION_GROUPS = 4096
_BYTES_PER_ROW = 64  # larger than a stored tick, so estimates from file sizes err towards a larger sample
_MAX_UNSAMPLED_ROWS = (
    200_000  # up to this size, scanning twice is faster than caching a sample
)
_MIN_SAMPLE_ROWS = 500


@dataclass(frozen=True)
class Series:
    """Rows partitioned into blocks of bounded size. Add window columns to ``rows``, then filter on ``own``."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: Cuts | None = None  # block boundaries; None if every series fits in one block
    unshuffled: DataFrame | None = (
        None  # pre-shuffle rows with block assignments; set only with cuts
    )
    has_copies: bool = False  # whether the unshuffled rows may contain duplicates
    wanted: Column | None = None

    @property
    def block(self) -> list[str]:
        """The columns that identify a block."""
        return [BLOCK_COLUMN, TASK_COLUMN, *self.keys] if self.cuts else list(self.keys)

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window over one block."""
        return Window.partitionBy(*self.block).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """The cumulative frame from the start of a block through the current row, including context rows."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def own(self) -> Column:
        """A predicate that is true for rows the block owns and false for context rows."""
        is_owned = F.col(IS_OWNED_COLUMN) if self.cuts else F.lit(True)
        return is_owned if self.wanted is None else is_owned & self.wanted

    def narrowed(self, condition: Column) -> "Series":
        """Return a copy of the series that also treats rows failing ``condition`` as context rows."""
        return replace(self, wanted=condition)

    def previous(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier, or null before the start of the series."""
        return F.lag(column, offset).over(self.window)

    def next(self, column: Column | str) -> Column:
        """Return the value in the next row, or null past the end of the series."""
        return F.lead(column).over(self.window)

    def depth(self, limit: int) -> Column:
        """Return the number of rows in the series through the current row, capped at ``limit``."""
        return F.least(F.row_number().over(self.window), F.lit(limit))

    def running_sums(
        self, exprs: Mapping[str, Column], rows: DataFrame | None = None
    ) -> DataFrame:
        """Return the owned rows with the cumulative sum of each expression from the start of the series.

        Each series total is also added as ``<name>_overall``. Pass ``rows`` if the expressions depend on
        window columns added to the series' rows.
        """
        source = self._without_copies() if rows is None else rows
        return self._running(
            F.sum, _null_safe_add, exprs, self.rows if rows is None else rows, source
        )

    def running_maxima(
        self, exprs: Mapping[str, Column], rows: DataFrame | None = None
    ) -> DataFrame:
        """Return the owned rows with the cumulative maximum of each expression. See ``running_sums``."""
        source = self.unshuffled if rows is None else rows
        return self._running(
            F.max, F.greatest, exprs, self.rows if rows is None else rows, source
        )

    def ranked(self, rows: DataFrame | None = None) -> DataFrame:
        """Return the owned rows with their 1-based ``rank`` in the series and its length as ``rank_overall``."""
        rows = self.rows if rows is None else rows
        return self._running(
            F.sum, _null_safe_add, {"rank": F.lit(1)}, rows, self._without_copies()
        )

    def _without_copies(self) -> DataFrame | None:
        """Return the cheapest duplicate-free source for computing block totals."""
        return self.rows if self.has_copies else self.unshuffled

    def _running(
        self,
        agg: Callable,
        combine: Callable,
        exprs: Mapping[str, Column],
        rows: DataFrame,
        source: DataFrame | None,
    ) -> DataFrame:
        """Compute running aggregates per block and combine them with the preceding blocks' totals from ``source``."""
        rows = (
            rows.withColumns(exprs)
            .filter(self.own)
            .withColumns(_window_aggregates(agg, exprs, self.window, Window.currentRow))
        )
        if not self.cuts:
            return rows
        totals = source.withColumns(exprs).filter(
            self.own & F.col(BLOCK_COLUMN).isNotNull()
        )
        totals = totals.groupBy(*self.block).agg(
            *[agg(name).alias(name) for name in exprs]
        )
        prefix = _window_aggregates(
            agg, exprs, Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN), -1
        )
        offsets = totals.select(
            *self.block,
            F.struct(*[c.alias(name) for name, c in prefix.items()]).alias("_carried"),
        )
        cumulative = {
            name: combine(F.col(name), F.col(f"_carried.{name}")) for name in exprs
        }
        overall = {
            f"{name}_overall": F.coalesce(f"_carried.{name}_overall", f"{name}_overall")
            for name in exprs
        }
        joined = rows.join(self.cuts.broadcast_if_few(offsets), self.block, "left")
        return joined.withColumns(cumulative | overall).drop("_carried")


def split_series(
    rows: DataFrame,
    order: Sequence[str] = TRADE_ORDER,
    keys: Sequence[str] = ("symbol",),
    *,
    before: int = 0,
    after: int = 0,
    distinct: bool = True,
    costly: bool = False,
    like: DataFrame | None = None,
) -> Series:
    """Shuffle rows once into blocks that give each owned row ``before`` preceding and ``after`` following rows.

    Rows with the same ``keys`` and ``order`` values must be exact duplicates. They are deduplicated; pass
    ``distinct=False`` to skip this if the input is already unique. Without keys, all rows form one series.
    ``costly`` selects smaller tasks for expensive work such as fitting a model per row.

    The key and order columns are sampled eagerly. If ``rows`` is expensive to compute, pass a
    cheaper DataFrame with the same key and order values as ``like`` to sample that instead.
    """
    series = Series(rows, tuple(keys), tuple(order))
    key_rows = (rows if like is None else like).select(*keys, *order)
    derive_sizes = partial(
        Sizes.derive, rows.sparkSession, before=before, after=after, costly=costly
    )
    sizes, boundaries = _estimate_sizes_and_boundaries(key_rows, series, derive_sizes)
    if boundaries and boundaries.has_crowd and distinct:
        rows = rows.dropDuplicates([*keys, *order])
        distinct = False
    if boundaries:
        rows = boundaries.assign(rows)
        shuffled = rows.repartitionById(sizes.tasks, TASK_COLUMN)
        series = replace(
            series, rows=shuffled, cuts=boundaries, unshuffled=rows, has_copies=distinct
        )
    elif keys:
        series = replace(series, rows=rows.repartition(sizes.tasks, *keys))
    if distinct:
        is_duplicate = F.equal_null(F.struct(*order), series.previous(F.struct(*order)))
        series = replace(
            series,
            rows=series.rows.withColumn("_copy", is_duplicate)
            .filter("NOT _copy")
            .drop("_copy"),
        )
    return series


def get_latest_rows(
    rows: DataFrame, count: int, order: Sequence[str] = TRADE_ORDER
) -> Series:
    """Return the latest ``count`` distinct rows for each symbol.

    Spark applies the limit to each input partition first, so most rows are never shuffled. A first pass
    over groups of partitions keeps a hot symbol's remaining rows from all landing in one task.
    """
    descending = [F.desc(column) for column in order]
    rows = rows.withColumn("_group", F.spark_partition_id() % _PARTITION_GROUPS)
    for keys in (["symbol", "_group"], ["symbol"]):
        recency_rank = F.dense_rank().over(
            Window.partitionBy(*keys).orderBy(*descending)
        )
        rows = (
            rows.withColumn("_age", recency_rank)
            .filter(F.col("_age") <= count)
            .dropDuplicates([*keys, *order])
        )
    return Series(rows.drop("_group", "_age"), ("symbol",), tuple(order))


def value_at_rank(column: str, rank: Column) -> Column:
    """Build an aggregate that selects the value at ``rank`` from ``Series.ranked`` rows, e.g. for an exact median."""
    return F.max(F.when(F.col("rank") == rank, F.col(column)))


def _estimate_sizes_and_boundaries(
    key_rows: DataFrame, series: Series, derive_sizes: Callable[[int, int], Sizes]
) -> tuple[Sizes, Cuts | None]:
    """Estimate sizes and block boundaries from one sample, choosing the sampling fraction from the file sizes.

    If the row count was greatly overestimated, e.g. after a selective filter, the input is scanned again.
    """
    est_rows = _source_size_bytes(key_rows) // _BYTES_PER_ROW
    for fraction in (
        (
            derive_sizes(est_rows, est_rows).sample_fraction
            if est_rows > _MAX_UNSAMPLED_ROWS
            else 1.0
        ),
        1.0,
    ):
        with (
            cached(key_rows.sample(fraction, seed=1))
            if fraction < 1
            else nullcontext(key_rows)
        ) as sample:
            counts = (
                sample.groupBy(*series.keys)
                .count()
                .agg(F.sum("count"), F.max("count"))
                .collect()[0]
            )
            sizes = derive_sizes(*(round((count or 0) / fraction) for count in counts))
            if fraction < 1 and sizes.total * fraction < _MIN_SAMPLE_ROWS:
                continue
            if not sizes.has_long_series:
                return sizes, None
            source, source_fraction = (
                (sample, fraction)
                if sizes.sample_fraction <= fraction
                else (key_rows, 1.0)
            )
            ranked = _rank_sample(
                source.sample(sizes.sample_fraction / source_fraction, seed=0),
                series,
                sizes,
            )
            return sizes, Cuts.pick(ranked, series.keys, series.order, sizes)


def _source_size_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the query plan's first source if it is Parquet, otherwise 0."""
    source = rows._jdf.queryExecution().analyzed().collectLeaves().head()
    return (
        int(str(source.stats().sizeInBytes()))
        if source.simpleString(0).endswith("parquet")
        else 0
    )


def _rank_sample(sample: DataFrame, series: Series, sizes: Sizes) -> DataFrame:
    """Return distinct sampled rows with their ``rank`` and ``count``. A large sample is split into blocks first."""
    sample = sample.groupBy(sample.columns).count()
    if sizes.has_long_sample:
        return split_series(
            materialize(sample, "sample"), series.order, series.keys, distinct=False
        ).ranked()
    return sample.withColumn("rank", F.row_number().over(series.window))


def _window_aggregates(
    agg: Callable, names: Iterable[str], window: WindowSpec, frame_end: int
) -> dict[str, Column]:
    frames = {"": frame_end, "_overall": Window.unboundedFollowing}
    frames = {
        suffix: window.rowsBetween(Window.unboundedPreceding, end)
        for suffix, end in frames.items()
    }
    return {
        f"{name}{suffix}": agg(name).over(frame)
        for name in names
        for suffix, frame in frames.items()
    }


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
