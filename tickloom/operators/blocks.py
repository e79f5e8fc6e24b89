"""Range partitioning for ``split_series``: choose split points in long series and assign rows to blocks.

Split points (cuts) are sampled from the full sort key, so they can also divide many ticks that share a
timestamp. Sampling only affects how balanced the blocks are. The overlap replicated across a split
spans as many *sampled* rows as the window needs, and therefore at least that many input rows.

Each split has three boundaries (marks). The number at or before a row determines its block and replication:

    boundary count    0      |      1       |      2       |      3
    owned by       block 0   |   block 0    |   block 1    |   block 1
    replicated to            |   block 1    |   block 0    |
                                          split
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.joins import get_broadcast_threshold, join_salted

BLOCK_ROWS_SETTING = (
    "spark.tickloom.blockRows"  # Overrides the block size derived from the input
)

BLOCK_COLUMN = "_block"  # Increases along a series; null if the series is not split
TASK_COLUMN = "_task"
IS_OWNED_COLUMN = "_own"  # False for replicated overlap rows

# (target task waves, min rows per task, max rows per task)
_DEFAULT_TASK_SIZING = (2, 16_000, 16_000_000)
_EXPENSIVE_TASK_SIZING = (3, 3_000, 1_000_000)
# A series above this fraction of all rows would leave other cores idle, so it is split even in a small input.
_SKEW_THRESHOLD = 0.25
_MIN_ROWS_IF_SKEWED = 2_000
_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 250_000  # Larger inputs get larger blocks
_MIN_STRIDE = 64
_MAX_SAMPLED_COPIES = 6  # Duplicates inflate a block by at most this factor


@dataclass(frozen=True)
class Sizes:
    """Input statistics and the block, task and sample sizes derived from them."""

    total: int
    longest: int
    before: int
    after: int
    block_rows: int
    task_rows: int

    @classmethod
    def derive(
        cls,
        spark: SparkSession,
        total: int,
        longest: int,
        before: int,
        after: int,
        costly: bool,
    ) -> "Sizes":
        """Derive sizes from the total row count and the length of the longest series."""
        waves, min_task_rows, max_task_rows = (
            _EXPENSIVE_TASK_SIZING if costly else _DEFAULT_TASK_SIZING
        )
        if longest > total * _SKEW_THRESHOLD:
            min_task_rows = min(min_task_rows, _MIN_ROWS_IF_SKEWED)
        cores = spark.sparkContext.defaultParallelism
        num_tasks = cores * min(waves, max(1, total // (cores * min_task_rows)))
        derived_rows = max(
            min(max(total / num_tasks, min_task_rows), max_task_rows)
            / _BLOCKS_PER_TASK,
            4 * (before + after),
        )
        target_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, "0")) or math.ceil(
            derived_rows
        )
        block_rows = max(target_rows, math.ceil(total / _MAX_BLOCKS))
        return cls(
            total,
            longest,
            before,
            after,
            block_rows,
            max(block_rows, target_rows * _BLOCKS_PER_TASK),
        )

    @property
    def tasks(self) -> int:
        """Number of shuffle partitions."""
        return max(1, math.ceil(self.total / self.task_rows))

    @property
    def has_long_series(self) -> bool:
        """Whether any series would cause a straggler task and is therefore worth splitting."""
        return self.longest > 2 * self.task_rows

    @property
    def has_long_sample(self) -> bool:
        """Whether even the sample of the longest series is too large for one task."""
        return (
            self.sample_fraction < 0.5
            and self.longest * self.sample_fraction > 2 * self.task_rows
        )

    @property
    def marks(self) -> tuple[int, int, int]:
        """Boundary offsets in sampled rows: lookback start, split point and lookahead end."""
        return 0, max(self.before, 1), max(self.before, 1) + max(self.after, 1)

    @property
    def stride(self) -> int:
        """Sampled rows per block. Higher values enlarge the sample but reduce overlap, to an eighth of a large block."""
        overlap = self.marks[-1]
        target_stride = max(
            _MIN_STRIDE, min(max(self.block_rows // 8, 2 * overlap), 8 * overlap)
        )
        return max(min(target_stride, self.block_rows), overlap + 1)

    @property
    def sample_fraction(self) -> float:
        """Fraction of rows to sample."""
        return min(1.0, self.stride / self.block_rows)


@dataclass(frozen=True)
class Cuts:
    """The sort keys at which long series are split: one row per split series, with three boundaries per split."""

    table: pa.Table
    keys: Sequence[str]
    order: Sequence[str]
    sizes: Sizes

    @classmethod
    def pick(
        cls, sample: DataFrame, keys: Sequence[str], order: Sequence[str], sizes: Sizes
    ) -> "Cuts | None":
        """Select boundaries from a ranked sample. The block count bounds how many are collected."""
        position = F.col("rank") - 1 + sizes.marks[1]
        is_boundary = (position >= sizes.stride) & (position % sizes.stride).isin(
            *sizes.marks
        )
        has_many_duplicates = F.col("count") > _MAX_SAMPLED_COPIES
        boundaries = F.sort_array(F.collect_list(F.when(is_boundary, F.struct(*order))))
        # Heavily duplicated non-boundary rows collapse into one null-key row, however many series contain them.
        grouped = sample.filter(is_boundary | has_many_duplicates).groupBy(
            *[F.when(is_boundary, F.col(key)).alias(key) for key in keys]
        )
        table = grouped.agg(
            boundaries.alias("_marks"),
            F.bool_or(has_many_duplicates).alias("_has_crowd"),
        ).toArrow()
        return cls(table, keys, order, sizes) if table.num_rows else None

    @property
    def has_crowd(self) -> bool:
        """Whether any row is heavily duplicated. Splits cannot separate duplicates, so they must be deduplicated first."""
        return bool(pc.any(self.table["_has_crowd"]).as_py())

    def broadcast_if_few(self, per_block: DataFrame) -> DataFrame:
        """Broadcast a DataFrame similar in size to the boundary table if that table is within the broadcast threshold."""
        return (
            F.broadcast(per_block)
            if self.table.nbytes <= get_broadcast_threshold(per_block)
            else per_block
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to a block and task, replicating rows near a split point to the adjacent block."""
        overlap_zone = (
            F.col("_passed") % 3
        )  # 1 just before a split point, 2 just after it
        block_offsets = (
            F.when(overlap_zone == 1, F.lit([0, 1] if self.sizes.before else [0]))
            .when(overlap_zone == 2, F.lit([0, -1] if self.sizes.after else [0]))
            .otherwise(F.lit([0]))
        )
        block = F.expr("_first_block + (_passed + 1) DIV 3 + _shift")
        # Assign blocks round-robin, which balances tasks better than hash partitioning.
        task = F.pmod(
            F.coalesce(block, F.xxhash64(*self.keys, "_shift")), F.lit(self.sizes.tasks)
        ).cast("int")
        replicated = self._with_passed_marks(df).withColumn(
            "_shift", F.explode(block_offsets)
        )
        return replicated.select(
            *df.columns,
            block.alias(BLOCK_COLUMN),
            task.alias(TASK_COLUMN),
            (F.col("_shift") == 0).alias(IS_OWNED_COLUMN),
        )

    def _with_passed_marks(self, df: DataFrame) -> DataFrame:
        """Count the boundaries at or before each row within its series, using binary search."""
        boundary_counts = pc.list_value_length(self.table["_marks"]).to_numpy()
        block_counts = (boundary_counts + 1) // 3 + 1
        table = self.table.append_column(
            "_first_block", pa.array(block_counts.cumsum() - block_counts)
        )
        boundaries = df.sparkSession.createDataFrame(table)
        if self.keys and self.table.nbytes > get_broadcast_threshold(df):
            df = join_salted(df, boundaries, self.keys, "left")
        elif self.keys:
            df = df.join(F.broadcast(boundaries), list(self.keys), "left")
        else:
            df = df.withColumns(
                {
                    "_marks": boundaries.select("_marks").scalar(),
                    "_first_block": F.lit(0),
                }
            )
        df = df.withColumns({"_position": F.struct(*self.order), "_passed": F.lit(0)})
        for step in (
            1 << bit for bit in reversed(range(int(boundary_counts.max()).bit_length()))
        ):
            boundary_reached = f"get(_marks, _passed | {step - 1}) <= _position"
            df = df.withColumn(
                "_passed", F.expr(f"if({boundary_reached}, _passed | {step}, _passed)")
            )
        return df
