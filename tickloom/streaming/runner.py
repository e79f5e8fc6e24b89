"""Helpers for starting streaming queries and replaying a table as a stream."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.folders import Folder
from tickloom.sources.scratch import clearing_intermediates, new_scratch_path
from tickloom.sources.tables import ParquetTable

_FEWEST_TASK_BYTES, _MOST_TASK_BYTES = (
    256 << 10,
    16 << 20,
)  # micro-batch input per task, by stored size
_UNKNOWN_BYTES = (
    1 << 50
)  # Spark's default estimate exceeds this for sources without size statistics


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a stream, including whether it stops when its input is exhausted.

    Restarting a job with the same checkpoint resumes it.
    """

    checkpoint: str
    until_drained: bool = False
    every: int = (
        0  # trigger interval in seconds; a longer interval produces fewer, larger files
    )

    def state_path(self, name: str) -> str:
        """Return a state path inside the checkpoint, so state is retained or lost together with the source offsets."""
        return f"{self.checkpoint}/carried/{name}"

    def skipped_rows(self, spark: SparkSession) -> ParquetTable:
        """Return the default rejects table for jobs that are not given one."""
        return ParquetTable(spark, f"{self.checkpoint}/skipped")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a writer whose sink is already configured."""
        trigger = (
            {"availableNow": True}
            if self.until_drained
            else {"processingTime": f"{self.every} seconds"}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its ``label``, the batch ID for its writes."""

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            with clearing_intermediates():
                handler(batch_df, self.label(stream.sparkSession, str(epoch_id)))

        return self.start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def label(self, spark: SparkSession, epoch_id: str) -> str:
        """Return a batch ID that is stable across retries and unique across checkpoints."""
        stream_id = json.loads(Folder(spark, self.checkpoint).read_text("metadata"))[
            "id"
        ]
        return f"{stream_id.replace('-', '')}-{epoch_id}"


def repartition_large_batch(batch_df: DataFrame, key: str) -> DataFrame:
    """Repartition a large micro-batch across the cores. Otherwise its few row groups limit parallelism."""
    size_bytes = int(
        str(
            batch_df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )
    parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(size_bytes // _FEWEST_TASK_BYTES, parallelism),
        size_bytes // _MOST_TASK_BYTES,
    )
    return (
        batch_df.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < _UNKNOWN_BYTES
        else batch_df
    )


def split_into_ranges(df: DataFrame, position: str, count: int) -> list[DataFrame]:
    """Split a DataFrame into roughly equal-sized ranges of the non-null column ``position``, in ascending order."""
    quantiles = F.percentile_approx(
        position, [index / count for index in range(1, count)] or [1.0], 100
    )
    bounds = df.agg(quantiles).collect()[0][0] or []
    slices = []
    for lower, upper in pairwise([None, *bounds[: count - 1], None]):
        filtered_df = df if lower is None else df.filter(F.col(position) > lower)
        slices.append(
            filtered_df
            if upper is None
            else filtered_df.filter(F.col(position) <= upper)
        )
    return slices


def stream_slices(
    df: DataFrame, position: str = "seq", count: int = 3
) -> Iterator[DataFrame]:
    """Write a DataFrame to a new staging folder in slices, yielding a stream over the folder after each write."""
    staging_table = ParquetTable(
        df.sparkSession, new_scratch_path(df.sparkSession, "inbox"), df.schema.toDDL()
    )
    for slice_df in split_into_ranges(df, position, count):
        staging_table.append(slice_df)
        yield staging_table.read_stream()


def replay(
    df: DataFrame,
    job: Callable[..., StreamingQuery],
    *args,
    position: str = "seq",
    **options,
) -> StreamRun:
    """Run ``job(stream, run, *args, **options)`` over an entire table, ordered by ``position``.

    The job stops after each slice of the table and resumes from its checkpoint for the next.
    """
    run = StreamRun(new_scratch_path(df.sparkSession, "stream"), until_drained=True)
    for stream in stream_slices(df, position):
        job(stream, run, *args, **options).awaitTermination()
    return run
