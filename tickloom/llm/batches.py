"""Helpers for passing text to Python workers in Arrow batches with bounded memory usage."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def create_local_relation(
    spark: SparkSession, rows: Sequence[Sequence[int]], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of 64-bit integers that is embedded in the query plan and needs no task to read."""
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive (start, stop) ranges, each exceeding ``limit`` by at most its last item's size."""
    buckets = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(buckets, prepend=-1)).tolist(), len(sizes)]
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()  # The worker may go idle or be reused by another operator


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MB to a few MB, unless the session already sets one.

    Each task holds several off-heap copies of a batch, in both the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))


def map_partitions(
    df: DataFrame, func: Callable, schema: str | StructType, limit: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``func`` to each partition's ``text_slices`` and return the output batches as a DataFrame."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: func(text_slices(batches, limit)), schema)


def map_texts(
    func: Callable[..., Sequence],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it a list of UTF-8 texts and one list per extra column."""
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def convert_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_slices(map(pa.RecordBatch.from_struct_array, arrays), limit):
            yield pa.array(
                func(*(column.to_pylist() for column in batch.columns)), arrow_type
            )

    arguments = F.struct(
        to_utf8(text).alias("text"),
        *(col.alias(f"other{i}") for i, col in enumerate(extra_cols)),
    )
    # The UDF is deterministic. Marking it otherwise stops Spark from re-evaluating it for a filter on its result.
    return F.arrow_udf(convert_texts, data_type).asNondeterministic()(arguments)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker and caches the result.

    The caller is responsible for limiting the size of the data that ``factory`` captures.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create():
        state = broadcast_state.value
        if "result" not in state:
            state["result"] = pickle.loads(state["build"])()
            del state["build"]
        return state["result"]

    return get_or_create
