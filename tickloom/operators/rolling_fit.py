"""Fit a model to the trailing window of every row of a series.

Window frames could collect each history into an array, but would serialize every price to Python a hundred
times. Instead, the sorted rows are transferred once in Arrow batches, and the windows are views over them.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickloom.functions.arrays import to_arrow, to_list_array, to_numpy
from tickloom.functions.trees import pack_rows
from tickloom.operators.series import ROW_NUMBER, Series

FIT_BATCH_SIZE = 1024  # a fit holds about ten copies of each row's window in memory


def fit_rolling(
    series: Series,
    rows: DataFrame,
    fit: Callable[..., Sequence[np.ndarray | pa.Array]],
    *,
    inputs: Sequence[str],
    outputs: str,
    keep: Sequence[str],
    history: int,
    min_history: int,
    only: Column | None = None,
    rows_at_once: int = FIT_BATCH_SIZE,
    in_stretches: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns, ``window_size`` and the ``outputs`` of ``fit`` for each non-overlap row.

    ``fit`` receives the window sizes and one matrix per input column. Row i of a matrix ends with the
    ``sizes[i]`` values of a window, with nulls as NaN. It returns one array per output, or a matrix for an
    array column. NaN becomes null, as do all outputs of a row that has fewer than ``min_history``
    values or fails the ``only`` predicate. Each call receives at most ``rows_at_once`` windows, which bounds
    Python worker memory regardless of the task size and Spark's Arrow batch size.

    Set ``in_stretches`` when a downstream step also needs the windows, to avoid copying values into each window.
    The result then has one row per chunk, with a ``rows`` array and a ``values`` buffer of doubles, concatenated
    by input column. Each element of ``rows`` has a ``window_end``, the offset in those values where its window ends.
    """
    should_fit = series.own & (F.col("window_size") >= min_history)
    passthrough_cols = [*keep, "window_size"]
    window_size = (
        F.least(ROW_NUMBER, F.lit(history))
        if ROW_NUMBER in rows.columns
        else series.depth(history)
    )
    prepared = (
        rows.withColumn("window_size", window_size)
        .sortWithinPartitions(*series.block, *series.order)
        .select(
            *dict.fromkeys([*passthrough_cols, *inputs]),
            series.own.alias("_emit"),
            (should_fit if only is None else should_fit & only.eqNullSafe(True)).alias(
                "_fit"
            ),
        )
    )
    fit_schema = StructType.fromDDL(outputs)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.zeros((len(inputs), history))
        for batch in (
            chunk
            for input_batch in batches
            for chunk in _pieces(input_batch, rows_at_once)
        ):
            new_values = [to_numpy(batch[name]) for name in inputs]
            values = np.hstack([values[:, -history:], new_values])
            fit_mask = to_numpy(batch["_fit"])
            windows = [
                sliding_window_view(column, history)[1:][fit_mask] for column in values
            ]
            with np.errstate(all="ignore"):
                results = fit(
                    to_numpy(batch["window_size"])[fit_mask].astype(np.int64), *windows
                )
            emit_rows = batch.select(passthrough_cols).filter(batch["_emit"])
            emit_idx = np.flatnonzero(to_numpy(batch["_emit"]))
            columns = [
                *emit_rows.columns,
                *(
                    _scatter_with_nulls(_to_arrow_column(result), fit_mask[emit_idx])
                    for result in results
                ),
            ]
            fitted = pa.RecordBatch.from_arrays(
                columns, [*passthrough_cols, *fit_schema.names]
            )
            if in_stretches:
                yield from _iter_window_chunks(fitted, values, emit_idx + 1, history)
            else:
                yield from _pieces(fitted, FIT_BATCH_SIZE)

    schema = StructType(
        [*(prepared.schema[name] for name in passthrough_cols), *fit_schema]
    )
    if in_stretches:
        schema = (
            StructType()
            .add("rows", ArrayType(schema.add("window_end", "integer"), False))
            .add("values", "binary")
        )
    return prepared.mapInArrow(fit_batches, schema)


def _iter_window_chunks(
    rows: pa.RecordBatch, values: np.ndarray, starts: np.ndarray, history: int
) -> Iterator[pa.RecordBatch]:
    """Yield a single-row batch per chunk, holding its rows and the values that their windows span."""
    for offset in range(0, len(rows), FIT_BATCH_SIZE):
        ends = starts[offset : offset + FIT_BATCH_SIZE] + history
        chunk = rows.slice(offset, FIT_BATCH_SIZE).append_column(
            "window_end", to_arrow(np.int32(ends - starts[offset]))
        )
        row_array = to_list_array(chunk.to_struct_array(), 1, len(chunk))
        packed_values = pack_rows(
            values[:, starts[offset] : ends[-1]].reshape(1, -1), np.ones(1, bool)
        )
        yield pa.RecordBatch.from_arrays([row_array, packed_values], ["rows", "values"])


def _pieces(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(offset, rows) for offset in range(0, len(batch), rows))


def _scatter_with_nulls(values: pa.Array, has_value: np.ndarray) -> pa.Array:
    """Place the values where ``has_value`` is true and nulls elsewhere. Avoids a copy in the common all-true case."""
    return (
        values
        if has_value.all()
        else values.take(to_arrow(has_value.cumsum() - 1, has_value))
    )


def _to_arrow_column(values: np.ndarray | pa.Array) -> pa.Array:
    if isinstance(values, pa.Array):
        return values
    return (
        to_arrow(values)
        if values.ndim == 1
        else to_list_array(to_arrow(values), *values.shape)
    )
