"""Buffer-level conversions between Arrow and NumPy arrays.

PyArrow's built-in conversions import pandas, which adds about 40 MB to every Python worker.
"""

import numpy as np
import pyarrow as pa


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. Numeric nulls become NaN; boolean arrays must not contain nulls."""
    if pa.types.is_boolean(values.type):
        return np.from_dlpack(values.cast(pa.uint8())).view(bool)
    unmasked = pa.Array.from_buffers(
        values.type, len(values), [None, values.buffers()[1]], offset=values.offset
    )
    data = np.from_dlpack(unmasked)
    return (
        np.where(to_numpy(values.is_valid()), data, np.nan)
        if values.null_count
        else data
    )


def to_arrow(values: np.ndarray, is_valid: np.ndarray | None = None) -> pa.Array:
    """Flatten a numeric or boolean array to Arrow, with nulls where ``is_valid`` is false (by default, for NaN)."""
    flat = values.ravel()
    data = _pack_bitmap(flat) if flat.dtype == bool else pa.py_buffer(flat)
    validity = _pack_bitmap(~np.isnan(flat) if is_valid is None else is_valid)
    return pa.Array.from_buffers(
        pa.from_numpy_dtype(flat.dtype), len(flat), [validity, data]
    )


def to_list_array(values: pa.Array, num_lists: int, list_size: int) -> pa.Array:
    """Split a flat array into ``num_lists`` lists of ``list_size`` elements each."""
    offsets = pa.py_buffer(np.arange(num_lists + 1, dtype=np.int32) * list_size)
    return pa.Array.from_buffers(
        pa.list_(values.type), num_lists, [None, offsets], children=[values]
    )


def _pack_bitmap(flags: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.packbits(flags, bitorder="little"))
