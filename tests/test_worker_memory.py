"""Tests for Python worker imports and memory usage during tick enrichment."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tests.made_up import create_df, make_ticks, random_walk
from tickloom.functions.arrays import to_arrow, to_list_array, to_numpy
from tickloom.operators import forecast
from tickloom.operators.volatility import with_volatility
from tickloom.settings import DEFAULT_MODEL

WORKER_SCRIPT = """
import pickle, sys, tracemalloc
run, batches = pickle.load(sys.stdin.buffer)
tracemalloc.start()
for _ in run(iter(batches * 10)):
    pass
print("pandas" in sys.modules, tracemalloc.get_traced_memory()[1])
"""


def test_worker_memory_is_bounded_and_pandas_is_not_imported(spark, monkeypatch):
    series = forecast.split_for_ensemble(
        create_df(spark, make_ticks(random_walk(3000, seed=1))), DEFAULT_MODEL
    )
    volatility_df = with_volatility(series)
    monkeypatch.setattr(
        type(volatility_df),
        "mapInArrow",
        lambda df, func, _: (func, df.toArrow().to_batches()),
    )
    task = cloudpickle.dumps(
        forecast.fit_residuals(
            series, volatility_df, ["seq", "symbol", "timestamp"], DEFAULT_MODEL
        )
    )
    has_pandas, peak_bytes = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], input=task
    ).split()
    assert has_pandas == b"False" and int(peak_bytes) < 6_000_000


def test_arrow_numpy_conversion_handles_slices_nulls_and_empty_arrays():
    numbers = pa.array([9.0, 1.0, None, float("inf")])[1:]
    flags = pa.array([True, False, True])[1:]
    assert to_arrow(to_numpy(numbers)) == numbers and to_arrow(to_numpy(flags)) == flags
    assert to_list_array(to_arrow(np.arange(6).reshape(3, 2).T), 2, 3).to_pylist() == [
        [0, 2, 4],
        [1, 3, 5],
    ]
    assert to_list_array(to_arrow(np.empty((0, 3))), 0, 3).to_pylist() == []
