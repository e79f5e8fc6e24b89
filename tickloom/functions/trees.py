"""Column functions that fit boosted trees on the windows in each row.

Tree fitting is a loop that branches on every row, which runs several times faster in Java than in NumPy. The Java
UDF is compiled on first use and registered with the session. Without ``javac``, a NumPy fallback fits the same trees.
"""

import shutil
import subprocess
import tempfile
import warnings
import zipfile
from collections.abc import Sequence
from functools import cache
from importlib.resources import as_file, files
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.find_spark_home import _find_spark_home
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickloom.kernels import autoregression, boosting

_UDF_NAME = "tickloom_boosted_trees"
_registration_lock = Lock()
_sessions_with_jar: set[str] = set()


def pack_rows(matrix: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    """Pack each row of doubles into one binary value, or null where ``is_valid`` is false."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = map(
        pa.py_buffer,
        (np.packbits(is_valid, bitorder="little"), offsets, matrix.ravel()),
    )
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), list(buffers)).cast(
        pa.binary()
    )


def pack_windows(
    targets: np.ndarray, volatilities: np.ndarray, is_valid: np.ndarray
) -> pa.Array:
    """Pack each window's targets and volatilities into one binary value for ``corrections``; null if invalid."""
    return pack_rows(np.hstack([targets, volatilities]), is_valid)


def corrections(
    spark: SparkSession, window: Column, size: Column, trees: int, depth: int
) -> Column:
    """Fit on the last ``size`` rows of a packed window and return the latest row's fitted value after each tree."""
    if not _register_java_udf(spark):
        return _corrections_in_numpy(window, size, trees, depth)
    end = (F.length(window) / 16).cast("int")
    stages = range(1, trees + 1)
    return stretch_corrections(
        spark,
        window,
        F.array(end),
        F.array(size),
        F.array(F.lit(b"")),
        0,
        stages,
        depth,
    )[0]


def stretch_corrections(
    spark: SparkSession,
    stretch: Column,
    ends: Column,
    sizes: Column,
    terms: Column,
    skipped: int,
    stages: Sequence[int],
    depth: int,
) -> Column:
    """Compute ``corrections`` for multiple windows within one segment of a series.

    ``stretch`` holds the segment's prices followed by its volatilities, packed as doubles. Window i covers the
    ``sizes[i]`` rows before ``ends[i]``. ``ends`` must be ascending, and no size may exceed ``ends[0]``.
    The window's targets are the residuals computed from the packed ``terms[i]``, or the raw prices if the terms
    are empty, excluding the first ``skipped`` values.

    The result for each window is its fitted value after each tree count in ``stages``, or null if its terms are
    null or any residual is non-finite.
    """
    windows = stretch, ends, sizes, terms
    if not _register_java_udf(spark):
        return _segments_in_numpy(windows, skipped, stages, depth)
    return F.call_function(
        _UDF_NAME, *windows, F.lit(skipped), F.lit(list(stages)), F.lit(depth)
    )


def _register_java_udf(spark: SparkSession) -> bool:
    """Register the Java UDF with the session. Return False if it cannot be compiled."""
    with _registration_lock:
        if not (jar_path := _compiled_jar()):
            return False
        # Streaming queries run in a cloned session, which inherits registered functions but not always their JARs.
        if (session_id := spark._jsparkSession.sessionUUID()) not in _sessions_with_jar:
            spark.sql(f"ADD JAR '{jar_path.as_uri()}'")
            _sessions_with_jar.add(session_id)
        if not spark.catalog.functionExists(_UDF_NAME):
            spark.udf.registerJavaFunction(
                _UDF_NAME, "tickloom.kernels.BoostedTrees", "array<array<double>>"
            )
    return True


@cache
def _compiled_jar() -> Path | None:
    if not (compiler := shutil.which("javac")):
        warnings.warn(
            "javac was not found, so the boosted trees run in NumPy, which is several times slower."
        )
        return None
    build_dir = Path(tempfile.mkdtemp(prefix="tickloom-"))
    options = [
        "--release",
        "17",
        "-proc:none",
        "-cp",
        f"{_find_spark_home()}/jars/*",
        "-d",
        build_dir,
    ]
    with as_file(files("tickloom.kernels") / "BoostedTrees.java") as source:
        result = subprocess.run(
            [compiler, *options, source], capture_output=True, text=True, check=False
        )
    if result.returncode:
        warnings.warn(
            f"javac failed, so the boosted trees run in NumPy, which is slower: {result.stderr}"
        )
        return None
    jar_path = build_dir / f"{build_dir.name}.jar"
    with zipfile.ZipFile(jar_path, "w") as jar:
        for class_file in build_dir.rglob("*.class"):
            jar.write(class_file, class_file.relative_to(build_dir))
    return jar_path


def _corrections_in_numpy(
    window: Column, size: Column, trees: int, depth: int
) -> Column:
    @F.arrow_udf("array<double>")
    def boosted_trees(windows: pa.Array, sizes: pa.Array) -> pa.Array:
        is_valid = windows.is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return pa.nulls(len(windows), pa.list_(pa.float64()))
        values = np.frombuffer(b"".join(windows.drop_null().to_pylist())).reshape(
            is_valid.sum(), 2, -1
        )
        valid_sizes = sizes.to_numpy()[is_valid].astype(np.int64)
        with np.errstate(all="ignore"):
            fitted = boosting.corrections(
                values[:, 0], values[:, 1], valid_sizes, trees, depth
            )
        return pa.array(list(fitted)).take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )

    return boosted_trees(window, size)


def _segments_in_numpy(
    windows: Sequence[Column], skipped: int, stages: Sequence[int], depth: int
) -> Column:
    def fit_segment(
        stretch: pa.Scalar, ends: pa.Scalar, sizes: pa.Scalar, terms: pa.Scalar
    ) -> pa.Array:
        is_valid = (
            terms.values.is_valid().to_numpy(zero_copy_only=False) & stretch.is_valid
        )
        if not is_valid.any():
            return pa.nulls(len(terms), pa.list_(pa.float64()))
        width = ends[0].as_py()
        ends, sizes = (
            column.values.to_numpy()[is_valid].astype(np.int64)
            for column in (ends, sizes)
        )
        window_indices = ends[:, None] + np.arange(-width, 0)
        targets, volatilities = (
            values[window_indices]
            for values in np.frombuffer(stretch.as_py()).reshape(2, -1)
        )
        if packed_terms := b"".join(terms.values.drop_null().to_pylist()):
            targets = autoregression.residuals_from_terms(
                targets, sizes, np.frombuffer(packed_terms).reshape(len(sizes), -1)
            )
        is_finite = np.isfinite(targets).all(axis=1)
        targets[~is_finite] = 0
        fitted = boosting.corrections(
            targets, volatilities, sizes - skipped, max(stages), depth
        )
        fitted = fitted.take(np.subtract(stages, 1), axis=1)
        fit_indices = is_valid.cumsum() - 1
        return pa.array(list(fitted)).take(
            pa.array(fit_indices, mask=~(is_valid & is_finite[fit_indices]))
        )

    @F.arrow_udf("array<array<double>>")
    def boosted_trees(
        segments: pa.Array, ends: pa.Array, sizes: pa.Array, terms: pa.Array
    ) -> pa.Array:
        with np.errstate(all="ignore"):
            fits = list(map(fit_segment, segments, ends, sizes, terms))
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, fits)], dtype=np.int32), pa.concat_arrays(fits)
        )

    return boosted_trees(*windows)
