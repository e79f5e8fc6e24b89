"""Intermediate results, stored in the cluster's shared checkpoint folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_intermediates: ContextVar[list[tuple[Folder, str]]] = ContextVar("intermediates")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/tickloom/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, purpose: str, compression: str = "snappy"
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing an expensive result."""
    parent, _, name = new_scratch_path(rows.sparkSession, purpose).rpartition("/")
    folder = Folder(rows.sparkSession, parent)
    folder.create(name, rows.write.option("compression", compression))
    _intermediates.get([]).append((folder, name))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.child(name))


@contextmanager
def clearing_intermediates() -> Iterator[None]:
    """On exit, delete data materialized by this block, but not by other threads. Write results before exiting."""
    token = _intermediates.set(materialized := [])
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder, name in materialized:
            folder.discard(name)


@contextmanager
def clearing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as that query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()
