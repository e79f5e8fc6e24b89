import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tickloom import schemas
from tickloom.operators.blocks import BLOCK_ROWS_SETTING
from tickloom.session import build_session
from tickloom.sources.tables import ParquetTable
from tickloom.streaming.runner import StreamRun


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Let the suite's many streaming queries share compiled code and Python workers.
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest generated dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a synthetic dataset with edge-case rows and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_data_folder(data_dir)
    return str(data_dir)


@pytest.fixture
def configured(spark) -> Callable:
    """Return a context manager that sets a Spark config value and unsets it on exit."""

    @contextmanager
    def set_temp_conf(name: str, value: object) -> Iterator[None]:
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            spark.conf.unset(name)

    return set_temp_conf


@pytest.fixture
def small_blocks(configured) -> Iterator[None]:
    """Reduce the block size so a few hundred rows are split like a high-volume symbol at scale."""
    with configured(BLOCK_ROWS_SETTING, 40):
        yield


@pytest.fixture
def table(spark, tmp_path) -> Callable[..., ParquetTable]:
    """Return a factory for tables under ``tmp_path``. Reopening a table simulates a process restart."""
    return lambda name, schema=None: ParquetTable(spark, str(tmp_path / name), schema)


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"), until_drained=True)


@pytest.fixture
def deliver(spark, table):
    """Return a function that appends rows to the source table as one file and returns the table as a stream."""

    def append_batch(rows: list[dict], schema: str = schemas.TOPIC_RECORD_SCHEMA):
        table("inbox").append(made_up.create_df(spark, rows, schema).coalesce(1))
        return table("inbox", schema).read_stream()

    return append_batch
