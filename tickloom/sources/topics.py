"""Tick topic implementations backed by Kafka or a Parquet folder.

Producers supply binary ``key`` and ``value`` columns, plus source metadata columns.
Consumers receive ``schemas.TOPIC_RECORD_SCHEMA`` rows. ``seq`` is a string if the source has no sequence number.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom import schemas
from tickloom.functions.identity import composite_seq, required_seq
from tickloom.sources.tables import ParquetTable

_KAFKA = "kafka"
_RECORDS_PER_TASK = 50_000


class Topic(Protocol):
    """Interface for batch and streaming reads and writes of a topic."""

    def publish(self, records: DataFrame) -> None: ...

    def stream_writer(self, records: DataFrame) -> DataStreamWriter: ...

    def records(self) -> DataFrame: ...

    def read_stream(self) -> DataFrame: ...


class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. ``startingOffsets``, ``maxOffsetsPerTrigger`` or security settings.
    Reads are split into tasks of ``maxRecordsPerPartition`` records (default 50,000), so decoding stays
    parallel even if the topic has few partitions or a high-volume symbol skews one of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, records: DataFrame) -> None:
        """Publish a batch of records to the topic."""
        to_kafka(records).write.format(_KAFKA).options(
            **self.options, topic=self.name
        ).save()

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes records to the topic."""
        return (
            to_kafka(records)
            .writeStream.format(_KAFKA)
            .options(**self.options, topic=self.name)
        )

    def records(self) -> DataFrame:
        """Read the topic's retained records as a batch."""
        return from_kafka(
            self.spark.read.format(_KAFKA).options(**self._read_options()).load()
        )

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream."""
        return from_kafka(
            self.spark.readStream.format(_KAFKA).options(**self._read_options()).load()
        )

    def _read_options(self) -> dict[str, str]:
        return {
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
            **self.options,
            "subscribe": self.name,
        }


class FolderTopic:
    """A topic backed by a Parquet folder, written either by a single stream or by ``publish`` calls."""

    def __init__(self, spark: SparkSession, path: str, max_files: int | None = None):
        self._table = ParquetTable(
            spark, path, f"{schemas.TOPIC_RECORD_SCHEMA}, frame_id bigint, position int"
        )
        self._max_files = max_files

    def publish(self, records: DataFrame) -> None:
        """Append a batch of records atomically."""
        self._table.append(_with_appended_at(records))

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends each record exactly once."""
        return (
            _with_appended_at(records)
            .writeStream.format("parquet")
            .option("path", self._table.folder.path)
        )

    def read(self) -> DataFrame:
        """Read all published records, including their source metadata."""
        return self._table.read()

    def records(self) -> DataFrame:
        """Read all published records in the consumer schema."""
        return self._numbered(
            self._table.read() if self._table.exists() else self._table.empty()
        )

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream. If records have no ``seq``, some must be written before this is called."""
        return self._numbered(self._table.read_stream(self._max_files))

    def _numbered(self, records: DataFrame) -> DataFrame:
        """Derive ``seq`` if the files lack it, using the feed position or falling back to ``arrival_seq``."""
        stored_columns = self._table.stored_columns() or ["seq"]
        if "seq" not in stored_columns:
            seq = (
                composite_seq("frame_id", "position")
                if "frame_id" in stored_columns
                else arrival_seq()
            )
            records = records.withColumn("seq", seq)
        return records.withColumn("seq", required_seq()).select(
            schemas.names(schemas.TOPIC_RECORD_SCHEMA)
        )


def arrival_seq() -> Column:
    """Build a sort key that orders records across partitions by append time, then partition and offset.

    Offsets are not comparable across partitions, and an unkeyed topic spreads each symbol over all partitions.
    """
    return composite_seq(F.unix_micros("appended_at"), "partition_no", "offset_no")


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema, encoding source metadata columns as headers."""
    metadata_columns = [
        name for name in records.columns if name not in ("key", "value")
    ]
    headers = [
        F.struct(
            F.lit(name).alias("key"), F.encode(F.col(name), "UTF-8").alias("value")
        )
        for name in metadata_columns
    ]
    return records.select(
        "key",
        "value",
        F.array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def from_kafka(rows: DataFrame) -> DataFrame:
    """Convert keyed or unkeyed Kafka source rows to topic records, using ``arrival_seq`` as ``seq``."""
    records = rows.select(
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("appended_at"),
        "value",
    )
    return records.select(arrival_seq().alias("seq"), "*")


def _with_appended_at(records: DataFrame) -> DataFrame:
    return records.withColumn("appended_at", F.current_timestamp())
