"""Tests for tables and topics: atomic writes, idempotent batches, and the JDBC and Kafka connectors."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import QUOTED_SYMBOL, timestamp_at, create_df, stored_row, make_tick
from tickloom import schemas
from tickloom.operators.ticks import archive_records
from tickloom.sources import topics
from tickloom.sources.folders import Folder
from tickloom.sources.locations import open_table, open_topic
from tickloom.sources.scratch import (
    clearing_intermediates,
    materialize,
    new_scratch_path,
)
from tickloom.sources.topics import from_kafka, to_kafka
from tickloom.streaming.runner import StreamRun
from tickloom.streaming.topic_jobs import publish_feed


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_append_adds_rows_and_replace_overwrites(spark, table):
    table("t").append(spark.range(2))
    table("t").append(spark.range(2, 3))
    assert ids(table("t").read()) == [0, 1, 2]
    table("t").replace(table("t").read().filter("id > 1"))
    table("t").append(spark.range(7, 8))
    assert ids(table("t").read()) == [2, 7]
    assert len(table("t").superseded()) == 2


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table("missing", "id bigint").read()


def test_failed_replace_preserves_existing_rows(spark, table):
    table("t").replace(spark.range(2))
    with pytest.raises(PySparkException):
        table("t").replace(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert ids(table("t").read()) == [0, 1]


def test_batch_append_is_idempotent_and_atomic(spark, table, tmp_path):
    table("t").append(spark.range(2), "x-0")
    table("t").append(spark.range(2), "x-0")
    table("t").append(spark.range(2, 4), "x-1")
    next(tmp_path.glob("t/*x-1/_SUCCESS")).unlink()
    assert ids(table("t").read()) == [0, 1]
    table("t").append(spark.range(2, 4), "x-1")
    assert ids(table("t").read()) == [0, 1, 2, 3]
    assert ids(table("t").read_before("x-1")) == [0, 1]


def test_stream_deletes_old_state_from_current_run_only(spark, table):
    table("t").replace(spark.range(1), "x-0")
    state = table("t")
    for batch_id in range(1, 5):
        state.replace(spark.range(batch_id + 1), f"x-{batch_id}")
    assert [name[-3:] for name in state.folder.names()] == ["x-0", "x-3", "x-4"]


def test_externally_written_files_are_read_only(spark, table, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        table("theirs").replace(spark.range(1))
    assert ids(table("theirs").read()) == [0, 1, 2]


def test_merge_writes_only_batch_rows_and_resolves_upserts_on_read(spark, table):
    first = make_tick(1, 1.0, seconds=0)
    second = make_tick(2, 2.0, seconds=9)
    revised = make_tick(3, 3.0, seconds=9)
    for batch_id, rows in enumerate([[first, second], [revised], []]):
        table("t").merge(create_df(spark, rows), "mart", f"x-{batch_id}")
    assert_same_rows(table("t").read(), [first, revised])
    assert_same_rows(
        table("t", "price double").read(), [{"price": 1.0}, {"price": 3.0}]
    )
    folder = table("t").folder
    assert [
        spark.read.parquet(folder.child(name)).count() for name in folder.names()
    ] == [2, 1, 0]
    with pytest.raises(ValueError, match="revised"):
        table("t", schemas.TICK_SCHEMA).read_stream()


def collect_streamed_ids(stream_df, run: StreamRun) -> list[int]:
    streamed_ids = []
    run.each_batch(
        stream_df, lambda batch_df, _: streamed_ids.extend(ids(batch_df))
    ).awaitTermination()
    return sorted(streamed_ids)


def test_old_appends_are_compacted_for_batch_reads_and_streamed_once(
    spark, table, run, monkeypatch
):
    target = table("t ü", "id bigint")
    for batch_id in range(75):
        target.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"x-{batch_id}"
        )
    target.append(spark.range(9), "x-74")
    checked, is_complete = [], Folder.is_complete
    monkeypatch.setattr(
        Folder,
        "is_complete",
        lambda folder, name: checked.append(name) or is_complete(folder, name),
    )
    assert ids(table("t ü").read()) == list(range(75))
    assert len(checked) == 5
    assert ids(target.read_before("x-74")) == list(range(74))
    assert collect_streamed_ids(target.read_stream(), run) == list(range(75))


def test_stream_skips_superseded_and_uncommitted_rows(spark, table, tmp_path, run):
    target = table("t", "id bigint")
    target.append(spark.range(3))
    target.replace(spark.range(3, 5))
    target.replace(spark.range(5, 7))
    target.replace(spark.range(7, 9))
    (tmp_path / "t" / "0000000004-replace" / "_SUCCESS").unlink()
    target.append(spark.range(9, 10))
    stream_df = target.read_stream()
    assert collect_streamed_ids(stream_df, run) == [5, 6, 9]
    target.replace(spark.range(10, 11))
    with pytest.raises(StreamingQueryException, match="was replaced"):
        collect_streamed_ids(stream_df, run)
    assert collect_streamed_ids(target.read_stream(), run) == [10]


def create_three_day_df(spark, first_seq: int = 0):
    rows = [
        stored_row(make_tick(first_seq + n, 1.0 + n, "CAB"[n % 3], 20_000 * (12 - n)))
        for n in range(12)
    ]
    return create_df(spark, rows, schemas.STORED_TICK_SCHEMA)


def test_externally_created_catalog_table_cannot_be_replaced(spark):
    spark.range(3).write.saveAsTable("their_table")
    with pytest.raises(FileExistsError):
        open_table(spark, "table:their_table").replace(spark.range(1))


def test_scratch_path_uses_shared_checkpoint_dir():
    def mock_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert new_scratch_path(
        mock_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/tick")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_session({}), "x")


def test_job_cleans_up_only_its_own_intermediates(spark):
    earlier_df = materialize(spark.range(2), "earlier")
    with clearing_intermediates():
        files = [
            Path(urlsplit(file).path)
            for file in materialize(spark.range(3), "own").inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        concurrent_df = (
            ThreadPoolExecutor(1)
            .submit(materialize, spark.range(2), "other-job")
            .result()
        )
    assert not any(file.exists() for file in files)
    assert ids(earlier_df) == ids(concurrent_df) == [0, 1]


@pytest.fixture
def database(spark, tmp_path: Path) -> str:
    """Return the JDBC URL of an embedded in-memory Derby database (no server required)."""
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


STORED_ROWS = [
    stored_row(make_tick(seq, seq / 3, symbol, seq + 0.001))
    for seq, symbol in enumerate(["A", QUOTED_SYMBOL] * 4)
]
STORED_ROWS += [stored_row(make_tick(9, None, "L" * 320, timestamp=None))]


def test_jdbc_read_partitions_are_balanced_despite_outlier(spark, database):
    mart = open_table(
        spark,
        f"{database}#mart?numPartitions=4&driver=org.apache.derby.jdbc.EmbeddedDriver",
    )
    ticks = [make_tick(seq, 1.0) for seq in range(200)] + [
        make_tick(0, 2.0, seconds=-1.7e9),
        make_tick(0, 3.0, timestamp=None),
    ]
    df = create_df(spark, list(map(stored_row, ticks)), schemas.PRICE_MART_SCHEMA)
    mart.replace(df)
    assert_same_rows(mart.read(), df)
    assert all(
        45 < count < 55
        for _, count in mart.read().groupBy(F.spark_partition_id()).count().collect()
    )


def test_jdbc_table_stores_long_strings(spark, database):
    rejects = open_table(spark, f"{database}#rejects")
    rejects.append(
        create_df(
            spark, [{"seq": "a", "text": "x" * 100_000}], "seq string, text string"
        )
    )
    assert len(rejects.read().filter("seq = 'a'").first().text) == 100_000


def test_kafka_url_is_parsed_into_servers_topic_and_options(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/ticks?startingOffsets=earliest"
    )
    assert topic.name == "ticks"
    assert topic.options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "startingOffsets": "earliest",
    }


@pytest.mark.parametrize(
    ("query", "limit"), [("", "50000"), ("?maxRecordsPerPartition=7", "7")]
)
def test_kafka_reads_set_max_records_per_partition(spark, query, limit):
    mock_spark = Mock(spark)  # The Kafka connector is not available in tests
    topic = open_topic(mock_spark, f"kafka://one:9092/ticks{query}")
    expected = {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "ticks",
        "maxRecordsPerPartition": limit,
    }
    for read, reader in (
        (topic.records, mock_spark.read),
        (topic.read_stream, mock_spark.readStream),
    ):
        read()
        reader.format.return_value.options.assert_called_once_with(**expected)


def test_to_kafka_keys_by_symbol_and_adds_lineage_headers(spark):
    [record] = to_kafka(
        archive_records(create_df(spark, [make_tick(12, 1.5, "Ö")]))
    ).collect()
    assert record.key == "Ö".encode() and record.value.startswith(
        '{"symbol":"Ö","price":1.5,'.encode()
    )
    assert [tuple(header) for header in record.headers] == [("seq", b"12")]


def test_publish_feed_passes_records_and_options_to_kafka_sink(
    spark, table, tmp_path, monkeypatch
):
    # No broker is available, so substitute the Parquet sink for Kafka and pass its path as an option.
    monkeypatch.setattr(topics, "_KAFKA", "parquet")
    topic = open_topic(spark, f"kafka://one:9092/ticks?path={tmp_path}/sent")
    inbox = table("inbox", schemas.FEED_FRAME_SCHEMA)
    inbox.append(
        create_df(
            spark,
            [{"frame_id": 7, "message": '{"type":"trade","data":[{"s":"A"}]}'}],
            inbox.schema,
        )
    )
    subscriptions_df = create_df(spark, [{"symbol": "A"}], schemas.SUBSCRIPTION_SCHEMA)
    run = StreamRun(f"{tmp_path}/checkpoint", True)
    publish_feed(inbox.read_stream(), run, subscriptions_df, topic).awaitTermination()
    [record] = table("sent").read().collect()
    assert (
        record.key == b"A"
        and record.value
        == b'{"symbol":"A","price":null,"volume":null,"timestamp":null}'
    )
    assert dict(record.headers) == {"frame_id": b"7", "position": b"0"}


def test_from_kafka_assigns_unique_seq_in_arrival_order(spark):
    positions = [
        (0, 5000, 2**63 - 1),
        (1, -1, 0),
        (1, 0, -(2**63)),
        (1, 0, 6),
        (1, 1, 5),
        (2, 0, 7),
    ]
    rows = [
        {"timestamp": timestamp_at(seconds), "partition": partition, "offset": offset}
        for seconds, partition, offset in positions
    ]
    records_df = from_kafka(
        create_df(
            spark,
            rows[::-1],
            "value binary, partition int, offset bigint, timestamp timestamp",
        )
    )
    assert records_df.columns == schemas.names(schemas.TOPIC_RECORD_SCHEMA)
    assert [
        row[1:3] for row in records_df.dropDuplicates(["seq"]).orderBy("seq").collect()
    ] == [p[1:] for p in positions]


@pytest.mark.parametrize("name", ["enriched", "trade_date=2026-03-06"])
def test_stream_skips_superseded_parts_of_date_partitioned_table(
    spark, table, run, name
):
    table(name).replace(create_three_day_df(spark))
    table(name).replace(create_three_day_df(spark, 12))
    table(name).append(create_three_day_df(spark, 24))
    assert collect_streamed_ids(
        table(name).read_stream().selectExpr("seq AS id"), run
    ) == list(range(12, 36))
