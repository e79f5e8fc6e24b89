"""Verify that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import random
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.comparing import assert_same_rows, query_duckdb, collect_rows
from tests.made_up import (
    NAN,
    timestamp_at,
    create_df,
    record,
    stored_row,
    make_tick,
    make_ticks,
    random_walk,
)
from tickloom import schemas
from tickloom.operators import bars, forecast
from tickloom.operators.forecast import enrich
from tickloom.operators.stored_audits import enrichment_totals
from tickloom.queries import marts, streams
from tickloom.sources.datasets import TABLES, load
from tickloom.sources.folders import Folder
from tickloom.sources.tables import ParquetTable
from tickloom.sources.topics import FolderTopic, from_kafka
from tickloom.streaming import (
    arrivals,
    history,
    reordering,
    signals,
    topic_jobs,
    upserts,
)
from tickloom.streaming.enrichment import enrich_topic
from tickloom.streaming.runner import StreamRun, split_into_ranges, stream_slices
from tickloom.streaming.state import OUT_OF_ORDER, SymbolState


def delete_last_commit(run: StreamRun) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(run.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def interleaved_ticks() -> list[dict]:
    prices = [
        price
        for pair in zip(random_walk(560, seed=1), random_walk(560, seed=2, price=0.5))
        for price in pair
    ]
    prices[301] = -1.0
    return [make_tick(seq, price, "AB"[seq % 2]) for seq, price in enumerate(prices)]


@pytest.mark.usefixtures("small_blocks")
def test_enrichment_matches_backfill_exactly(spark, table, run, deliver):
    ticks = interleaved_ticks()
    ticks[500]["price"] = NAN
    for start, end in pairwise([0, 18, 18, 201, len(ticks)]):
        stream = deliver([record(row) for row in reversed(ticks[start:end])])
        enrich_topic(
            stream, run, table("enriched"), table("rejects")
        ).awaitTermination()
    delete_last_commit(run)
    enrich_topic(stream, run, table("enriched"), table("rejects")).awaitTermination()

    assert_same_rows(table("enriched").read(), enrich(create_df(spark, ticks)), rel=0)
    assert [
        (row.seq, row.reject_reason) for row in table("rejects").read().collect()
    ] == [(500, "price_not_finite")]
    totals_df = enrichment_totals(table("enriched").read())
    assert sorted(row[:4] for row in totals_df.collect()) == [
        ("A", 559, 559, 9),
        ("B", 560, 560, 9),
    ]


def test_enrichment_recovers_from_sink_failure_after_state_is_saved(
    spark, table, run, deliver
):
    def failing_append(df, batch):
        raise OSError("the target is down")

    ticks = make_ticks(random_walk(40, seed=1))
    enrich_topic(
        deliver(list(map(record, ticks[:15]))), run, table("enriched"), table("rejects")
    ).awaitTermination()
    stream = deliver(list(map(record, ticks[15:])))
    with pytest.raises(StreamingQueryException, match="the target is down"):
        enrich_topic(
            stream, run, SimpleNamespace(append=failing_append), table("rejects")
        ).awaitTermination()
    assert read_table(spark, run.state_path("history")).first().ticks_seen == 40
    enrich_topic(stream, run, table("enriched"), table("rejects")).awaitTermination()
    assert_same_rows(table("enriched").read(), enrich(create_df(spark, ticks)), rel=0)


def test_active_stream_appends_late_tick_without_updating_existing_rows(
    table, tmp_path, deliver
):
    stream = deliver([record(make_tick(1, 100.0)), record(make_tick(2, 110.0))])
    query = enrich_topic(
        stream,
        StreamRun(str(tmp_path / "checkpoint")),
        table("enriched"),
        table("rejects"),
    )
    try:
        query.processAllAvailable()
        deliver([record(make_tick(3, 99.0, seconds=-500))])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(
        table("enriched").read().select("seq", "realized_volatility").collect()
    ) == [
        (1, 0),
        (2, 0),
        (3, 0.100335),
    ]


@pytest.mark.usefixtures("small_blocks")
def test_warm_start_restores_state_from_stored_ticks(
    spark, table, tmp_path, run, deliver
):
    ticks = (
        interleaved_ticks()
        + make_ticks(random_walk(3, 3), "FEW", -10)
        + make_ticks(random_walk(9, 4), "FEW", 2000)
    )
    ticks += make_ticks(random_walk(11, 5), "NEW", 3000)
    stored_ticks = [stored_row(row) for row in ticks if row["seq"] < 440] * 2 + [
        stored_row(make_tick(-1, NAN))
    ]
    stream = deliver([record(row) for row in ticks if row["seq"] >= 440])
    options = {
        "warm_start": create_df(spark, stored_ticks, schemas.STORED_TICK_SCHEMA),
        "count_stored": True,
    }
    enrich_topic(
        stream, run, table("enriched"), table("rejects"), **options
    ).awaitTermination()

    actual_df = table("enriched").read()
    assert_same_rows(
        actual_df.drop("stored_in_window"),
        enrich(create_df(spark, ticks)).filter("seq >= 440"),
        rel=0,
    )
    stored_counts = {}
    for row in actual_df.orderBy("seq").collect():
        stored_counts.setdefault(row.symbol, []).append(row.stored_in_window)
    decreasing_counts = [max(99 - index, 0) for index in range(340)]
    assert stored_counts == {
        "A": decreasing_counts,
        "B": decreasing_counts,
        "FEW": [3] * 9,
        "NEW": [0] * 11,
    }


def test_appends_to_existing_table_after_checkpoint_loss(spark, table, tmp_path):
    ticks = make_ticks(random_walk(24, seed=1))
    for name, rows in (("lost", ticks[:12]), ("new", ticks[12:])):
        source = table(f"{name}-inbox", schemas.TOPIC_RECORD_SCHEMA)
        sink = table("enriched")
        source.append(
            create_df(spark, list(map(record, rows)), schemas.TOPIC_RECORD_SCHEMA)
        )
        run = StreamRun(str(tmp_path / name), until_drained=True)
        stored_df = sink.read() if sink.exists() else None
        enrich_topic(
            source.read_stream(), run, sink, table("rejects"), warm_start=stored_df
        ).awaitTermination()
    assert_same_rows(table("enriched").read(), enrich(create_df(spark, ticks)), rel=0)


def test_folder_topic_reads_one_file_per_batch_and_empty_files_preserve_history(
    spark, tmp_path, run, deliver
):
    ticks = make_ticks([100.0, 110.0, 99.0])
    for rows in (ticks[:2], [], ticks[2:], []):
        deliver(list(map(record, rows)))
    stream = FolderTopic(spark, str(tmp_path / "inbox"), max_files=1).read_stream()
    query = history.track_history(stream, run, str(tmp_path / "history"))
    query.awaitTermination()
    assert query.lastProgress.batchId == 3
    [state] = history.read_windows(spark, str(tmp_path / "history")).collect()
    assert state == ("A", 3, 2, [100, 110, 99], [0, 0, 0.100335])


def read_table(spark, path: str):
    return ParquetTable(spark, path).read()


def with_table_sink(job):
    return lambda stream, run, path, **options: job(
        stream, run, ParquetTable(stream.sparkSession, path), **options
    )


CRASH_RECOVERY_JOBS = {
    "history": (
        "topic_records",
        history.track_history,
        history.read_windows,
        streams.STREAM_HISTORY_SQL,
    ),
    "bars": (
        "topic_records",
        upserts.maintain_bars,
        upserts.read_bars,
        streams.STREAM_OHLCV_BARS_SQL,
    ),
    "bursts": (
        "topic_records",
        upserts.maintain_bursts,
        upserts.read_bursts,
        streams.STREAM_TRADE_BURSTS_SQL,
    ),
    "quality": (
        "topic_records",
        topic_jobs.monitor_quality,
        read_table,
        streams.STREAM_QUALITY_MONITOR_SQL,
    ),
    "retries": (
        "topic_records",
        with_table_sink(topic_jobs.drop_retries),
        read_table,
        streams.STREAM_DEDUP_TICKS_SQL,
    ),
    "spikes": (
        "trade_ticks",
        with_table_sink(signals.alert_on_spikes),
        read_table,
        streams.STREAM_SPIKE_ALERTS_SQL,
    ),
    "scores": (
        "stored_ticks",
        with_table_sink(signals.score_forecasts),
        read_table,
        streams.STREAM_FORECAST_SCORING_SQL,
    ),
    "mart": (
        "stored_ticks",
        upserts.maintain_mart,
        upserts.read_mart,
        marts.INCREMENTAL_MART_MERGE_SQL,
    ),
    "latest": (
        "stored_ticks",
        upserts.maintain_latest_forecast,
        read_table,
        streams.STREAM_LATEST_FORECAST_SQL,
    ),
}


@pytest.mark.parametrize(
    ("source", "job", "read", "statement"),
    CRASH_RECOVERY_JOBS.values(),
    ids=CRASH_RECOVERY_JOBS,
)
def test_batch_replay_is_idempotent(
    spark, awkward_dir, tmp_path, run, source, job, read, statement
):
    for stream in stream_slices(load(spark, awkward_dir, source), count=2):
        job(stream, run, str(tmp_path / "target")).awaitTermination()
        delete_last_commit(run)
    assert_same_rows(
        read(spark, str(tmp_path / "target")), query_duckdb(awkward_dir, statement)
    )


def test_reordering_buffers_for_late_ticks_and_writes_exactly_once(
    spark, table, run, deliver
):
    def read_late_flags() -> dict[int, bool]:
        rows = table("output").read().select("seq", "too_late").collect()
        assert len(rows) == len(dict(rows))
        return dict(rows)

    first_batch = [
        make_tick(1, 100.0, seconds=0),
        make_tick(2, 99.0, seconds=300),
        make_tick(3, 5.0, seconds=-0.001),
    ]
    second_batch = [first_batch[2], first_batch[1], make_tick(4, 110.0, seconds=0)]
    for rows, expected_seqs in (
        (first_batch, [1, 3]),
        ([], [1, 3]),
        (second_batch, [1, 3, 4]),
    ):
        reordering.reorder_volatility(
            deliver(rows, schemas.TICK_SCHEMA), run, table("output")
        ).awaitTermination()
        assert read_late_flags() == {seq: seq == 3 for seq in expected_seqs}
        delete_last_commit(run)
    for _ in range(2):
        reordering.release_waiting(spark, run, table("output"))
    assert len(read_late_flags()) == 4
    volatility_df = table("output").read().select("seq", "realized_volatility")
    assert dict(volatility_df.collect()) == {1: 0, 4: 0, 2: 0.100335, 3: None}
    with pytest.raises(RuntimeError, match="has ended"):
        reordering.reorder_volatility(
            deliver([], schemas.TICK_SCHEMA), run, table("output")
        )


def test_scoring_skips_replayed_ticks_and_tracks_progress_per_symbol(
    table, run, deliver
):
    leading_ticks = make_ticks([1.0, 2.0, 5.0], "AHEAD", 100)
    lagging_ticks = make_ticks([9.0, 2.0], "BEHIND")
    for batch in (leading_ticks[:2], leading_ticks + lagging_ticks):
        stream = deliver(list(map(stored_row, batch)), schemas.STORED_TICK_SCHEMA)
        signals.score_forecasts(stream, run, table("scores")).awaitTermination()
    scores_df = table("scores").read().select("seq", "error", "running_mae")
    assert sorted(scores_df.collect()) == [(0, 7, 7), (100, -1, 1), (101, -3, 2)]


def test_deduplicates_chained_retries_across_batches(table, run, deliver):
    trade = make_tick(0, 1.0)
    other_trade = make_tick(0, 2.0)
    batches = [
        [(trade, 0), (other_trade, 0)],
        [(trade, 600)],
        [(trade, 1200), (trade, 1800.001), (other_trade, 1800)],
    ]
    seqs = iter(range(9))
    for batch in batches:
        stream = deliver(
            [record(row, next(seqs), timestamp_at(seconds)) for row, seconds in batch]
        )
        topic_jobs.drop_retries(stream, run, table("ticks")).awaitTermination()
    assert sorted(row["seq"] for row in collect_rows(table("ticks").read())) == [
        0,
        1,
        4,
        5,
    ]


@pytest.mark.parametrize("cuts", [[], [1], [2], [1, 2]])
def test_deduplicates_retry_after_large_timestamp_jump(table, run, deliver, cuts):
    records = [
        record(make_tick(0, 1.0), 0, timestamp_at(0)),
        record(make_tick(0, 2.0), 1, timestamp_at(5000)),
        record(make_tick(0, 1.0), 2, timestamp_at(10)),
    ]
    for start, end in pairwise([0, *cuts, 3]):
        topic_jobs.drop_retries(
            deliver(records[start:end]), run, table("ticks")
        ).awaitTermination()
    assert sorted(row["seq"] for row in collect_rows(table("ticks").read())) == [0, 1]


@pytest.mark.parametrize(
    ("job", "schema"),
    [
        (signals.score_forecasts, schemas.STORED_TICK_SCHEMA),
        (signals.alert_on_spikes, schemas.TICK_SCHEMA),
        (reordering.reorder_volatility, schemas.TICK_SCHEMA),
    ],
)
def test_out_of_order_rows_are_written_to_rejects(table, run, deliver, job, schema):
    rows = list(map(stored_row, make_ticks(random_walk(20, seed=1))))
    for batch in (rows[10:], rows[:10]):
        job(
            deliver(batch, schema), run, table("output"), table("rejects")
        ).awaitTermination()
    rejects_df = table("rejects").read().select("seq", "reject_reason")
    assert sorted(rejects_df.collect()) == [(seq, OUT_OF_ORDER) for seq in range(10)]


def rows_in(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_writes_state_only_for_symbols_in_batch(spark, table, run, deliver):
    stream = deliver([record(make_tick(7, 99.0, "S123"))])
    state_dir = Path(run.state_path("history"))
    state_exprs = [
        "concat('S', id) AS symbol",
        "2L AS ticks_seen",
        "1L AS last_seq",
        "array(100d, 110d) AS prices",
    ]
    SymbolState(stream, str(state_dir), history.PRICE_HISTORY_SCHEMA).update(
        spark.range(200_000).selectExpr(state_exprs)
    )
    for _ in range(2):
        enrich_topic(
            stream, run, table("enriched"), table("rejects")
        ).awaitTermination()
        deliver([])
    assert list(map(rows_in, sorted(state_dir.iterdir()))) == [200_000, 1, 0]
    assert [row.realized_volatility for row in table("enriched").read().collect()] == [
        0.100335
    ]


def test_small_batch_writes_one_state_file_despite_many_shuffle_partitions(
    table, run, deliver, configured
):
    with configured("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 200):
        for start_seq in (0, 300):
            stream = deliver(
                [
                    record(make_tick(start_seq + index, 1.0, f"S{index}"))
                    for index in range(300)
                ]
            )
            enrich_topic(
                stream, run, table("enriched"), table("rejects")
            ).awaitTermination()
    part_dirs = sorted(Path(run.state_path("history")).iterdir())
    assert [
        (rows_in(part_dir), len(list(part_dir.glob("*.parquet"))))
        for part_dir in part_dirs
    ] == [(300, 1), (300, 1)]


@pytest.mark.parametrize(
    ("job", "schema"),
    [
        (with_table_sink(signals.score_forecasts), schemas.STORED_TICK_SCHEMA),
        (with_table_sink(signals.alert_on_spikes), schemas.TICK_SCHEMA),
        (with_table_sink(reordering.reorder_volatility), schemas.TICK_SCHEMA),
        (with_table_sink(topic_jobs.drop_retries), schemas.TOPIC_RECORD_SCHEMA),
        (history.track_history, schemas.TOPIC_RECORD_SCHEMA),
        (upserts.maintain_latest_forecast, schemas.STORED_TICK_SCHEMA),
    ],
)
def test_single_tick_writes_at_most_two_rows_regardless_of_symbol_count(
    tmp_path, run, deliver, job, schema
):
    row_counts = []
    for ticks in (
        [make_tick(seq, 1.0, f"S{seq}") for seq in range(300)],
        [make_tick(300, 2.0, "S299")],
    ):
        stream = deliver([stored_row(row) | record(row) for row in ticks], schema)
        job(stream, run, f"{run.checkpoint}/out").awaitTermination()
        row_counts.append(rows_in(Path(run.checkpoint)))
    assert row_counts[0] >= 300 and 1 <= row_counts[1] - row_counts[0] <= 2


def test_bar_upserts_have_bounded_write_amplification(
    spark, tmp_path, run, deliver, monkeypatch
):
    def create_and_count_rows(folder, name, *args, **kwargs):
        original_create(folder, name, *args, **kwargs)
        row_counts.append(rows_in(Path(folder.child(name))))

    ticks = [
        make_tick(seq, 1.0 + seq, "ABC"[seq % 3], seconds=7 * seq) for seq in range(900)
    ]
    for start in range(0, len(ticks), 30):
        deliver(list(map(record, ticks[start : start + 30])))
    original_create, row_counts = Folder.create, []
    monkeypatch.setattr(Folder, "create", create_and_count_rows)
    stream = FolderTopic(spark, str(tmp_path / "inbox"), max_files=1).read_stream()
    upserts.maintain_bars(stream, run, str(tmp_path / "bars")).awaitTermination()
    expected_df = bars.partial_bars(create_df(spark, ticks))
    assert_same_rows(read_table(spark, str(tmp_path / "bars")), expected_df)
    assert len(row_counts) > 30 and sum(row_counts) < 2.5 * expected_df.count()


@pytest.mark.parametrize("name", ["bars", "bursts", "quality", "mart", "latest"])
def test_results_are_independent_of_batch_order(
    spark, awkward_dir, table, tmp_path, run, name
):
    source, job, read, statement = CRASH_RECOVERY_JOBS[name]
    source_df = load(spark, awkward_dir, source)
    for batch_df in reversed(split_into_ranges(source_df, "seq", 3)):
        table("inbox").append(batch_df)
        job(
            table("inbox", TABLES[source]).read_stream(), run, str(tmp_path / "target")
        ).awaitTermination()
    assert_same_rows(
        read(spark, str(tmp_path / "target")), query_duckdb(awkward_dir, statement)
    )


KAFKA_SOURCE_SCHEMA = (
    "partition bigint, offset bigint, timestamp timestamp, value binary"
)


def make_unkeyed_kafka_rows(ticks: list[dict]) -> list[dict]:
    """Build Kafka source rows, assigning ticks round-robin to three partitions with widely separated offsets."""
    partition_offsets = [(-7, 2**62), (0, -(2**63)), (2**40, 5)]
    return [
        record(row)
        | {
            "partition": partition_offsets[n % 3][0],
            "offset": partition_offsets[n % 3][1] + n,
            "timestamp": timestamp_at(n // 3),
        }
        for n, row in enumerate(ticks)
    ]


def test_unkeyed_topic_is_enriched_in_arrival_order(spark, table, run, deliver):
    ticks = make_ticks(random_walk(130, seed=1))
    for rows in (
        make_unkeyed_kafka_rows(ticks)[:50],
        make_unkeyed_kafka_rows(ticks)[50:],
    ):
        stream = from_kafka(deliver(rows[::-1], KAFKA_SOURCE_SCHEMA))
        enrich_topic(
            stream, run, table("enriched"), table("rejects")
        ).awaitTermination()
    assert_same_rows(
        table("enriched").read().drop("seq"),
        enrich(create_df(spark, ticks)).drop("seq"),
        rel=0,
    )


@pytest.mark.usefixtures("small_blocks")
def test_unkeyed_ticks_are_numbered_and_deduplicated(table, run, deliver):
    prices = random_walk(500, seed=1)
    rows = make_unkeyed_kafka_rows(make_ticks([*prices, NAN]))
    duplicates = [
        row | {"timestamp": timestamp_at(900), "value": rows[0]["value"]}
        for row in (rows[3], rows[200], rows[500])
    ]
    for batch in (rows[:130], [], rows[130:] + duplicates):
        stream = from_kafka(deliver(batch[::-1], KAFKA_SOURCE_SCHEMA))
        arrivals.assign_tick_numbers(
            stream, run, table("ticks"), table("rejects")
        ).awaitTermination()
        delete_last_commit(run)
    actual = sorted(
        table("ticks")
        .read()
        .select("tick_no", "price", "realized_volatility")
        .collect()
    )
    assert actual == list(
        zip(range(1, 501), prices, brute_force.rolling_volatility(prices))
    )
    assert [row.offset_no for row in table("rejects").read().collect()] == [
        rows[500]["offset"]
    ]


def test_large_batch_is_enriched_in_bounded_chunks(
    spark, table, run, deliver, monkeypatch, configured
):
    ticks = make_ticks(random_walk(2500, seed=4))
    original_fit_linear = forecast.fit_linear
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", 70):
        expected = collect_rows(enrich(create_df(spark, ticks)))

    def fit_linear_with_limit(sizes, *args):
        if len(sizes) > 1024:
            raise MemoryError(f"{len(sizes)} windows at once")
        return original_fit_linear(sizes, *args)

    monkeypatch.setattr(forecast, "fit_linear", fit_linear_with_limit)
    enrich_topic(
        deliver(list(map(record, ticks))), run, table("enriched"), table("rejects")
    ).awaitTermination()
    assert_same_rows(table("enriched").read(), expected, rel=0)


def test_reordering_reads_each_batch_once(table, run, deliver):
    query = reordering.reorder_volatility(
        deliver(make_ticks(random_walk(50, seed=1)), schemas.TICK_SCHEMA),
        run,
        table("output"),
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 50


def count_input_rows(query) -> int:
    """Wait for the query to terminate and return the number of source rows read, including repeated reads."""
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_spike_alerts_read_each_batch_once_and_unpersist_it(spark, table, run, deliver):
    ticks = make_ticks(random_walk(80, seed=1))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for batch in (ticks[:50], ticks[50:]):
        assert count_input_rows(
            signals.alert_on_spikes(
                deliver(batch, schemas.TICK_SCHEMA), run, table("alerts")
            )
        ) == len(batch)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_spike_is_reported_once_despite_nulls_replays_and_empty_batches(
    table, run, deliver
):
    prices = [100.0, 100.1] * 6
    baseline_ticks = make_ticks(prices)
    spike = make_tick(20, 150.0)
    # Synthetic invalid ticks.
    invalid_ticks = [
        make_tick(12, 500.0, None),
        make_tick(13, None),
        make_tick(14, NAN),
        make_tick(15, 0.0),
    ]
    for batch in (
        [],
        baseline_ticks * 2 + invalid_ticks,
        [spike, spike, baseline_ticks[3], baseline_ticks[3]],
    ):
        signals.alert_on_spikes(
            deliver(batch, schemas.TICK_SCHEMA), run, table("alerts"), table("rejects")
        ).awaitTermination()
    alerts_df = (
        table("alerts").read().select("seq", "previous_price", "prior_volatility")
    )
    assert alerts_df.collect() == [
        (20, 100.1, brute_force.rolling_volatility(prices)[-1])
    ]
    assert table("rejects").read().select("seq", "reject_reason").collect() == [
        (3, OUT_OF_ORDER)
    ]


def test_buffered_ticks_are_flushed_once_despite_nulls_replays_and_empty_batches(
    spark, table, run, deliver
):
    ticks = [make_tick(1, 100.0), make_tick(2, 99.0, seconds=9), make_tick(6, 110.0)]
    # Synthetic invalid ticks.
    invalid_ticks = [
        make_tick(3, 500.0, None),
        make_tick(4, None),
        make_tick(5, 500.0, timestamp=None),
    ]
    for batch in ([], ticks[:2] * 2 + invalid_ticks, ticks * 2):
        reordering.reorder_volatility(
            deliver(batch, schemas.TICK_SCHEMA), run, table("output")
        ).awaitTermination()
    reordering.release_waiting(spark, run, table("output"))
    actual_df = table("output").read().select("seq", "too_late", "realized_volatility")
    assert sorted(actual_df.collect()) == [
        (1, False, 0),
        (2, False, 0.100335),
        (6, False, 0),
    ]


def test_warm_start_decodes_single_large_file_in_parallel(spark, table, run, deliver):
    ticks = make_ticks(random_walk(60, seed=5))
    rng = random.Random(5)
    partition_ids = []
    # Pad the file with synthetic records containing random bytes.
    malformed_records = [
        record(ticks[0], seq=100 + index, value=rng.randbytes(4000))
        for index in range(300)
    ]
    stored_df = create_df(
        spark, list(map(stored_row, ticks[:20])), schemas.STORED_TICK_SCHEMA
    )
    rejects_stub = SimpleNamespace(
        exists=lambda: False,
        append=lambda df, _: partition_ids.extend(
            df.selectExpr("spark_partition_id()").collect()
        ),
    )
    stream = deliver([*map(record, ticks[20:]), *malformed_records])
    enrich_topic(
        stream, run, table("enriched"), rejects_stub, warm_start=stored_df
    ).awaitTermination()
    assert (len(partition_ids), len(set(partition_ids))) == (300, 4)
    assert_same_rows(
        table("enriched").read(),
        enrich(create_df(spark, ticks)).filter("seq >= 20"),
        rel=0,
    )
