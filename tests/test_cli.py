"""End-to-end CLI tests that chain commands as a scheduler would."""

import json
import shlex

import pytest

from tests.comparing import assert_same_rows, query_duckdb
from tests.made_up import (
    timestamp_at,
    create_df,
    record,
    make_tick,
    make_ticks,
    trade_message,
    random_walk,
)
from tickloom import commands, schemas
from tickloom.cli import EXIT_CHECKS_FAILED, main
from tickloom.operators.forecast import enrich
from tickloom.operators.marts import price_mart
from tickloom.queries import marts, quality, sql, storage, streams
from tickloom.queries.catalog import public_functions
from tickloom.settings import ForecastModel
from tickloom.streaming import upserts

STREAM_ARGS = "--checkpoint {out}/checkpoint --until-drained"
TICKS, STORED, RECORDS = (
    f"{{data}}/{name}.parquet"
    for name in ("trade_ticks", "stored_ticks", "topic_records")
)

RECOVERED_ARGS = "--recovered {data}/recovered_ticks.parquet"
FEED_ARGS = "{data}/feed_frames.parquet --subscriptions {data}/subscriptions.parquet"
REJECTS_ARGS = "--rejects {out}/rejects"

# Maps each command line to a SQL query that returns the expected rows of its target table.
JOBS = {
    f"trade-mart --source {STORED}": marts.TRADE_MART_SQL,
    f"symbol-marts --source {STORED} --subscriptions {{data}}/subscriptions.parquet --report {{out}}/report": f"""
        WITH {sql.STORED_CTES} SELECT timestamp, symbol, close, volume, final_forecast FROM stored_once
        WHERE symbol IN (SELECT symbol FROM ({marts.GATED_SYMBOL_MARTS_SQL}) WHERE published)""",
    f"conform --source {RECORDS} {REJECTS_ARGS}": (
        f"WITH {sql.RECORDS_CTES} SELECT seq, symbol, price, volume, timestamp FROM accepted"
    ),
    f"append --source {STORED}": f"WITH {sql.STORED_CTES} FROM stored_once",
    f"compact --source {STORED}": f"WITH {sql.STORED_CTES} FROM stored_once",
    f"filter-prints --source {TICKS} {REJECTS_ARGS}": (
        f"WITH {sql.TICKS_CTES} FROM usable ANTI JOIN ({storage.FILTER_PRICE_OUTLIERS_SQL}) USING (seq)"
    ),
    f"merge-recovered --source {TICKS} {RECOVERED_ARGS} {REJECTS_ARGS}": storage.MERGE_RECOVERED_TICKS_SQL,
    f"merge-mart --source {STORED} {STREAM_ARGS}": marts.INCREMENTAL_MART_MERGE_SQL,
    f"latest-forecast --source {STORED} {STREAM_ARGS}": streams.STREAM_LATEST_FORECAST_SQL,
    f"score-forecasts --source {STORED} {STREAM_ARGS}": streams.STREAM_FORECAST_SCORING_SQL,
    f"spike-alerts --source {TICKS} {REJECTS_ARGS} {STREAM_ARGS}": streams.STREAM_SPIKE_ALERTS_SQL,
    f"reordered-volatility --source {TICKS} {STREAM_ARGS} --final": streams.STREAM_REORDERED_VOLATILITY_SQL,
    f"drop-retries --topic {RECORDS} {STREAM_ARGS}": streams.STREAM_DEDUP_TICKS_SQL,
    f"monitor --topic {RECORDS} {STREAM_ARGS}": streams.STREAM_QUALITY_MONITOR_SQL,
    f"bars --topic {RECORDS} {STREAM_ARGS}": streams.STREAM_OHLCV_BARS_SQL,
    f"bursts --topic {RECORDS} {STREAM_ARGS}": streams.STREAM_TRADE_BURSTS_SQL,
    "query --name check_unique --data {data}": quality.CHECK_UNIQUE_SQL,
}
READERS = {"bars": upserts.read_bars, "bursts": upserts.read_bursts}


@pytest.fixture
def tickloom(spark, sample_dir, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command on the test Spark session and returns its exit code."""
    monkeypatch.setattr("tickloom.cli.build_session", lambda: spark)
    return lambda line: main(shlex.split(line.format(data=sample_dir, out=tmp_path)))


@pytest.mark.parametrize("line", JOBS, ids=lambda line: line.split()[0])
def test_job_output_matches_reference_sql(spark, tickloom, table, sample_dir, line):
    assert tickloom(line + " --target {out}/target") == 0
    read_target = READERS.get(line.split()[0], lambda *_: table("target").read())
    assert_same_rows(
        read_target(spark, table("target").folder.path),
        query_duckdb(sample_dir, JOBS[line]),
    )


def test_separate_stages_match_run_all(tickloom, table):
    assert (
        tickloom(
            f"publish-feed --source {FEED_ARGS} --topic {{out}}/topic --checkpoint {{out}}/c --until-drained"
        )
        == 0
    )
    assert (
        tickloom(
            "enrich --topic {out}/topic --target {out}/enriched --rejects {out}/rejects "
            + STREAM_ARGS
        )
        == 0
    )
    assert tickloom("price-mart --source {out}/enriched --target {out}/mart") == 0
    assert tickloom(
        f"run-all --frames {FEED_ARGS} --warehouse {{out}}/all"
    ) == tickloom("quality-gate --mart {out}/mart")
    assert not table("mart").read().isEmpty()
    assert_same_rows(
        table("mart").read(),
        table("all/price_mart").read().drop("frame_id", "position"),
        rel=0,
    )
    for job in ("compact", "append"):
        assert (
            tickloom(f"{job} --source {{out}}/all/enriched --target {{out}}/{job}") == 0
        )
        assert_same_rows(
            table(job).read().drop("frame_id", "position"),
            table("enriched").read(),
            rel=0,
        )


def test_merge_mart_uses_only_latest_backfill(spark, tickloom, table):
    for ticks in (make_ticks([1.0, 2.0, 3.0]), make_ticks([4.0, 5.0], first_seq=10)):
        table("archive").replace(create_df(spark, ticks))
        assert (
            tickloom(
                f"backfill --source {{out}}/archive --target {{out}}/enriched {REJECTS_ARGS}"
            )
            == 0
        )
    assert (
        tickloom(
            f"merge-mart --source {{out}}/enriched --target {{out}}/mart {STREAM_ARGS}"
        )
        == 0
    )
    assert sorted(row.close for row in table("mart").read().collect()) == [4, 5]


def test_warm_start_on_same_topic_appends_only_new_records(
    spark, tickloom, table, deliver
):
    ticks = make_ticks([*random_walk(12, seed=1), None, *random_walk(12, seed=2)])
    line = f"enrich --topic {{out}}/inbox --target {{out}}/enriched {REJECTS_ARGS} --until-drained --likelihood"
    deliver(list(map(record, ticks[:18])))
    assert tickloom(line + " --checkpoint {out}/lost") == 0
    deliver(list(map(record, ticks[18:])))
    assert tickloom(line + " --checkpoint {out}/new --warm-start {out}/enriched") == 0
    assert_same_rows(
        table("enriched").read(),
        enrich(create_df(spark, ticks), ForecastModel(by_likelihood=True)),
    )
    assert [row.seq for row in table("rejects").read().collect()] == [12]


def test_loaded_frames_can_be_backfilled(spark, tickloom, table, tmp_path):
    ticks = make_ticks(random_walk(14, seed=1))
    (tmp_path / "frames.txt").write_text("\n".join(map(trade_message, ticks)))
    assert (
        tickloom(
            "load-frames --source {out}/frames.txt --target {out}/archive --rejects {out}/unread"
        )
        == 0
    )
    assert (
        tickloom(
            f"backfill --source {{out}}/archive --target {{out}}/enriched {REJECTS_ARGS} --debiased"
        )
        == 0
    )
    expected_df = enrich(
        create_df(spark, ticks), ForecastModel(drop_first_residual=True)
    )
    assert_same_rows(
        table("enriched").read().drop("seq"), expected_df.drop("seq"), rel=0
    )


def test_restate_and_repair_match_full_backfill(spark, tickloom, table):
    assert (
        tickloom(f"backfill --source {TICKS} --target {{out}}/enriched {REJECTS_ARGS}")
        == 0
    )
    assert (
        tickloom(f"restate --source {TICKS} {RECOVERED_ARGS} --target {{out}}/enriched")
        == 0
    )
    restated_df = table("enriched").read()
    table_args = (
        "--merged {out}/merged --enriched {out}/enriched --mart table:repaired_mart"
    )
    assert (
        tickloom(
            f"repair --source {TICKS} {RECOVERED_ARGS} {REJECTS_ARGS} {table_args}"
        )
        == 0
    )
    assert_same_rows(restated_df, enrich(table("merged").read()), rel=0)
    assert_same_rows(table("enriched").read(), restated_df, rel=0)
    assert_same_rows(spark.table("repaired_mart"), price_mart(restated_df), rel=0)


def test_deliver_writes_catalog_tables_and_reports_failed_checks(
    spark, tickloom, sample_dir
):
    assert (
        tickloom(
            f"deliver --source {STORED} --target table:delivered --mart table:delivered_mart"
        )
        == EXIT_CHECKS_FAILED
    )
    distinct_rows = query_duckdb(sample_dir, f"WITH {sql.STORED_CTES} FROM stored_once")
    assert_same_rows(spark.table("delivered").drop("trade_date"), distinct_rows)
    assert_same_rows(
        spark.table("delivered_mart"), price_mart(spark.table("delivered"))
    )


def test_consume_reads_record_directory_without_seq_column(spark, tickloom, table):
    records_df = create_df(
        spark,
        list(map(record, make_ticks([100.0, 110.0, 99.0]))),
        schemas.TOPIC_RECORD_SCHEMA,
    )
    table("topic").append(records_df.drop("seq"))
    assert (
        tickloom(
            f"consume --topic {{out}}/topic --target {{out}}/ticks {REJECTS_ARGS} {STREAM_ARGS}"
        )
        == 0
    )
    actual_df = table("ticks").read().select("tick_no", "realized_volatility")
    assert sorted(actual_df.collect()) == [(1, 0), (2, 0), (3, 0.100335)]


def test_lost_trades_are_redelivered_once(spark, tickloom, table):
    duplicate = make_tick(5, 1.0)
    lost = make_tick(6, 2.0)
    invalid = make_tick(7, None)
    unsubscribed = make_tick(8, 3.0, "B")
    captured = [
        (1, 9.999, [duplicate]),
        (2, 10, [duplicate, lost, invalid, unsubscribed]),
        (3, 11, [duplicate, duplicate]),
    ]
    frames = [
        {
            "frame_id": frame_id,
            "received_at": timestamp_at(seconds),
            "message": trade_message(*ticks),
        }
        for frame_id, seconds, ticks in captured
    ]
    table("frames").append(create_df(spark, frames, schemas.FEED_FRAME_SCHEMA))
    table("wanted").append(
        create_df(spark, [{"symbol": "A"}], schemas.SUBSCRIPTION_SCHEMA)
    )
    table("topic").append(
        create_df(
            spark,
            [
                record(duplicate, 21, timestamp_at(10)),
                record(duplicate, 20, timestamp_at(99)),
            ],
            schemas.TOPIC_RECORD_SCHEMA,
        )
    )
    input_args = (
        "--frames {out}/frames --subscriptions {out}/wanted --topic {out}/topic"
    )
    for _ in range(2):
        assert (
            tickloom(
                f"redeliver {input_args} --send-to {{out}}/again --report {{out}}/report"
            )
            == 0
        )
    assert sorted(
        table("report")
        .read()
        .select("frame_id", "position", "status", "record_seq")
        .collect()
    ) == [
        (1, 0, "expired", None),
        (2, 0, "delivered", 20),
        (2, 1, "redelivered", None),
        (3, 0, "delivered", 21),
        (3, 1, "redelivered", None),
    ]
    redelivered = [
        json.loads(row.value)
        for row in table("again").read().orderBy("frame_id").collect()
    ]
    assert redelivered == [
        json.loads(record(trade)["value"]) for trade in (lost, duplicate)
    ]


def test_republished_archive_is_enriched_in_arrival_order(tickloom, table, sample_dir):
    assert tickloom(f"republish --source {TICKS} --topic {{out}}/topic") == 0
    assert (
        tickloom(
            "enrich --topic {out}/topic --target {out}/enriched --rejects {out}/rejects "
            + STREAM_ARGS
        )
        == 0
    )
    arrival_order_sql = f"WITH {sql.TICKS_CTES} SELECT seq, volatility FROM ({sql.with_volatility('usable', 'seq')})"
    actual_df = (
        table("enriched").read().selectExpr("seq", "realized_volatility AS volatility")
    )
    assert_same_rows(actual_df, query_duckdb(sample_dir, arrival_order_sql))


def test_quality_gate_fails_only_for_invalid_mart(tickloom, capsys):
    assert tickloom(f"price-mart --source {STORED} --target {{out}}/mart") == 0
    assert tickloom("quality-gate --mart {out}/mart") == EXIT_CHECKS_FAILED
    assert "unique(timestamp)" in capsys.readouterr().err
    assert (
        tickloom(
            f"unique-mart --source {STORED} --target {{out}}/mart --rejects {{out}}/rejects"
        )
        == 0
    )
    assert tickloom("quality-gate --mart {out}/mart") == 0
    capsys.readouterr()
    assert tickloom("superseded --table {out}/mart") == 0
    assert capsys.readouterr().out.endswith("/mart/0000000001-replace\n")


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name.replace("_", "-") in help_text for name in public_functions(commands)
    )
