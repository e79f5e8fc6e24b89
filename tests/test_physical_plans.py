"""Verify the physical plan properties that keep jobs efficient at scale."""

import re
import uuid
from contextlib import suppress
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError

from tests.made_up import make_ticks, random_walk
from tickloom import schemas
from tickloom.operators.blocks import BLOCK_ROWS_SETTING
from tickloom.operators.joins import (
    BROADCAST_BYTES_SETTING,
    SALT_ROWS_SETTING,
    join_lookup,
)
from tickloom.operators.series import split_series
from tickloom.queries.catalog import QUERIES
from tickloom.sources.datasets import load
from tickloom.streaming.reordering import release_waiting, reorder_volatility


@pytest.fixture
def plan(spark, sample_dir, capsys, configured):
    """Return a function that gets a query's physical plan, using blocks small enough to split hot symbols."""

    def explain(name: str) -> str:
        with configured("spark.sql.maxMetadataStringLength", 1000), configured(
            BLOCK_ROWS_SETTING, 20
        ):
            QUERIES[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["log_returns", "realized_volatility", "multi_window_volatility", "price_history"],
)
def test_volatility_uses_one_shuffle_one_sort_and_no_python_udfs(plan, name):
    plan_text = plan(name)
    assert (plan_text.count(" Exchange "), plan_text.count(" Sort [_block")) == (
        1,
        1,
    ) and plan_text.count(" Sort ") == 1
    assert "Python" not in plan_text and "Arrow" not in plan_text


def test_ensemble_uses_one_shuffle_one_sort_and_one_map_in_arrow(plan):
    plan_text = plan("ensemble_forecast")
    assert (
        plan_text.count(" Exchange "),
        plan_text.count(" Sort "),
        plan_text.count("MapInArrow"),
    ) == (1, 1, 1)


@pytest.mark.parametrize(
    "name",
    ["asof_mart_price", "time_window_volatility", "late_tick_profile", "quality_gate"],
)
def test_avoids_cartesian_and_nested_loop_joins(plan, name):
    plan_text = plan(name)
    assert "CartesianProduct" not in plan_text and "NestedLoop" not in plan_text


def test_multi_step_forecast_shuffles_only_latest_ticks(plan):
    pre_shuffle_plan = plan("multi_step_forecast").rpartition(" Exchange ")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_unique_check_pushes_down_symbol_filter_and_prunes_columns(plan):
    plan_text = plan("check_unique")
    assert "EqualTo(symbol,BINANCE:BTCUSDT)" in plan_text
    assert "ReadSchema: struct<symbol:string,timestamp:timestamp>" in plan_text


def test_offset_audit_prunes_value_column(plan):
    assert "value" not in plan("topic_offset_audit").partition("ReadSchema")[2]


@pytest.mark.parametrize("name", ["connection_health"])
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


def test_quality_gate_checks_share_one_scan(plan):
    assert plan("quality_gate").count("FileScan") == 1


def count_scanned_rows(spark, job) -> int:
    """Run the job and return the number of rows read from files, according to Spark task metrics."""
    tracker = spark.sparkContext.statusTracker()
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jvm_context = spark.sparkContext._jsc.sc()
    total_rows = 0
    jvm_context.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    for stage_id in {stage_id for info in job_infos for stage_id in info.stageIds}:
        with suppress(
            Py4JJavaError
        ):  # In long sessions Spark quickly evicts skipped stages, which read no rows.
            total_rows += (
                jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )
    return total_rows


def test_computes_sizes_and_boundaries_of_large_input_in_one_scan(
    spark, tmp_path, configured
):
    columns = [
        "if(id % 3 = 0, 'HOT', string(id % 999)) AS symbol",
        "xxhash64(id) AS seq",
    ]
    spark.range(150_000).selectExpr(
        *columns, "sha2(string(id), 512) AS note"
    ).write.parquet(str(tmp_path / "ticks"))
    ticks_df = spark.read.parquet(str(tmp_path / "ticks"))
    results = []
    with configured(BLOCK_ROWS_SETTING, 2000):
        assert (
            150_000
            <= count_scanned_rows(
                spark, lambda: results.append(split_series(ticks_df, ["seq"], before=9))
            )
            < 160_000
        )
    assert results[0].cuts.sizes.longest == pytest.approx(50_000, rel=0.1)


@pytest.mark.parametrize("count", [0, 200])
def test_flushing_buffered_ticks_looks_up_state_once(spark, table, run, deliver, count):
    reorder_volatility(
        deliver(make_ticks(random_walk(count, seed=1)), schemas.TICK_SCHEMA),
        run,
        table("output"),
    ).awaitTermination()
    # A lookup takes two scans: one for each symbol's latest version, and one for that version's rows.
    assert (
        2 * count
        <= count_scanned_rows(
            spark, partial(release_waiting, spark, run, table("output"))
        )
        < 2 * count + 50
    )
    assert table("output").read().count() == count


def test_large_lookup_is_not_collected_to_driver(spark, configured, monkeypatch):
    lookup_df = spark.range(10).selectExpr("id", "array(repeat('x', 1000)) AS wide")
    monkeypatch.setattr(lookup_df, "toArrow", None)
    with configured(BROADCAST_BYTES_SETTING, 5000):
        assert join_lookup(spark.range(5), lookup_df, ["id"]).count() == 5


def test_boundaries_over_broadcast_threshold_use_salted_join(plan, configured):
    with configured(BROADCAST_BYTES_SETTING, 0), configured(SALT_ROWS_SETTING, 50):
        assert re.search(r"hashpartitioning\(symbol#\d+, _salt", plan("log_returns"))


@pytest.mark.parametrize("name", ["booster_tuning", "history_length_sweep"])
def test_parameter_grid_is_exploded_after_aggregation(plan, name):
    post_agg_plan, _, pre_agg_plan = plan(name).partition("HashAggregate")
    assert "posexplode" in post_agg_plan and "posexplode" not in pre_agg_plan
