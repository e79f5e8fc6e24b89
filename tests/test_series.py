"""Verify that splitting a series into blocks preserves window results and avoids partition skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tickloom.operators import joins
from tickloom.operators.blocks import BLOCK_ROWS_SETTING, Sizes
from tickloom.operators.joins import (
    BROADCAST_BYTES_SETTING,
    join_lookup,
    filter_by_keys,
)
from tickloom.operators.series import get_latest_rows, split_series


def symbol_window():
    return Window.partitionBy("symbol").orderBy("timestamp", "seq")


def create_skewed_df(spark, num_rows: int = 6000):
    """Create a DataFrame in which half the rows share one symbol and most of those share one timestamp."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "xxhash64(id) AS seq",
        "if(id % 2 = 0, 'HOT', concat('S', id % 101)) AS symbol",
        "timestamp_seconds(if(id % 3 = 0, id, 1000)) AS timestamp",
        "if(id % 7 = 0, NULL, pmod(hash(id), 1000)) AS price",
    )


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("before", "after", "block_rows"),
    [(1, 0, 200), (0, 1, 200), (5, 5, 300), (250, 1, 100)],
)
def test_window_frames_match_unsplit_series(
    spark, configured, before, after, block_rows
):
    df = create_skewed_df(spark)
    with configured(BLOCK_ROWS_SETTING, block_rows):
        series = split_series(df, before=before, after=after)
    assert series.cuts

    def collect_frame_seqs(window):
        return F.collect_list("seq").over(window.rowsBetween(-before, after))

    actual_df = series.rows.withColumn(
        "around", collect_frame_seqs(series.window)
    ).filter(series.own)
    assert_same_rows(
        actual_df.select("seq", "around"),
        df.select("seq", collect_frame_seqs(symbol_window()).alias("around")),
    )


@pytest.mark.parametrize(
    ("keys", "broadcast_bytes"), [(["symbol"], 10**8), (["symbol"], 0), ([], 10**8)]
)
def test_running_aggregates_span_block_boundaries(
    spark, configured, keys, broadcast_bytes
):
    df = create_skewed_df(spark)
    with configured(BLOCK_ROWS_SETTING, 200), configured(
        BROADCAST_BYTES_SETTING, broadcast_bytes
    ):
        series = split_series(df.union(df.filter("price < 50")), keys=keys)
        agg_columns = {"price": F.col("price")}
        results = {
            F.sum: series.running_sums(agg_columns),
            F.max: series.running_maxima(agg_columns),
        }
    assert series.cuts
    key_window = Window.partitionBy(*keys)
    for agg_func, actual_df in results.items():
        running_agg = (
            agg_func("price")
            .over(key_window.orderBy("timestamp", "seq"))
            .alias("price")
        )
        expected_df = df.select(
            "seq",
            running_agg,
            agg_func("price").over(key_window).alias("price_overall"),
        )
        assert_same_rows(actual_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("count", [20_000, 300_000])
def test_hot_symbol_and_timestamp_are_spread_across_partitions_by_default(spark, count):
    assert (
        max_partition_size(split_series(create_skewed_df(spark, count), before=99).rows)
        < count / 5
    )


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark, configured):
    df = create_skewed_df(spark, 2000)
    duplicates_df = df.filter("timestamp = timestamp_seconds(3)").withColumn(
        "n", F.expr("explode(sequence(1, 5000))")
    )
    with configured(BLOCK_ROWS_SETTING, 200):
        series = split_series(df.unionByName(duplicates_df.drop("n")))
    assert series.cuts.has_crowd
    assert_same_rows(series.rows.select(df.columns), df)


def test_boundary_table_stays_small_when_many_short_series_have_duplicates(
    spark, configured
):
    df = create_skewed_df(spark, 1000)
    with configured(BLOCK_ROWS_SETTING, 64):
        series = split_series(
            df.withColumn("n", F.expr("explode(sequence(1, 9))")).drop("n")
        )
    assert series.cuts.table.num_rows == 2
    assert_same_rows(series.rows.select(df.columns), df)


def test_splits_sample_too_large_for_one_task(spark, configured):
    df = create_skewed_df(spark, 60_000).withColumn("symbol", F.lit("HOT"))
    with configured(BLOCK_ROWS_SETTING, 300):
        series = split_series(df, before=2, distinct=False)
    assert series.cuts.sizes.has_long_sample
    actual_df = (
        series.rows.withColumn("earlier", series.previous("seq", 2))
        .filter(series.own)
        .select("seq", "earlier")
    )
    assert_same_rows(
        actual_df,
        df.select("seq", F.lag("seq", 2).over(symbol_window()).alias("earlier")),
    )


@pytest.mark.parametrize("before", [1, 198, 999])
def test_large_blocks_have_low_overlap_and_sample_fraction(before):
    sizes = Sizes(
        3 * 10**12, 10**12, before, after=0, block_rows=12_000_000, task_rows=16_000_000
    )
    assert sizes.marks[-1] / sizes.stride <= 1 / 8
    assert sizes.sample_fraction < 0.001


def test_returns_latest_rows_per_symbol(spark):
    df = create_skewed_df(spark)
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("timestamp"), F.desc("seq"))
    )
    assert_same_rows(
        get_latest_rows(df.union(df), 40).rows,
        df.withColumn("age", recency_rank).filter("age <= 40").drop("age"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("broadcast_bytes", [10**8, 0])
def test_join_lookup_matches_standard_join(
    spark, configured, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 100)
    df = create_skewed_df(spark, 1000).withColumn(
        "symbol", F.nullif("symbol", F.lit("S3"))
    )
    lookup_df = spark.sql(
        "VALUES ('HOT', 1), ('S1', NULL), (NULL, 3), ('ABSENT', 4) AS t(symbol, extra)"
    )
    with configured(BROADCAST_BYTES_SETTING, broadcast_bytes):
        assert_same_rows(
            join_lookup(df, lookup_df, ["symbol"], how),
            df.join(lookup_df, "symbol", how),
        )


@pytest.mark.parametrize(
    ("count", "length", "broadcast_bytes"),
    [(5, 1, 10**8), (90, 1, 10**8), (5, 2000, 10**8), (90, 1, 0)],
)
def test_filter_by_keys_matches_semi_join(
    spark, configured, count, length, broadcast_bytes
):
    df = create_skewed_df(spark, 1000).withColumn("symbol", F.repeat("symbol", length))
    keys_df = spark.range(count).selectExpr(
        f"repeat(concat('S', nullif(id, 3)), {length}) AS symbol"
    )
    with configured(BROADCAST_BYTES_SETTING, broadcast_bytes):
        actual_df = filter_by_keys(df, keys_df.union(keys_df))
    assert_same_rows(
        actual_df.select("seq"), df.join(keys_df, "symbol", "semi").select("seq")
    )
