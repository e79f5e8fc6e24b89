"""Test batch job outputs and idempotency."""

import pytest
from tests.made_up import timestamp_at, create_df
from tickloom import schemas
from tickloom.operators.checks import Check, quality_report


def create_stored_ticks_df(spark, rows: list[dict]):
    return create_df(spark, rows, schemas.STORED_TICK_SCHEMA)


def create_subscriptions_df(spark, *symbols: str):
    return create_df(
        spark,
        [{"symbol": symbol, "sent_at": timestamp_at(0)} for symbol in symbols],
        schemas.SUBSCRIPTION_SCHEMA,
    )


def collect_by_seq(table, column: str) -> dict:
    rows = table.read().select("seq", column).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_quality_report_accepts_any_schema_and_rejects_unknown_checks(spark):
    df = spark.range(4).selectExpr("id", "id % 3 AS n")
    report_df = quality_report(df, [Check("unique", "id"), Check("unique", "n")])
    assert [row[2:] for row in report_df.collect()] == [
        (0, True, False),
        (1, False, False),
    ]
    with pytest.raises(ValueError, match="positive"):
        quality_report(spark.range(1), [Check("positive", "id")])
