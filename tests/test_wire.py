"""Tests for the JSON wire formats against Python's parser. All malformed messages are synthetic."""

import json
import math
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import INF, NAN, epoch_ms, create_df
from tickloom.operators.ticks import decode_records, encode_records, reject_reason

FRAMES = {
    '{"type":"trade","data":[{"s":"A","p":1,"v":2,"t":3,"c":null},null]}': (
        "trade",
        "trade",
        2,
    ),
    ' {"data": [{"p": "1.5"}], "x": {"type": "ping"}, "type": "trade"}': (
        "trade",
        "trade",
        1,
    ),
    '{"type":"trade","data":[{"p":NaN,"v":"1"}]}': ("trade", "trade", 1),
    '{"type":"trade","data":[]}': ("trade", "trade", 0),
    '{"type":"trade","data":null}': ("trade", "trade_without_data", 0),
    '{"type":"trade","data":{"s":"A"}}': ("trade", "trade_without_data", 0),
    '{"type":"TRADE","data":[{}]}': ("TRADE", "other", 0),
    '{"Type":"trade","data":5}': (None, "other", 0),
    "{}": (None, "other", 0),
    '[{"type":"trade","data":[]}]': (None, "unreadable", 0),
    '{"type":"trade","data":[{"s":"A","p":abc}]}': (None, "unreadable", 0),
    '{"type":"trade","data":[]': (None, "unreadable", 0),
    "{'type':'ping'}": (None, "unreadable", 0),
    "null": (None, "unreadable", 0),
    "": (None, "unreadable", 0),
    None: (None, "unreadable", 0),
}

NEW_YEAR = datetime(2024, 1, 1, 0, 0, 0, 123_000)
RECORDS = {
    b'{"symbol":"A","price":1,"volume":2,"timestamp":1704067200123.75,"x":1}': (
        "A",
        1.0,
        2.0,
        NEW_YEAR,
        None,
    ),
    b'{"symbol":7,"price":-1,"volume":NaN,"timestamp":1.704067200123e12}': (
        "7",
        -1.0,
        NAN,
        NEW_YEAR,
        None,
    ),
    b'{"symbol":"\\u00d6 ","price":"1.5","volume":2}': (
        "Ö ",
        None,
        2.0,
        None,
        "no_price",
    ),
    b'{"symbol":"NaN","price":"NaN","volume":"Infinity"}': (
        "NaN",
        None,
        None,
        None,
        "no_price",
    ),
    b'{"symbol":"","price":Infinity}': ("", INF, None, None, "price_not_finite"),
    b'{"symbol":"A","price":1,"Volume":2}': ("A", 1.0, None, None, "no_volume"),
    b'{"symbol":"A","price":1,"volume":2,"timestamp":-1}': (
        "A",
        1.0,
        2.0,
        None,
        "no_timestamp",
    ),
    b'{"symbol":"A","price":1,"volume":2,"timestamp":253402300800000}': (
        "A",
        1.0,
        2.0,
        None,
        "no_timestamp",
    ),
    b'{"symbol":"A","price":1,"volume":2,"timestamp":NaN}': (
        "A",
        1.0,
        2.0,
        None,
        "no_timestamp",
    ),
    b'{"symbol":"A","price":-Infinity,"volume":"2"}': (
        "A",
        -INF,
        None,
        None,
        "price_not_finite",
    ),
    b'{"price":1,"volume":2,"symbol":"A\\e}': (None, None, None, None, "unreadable"),
    b'{"price":1}': (None, 1.0, None, None, "no_symbol"),
    b'{"symbol":"A\xff","price":1}': (None, None, None, None, "unreadable"),
    b'{"symbol":"A","price":1,"volume":2,"timestamp":12': (
        None,
        None,
        None,
        None,
        "unreadable",
    ),
    None: (None, None, None, None, "unreadable"),
}


def corrupted_variants(text: str, count: int = 1500) -> list[str]:
    """Return every proper prefix of the text, plus random variants with one character deleted or replaced."""
    rng = random.Random(0)
    positions = (rng.randrange(len(text)) for _ in range(count))
    mutations = {
        text[:pos] + rng.choice(["", *'"\\,:[]{x0.']) + text[pos + 1 :]
        for pos in positions
    }
    return sorted(mutations | {text[:end] for end in range(len(text))})


def parse_json_object(text: str) -> dict | None:
    """Parse the JSON object at the start of the text, or return None if there is none."""
    try:
        value = json.JSONDecoder().raw_decode(text)[0]
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def number(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def test_decodes_records_and_assigns_reject_reasons(spark):
    decoded_df = decode_records(
        create_df(spark, [{"value": value} for value in RECORDS], "value binary")
    )
    actual_df = decoded_df.select(
        "value",
        "symbol",
        "price",
        "volume",
        "timestamp",
        reject_reason().alias("reason"),
    )
    assert_same_rows(
        actual_df,
        [
            dict(zip(actual_df.columns, (value, *fields)))
            for value, fields in RECORDS.items()
        ],
    )


def test_decoding_corrupted_records_matches_python_parser(spark):
    payloads = corrupted_variants(
        '{"symbol":"AB","price":10.5,"trace":["a",{"b":1}],"volume":"2","timestamp":1704067200123}'
    )
    decoded_df = decode_records(
        create_df(
            spark, [{"value": payload.encode()} for payload in payloads], "value binary"
        )
    )
    expected = []
    for payload in payloads:
        fields = parse_json_object(payload) or {}
        numbers = [number(fields.get(key)) for key in ("price", "volume", "timestamp")]
        expected.append(
            dict(
                zip(
                    decoded_df.columns,
                    (payload.encode(), fields.get("symbol"), *numbers),
                )
            )
        )
    assert_same_rows(decoded_df.drop("timestamp"), expected)


def test_encode_decode_round_trip_is_lossless(spark):
    symbols = ['a"\\\n\t\x00', " 円😀", '"price":"NaN"', "", None]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, NAN, INF, -INF, None]
    trades = [
        {"symbol": s, "price": n, "volume": n, "epoch_ms": 2**53 - 1}
        for s in symbols
        for n in numbers
    ]
    records_df = encode_records(
        create_df(
            spark, trades, "symbol string, price double, volume double, epoch_ms bigint"
        )
    )
    assert_same_rows(
        decode_records(records_df).selectExpr(
            "symbol", "price", "volume", "bigint(epoch_ms)"
        ),
        trades,
    )


def assert_records_match_columns(rows: list[dict]) -> None:
    for row in rows:
        fields = {
            "symbol": row["symbol"],
            "price": row["price"],
            "volume": row["volume"],
            "timestamp": row["epoch_ms"],
        }
        assert list(
            json.loads(row.pop("value"), parse_constant=pytest.fail).items()
        ) == list(fields.items())
