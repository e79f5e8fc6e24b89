"""Builders for small test datasets. All trades, symbols and malformed messages are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.settings import MART_SYMBOL
from tickloom.sources.datasets import TABLES

START_TIME = datetime(2026, 3, 4, 22)
QUOTED_SYMBOL = 'ZÖ/円 "q"'
NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC timestamp `seconds` after START_TIME."""
    return START_TIME + timedelta(milliseconds=round(seconds * 1000))


def epoch_ms(timestamp: datetime) -> int:
    return round(timestamp.replace(tzinfo=UTC).timestamp() * 1000)


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def create_df(
    spark: SparkSession, rows: list[dict], schema: str = schemas.TICK_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, filling missing fields with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def make_tick(
    seq: int,
    price: float | None,
    symbol: str | None = "A",
    seconds: float | None = None,
    **fields,
) -> dict:
    timestamp = timestamp_at(seq if seconds is None else seconds)
    return {
        "seq": seq,
        "symbol": symbol,
        "price": price,
        "volume": 1.0,
        "timestamp": timestamp,
        **fields,
    }


def make_ticks(
    prices: list[float], symbol: str = "A", first_seq: int = 0
) -> list[dict]:
    return [
        make_tick(first_seq + index, price, symbol)
        for index, price in enumerate(prices)
    ]


def random_walk(
    count: int, seed: int, price: float = 100.0, step: float = 0.002
) -> list[float]:
    """Generate prices with heavy-tailed returns and volatility clustering."""
    rng, prices, scale = random.Random(seed), [], 1.0
    for _ in range(count):
        shock = rng.gauss(0, scale)
        scale = math.sqrt(0.1 + 0.25 * shock**2 + 0.65 * scale**2)
        price *= math.exp(step * shock)
        prices.append(price)
    return prices


def record(
    row: dict,
    seq: int | None = None,
    appended_at: datetime | None = None,
    value: bytes | None = None,
) -> dict:
    """Serialize a tick as a topic record."""
    seq = row["seq"] if seq is None else seq
    payload = {name: row[name] for name in ("symbol", "price", "volume")}
    payload["timestamp"] = row["timestamp"] and epoch_ms(row["timestamp"])
    return {
        "seq": seq,
        "partition_no": seq % 2,
        "offset_no": seq // 2,
        "appended_at": appended_at or timestamp_at(seq),
        "value": json.dumps(payload).encode() if value is None else value,
    }


def trade_message(*ticks: dict) -> str:
    """Serialize ticks as a single feed message."""
    trades = [
        {
            "s": t["symbol"],
            "p": t["price"],
            "v": t["volume"],
            "t": epoch_ms(t["timestamp"]),
        }
        for t in ticks
    ]
    return json.dumps({"type": "trade", "data": trades})


def stored_row(row: dict, **fields) -> dict:
    """Convert a tick to a valid enriched-table row in the warm-up period."""
    prices = dict.fromkeys(
        ["open", "high", "low", "close", "final_forecast"], row["price"]
    )
    return {
        **row,
        **prices,
        "realized_volatility": 0.001,
        "arima_pred": 0.0,
        "xgboost_resid": 0.0,
        **fields,
    }


def edge_case_ticks(with_overflow: bool = True) -> list[dict]:
    """Generate an archive with symbol skew, tied timestamps, a heavily duplicated row, late ticks and invalid values."""
    rng, arrivals = random.Random(7), []
    series = {
        MART_SYMBOL: random_walk(700, 1, 50_000.0),
        QUOTED_SYMBOL: random_walk(380, 2, 0.05, 0.01),
        "": random_walk(130, 3),
        "FLAT": [7.0] * 60 + [7.5] + [7.0] * 60,
        "L" * 320: random_walk(12, 4),
        MART_SYMBOL.lower(): random_walk(9, 5),
        " ONCE ": [1.0],
    }
    series[MART_SYMBOL][150:152] = [0.0, -3.0]
    series[MART_SYMBOL][420] *= 10
    series[QUOTED_SYMBOL][200] *= 1e200 if with_overflow else 0.1
    for symbol, prices in series.items():
        seconds = 0.0
        for index, price in enumerate(prices):
            if not 250 < index < 350:
                seconds += rng.choice(
                    [0, 0.001, 1.5, 20, 60, 60.001, 300, 300.001, 900, 3600]
                )
            delay = rng.choice([0] * 12 + [30, 400, 90_000])
            volume = rng.choice([0.0, 0.25, 3.0, 17.5])
            arrivals.append(
                (seconds + delay, make_tick(0, price, symbol, seconds, volume=volume))
            )
    ticks = [row for _, row in sorted(arrivals, key=lambda pair: pair[0])]
    corruptions = [{name: None} for name in ("symbol", "price", "volume", "timestamp")]
    corruptions += [
        {"price": NAN},
        {"price": INF},
        {"price": -INF},
        {"volume": NAN},
        {"volume": -2.0},
    ]
    corruptions += [
        {"timestamp": datetime(1970, 1, 21)},
        {"timestamp": datetime(1969, 12, 31, 23, 59, 59, 500_000)},
    ]
    corruptions += [
        {"timestamp": datetime(9999, 12, 31, 22, 30)},
        {"timestamp": datetime(1500, 6, 1)},
    ]
    corruptions += [dict.fromkeys(["symbol", "price", "volume", "timestamp"])]
    for fields in corruptions * 2:
        position = rng.randrange(len(ticks))
        ticks.insert(position, ticks[position] | fields)
    ticks = [row | {"seq": 2**40 + 3 * index} for index, row in enumerate(ticks)]
    duplicated_tick = next(row for row in ticks[800:] if row["symbol"] == MART_SYMBOL)
    ticks += rng.sample(ticks, 20) + [duplicated_tick] * 500
    rng.shuffle(ticks)
    return ticks


def write_data_folder(folder: Path, empty: bool = False) -> None:
    """Write all input tables."""
    ticks = edge_case_ticks()
    unique_ticks = sorted(
        {row["seq"]: row for row in edge_case_ticks(with_overflow=False)}.values(),
        key=lambda row: row["seq"],
    )
    tables = {
        "trade_ticks": ticks,
        "recovered_ticks": _make_recovered_ticks(unique_ticks),
        "topic_records": _make_topic_records(unique_ticks),
        "feed_frames": _make_feed_frames(unique_ticks),
        "stored_ticks": _make_stored_ticks(unique_ticks),
        "subscriptions": [
            {"symbol": symbol, "sent_at": timestamp_at(index // 2)}
            for index, symbol in enumerate(
                [MART_SYMBOL, MART_SYMBOL, MART_SYMBOL, None, "", " ONCE ", "SILENT"]
            )
        ],
        "declared_checks": [
            {
                "check_id": index,
                "symbol": symbol,
                "column_name": column,
                "check_name": check,
            }
            for index, (symbol, column, check) in enumerate(
                (symbol, column, check)
                for symbol in (MART_SYMBOL, "FLAT", "SILENT", None)
                for column in (
                    *schemas.names(schemas.PRICE_MART_SCHEMA),
                    "close",
                    "Close",
                    None,
                )
                for check in ("not_null", "unique", "UNIQUE", None)
            )
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table([] if empty else rows, TABLES[name]),
            folder / f"{name}.parquet",
        )


def _make_recovered_ticks(ticks: list[dict]) -> list[dict]:
    rng = random.Random(8)
    overrides = [
        {},
        {"price": 3.0},
        {"symbol": "FLAT"},
        {"timestamp": timestamp_at(5)},
        {"price": NAN},
        {"volume": None},
    ]
    rows = [row | rng.choice(overrides) for row in rng.choices(ticks[::25], k=60)]
    rows += [row | {"seq": row["seq"] + 1} for row in ticks[::90]]
    return [row | {"fetch_id": index} for index, row in enumerate(rows)]


def _make_topic_records(ticks: list[dict]) -> list[dict]:
    rng, records = random.Random(9), []
    malformed_payloads = [
        b"",
        b"[]",
        b"\xfa\xfb",
        b'{"symbol": "A", "pri',
        b'{"symbol": 7, "price": "1", "timestamp": 1.5e12}',
    ]
    for index, row in enumerate(ticks):
        source = ticks[index - rng.choice([1, 2, 5, 40])] if index % 9 == 0 else row
        appended_at = timestamp_at(120 * index - rng.choice([0] * 20 + [700, 5000]))
        value = (
            malformed_payloads[index // 40 % len(malformed_payloads)]
            if index % 40 == 7
            else None
        )
        records.append(record(source, index + index // 100 * 6, appended_at, value))
    records[11]["value"] = None
    return records


def _make_feed_frames(ticks: list[dict]) -> list[dict]:
    messages = [
        None,
        "",
        "gone",
        '{"type":"ping"}',
        '{"type":"error"}',
        '{"type":"trade"}',
        '{"data":[]}',
        "[]",
    ]
    messages += [
        '{"type":"trade","data":[null,{"s":"","p":"1.5","v":2,"t":3.5},{"s":"","p":1,"v":2,"t":-1}]}'
    ]
    messages += [
        '{"type":"trade","data":[{"s":"","p":1',
        '{"type":"trade ","data":[{"s":""}]}',
    ]
    for start in range(0, len(ticks), 3):
        trades = [_make_trade(row) for row in ticks[start : start + 3]]
        messages += [json.dumps({"data": trades, "type": "trade"})] * (
            2 if start % 90 == 0 else 1
        )
    return [
        {
            "frame_id": 10 * index,
            "connection_id": min(index, 2),
            "received_at": timestamp_at(index**2 % 997),
            "message": message,
        }
        for index, message in enumerate(messages)
    ]


def _make_trade(row: dict) -> dict:
    price, volume = (
        value if math.isfinite(value or 0) else None
        for value in (row["price"], row["volume"])
    )
    return {
        "s": row["symbol"],
        "p": price,
        "v": volume,
        "t": row["timestamp"] and epoch_ms(row["timestamp"]),
    }


def _make_stored_ticks(ticks: list[dict]) -> list[dict]:
    rng, rows = random.Random(10), []
    corruptions = [
        {"final_forecast": NAN},
        {"final_forecast": None},
        {"realized_volatility": NAN},
        {"high": 1.0},
    ]
    corruptions += [
        {"arima_pred": None},
        {"realized_volatility": -1.0},
        {"realized_volatility": 0.0},
        {"volume": -0.0},
    ]
    for index, row in enumerate(ticks):
        fields = {"realized_volatility": rng.randrange(1, 9) / 1000}
        if row["price"] is not None and index % 200 > 25:
            components = row["price"] * rng.gauss(1, 0.001), row["price"] * rng.gauss(
                0, 0.001
            ) * bool(row["symbol"])
            fields |= {
                "arima_pred": components[0],
                "xgboost_resid": components[1],
                "final_forecast": sum(components),
            }
        rows.append(
            stored_row(
                row, **fields | (rng.choice(corruptions) if index % 11 == 0 else {})
            )
        )
    return rows + rng.sample(rows, 30)
