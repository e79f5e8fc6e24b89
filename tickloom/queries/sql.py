"""Common table expressions shared by the DuckDB queries. Timestamps are timezone-naive UTC."""

from tickloom.settings import MART_SYMBOL


def _to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column})) AS {column}"


def _json_number(json_expr: str) -> str:
    return f"CASE WHEN json_type({json_expr}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN ({json_expr})::VARCHAR::DOUBLE END"


def with_volatility(
    source: str, order: str = "timestamp, seq", prices: int = 100
) -> str:
    """Build a query that adds rolling ``volatility`` and ``window_size`` columns to the ticks in ``source``."""
    return f"""
    SELECT * EXCLUDE (step),
           count(*) OVER (w ROWS {prices - 1} PRECEDING)::INT AS window_size,
           CASE WHEN row_number() OVER w = 1 THEN 0
                WHEN min(price) OVER (w ROWS {prices - 1} PRECEDING) > 0
                THEN round(stddev_pop(step) OVER (w ROWS {prices - 2} PRECEDING), 6) END AS volatility
    FROM (SELECT *, {LOG_PRICE} - lag({LOG_PRICE}) OVER (PARTITION BY symbol ORDER BY {order}) AS step FROM {source})
    WINDOW w AS (PARTITION BY symbol ORDER BY {order})"""


def with_linear_forecast(source: str, prices: int = 100) -> str:
    """Build a query that adds ``tick_no``, ``ar1`` to ``ar5`` and ``arima_pred`` columns to the ticks in ``source``."""
    window = "PARTITION BY symbol ORDER BY timestamp, seq"
    diffs = ", ".join(
        f"lag(price, {k}) OVER ({window}) - lag(price, {k + 1}) OVER ({window}) AS d{k}"
        for k in range(6)
    )
    autocov_sums = ", ".join(
        f"sum(d0 * d{k}) OVER ({window} ROWS {prices - 2 - k} PRECEDING) AS c{k}"
        for k in range(6)
    )
    lagged = f"SELECT *, row_number() OVER ({window}) AS tick_no, {diffs} FROM {source}"
    forecast = "price + " + " + ".join(f"f5_{j} * d{j - 1}" for j in range(1, 6))
    output_exprs = {f"ar{j}": f"f5_{j}" for j in range(1, 6)} | {"arima_pred": forecast}
    guarded_exprs = (
        f"CASE WHEN isfinite(c0) AND isfinite({forecast}) THEN {expr} END AS {alias}"
        for alias, expr in output_exprs.items()
    )
    return f"SELECT *, {', '.join(guarded_exprs)} FROM ({with_coefficients(f'SELECT *, {autocov_sums} FROM ({lagged})', 5)})"


def with_coefficients(query: str, order: int) -> str:
    """Add Yule-Walker coefficients ``f<order>_<lag>`` to a query that returns autocovariance sums ``c<lag>``."""
    for m in range(1, order + 1):
        residual_cov = f"c{m}" + "".join(
            f" - f{m - 1}_{j} * c{m - j}" for j in range(1, m)
        )
        residual_var = "c0" + "".join(f" - f{m - 1}_{j} * c{j}" for j in range(1, m))
        lower_lag_coeffs = "".join(
            f", f{m - 1}_{j} - f{m}_{m} * f{m - 1}_{m - j} AS f{m}_{j}"
            for j in range(1, m)
        )
        reflection_coeff = (
            f"if(c0 = 0, 0, ({residual_cov}) / ({residual_var})) AS f{m}_{m}"
        )
        query = f"SELECT *, {reflection_coeff}{lower_lag_coeffs} FROM ({query} OFFSET 0)"  # OFFSET 0 prevents DuckDB from inlining
    return f"{query} OFFSET 0"


LOG_PRICE = "ln(CASE WHEN price > 0 THEN price END)"
IS_USABLE = "symbol IS NOT NULL AND isfinite(price) AND volume IS NOT NULL AND timestamp IS NOT NULL"
EPOCH_MS_TO_TIMESTAMP = "if(epoch_ms >= 0 AND epoch_ms < 253402300800000, make_timestamp(floor(epoch_ms)::BIGINT * 1000), NULL)"

TICKS_CTES = f"""
archive AS (SELECT DISTINCT * REPLACE ({_to_utc("timestamp")}) FROM trade_ticks),
usable AS (SELECT * FROM archive WHERE {IS_USABLE}),
priced AS (SELECT * FROM usable WHERE price > 0),
tick_returns AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY timestamp, seq)) AS r FROM priced
)"""

EWMA_CTES = """
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS n FROM tick_returns
),
smoothed AS (
    SELECT seq, symbol, timestamp, n, NULL::DOUBLE AS v FROM numbered WHERE n = 1
    UNION ALL
    SELECT t.seq, t.symbol, t.timestamp, t.n, coalesce(0.94 * s.v + 0.06 * r * r, r * r)
    FROM smoothed s JOIN numbered t ON t.symbol = s.symbol AND t.n = s.n + 1
)"""

STORED_CTES = f"""
stored_rows AS (SELECT * REPLACE ({_to_utc("timestamp")}) FROM stored_ticks),
stored_once AS (SELECT DISTINCT * FROM stored_rows),
mart AS (SELECT timestamp, symbol, close, volume, final_forecast FROM stored_rows WHERE symbol = '{MART_SYMBOL}'),
followed AS (
    SELECT *, timestamp::DATE AS trade_date, lead(close) OVER w AS actual, lead(seq) OVER w AS next_seq
    FROM stored_once WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(close) AND close > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY seq) QUALIFY actual IS NOT NULL
),
scored AS (SELECT *, final_forecast - actual AS error FROM followed WHERE isfinite(final_forecast))"""

FRAMES_CTES = f"""
frame_objects AS (
    SELECT * REPLACE ({_to_utc("received_at")}),
           CASE WHEN json_type(TRY_CAST(message AS JSON)) = 'OBJECT' THEN TRY_CAST(message AS JSON) END AS body
    FROM feed_frames
),
frames AS (
    SELECT *, body ->> 'type' AS frame_type,
           CASE WHEN body IS NULL THEN 'unreadable'
                WHEN frame_type = 'trade' AND json_type(body -> 'data') = 'ARRAY' THEN 'trade'
                WHEN frame_type = 'trade' THEN 'trade_without_data' ELSE 'other' END AS kind,
           if(kind = 'trade', json_array_length(body -> 'data'), 0)::INT AS trade_count
    FROM frame_objects
),
elements AS (
    SELECT frame_id, received_at, unnest(range(trade_count))::INT AS position, unnest(body -> '$.data[*]') AS trade
    FROM frames WHERE kind = 'trade'
),
trades AS (
    SELECT frame_id, position, received_at, trade ->> 's' AS symbol,
           {_json_number("trade -> 'p'")} AS price, {_json_number("trade -> 'v'")} AS volume,
           CASE WHEN json_type(trade -> 't') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(trade ->> 't' AS BIGINT) END
               AS epoch_ms
    FROM elements
)"""

RECORDS_CTES = f"""
wire AS (
    SELECT seq, value, {_to_utc("appended_at")}, body ->> 'symbol' AS symbol, {_json_number("body -> 'price'")} AS price,
           {_json_number("body -> 'volume'")} AS volume, {_json_number("body -> 'timestamp'")} AS epoch_ms
    FROM (SELECT *, TRY_CAST(try(decode(value)) AS JSON) AS body FROM topic_records)
),
decoded AS (SELECT *, {EPOCH_MS_TO_TIMESTAMP} AS timestamp FROM wire),
accepted AS (SELECT * FROM decoded WHERE {IS_USABLE})"""
