"""Explicit schemas for the tables that jobs read and write. Schemas are never inferred from the data."""

FEED_FRAME_SCHEMA = (
    "frame_id bigint, connection_id bigint, received_at timestamp, message string"
)
SUBSCRIPTION_SCHEMA = "symbol string, sent_at timestamp"
TOPIC_RECORD_SCHEMA = "seq bigint, partition_no bigint, offset_no bigint, appended_at timestamp, value binary"
TICK_SCHEMA = (
    "seq bigint, symbol string, price double, volume double, timestamp timestamp"
)
RECOVERED_TICK_SCHEMA = f"fetch_id bigint, {TICK_SCHEMA}"
DECLARED_CHECK_SCHEMA = (
    "check_id bigint, symbol string, column_name string, check_name string"
)

ENRICHED_VALUES_SCHEMA = (
    "symbol string, open double, high double, low double, close double, volume double, timestamp timestamp, "
    "realized_volatility double, final_forecast double, arima_pred double, xgboost_resid double"
)
STORED_TICK_SCHEMA = f"seq bigint, {ENRICHED_VALUES_SCHEMA}"
ENRICHED_TICK_SCHEMA = f"{ENRICHED_VALUES_SCHEMA}, seq bigint, forecast_status string"

PRICE_MART_SCHEMA = "timestamp timestamp, symbol string, close double, volume double, final_forecast double"


def names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [field.split()[0] for field in schema.split(",")]


def with_seq_type(schema: str, seq_type: str) -> str:
    """Return the schema with ``seq`` set to the source's data type, either bigint or string."""
    return schema.replace("seq bigint", f"seq {seq_type}")
