"""Input tables in a data directory, each stored as a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas

TABLES = {
    "feed_frames": schemas.FEED_FRAME_SCHEMA,
    "subscriptions": schemas.SUBSCRIPTION_SCHEMA,
    "topic_records": schemas.TOPIC_RECORD_SCHEMA,
    "trade_ticks": schemas.TICK_SCHEMA,
    "recovered_ticks": schemas.RECOVERED_TICK_SCHEMA,
    "stored_ticks": schemas.STORED_TICK_SCHEMA,
    "declared_checks": schemas.DECLARED_CHECK_SCHEMA,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
