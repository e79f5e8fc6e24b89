"""File layout for enriched ticks, enabling partition pruning by date and data skipping by symbol."""

from pyspark.sql import DataFrame, DataFrameWriter

from tickloom import schemas
from tickloom.functions.times import utc_date

DATE_COLUMN = "trade_date"


def is_enriched(df: DataFrame) -> bool:
    """Return whether the DataFrame has all the value columns of the enriched table."""
    return set(schemas.names(schemas.ENRICHED_VALUES_SCHEMA)) <= set(df.columns)


def build_writer(df: DataFrame, small: bool = False) -> DataFrameWriter:
    """Build a writer that partitions by UTC date and sorts by symbol and time, or a plain one for unenriched data.

    A ``small`` write, such as a micro-batch, is sorted but not partitioned, to avoid creating small files.
    """
    if not is_enriched(df):
        return df.write
    if small:
        return df.sortWithinPartitions("symbol", "timestamp").write
    # Rebalancing produces few files per date while still splitting skewed dates across tasks.
    dated_df = df.withColumn(DATE_COLUMN, utc_date("timestamp")).hint(
        "rebalance", DATE_COLUMN
    )
    return dated_df.sortWithinPartitions(
        DATE_COLUMN, "symbol", "timestamp"
    ).write.partitionBy(DATE_COLUMN)
