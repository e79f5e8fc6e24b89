"""Helpers for ``seq``, a tick's unique key and arrival order: the source's number if any, else a sortable string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIGN_BIT = -(2**63)


def composite_seq(*parts: Column | str) -> Column:
    """Encode 64-bit integers as a string key that sorts by each part in order; null if any part is null."""
    long_cols = [
        (F.col(part) if isinstance(part, str) else part).cast("long") for part in parts
    ]
    first, *rest = (
        F.lpad(F.hex(column.bitwiseXOR(F.lit(_SIGN_BIT))), 16, "0")
        for column in long_cols
    )
    return F.concat(
        first, *(token for hex_part in rest for token in (F.lit("-"), hex_part))
    )


def required_seq() -> Column:
    """Return the ``seq`` column, failing the job on null: rows with null keys would be treated as duplicates."""
    return F.coalesce(
        "seq",
        F.raise_error(F.lit("A row has no seq, so it cannot be told from a replay.")),
    )


def deduplicate_by_seq(df: DataFrame) -> DataFrame:
    """Drop replayed rows by deduplicating on ``seq``."""
    return df.withColumn("seq", required_seq()).dropDuplicates(["seq"])


def seq_type(df: DataFrame) -> str:
    """Return the data type of ``seq`` (bigint or string), defaulting to bigint if the column is missing."""
    return dict(df.dtypes).get("seq", "bigint")
