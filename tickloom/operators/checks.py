"""Data quality checks for any table. A check passes if it finds no failing rows."""

from collections.abc import Sequence
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import join_lookup


class Check(NamedTuple):
    """A "not_null" or "unique" check on a single column."""

    name: str
    column: str


_CHECK_NAMES = ("not_null", "unique")

MART_CHECKS = (
    Check("not_null", "timestamp"),
    Check("unique", "timestamp"),
    Check("not_null", "close"),
    Check("not_null", "final_forecast"),
)


def count_by_key(df: DataFrame, column: str) -> DataFrame:
    """Return the row count, ``cnt``, for each value of a column. Nulls form a single group."""
    return df.groupBy(column).agg(F.count("*").alias("cnt"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values and their counts."""
    return count_by_key(df, column).filter(F.col("cnt") > 1)


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in the given columns, with ``column_name`` identifying the null column."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.col(column).isNull(), column) for column in columns])
    )
    has_null = reduce(
        lambda left, right: left | right, [F.col(column).isNull() for column in columns]
    )
    return df.filter(has_null).select(F.explode(null_columns).alias("column_name"), "*")


def quality_report(df: DataFrame, checks: Sequence[Check] = MART_CHECKS) -> DataFrame:
    """Return one row per check with its ``failures`` count; ``gate_passed`` is true if all checks pass.

    The table is scanned once. It is grouped by each column that must be unique, and the same aggregation counts nulls.
    """
    if unknown := {check.name for check in checks} - set(_CHECK_NAMES):
        raise ValueError(f"Unknown checks: {sorted(unknown)}")
    unique_keys = list(
        dict.fromkeys(check.column for check in checks if check.name == "unique")
    )
    null_counts = [
        F.count_if(F.col(check.column).isNull()).alias(f"_nulls{index}")
        for index, check in enumerate(checks)
    ]
    if len(unique_keys) > 1:
        grouped = df.groupingSets([[key] for key in unique_keys], *unique_keys)
        key_index = F.coalesce(
            *(
                F.when(F.grouping(key) == 0, index)
                for index, key in enumerate(unique_keys)
            )
        )
    else:
        grouped = df.groupBy(*unique_keys)
        key_index = F.lit(0)
    group_counts = grouped.agg(
        F.count("*").alias("_rows"), key_index.alias("_key"), *null_counts
    )

    def build_result(index: int, check: Check) -> Column:
        if check.name == "unique":
            failures = F.count_if(
                (F.col("_key") == unique_keys.index(check.column))
                & (F.col("_rows") > 1)
            )
        else:
            failures = F.zeroifnull(
                F.sum(F.when(F.col("_key") == 0, F.col(f"_nulls{index}")))
            )
        name_cols = F.lit(check.name).alias("check_name"), F.lit(check.column).alias(
            "column_name"
        )
        return F.struct(
            *name_cols, failures.alias("failures"), (failures == 0).alias("passed")
        )

    results = group_counts.agg(
        F.array(*starmap(build_result, enumerate(checks))).alias("results")
    )
    return results.select(
        F.inline("results"),
        F.forall("results", lambda result: result["passed"]).alias("gate_passed"),
    )


def declared_checks_report(declared_checks: DataFrame, marts: DataFrame) -> DataFrame:
    """Run a table of per-symbol checks in a single pass over all marts.

    Checks with a null symbol, an unknown check name or an unknown column are reported as "invalid".
    """
    is_valid = F.col("symbol").isNotNull() & F.col("check_name").isin(*_CHECK_NAMES)
    is_valid = (is_valid & F.col("column_name").isin(marts.columns)).eqNullSafe(True)
    checks_by_symbol = declared_checks.filter(is_valid).groupBy("symbol")
    checks_by_symbol = checks_by_symbol.agg(
        F.collect_set(F.struct("check_name", "column_name")).alias("checks")
    )

    # Group by value only for uniqueness checks, so partial aggregation collapses all other rows before the shuffle.
    is_unique_check = F.col("check_name") == "unique"
    checked_values = [
        F.when(F.col("column_name") == column, F.col(column))
        for column in marts.columns
    ]
    value_keys = [
        F.when(is_unique_check, value).alias(f"value_{index}")
        for index, value in enumerate(checked_values)
    ]
    is_null = reduce(
        lambda left, right: left & right, [value.isNull() for value in checked_values]
    )
    failures = F.when(is_unique_check, (F.col("rows") > 1).cast("long")).otherwise(
        F.col("nulls")
    )
    check_keys = ["symbol", "column_name", "check_name"]
    results = (
        join_lookup(marts, checks_by_symbol, ["symbol"])
        .select("*", F.inline("checks"))
        .groupBy(*check_keys, *value_keys)
        .agg(F.count("*").alias("rows"), F.count_if(is_null).alias("nulls"))
        .groupBy(*check_keys)
        .agg(F.sum("rows").alias("rows_checked"), F.sum(failures).alias("failures"))
    )
    counts = [
        F.when(is_valid, F.coalesce(name, F.lit(0))).alias(name)
        for name in ("rows_checked", "failures")
    ]
    status = (
        F.when(~is_valid, "invalid")
        .when(F.col("failures") > 0, "fail")
        .otherwise("pass")
    )
    return declared_checks.join(results, check_keys, "left").select(
        "check_id", *check_keys, *counts, status.alias("status")
    )


def symbol_gate_report(marts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Run the four mart checks for each given symbol; ``published`` is true if all of them pass."""
    per_timestamp = marts.groupBy("symbol", "timestamp").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("close").isNull()).alias("null_closes"),
        F.count_if(F.col("final_forecast").isNull()).alias("null_forecasts"),
    )
    failures = {
        "null_timestamps": F.sum(F.when(F.col("timestamp").isNull(), F.col("rows"))),
        "null_closes": F.sum("null_closes"),
        "null_forecasts": F.sum("null_forecasts"),
        "repeated_timestamps": F.count_if(F.col("rows") > 1),
    }
    per_symbol = per_timestamp.groupBy("symbol").agg(
        F.sum("rows").alias("row_count"),
        *[count.alias(name) for name, count in failures.items()],
    )
    return (
        symbols.join(per_symbol, "symbol", "left")
        .fillna(0)
        .withColumn("published", F.greatest(*failures) == 0)
    )
