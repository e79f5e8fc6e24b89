"""Audits of the enriched table that supplement the declared data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_finite
from tickloom.operators.series import ARRIVAL_ORDER, split_series

_SUM_TOLERANCE = 1e-9


def _is_unmodelled() -> Column:
    return F.col("arima_pred").eqNullSafe(0.0) & F.col("xgboost_resid").eqNullSafe(0.0)


def find_rule_violations(enriched: DataFrame) -> DataFrame:
    """Return one row per distinct enriched row and validation ``rule`` that it violates."""
    expected = F.when(_is_unmodelled(), F.col("close")).otherwise(
        F.col("arima_pred") + F.col("xgboost_resid")
    )
    within_tolerance = F.abs(
        F.col("final_forecast") - expected
    ) <= _SUM_TOLERANCE * F.abs(expected)
    rules = {
        "close_positive": is_finite("close") & (F.col("close") > 0),
        "ohlc_equal": F.equal_null("open", "close")
        & F.equal_null("high", "close")
        & F.equal_null("low", "close"),
        "volatility_valid": is_finite("realized_volatility")
        & (F.col("realized_volatility") >= 0),
        "forecast_consistent": is_finite("final_forecast")
        & is_finite(expected)
        & within_tolerance,
    }
    failed_rules = F.array(
        *[
            F.when(~condition.eqNullSafe(True), rule)
            for rule, condition in rules.items()
        ]
    )
    violations = enriched.select(
        "seq", F.explode(failed_rules).alias("rule"), "symbol", "timestamp"
    )
    return violations.filter(F.col("rule").isNotNull()).distinct()


def unmodelled_runs(enriched: DataFrame) -> DataFrame:
    """Find runs of consecutive rows whose forecast fell back to the price, and label their ``likely_cause``.

    The cause is "start" if the run begins at a symbol's first row, "restart" if it contains a zero
    volatility, which suggests the price history was reset, and "failed_fit" otherwise.
    """
    flagged = enriched.filter(F.col("symbol").isNotNull()).withColumn(
        "is_unmodelled", _is_unmodelled()
    )
    series = split_series(flagged, ARRIVAL_ORDER)
    cause = (
        F.when(F.col("last_modelled").isNull(), "start")
        .when(F.bool_or(F.col("realized_volatility") == 0), "restart")
        .otherwise("failed_fit")
    )
    return (
        series.running_maxima(
            {"last_modelled": F.when(~F.col("is_unmodelled"), F.col("seq"))}
        )
        .filter("is_unmodelled")
        .groupBy("symbol", "last_modelled")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("ticks"),
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            cause.alias("likely_cause"),
        )
        .drop("last_modelled")
    )


def enrichment_totals(enriched: DataFrame) -> DataFrame:
    """Compute per-symbol control totals for detecting gaps, duplicates or a repeated warm-up after a restart."""
    return enriched.groupBy("symbol").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("seq").alias("distinct_seqs"),
        F.count_if(F.col("forecast_status") == "warmup").alias("warmup_rows"),
        F.sum("realized_volatility").alias("volatility_sum"),
        F.max("seq").alias("last_seq"),
        F.max_by("realized_volatility", "seq").alias("last_volatility"),
        F.max_by("final_forecast", "seq").alias("last_forecast"),
    )
