"""Data quality checks and audits for the marts and the enriched table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import checks, marts, sketches, stored_audits
from tickloom.queries.sql import STORED_CTES
from tickloom.sources.datasets import load


def _load_price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.price_mart(load(spark, data_dir, "stored_ticks"))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price mart's four quality checks. The CLI command of the same name fails if any check fails."""
    return checks.quality_report(_load_price_mart(spark, data_dir))


QUALITY_GATE_SQL = f"""
WITH {STORED_CTES},
results (check_name, column_name, failures) AS (
    SELECT 'not_null', 'timestamp', count(*) FROM mart WHERE timestamp IS NULL
    UNION ALL SELECT 'unique', 'timestamp', count(*) FROM (SELECT 1 FROM mart GROUP BY timestamp HAVING count(*) > 1)
    UNION ALL SELECT 'not_null', 'close', count(*) FROM mart WHERE close IS NULL
    UNION ALL SELECT 'not_null', 'final_forecast', count(*) FROM mart WHERE final_forecast IS NULL
)
SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS gate_passed FROM results
"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price mart rows per timestamp."""
    return checks.count_by_key(_load_price_mart(spark, data_dir), "timestamp")


COUNT_BY_KEY_SQL = (
    f"WITH {STORED_CTES} SELECT timestamp, count(*) AS cnt FROM mart GROUP BY timestamp"
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate timestamps in the price mart with their row counts."""
    return checks.check_unique(_load_price_mart(spark, data_dir), "timestamp")


CHECK_UNIQUE_SQL = f"{COUNT_BY_KEY_SQL} HAVING cnt > 1"


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price mart rows that fail the not-null checks."""
    return checks.check_not_null(
        _load_price_mart(spark, data_dir), *marts.REQUIRED_COLUMNS
    )


CHECK_NOT_NULL_SQL = f"""
WITH {STORED_CTES}
SELECT 'timestamp' AS column_name, * FROM mart WHERE timestamp IS NULL
UNION ALL SELECT 'close', * FROM mart WHERE close IS NULL
UNION ALL SELECT 'final_forecast', * FROM mart WHERE final_forecast IS NULL
"""


def declared_checks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks in ``declared_checks`` against the per-symbol price marts and report each result."""
    all_marts = load(spark, data_dir, "stored_ticks").select(marts.PRICE_MART_COLUMNS)
    return checks.declared_checks_report(
        load(spark, data_dir, "declared_checks"), all_marts
    )


_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT symbol, '{column}' AS column_name, {column} IS NULL AS is_null, count(*) AS n "
    f"FROM stored_rows GROUP BY symbol, {column}"
    for column in marts.PRICE_MART_COLUMNS
)
DECLARED_CHECKS_REPORT_SQL = f"""
WITH {STORED_CTES},
results AS (
    SELECT check_id, coalesce(sum(n), 0)::BIGINT AS rows_checked,
           coalesce(sum(if(check_name = 'unique', (n > 1)::INT, n * is_null::INT)), 0)::BIGINT AS failures
    FROM declared_checks LEFT JOIN ({_VALUE_COUNTS}) USING (symbol, column_name)
    WHERE symbol IS NOT NULL AND check_name IN ('not_null', 'unique')
      AND column_name IN ('timestamp', 'symbol', 'close', 'volume', 'final_forecast')
    GROUP BY check_id
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'invalid' END AS status
FROM declared_checks LEFT JOIN results USING (check_id)
"""


def stored_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate rules not covered by the declared checks, such as forecast sum consistency."""
    return stored_audits.find_rule_violations(load(spark, data_dir, "stored_ticks"))


STORED_ROW_AUDIT_SQL = f"""
WITH {STORED_CTES},
verdicts AS (
    SELECT seq, symbol, timestamp,
           unnest(['close_positive', 'ohlc_equal', 'volatility_valid', 'forecast_consistent']) AS rule,
           unnest([
               isfinite(close) AND close > 0,
               [open, high, low] IS NOT DISTINCT FROM [close, close, close],
               isfinite(realized_volatility) AND realized_volatility >= 0,
               isfinite(final_forecast) AND isfinite(arima_pred) AND isfinite(xgboost_resid) AND isfinite(expected)
                   AND abs(final_forecast - expected) <= 1e-9 * abs(expected)
           ]) AS holds
    FROM (
        SELECT *, if(arima_pred = 0 AND xgboost_resid = 0, close, arima_pred + xgboost_resid) AS expected
        FROM stored_once
    )
)
SELECT seq, rule, symbol, timestamp FROM verdicts WHERE holds IS NOT TRUE
"""


def unmodelled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of stored forecasts that fell back to the price, indicating lost history or silent fit failures."""
    return stored_audits.unmodelled_runs(load(spark, data_dir, "stored_ticks"))


UNMODELLED_RUNS_SQL = f"""
WITH {STORED_CTES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS n FROM stored_once),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY seq) AS run
    FROM numbered WHERE symbol IS NOT NULL AND arima_pred = 0 AND xgboost_resid = 0
)
SELECT symbol, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS ticks,
       min(timestamp) AS started_at, max(timestamp) AS ended_at,
       CASE WHEN min(n) = 1 THEN 'start' WHEN bool_or(realized_volatility = 0) THEN 'restart' ELSE 'failed_fit' END
           AS likely_cause
FROM runs GROUP BY symbol, run
"""


def approx_unique_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct timestamp count per symbol as a cheap early warning for the uniqueness check."""
    return sketches.approx_unique_timestamps(load(spark, data_dir, "stored_ticks"))
