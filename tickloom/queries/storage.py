"""Maintenance queries for the tick archive and the enriched table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators import archive, recovery, sketches
from tickloom.plans import storage
from tickloom.queries.sql import (
    IS_USABLE,
    LOG_PRICE,
    STORED_CTES,
    TICKS_CTES,
    with_volatility,
)
from tickloom.sources.datasets import load, get_table_path
from tickloom.sources.tables import ParquetTable, create_scratch_table


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enriched table with its declared schema, as the mart jobs do."""
    return ParquetTable(
        spark, get_table_path(data_dir, "stored_ticks"), schemas.STORED_TICK_SCHEMA
    ).read()


SCAN_TABLE_SQL = f"WITH {STORED_CTES} SELECT * FROM stored_rows"


def compact_stored_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the enriched table into a deduplicated copy partitioned by trade date and reconcile row counts."""
    stored_ticks = load(spark, data_dir, "stored_ticks")
    compacted_table = create_scratch_table(spark, "compacted")
    storage.compact_by_date(stored_ticks, compacted_table)
    return archive.compaction_report(stored_ticks, compacted_table.read())


COMPACT_STORED_TICKS_SQL = f"""
WITH {STORED_CTES}
SELECT timestamp::DATE AS trade_date, count(*) AS rows_before, count(DISTINCT seq) AS rows_after,
       count(DISTINCT symbol) AS symbols, min(seq) AS first_seq, max(seq) AS last_seq
FROM stored_rows GROUP BY trade_date
"""


def filter_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return non-positive and outlier prices, each of which would distort forecasts for 100 ticks."""
    rejects_table = create_scratch_table(spark, "rejects")
    storage.filter_bad_prints(
        load(spark, data_dir, "trade_ticks"),
        create_scratch_table(spark, "clean"),
        rejects_table,
    )
    return rejects_table.read().select(
        "seq", "symbol", "timestamp", "price", "median_price", "reason"
    )


FILTER_PRICE_OUTLIERS_SQL = f"""
WITH {TICKS_CTES},
medians AS (
    SELECT seq, symbol, timestamp, price, quantile_disc(price, 0.5) OVER around AS median_price FROM usable
    WINDOW around AS (PARTITION BY symbol ORDER BY timestamp, seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
SELECT *, if(price <= 0, 'not_positive', 'outlier') AS reason FROM medians
WHERE price <= 0 OR abs({LOG_PRICE} - ln(CASE WHEN median_price > 0 THEN median_price END)) > 0.05
"""


def merge_recovered_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks recovered after an outage into a copy of the archive and return the merged rows."""
    ticks = load(spark, data_dir, "trade_ticks")
    recovered_ticks = load(spark, data_dir, "recovered_ticks")
    merged_table = create_scratch_table(spark, "merged")
    storage.merge_recovered_ticks(
        ticks, recovered_ticks, merged_table, create_scratch_table(spark, "rejects")
    )
    return merged_table.read()


_MERGED = f"""
winners AS (
    SELECT seq, symbol, price, volume, make_timestamp(epoch_us(timestamp)) AS timestamp
    FROM recovered_ticks WHERE {IS_USABLE} QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY seq)
),
merged AS (
    SELECT *, 'kept' AS action FROM archive ANTI JOIN winners USING (seq)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN archive USING (seq)
    UNION ALL SELECT *, 'confirmed' FROM (FROM winners INTERSECT FROM archive)
    UNION ALL SELECT *, 'updated' FROM (FROM winners EXCEPT FROM archive) SEMI JOIN archive USING (seq)
)"""
MERGE_RECOVERED_TICKS_SQL = f"WITH {TICKS_CTES}, {_MERGED} SELECT * FROM merged"


def restate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volatility values that must be restated after merging the recovered ticks."""
    return recovery.restate_volatility(
        load(spark, data_dir, "trade_ticks"), load(spark, data_dir, "recovered_ticks")
    )


RESTATE_VOLATILITY_SQL = f"""
WITH {TICKS_CTES}, {_MERGED}, mended AS (SELECT * FROM merged WHERE {IS_USABLE})
SELECT a.seq, a.symbol, a.timestamp, if(b.seq IS NULL, 'added', 'restated') AS change,
       b.volatility AS old_volatility, a.volatility AS new_volatility
FROM ({with_volatility("mended")}) a LEFT JOIN ({with_volatility("usable")}) b ON a.seq = b.seq
WHERE b.seq IS NULL OR a.volatility IS DISTINCT FROM b.volatility
"""


def restate_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute enriched rows only for ticks that may be affected by merging the recovered ticks."""
    return recovery.restate_enriched(
        load(spark, data_dir, "trade_ticks"), load(spark, data_dir, "recovered_ticks")
    )


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which symbols have at least 1% of all ticks. These hot keys dominate the cost of per-symbol jobs."""
    return sketches.approx_hot_symbols(load(spark, data_dir, "trade_ticks"))
