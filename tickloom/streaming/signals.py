"""Streaming signals for inputs where each symbol's rows arrive in ``seq`` order.

Replayed rows are deduplicated. Rows with a ``seq`` at or below their symbol's high-water mark from earlier
batches, whether replayed or out of order, go to ``rejects`` (default: ``StreamRun.skipped_rows``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.numeric import is_finite, log_ratio
from tickloom.operators.marts import latest_rows
from tickloom.operators.scoring import filter_scorable
from tickloom.operators.series import ARRIVAL_ORDER, split_series
from tickloom.operators.ticks import filter_positive_price
from tickloom.operators.volatility import with_volatility
from tickloom.settings import HISTORY_LENGTH
from tickloom.sources.scratch import cached
from tickloom.sources.tables import Table, write_concurrently
from tickloom.streaming.history import PRICE_HISTORY_SCHEMA, advance, prepend_history
from tickloom.streaming.runner import StreamRun
from tickloom.streaming.state import SymbolState, split_by_high_water_mark

_PENDING_FORECAST_SCHEMA = "symbol string, seq bigint, timestamp timestamp, final_forecast double, scored bigint, missed double"


def alert_on_spikes(
    ticks: DataFrame,
    run: StreamRun,
    alerts: Table,
    rejects: Table | None = None,
    factor: float = 5.0,
    min_history: int = 10,
    window: int = HISTORY_LENGTH,
) -> StreamingQuery:
    """Append an alert for each tick whose absolute log return exceeds ``factor`` times the previous tick's volatility."""
    history_state = SymbolState(ticks, run.state_path("history"), PRICE_HISTORY_SCHEMA)
    rejects = rejects or run.skipped_rows(ticks.sparkSession)

    def detect_spikes(new_ticks: DataFrame, history: DataFrame) -> DataFrame:
        series = split_series(
            prepend_history(new_ticks, history), ["is_new", "seq"], before=window
        )
        df = with_volatility(series, window).withColumns(
            {
                "previous_price": series.previous("price"),
                "prior_volatility": series.previous("realized_volatility"),
                "is_warm": series.depth(window + 1) > min_history,
            }
        )
        df = df.withColumn(
            "log_return", log_ratio(F.col("price"), F.col("previous_price"))
        )
        is_spike = (F.col("prior_volatility") > 0) & (
            F.abs("log_return") > factor * F.col("prior_volatility")
        )
        df = df.filter(series.own & F.col("is_new") & F.col("is_warm") & is_spike)
        return df.select(
            "seq",
            "symbol",
            "timestamp",
            "price",
            "previous_price",
            "log_return",
            "prior_volatility",
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df), history_state.of(batch_df, batch_id) as history:
            new_ticks, skipped = split_by_high_water_mark(batch_df, history)
            # Sizing the series materializes the cache up front, so the concurrent writes don't each read the source.
            spikes = detect_spikes(new_ticks, history)
            write_concurrently(
                batch_df.sparkSession,
                lambda: alerts.append(spikes, batch_id),
                lambda: rejects.append(skipped, batch_id),
                lambda: history_state.update(
                    advance(history, new_ticks, window), batch_id
                ),
            )

    return run.each_batch(filter_positive_price(ticks), process_batch)


def score_forecasts(
    stored: DataFrame, run: StreamRun, scores: Table, rejects: Table | None = None
) -> StreamingQuery:
    """Append each stored forecast's error and the symbol's running mean absolute error when the next close arrives.

    The state holds each symbol's latest row, along with the running count and sum of its absolute errors.
    """
    forecast_state = SymbolState(
        stored, run.state_path("open_forecasts"), _PENDING_FORECAST_SCHEMA
    )
    rejects = rejects or run.skipped_rows(stored.sparkSession)

    def compute_errors(df: DataFrame) -> DataFrame:
        series = split_series(df, ARRIVAL_ORDER, before=1)
        df = series.rows.withColumn(
            "earlier", series.previous(F.struct("seq", "timestamp", "final_forecast"))
        )
        forecast = F.col("earlier.final_forecast")
        df = df.withColumn(
            "error", F.when(is_finite(forecast), forecast - F.col("close"))
        )
        sum_exprs = {
            "scored": F.coalesce("scored", F.col("error").isNotNull().cast("long")),
            "missed": F.coalesce("missed", F.abs("error"), F.lit(0.0)),
        }
        return series.running_sums(sum_exprs, df).select(
            *schemas.names(_PENDING_FORECAST_SCHEMA), "close", "earlier", "error"
        )

    def build_scores(errors_df: DataFrame) -> DataFrame:
        return errors_df.filter(F.col("error").isNotNull()).selectExpr(
            "earlier.seq AS seq",
            "symbol",
            "earlier.timestamp AS timestamp",
            "earlier.final_forecast AS final_forecast",
            "seq AS next_seq",
            "close AS actual",
            "error",
            "missed / scored AS running_mae",
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with forecast_state.of(batch_df, batch_id) as pending:
            new_rows, skipped = split_by_high_water_mark(
                batch_df, pending.withColumnRenamed("seq", "last_seq")
            )
            with cached(
                compute_errors(new_rows.unionByName(pending, allowMissingColumns=True))
            ) as errors_df:
                updated_pending = latest_rows(
                    errors_df.select(pending.columns), ["symbol"], ARRIVAL_ORDER
                )
                write_concurrently(
                    batch_df.sparkSession,
                    lambda: scores.append(build_scores(errors_df), batch_id),
                    lambda: rejects.append(skipped, batch_id),
                    lambda: forecast_state.update(updated_pending, batch_id),
                )

    return run.each_batch(
        filter_scorable(stored).select(
            "symbol", "seq", "timestamp", "final_forecast", "close"
        ),
        process_batch,
    )
