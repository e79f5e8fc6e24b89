"""Backtests of value-at-risk (VaR) limits and of a trading strategy based on the forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_finite, log_ratio
from tickloom.operators.recurrence import with_decayed_sum
from tickloom.operators.scoring import filter_scorable
from tickloom.operators.series import ARRIVAL_ORDER, split_series
from tickloom.operators.ticks import filter_positive_price
from tickloom.operators.volatility import EWMA_DECAY, ewma_term, with_volatility
from tickloom.settings import HISTORY_LENGTH
from tickloom.sources.scratch import materialize

NORMAL_99_PERCENT = 2.326348  # 0.99 quantile of the standard normal distribution

_BREACH_TOLERANCE = 1e-12


def value_at_risk_backtest(
    ticks: DataFrame,
    quantile: float = NORMAL_99_PERCENT,
    history: int = HISTORY_LENGTH,
    decay: float = EWMA_DECAY,
) -> DataFrame:
    """Count how often the next-tick loss exceeds the VaR limit, per symbol and model.

    "realized" and "ewma" use ``quantile`` times the respective volatility; "historical" uses the largest loss in
    the tick's window. Ticks are scored once their window is full. A repeat breach directly follows another.
    """
    series = split_series(
        filter_positive_price(ticks).drop("volume"), before=history, after=1
    )
    log_return = log_ratio(F.col("price"), series.previous("price"))
    rows = with_volatility(series, history).withColumn("log_return", log_return)
    rows = rows.withColumns(
        {
            "loss": -series.next("log_return"),
            "depth": series.depth(history + 1),
            "realized": quantile * F.col("realized_volatility"),
            "historical": -F.min("log_return").over(
                series.window.rowsBetween(2 - history, 0)
            ),
            "term": ewma_term(series, decay),
        }
    )
    rows = rows.withColumns(
        {f"last_{name}": series.previous(name) for name in ("realized", "historical")}
    )
    rows = with_decayed_sum(
        series, rows, "last_variance", series.previous("term"), decay
    ).withColumns(
        {
            "ewma": quantile * F.sqrt(decay * F.col("last_variance") + F.col("term")),
            "last_ewma": quantile * F.sqrt("last_variance"),
        }
    )

    def summarize(model: str) -> Column:
        is_breach = F.col("loss") - F.col(model) > _BREACH_TOLERANCE
        prev_breach = (F.col("depth") > history) & (
            -F.col("log_return") - F.col(f"last_{model}") > _BREACH_TOLERANCE
        )
        return F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("scored"),
            F.count_if(is_breach).alias("breaches"),
            F.count_if(is_breach & prev_breach).alias("repeat_breaches"),
            (F.count_if(is_breach) / F.count("*")).alias("breach_rate"),
            F.avg(model).alias("mean_limit"),
        )

    scored = rows.filter((F.col("depth") >= history) & F.col("loss").isNotNull())
    stats = scored.groupBy("symbol").agg(
        F.array(*map(summarize, ("realized", "ewma", "historical"))).alias("records")
    )
    return stats.select("symbol", F.inline("records"))


def forecast_trading_backtest(enriched: DataFrame) -> DataFrame:
    """Compute each symbol's log return from going long when the forecast is above the close and short when below.

    Also reports the buy-and-hold return, maximum drawdown, turnover (total absolute position change) and
    break-even cost per unit of turnover. Rows are deduplicated and processed in ``seq`` order.
    """
    quotes = filter_scorable(enriched).select(
        "symbol", "seq", "close", "final_forecast"
    )
    series = split_series(quotes, ARRIVAL_ORDER, before=1)
    forecast = F.col("final_forecast")
    position = F.when(
        is_finite(forecast), F.signum(forecast - F.col("close")).cast("int")
    ).otherwise(0)
    rows = series.rows.withColumns(
        {
            "position": position,
            "move": F.coalesce(
                log_ratio(F.col("close"), series.previous("close")), F.lit(0.0)
            ),
        }
    )
    rows = rows.withColumn("held", F.zeroifnull(series.previous("position")))
    rows = series.running_sums({"equity": F.col("held") * F.col("move")}, rows)
    if (
        series.cuts
    ):  # running_maxima scans its input twice when the series is split into blocks
        rows = materialize(rows, "equity")
    totals = (
        series.running_maxima({"peak": F.col("equity")}, rows)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("ticks"),
            F.max_by("equity", "seq").alias("strategy_return"),
            F.sum("move").alias("hold_return"),
            F.max(F.col("peak") - F.col("equity")).alias("max_drawdown"),
            F.sum(F.abs(F.col("position") - F.col("held"))).alias("turnover"),
        )
    )
    return totals.withColumn(
        "break_even_cost", F.try_divide("strategy_return", "turnover")
    )
