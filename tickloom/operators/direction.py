"""Logistic regression, pooled across all symbols, that predicts whether the next price move is up."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import split_series
from tickloom.operators.ticks import filter_positive_price
from tickloom.operators.volatility import with_price_ratios
from tickloom.sources.scratch import materialize

# Every feature is -1, 0 or 1, so none depends on a symbol's price level or the magnitude of a bad tick.
FEATURES = (
    "rose",
    "fell",
    "move_before",
    "last_direction",
    "large_move",
    "jump",
    "habit",
)

_LARGE_MOVE = 2.0  # Multiple of the trailing mean absolute return
_JUMP = 0.05
_HABIT_TICKS = 50  # Window length for detecting momentum or mean reversion
_CLEAR_HABIT = 0.15
_PRIOR_EXAMPLES = 0.5  # Pseudocount per label and feature combination; avoids overconfidence on rare combinations


def build_direction_examples(ticks: DataFrame, min_history: int = 10) -> DataFrame:
    """Build backward-looking ``FEATURES`` and the ``went_up`` label for post-warm-up ticks whose next price differs."""
    series = split_series(
        filter_positive_price(ticks), before=max(min_history, _HABIT_TICKS + 1), after=1
    )
    log_return = F.col("log_return")
    lookback = series.window.rowsBetween(2 - min_history, -1)
    persistence = F.avg("continued").over(
        series.window.rowsBetween(1 - _HABIT_TICKS, 0)
    )
    features = with_price_ratios(series).withColumn(
        "continued", F.signum(log_return) * F.signum(series.previous(log_return))
    )
    features = features.withColumns(
        {
            "rose": (log_return > 0).cast("double"),
            "fell": (log_return < 0).cast("double"),
            "move_before": F.signum(series.previous(log_return)),
            "last_direction": F.when(
                log_return == 0,
                F.signum(F.last(F.nullif(log_return, F.lit(0.0)), True).over(lookback)),
            ),
            "large_move": F.when(
                F.abs(log_return)
                > _LARGE_MOVE * F.avg(F.abs(log_return)).over(lookback),
                F.signum(log_return),
            ),
            "jump": F.when(
                (F.abs(log_return) > _JUMP)
                & (F.abs(series.previous(log_return)) <= _JUMP),
                F.signum(log_return),
            ),
            "habit": F.when(
                F.abs(persistence) > _CLEAR_HABIT,
                F.signum(persistence) * F.signum(log_return),
            ),
            "history": series.depth(min_history),
            "next_price": series.next("price"),
            "next_timestamp": series.next("timestamp"),
        }
    )
    examples = features.filter(
        series.own
        & (F.col("history") == min_history)
        & (F.col("next_price") != F.col("price"))
    )
    went_up = (F.col("next_price") > F.col("price")).alias("went_up")
    return examples.select(
        "seq", "symbol", "timestamp", "next_timestamp", went_up, *FEATURES
    ).fillna(0.0, FEATURES)


def train_direction_model(examples: DataFrame) -> PipelineModel:
    """Fit the model on label counts per feature combination (a few hundred combinations at most).

    Pre-aggregating scans the examples once, regardless of the number of solver iterations. With no examples,
    the model predicts 0.5.
    """
    counts = examples.groupBy(*FEATURES).agg(
        F.count_if("went_up").alias("ups"), F.count("*").alias("all")
    )
    zero_row = examples.sparkSession.range(1, numPartitions=1).select(
        *[F.lit(0).alias(name) for name in counts.columns]
    )
    label_counts = F.stack(
        F.lit(2), F.lit(1.0), F.col("ups"), F.lit(0.0), F.col("all") - F.col("ups")
    )
    weighted = counts.unionByName(zero_row).select(
        *FEATURES, label_counts.alias("label", "count")
    )
    weighted = weighted.withColumn("weight", F.col("count") + _PRIOR_EXAMPLES)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(weightCol="weight", maxIter=25, tol=1e-5)
    return Pipeline(stages=[assembler, regression]).fit(
        materialize(weighted.repartition(1), "cells")
    )


def pooled_direction_model(ticks: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on examples whose label was known before ``cutoff``, and score examples at or after it."""
    examples = materialize(build_direction_examples(ticks), "examples")
    model = train_direction_model(
        examples.filter(F.col("next_timestamp") < F.lit(cutoff))
    )
    scored = model.transform(examples.filter(F.col("timestamp") >= F.lit(cutoff)))
    up_probability = vector_to_array("probability")[1].alias("up_probability")
    return scored.select("seq", "symbol", "timestamp", "went_up", up_probability)
