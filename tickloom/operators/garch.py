"""A GARCH(1,1) model with variance targeting for each symbol's tick returns.

A symbol's returns are packed into fixed-length segments. A symbol with a single segment is fitted within
one task. For longer series, each search iteration is a Spark job: the candidates are scored on all segments
in parallel, and the summed scores determine the next candidates. Each segment is initialized with the exact
state carried over from all preceding returns, so the segment length does not affect the result.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.kernels import garch
from tickloom.operators.joins import join_lookup
from tickloom.operators.recurrence import with_recurrence
from tickloom.operators.series import split_series
from tickloom.operators.ticks import filter_positive_price
from tickloom.operators.volatility import with_price_ratios
from tickloom.sources.scratch import materialize

SEGMENT_RETURNS = 1 << 16

_SYMBOL_COLUMNS = ["symbol", "return_count", "long_run_variance"]
_SEARCH_STATE_SCHEMA = "struct<alpha: int, beta: int, step: int, mean_score: double, next_variance: double>"


def garch_volatility_fit(
    ticks: DataFrame, min_returns: int = 100, segment_returns: int = SEGMENT_RETURNS
) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per symbol to three decimals, with the mean log-likelihood and next volatility."""

    @F.pandas_udf(_SEARCH_STATE_SCHEMA)
    def fit_single_segment(squared_returns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(garch.fit, squared_returns))

    segments = materialize(
        _build_segments(ticks, min_returns, segment_returns), "segments"
    )
    is_multi_segment = F.col("return_count") > segment_returns
    fits = segments.where(~is_multi_segment).select(
        *_SYMBOL_COLUMNS, fit_single_segment("squares").alias("search")
    )
    if not segments.where(is_multi_segment).isEmpty():
        fits = fits.unionByName(_fit_across_segments(segments.where(is_multi_segment)))

    variance = F.col("long_run_variance")
    alpha = F.col("search.alpha") / 1000
    beta = F.col("search.beta") / 1000
    # Floating-point rounding can push alpha + beta slightly above the persistence limit.
    beta = F.when(alpha + beta > garch.MAX_PERSISTENCE / 1000, beta - 2e-16).otherwise(
        beta
    )
    return fits.select(
        *_SYMBOL_COLUMNS,
        alpha.alias("alpha"),
        beta.alias("beta"),
        (F.col("search.mean_score") - F.log(2 * np.pi * variance) / 2).alias(
            "mean_log_likelihood"
        ),
        F.sqrt(F.col("search.next_variance") * variance).alias("next_volatility"),
    )


def _build_segments(
    ticks: DataFrame, min_returns: int, segment_returns: int
) -> DataFrame:
    """Return one row per symbol and ``segment``, with its squared returns normalized by the long-run variance."""
    series = split_series(filter_positive_price(ticks), before=1)
    squared = with_price_ratios(series).withColumn("square", F.col("log_return") ** 2)
    squared = squared.where(F.col("square").isNotNull())
    rows = series.running_sums(
        {"number": F.lit(1), "total": F.col("square")}, squared
    ).withColumns(
        {
            "return_count": F.col("number_overall"),
            "long_run_variance": F.col("total_overall") / F.col("number_overall"),
            "segment": F.expr(f"(number - 1) DIV {segment_returns}"),
        }
    )
    entry = F.struct(
        "number", (F.col("square") / F.col("long_run_variance")).alias("square")
    )
    return (
        rows.where(
            (F.col("return_count") >= min_returns) & (F.col("long_run_variance") > 0)
        )
        .groupBy(*_SYMBOL_COLUMNS, "segment")
        .agg(F.sort_array(F.collect_list(entry))["square"].alias("squares"))
    )


def _segment_carryovers(segments: DataFrame) -> DataFrame:
    """Compute ``inherited``, the excess carried into each segment after a symbol's first, for every beta."""

    @F.pandas_udf("array<double>")
    def compute_final_excesses(squared_returns: pd.Series) -> pd.Series:
        return squared_returns.map(garch.final_excesses)

    excesses = F.posexplode(compute_final_excesses("squares")).alias("beta", "excess")
    end_states = segments.select(
        "symbol", "segment", F.size("squares").alias("returns"), excesses
    )
    decay_factor = F.pow(F.col("beta") * garch.UNIT, "returns")
    end_states = with_recurrence(
        end_states,
        ["symbol", "beta"],
        ["segment"],
        "excess",
        decay_factor,
        F.col("excess"),
    )
    excess_by_beta = F.sort_array(F.collect_list(F.struct("beta", "excess")))["excess"]
    return end_states.groupBy("symbol", (F.col("segment") + 1).alias("segment")).agg(
        excess_by_beta.alias("inherited")
    )


def _fit_across_segments(segments: DataFrame) -> DataFrame:
    def score_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            candidates = garch.Search(**row.search).candidates()
            scores, variances = garch.evaluate_candidates(
                candidates, row.squares, row.inherited if row.segment else None
            )
            results = pd.DataFrame(
                {
                    "candidate": range(len(scores)),
                    "score": scores,
                    "variance": variances,
                }
            )
            yield results.assign(symbol=row.symbol, segment=row.segment)

    @F.pandas_udf(_SEARCH_STATE_SCHEMA)
    def advance_search(
        searches: pd.DataFrame, mean_scores: pd.Series, variances: pd.Series
    ) -> pd.DataFrame:
        states = (garch.Search(*fields) for fields in searches.itertuples(index=False))
        return pd.DataFrame(
            s.advance(m, v) if s.step else s
            for s, m, v in zip(states, mean_scores, variances)
        )

    carryovers = _segment_carryovers(segments)
    scoring_inputs = segments.select("symbol", "segment", "squares").join(
        carryovers, ["symbol", "segment"], "left"
    )
    scoring_inputs = materialize(
        scoring_inputs.repartition("symbol", "segment"), "stretches"
    )
    initial_state = F.struct(
        *[F.lit(value).alias(name) for name, value in garch.Search()._asdict().items()]
    )
    searches = segments.where(F.col("segment") == 0).select(
        *_SYMBOL_COLUMNS, initial_state.alias("search")
    )
    while not (active_searches := searches.where(F.col("search.step") > 0)).isEmpty():
        totals = (
            join_lookup(
                scoring_inputs, active_searches.select("symbol", "search"), ["symbol"]
            )
            .mapInPandas(
                score_segments,
                "symbol string, segment bigint, candidate int, score double, variance double",
            )
            .groupBy("symbol", "candidate")
            .agg(
                F.sum("score").alias("score"),
                F.max_by("variance", "segment").alias("variance"),
            )
            .groupBy("symbol")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("candidate", "score", "variance"))
                ).alias("results")
            )
        )
        mean_scores = F.transform(
            "results.score", lambda total: total / F.col("return_count")
        )
        next_state = advance_search("search", mean_scores, "results.variance").alias(
            "search"
        )
        searches = materialize(
            searches.join(totals, "symbol", "left").select(
                *_SYMBOL_COLUMNS, next_state
            ),
            "searches",
        )
    return searches
