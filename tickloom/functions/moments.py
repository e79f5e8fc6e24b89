"""Fixed-point sums of log returns that can be subtracted without precision loss.

A rolling standard deviation is cheapest to compute from the difference of two cumulative sums, but in
floating point a single bad print would degrade precision in every later window. Each return and its
square are therefore encoded as fixed-point digits in 64-bit integers. Their sums are exact, so a
window's standard deviation depends only on its own returns, and its cost is independent of window size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_COLUMN = "_returns"

_BASE = 2.0**32
# Digit columns (most significant first) and the place value of the first digit. A log return is
# below 2^11, so no digit exceeds 2^31.
_SUM = (("_sum0", "_sum1"), 2.0**-20)
_SQUARES = (("_squares0", "_squares1", "_squares2"), 2.0**-9)

COLUMNS = (COUNT_COLUMN, *_SUM[0], *_SQUARES[0])


def moment_terms(log_return_col: str) -> dict[str, Column]:
    """Compute a log return's contribution to each of ``COLUMNS``. Nulls contribute zero."""
    return_expr = f"coalesce(`{log_return_col}`, 0d)"
    term_exprs = {COUNT_COLUMN: f"`{log_return_col}` IS NOT NULL"}
    for (digit_cols, scale), moment_expr in (
        (_SUM, return_expr),
        (_SQUARES, f"{return_expr} * {return_expr}"),
    ):
        remainder = f"({moment_expr} * {1 / scale}d)"
        for name in digit_cols:
            term_exprs[name] = f"rint{remainder}"
            remainder = f"(({remainder} - rint{remainder}) * {_BASE}d)"
    return {
        name: F.expr(f"CAST({expr} AS BIGINT)") for name, expr in term_exprs.items()
    }


def population_stddev() -> Column:
    """Compute the population standard deviation from window sums of ``COLUMNS``; null for an empty window."""
    # The factor absorbs the rounding error that would otherwise give identical returns a nonzero variance.
    variance = _mean(*_SQUARES) * (1 - 1e-15) - _mean(*_SUM) ** 2
    return F.when(F.col(COUNT_COLUMN) > 0, F.sqrt(F.greatest(variance, F.lit(0.0))))


def _mean(digit_cols: tuple[str, ...], scale: float) -> Column:
    sum_expr = " + ".join(
        f"{name} * {scale / _BASE**position}d"
        for position, name in enumerate(digit_cols)
    )
    return F.expr(f"try_divide({sum_expr}, {COUNT_COLUMN})")
