"""Numerically safe arithmetic on prices that may be zero, negative, very large or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.settings import VOLATILITY_DECIMALS


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null input.

    Spark orders NaN above infinity, so two comparisons suffice, and both can be pushed down to the Parquet scan.
    """
    value = F.col(value) if isinstance(value, str) else value
    return (value > float("-inf")) & (value < float("inf"))


def log_price(price: Column | str) -> Column:
    """Return the natural logarithm of a price, or null if the price is not positive."""
    return F.log(price)


def log_ratio(price: Column, base_price: Column) -> Column:
    """Compute ``ln(price / base_price)`` for two positive prices, even when the ratio itself would overflow."""
    ratio = price / base_price
    return F.when(ratio.between(1e-300, 1e300), F.log(ratio)).otherwise(
        F.log(price) - F.log(base_price)
    )


def round_volatility(volatility: Column) -> Column:
    """Round half up to the precision at which volatility is stored and used as a feature."""
    scale = 10.0**VOLATILITY_DECIMALS
    return (
        F.floor(volatility * scale + 0.5) / scale
    )  # F.round is slow because it converts via a decimal string


def root_mean_square(value: Column) -> Column:
    """Compute the root mean square aggregate, rescaling to stay finite if squaring a bad print overflows."""
    scale = 2.0**-600
    unscaled_rms = F.sqrt(F.avg(value * value))
    return F.when(is_finite(unscaled_rms), unscaled_rms).otherwise(
        F.sqrt(F.avg((value * scale) ** 2)) / scale
    )
