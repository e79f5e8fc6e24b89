"""Yule-Walker fits of many price windows at once.

A window is a row of a matrix, newest price last. A short window is padded on the left, and
``sizes`` says how many of its entries are real.
"""

from typing import NamedTuple

import numpy as np

_WINDOW_BATCH_SIZE = 128  # Keeps the working arrays in the CPU cache


class LinearFit(NamedTuple):
    """An autoregressive model fitted to the price differences of each window."""

    differences: np.ndarray  # Zero at padded positions
    sums: np.ndarray  # Sums of lagged products of the differences
    coefficients: list[np.ndarray]  # One matrix per AR order, starting at 0
    forecast: np.ndarray  # NaN where the fit failed


def row_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise dot product of two matrices."""
    return np.einsum("ij,ij->i", left, right)


def predict_next_difference(
    differences: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Predict each window's next price difference from the given coefficients."""
    return row_dot(coefficients, differences[:, : -coefficients.shape[1] - 1 : -1])


def yule_walker(lag_sums: np.ndarray) -> list[np.ndarray]:
    """Compute coefficients for every AR order from 0 by Levinson-Durbin recursion on the sums of lagged products."""
    coefficients = [np.empty((len(lag_sums), 0))]
    for lag in range(1, lag_sums.shape[1]):
        prev_coefficients = coefficients[-1]
        residual_covariance = lag_sums[:, lag] - row_dot(
            prev_coefficients, lag_sums[:, lag - 1 : 0 : -1]
        )
        residual_variance = lag_sums[:, 0] - row_dot(
            prev_coefficients, lag_sums[:, 1:lag]
        )
        pacf = np.where(
            lag_sums[:, 0] == 0, 0.0, residual_covariance / residual_variance
        )[:, None]
        coefficients.append(
            np.hstack([prev_coefficients - pacf * prev_coefficients[:, ::-1], pacf])
        )
    return coefficients


def fit_windows(prices: np.ndarray, sizes: np.ndarray, order: int) -> LinearFit:
    """Fit an AR model to each window. Constant prices yield zero coefficients; overflow yields a NaN forecast."""
    width = prices.shape[1] - 1
    differences = _differences(prices, sizes)
    lag_sums = np.column_stack(
        [
            row_dot(differences[:, lag:], differences[:, : width - lag])
            for lag in range(order + 1)
        ]
    )
    coefficients = yule_walker(lag_sums)
    forecast = prices[:, -1] + predict_next_difference(differences, coefficients[-1])
    forecast[~(np.isfinite(lag_sums[:, 0]) & np.isfinite(forecast))] = np.nan
    return LinearFit(differences, lag_sums, coefficients, forecast)


def residuals(prices: np.ndarray, sizes: np.ndarray, fit: LinearFit) -> np.ndarray:
    """Compute in-sample one-step-ahead residuals, aligned with ``prices`` and zero at padded positions.

    A window's first price has no prediction, so its residual is the price itself. The next few residuals
    use the highest AR order for which enough lagged differences are available.
    """
    return residuals_from_terms(prices, sizes, residual_terms(prices, sizes, fit))


def residual_terms(prices: np.ndarray, sizes: np.ndarray, fit: LinearFit) -> np.ndarray:
    """Return the terms needed to rebuild each window's residuals from prices: coefficients, then initial residuals."""
    start_indices = prices.shape[1] - sizes
    errors = [prices[np.arange(len(prices)), start_indices]]
    for order, coefficients in enumerate(fit.coefficients[:-1]):
        initial_diffs = np.take_along_axis(
            fit.differences, start_indices[:, None] + np.arange(order, -1, -1), axis=1
        )
        errors.append(initial_diffs[:, 0] - row_dot(coefficients, initial_diffs[:, 1:]))
    return np.column_stack([fit.coefficients[-1], *errors])


def residuals_from_terms(
    prices: np.ndarray, sizes: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Reconstruct ``residuals`` from the prices and the output of ``residual_terms``."""
    order = terms.shape[1] // 2
    errors = np.zeros(prices.shape)
    for start in range(0, len(prices), _WINDOW_BATCH_SIZE):
        batch = slice(start, start + _WINDOW_BATCH_SIZE)
        errors[batch, 1:] = differences = _differences(prices[batch], sizes[batch])
        for lag in range(1, order + 1):
            errors[batch, lag + 1 :] -= (
                terms[batch, lag - 1, None] * differences[:, :-lag]
            )
    np.put_along_axis(
        errors,
        (prices.shape[1] - sizes)[:, None] + np.arange(order + 1),
        terms[:, order:],
        axis=1,
    )
    return errors


def _differences(prices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    width = prices.shape[1] - 1
    differences = np.diff(prices).astype(np.float64, copy=False)
    padded_rows = np.flatnonzero(sizes <= width)
    differences[padded_rows] = np.where(
        np.arange(width) > (width - sizes[padded_rows])[:, None],
        differences[padded_rows],
        0.0,
    )
    return differences
