"""Brute-force reference implementations of the models, applying textbook formulas one window at a time."""

import math
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import numpy as np


def group_ticks_by_symbol(
    ticks: list[dict], order=("timestamp", "seq"), positive: bool = False
) -> dict[str, list[dict]]:
    """Group valid ticks by symbol, deduplicated and sorted by the ``order`` columns."""
    series = defaultdict(dict)
    for tick in ticks:
        if (
            None not in tick.values()
            and math.isfinite(tick["price"])
            and (tick["price"] > 0 or not positive)
        ):
            series[tick["symbol"]][tuple(tick[name] for name in order)] = tick
    return {
        symbol: [rows[key] for key in sorted(rows)] for symbol, rows in series.items()
    }


def log_returns_by_symbol(ticks: list[dict]) -> dict[str, list[float]]:
    series = group_ticks_by_symbol(ticks, positive=True).items()
    return {
        symbol: [
            math.log(curr["price"] / prev["price"]) for prev, curr in pairwise(rows)
        ]
        for symbol, rows in series
    }


def window(values: list, index: int, window_size: int = 100) -> list:
    return values[max(0, index + 1 - window_size) : index + 1]


def volatility(prices: list[float]) -> float | None:
    if len(prices) == 1:
        return 0.0
    if min(prices) <= 0:
        return None
    return float(
        Decimal(repr(float(np.diff(np.log(prices)).std()))).quantize(
            Decimal("1e-6"), ROUND_HALF_UP
        )
    )


def rolling_volatility(
    prices: list[float], window_size: int = 100
) -> list[float | None]:
    return [
        volatility(window(prices, index, window_size)) for index in range(len(prices))
    ]


def coefficients(prices: list[float], order: int = 5) -> np.ndarray | None:
    """Solve the Yule-Walker equations with a general linear solver. Return None if the autocovariances overflow."""
    diffs = np.diff(prices)
    with np.errstate(over="ignore", invalid="ignore"):
        autocov = np.array(
            [diffs[lag:] @ diffs[: len(diffs) - lag] for lag in range(order + 1)]
        )
    if not np.isfinite(autocov[0]):
        return None
    lags = np.arange(order)
    return (
        np.linalg.solve(autocov[abs(lags[:, None] - lags)], autocov[1:])
        if autocov[0]
        else np.zeros(order)
    )


def linear_forecast(
    prices: list[float], coeffs: np.ndarray | None = None
) -> float | None:
    coeffs = coefficients(prices) if coeffs is None else coeffs
    return (
        None
        if coeffs is None
        else float(prices[-1] + coeffs @ np.diff(prices)[::-1][: len(coeffs)])
    )


def residuals(prices: list[float]) -> list[float]:
    diffs = np.diff(prices)
    coeffs_by_order = [coefficients(prices, order) for order in range(6)]
    return [
        prices[0],
        *(
            float(diff - coeffs_by_order[min(5, i)] @ diffs[:i][::-1][:5])
            for i, diff in enumerate(diffs)
        ),
    ]


def staged_boosting_predictions(
    targets: list[float],
    feature: list[float | None],
    num_trees: int = 20,
    depth: int = 3,
) -> list[float]:
    """Return the last row's prediction after each boosting round, using an exhaustive split search."""
    targets = np.array(targets)
    features = [np.arange(len(targets))] + (
        [] if None in feature else [np.array(feature)]
    )
    split_masks = np.vstack(
        [values <= np.unique(values)[:, None] for values in features]
    )
    predictions = np.full(len(targets), targets.mean())
    staged_predictions = []

    def score(mask: np.ndarray, errors: np.ndarray) -> np.ndarray:
        return (mask @ errors) ** 2 / (mask.sum(axis=-1) + 1)

    def grow_tree(node: np.ndarray, errors: np.ndarray, remaining_depth: int) -> None:
        gains = (
            score(node & split_masks, errors)
            + score(node & ~split_masks, errors)
            - score(node, errors)
            if remaining_depth
            else [0]
        )
        if max(gains) > 1e-6:
            left_mask = split_masks[np.argmax(gains >= max(gains) * (1 - 1e-12))]
            grow_tree(node & left_mask, errors, remaining_depth - 1)
            grow_tree(node & ~left_mask, errors, remaining_depth - 1)
        else:
            predictions[node] += 0.1 * errors[node].sum() / (node.sum() + 1)

    for _ in range(num_trees):
        grow_tree(np.ones(len(targets), bool), targets - predictions, depth)
        staged_predictions.append(float(predictions[-1]))
    return staged_predictions


def forecasts(
    prices: list[float], drop_first: bool = False, window_size: int = 100
) -> list[dict]:
    """Compute the volatility and ensemble forecast at each price in a single series."""
    rows = []
    volatilities = rolling_volatility(prices, window_size)
    for index, price in enumerate(prices):
        window_prices = window(prices, index, window_size)
        linear_pred = (
            linear_forecast(window_prices) if len(window_prices) >= 10 else None
        )
        if linear_pred is None:
            values = (
                price,
                0.0,
                0.0,
                "warmup" if len(window_prices) < 10 else "fallback",
            )
        else:
            correction = staged_boosting_predictions(
                residuals(window_prices)[drop_first:],
                window(volatilities, index, window_size)[drop_first:],
            )[-1]
            values = linear_pred + correction, linear_pred, correction, "ok"
        columns = (
            "realized_volatility",
            "final_forecast",
            "arima_pred",
            "xgboost_resid",
            "forecast_status",
        )
        rows.append(dict(zip(columns, (volatilities[index], *values))))
    return rows


def covariance_matrix(coeffs: np.ndarray, num_obs: int) -> np.ndarray:
    """Return the covariance of ``num_obs`` consecutive values of a stationary AR process with unit noise variance."""
    order = len(coeffs)
    equations = np.eye(order + 1)
    for row in range(order + 1):
        for lag in range(1, order + 1):
            equations[row, abs(row - lag)] -= coeffs[lag - 1]
    covariances = list(np.linalg.solve(equations, np.eye(order + 1)[0]))
    while len(covariances) < num_obs:
        covariances.append(coeffs @ covariances[::-1][:order])
    return np.array(covariances)[abs(np.arange(num_obs)[:, None] - np.arange(num_obs))]


def innovations(prices: list[float], coeffs: np.ndarray) -> list[float]:
    """Return the first price, followed by each price change minus its expectation given all earlier changes."""
    diffs = np.diff(prices)
    cov = covariance_matrix(coeffs, len(diffs))
    conditional_means = [
        cov[i, :i] @ np.linalg.solve(cov[:i, :i], diffs[:i]) for i in range(len(diffs))
    ]
    return [prices[0], *(diffs - conditional_means)]


def gaussian_log_likelihood(diffs: np.ndarray, coeffs: np.ndarray) -> float | None:
    """Return the exact AR log-likelihood from the full covariance matrix, or None if the model is non-stationary."""
    if np.abs(np.roots([1, *-coeffs])).max() >= 1:
        return None
    num_obs = len(diffs)
    cov = covariance_matrix(coeffs, len(diffs))
    noise_variance = diffs @ np.linalg.solve(cov, diffs) / num_obs
    return float(
        -(
            num_obs * (math.log(2 * math.pi * noise_variance) + 1)
            + np.linalg.slogdet(cov)[1]
        )
        / 2
    )


def garch(returns: list[float], alpha: float, beta: float) -> tuple[float, float]:
    """Return the mean log-likelihood and one-step-ahead volatility from the GARCH(1,1) recursion."""
    variance = long_run_variance = statistics.fmean(r * r for r in returns)
    log_likelihood = 0.0
    for r in returns:
        log_likelihood -= (math.log(2 * math.pi * variance) + r * r / variance) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * r * r + beta * variance
        )
    return log_likelihood / len(returns), math.sqrt(variance)
