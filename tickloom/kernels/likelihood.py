"""Exact Gaussian maximum likelihood estimation of a stationary, zero-mean AR model for each window.

With the polynomial b = (1, -ar1, ..., -arp), the model's sum of squares is b'Db for a small matrix D of
lagged products (Box and Jenkins, 1970). This is quadratic in each partial autocorrelation, so the optimizer
uses coordinate ascent. It starts from the Yule-Walker fit, never decreases the likelihood, preserves
stationarity, and stops when a sweep's improvement is within tolerance. The rare window that does not converge
lies on a curved ridge. Newton steps then run until they reach the maximum or, if there is none, the limit of
numerical precision. Within this module, the last axis of every array indexes the windows.
"""

from itertools import product

import numpy as np

from tickloom.kernels.autoregression import LinearFit, predict_next_difference

_BISECTION_STEPS = 24
_SWEEPS_PER_LINE_SEARCH = 4
_LINE_SEARCH_STEPS = 2.0 ** np.arange(12)
_SWEEPS_BEFORE_NEWTON = 64
_DAMPING_FACTORS = 4.0 ** np.arange(-10, 12)
_CONVERGENCE_TOLERANCE = 1e-7
_MIN_NOISE_SHARE = (
    1e-7  # A periodic window has no maximum; stop before the sums lose precision
)
_PROBE_STEP = 0.001
_PROBE_TOLERANCE = 0.0005


def maximize(
    fit: LinearFit, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's maximum likelihood coefficients, log-likelihood and convergence flag.

    A window has converged if no small step in a single coefficient improves the likelihood. Flat and failed
    windows keep their coefficients, get a NaN log-likelihood and are marked as not converged.
    """
    counts = sizes - 1
    products = _lagged_products(fit, counts) / fit.sums[:, 0]
    partials = np.array([coefficients[:, -1] for coefficients in fit.coefficients[1:]])
    best_score = np.where(
        np.isnan(fit.forecast),
        np.nan,
        _score_polynomial(_partials_to_polynomial(partials), products, counts),
    )
    active = np.flatnonzero(np.isfinite(best_score))
    sweeps = 0
    while len(active):
        start, prev_score, *window_stats = (
            array.take(active, axis=-1)
            for array in (partials, best_score, products, counts)
        )
        end, score = _coordinate_sweep(start, prev_score, *window_stats)
        sweeps += 1
        if sweeps % _SWEEPS_PER_LINE_SEARCH == 0:
            end, score = _line_search(start, end, score, *window_stats)
        above_noise_floor = True
        if sweeps > _SWEEPS_BEFORE_NEWTON:
            end, score = _newton_step(end, score, *window_stats)
            above_noise_floor = (
                _noise_ratio(end, window_stats[0]) > 2 * _MIN_NOISE_SHARE
            )
        partials[:, active], best_score[active] = end, score
        active = active[
            (score - prev_score > _CONVERGENCE_TOLERANCE) & above_noise_floor
        ]

    polynomial = _partials_to_polynomial(partials)
    converged = np.isfinite(best_score)
    for step, sign in product(
        np.eye(len(polynomial))[1:, :, None] * _PROBE_STEP, (1, -1)
    ):
        converged &= ~(
            _score_polynomial(polynomial + sign * step, products, counts)
            > best_score + _PROBE_TOLERANCE
        )
    constant = counts / 2 * (np.log(2 * np.pi / counts) + np.log(fit.sums[:, 0]) + 1)
    return 0 - polynomial[1:].T, best_score - constant, converged


def refit(
    prices: np.ndarray, sizes: np.ndarray, initial_fit: LinearFit
) -> tuple[LinearFit, np.ndarray, np.ndarray]:
    """Refit with ``maximize`` and return the updated fit, its log-likelihood and the convergence flag.

    The lower-order coefficients are the same model's best predictors from fewer differences.
    """
    coefficients, log_likelihood, converged = maximize(initial_fit, sizes)
    coefficients[np.isnan(initial_fit.forecast)] = np.nan
    partials = _polynomial_to_partials(
        np.vstack([np.ones(len(sizes)), -coefficients.T])
    )
    lower_orders = [
        -_partials_to_polynomial(partials[:order])[1:].T
        for order in range(len(partials))
    ]
    forecast = prices[:, -1] + predict_next_difference(
        initial_fit.differences, coefficients
    )
    return (
        initial_fit._replace(
            coefficients=[*lower_orders, coefficients], forecast=forecast
        ),
        log_likelihood,
        converged,
    )


def _lagged_products(fit: LinearFit, counts: np.ndarray) -> np.ndarray:
    """Compute D, where D[i, j] sums the products at lag |i - j|, excluding the first and last min(i, j)."""
    order = fit.sums.shape[1] - 1
    start_indices = fit.differences.shape[1] - counts
    head = np.take_along_axis(
        fit.differences, start_indices[:, None] + np.arange(order), axis=1
    ).T
    tail = fit.differences[:, : -order - 1 : -1].T
    products = np.empty((order + 1, order + 1, len(counts)))
    products[0, :] = products[:, 0] = fit.sums.T
    for i in range(order):
        products[i + 1, 1:] = products[i, :-1] - head[i] * head - tail[i] * tail
    return products


def _partials_to_polynomial(partials: np.ndarray) -> np.ndarray:
    polynomial = np.zeros((len(partials) + 1, partials.shape[1]))
    polynomial[0] = 1
    for lag, partial in enumerate(partials, 1):
        polynomial[1 : lag + 1] -= partial * polynomial[lag - 1 :: -1]
    return polynomial


def _polynomial_to_partials(polynomial: np.ndarray) -> np.ndarray:
    partials = -polynomial[1:]
    for order in range(len(partials) - 1, 0, -1):
        lower, last = partials[:order], partials[order]
        partials[:order] = (lower + last * lower[::-1]) / (1 - last**2)
    return partials


def _bilinear_form(
    left: np.ndarray, products: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.einsum("iw,iw->w", left, np.einsum("ijw,jw->iw", products, right))


def _score_polynomial(
    polynomial: np.ndarray, products: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return _score(
        _polynomial_to_partials(polynomial),
        _bilinear_form(polynomial, products, polynomial),
        counts,
    )


def _score(
    partials: np.ndarray,
    sum_squares: np.ndarray,
    counts: np.ndarray,
    noise_floor: float = 0.0,
) -> np.ndarray:
    """Return the log-likelihood at the optimal noise variance, up to a constant, or NaN if non-stationary."""
    variance_ratios = 1 - partials**2
    score = (
        sum(lag * np.log(ratio) for lag, ratio in enumerate(variance_ratios, 1))
        - counts * np.log(sum_squares)
    ) / 2
    return np.where(
        np.minimum(sum_squares, variance_ratios.prod(axis=0)) > noise_floor,
        score,
        np.nan,
    )


def _noise_ratio(partials: np.ndarray, products: np.ndarray) -> np.ndarray:
    polynomial = _partials_to_polynomial(partials)
    return np.minimum(
        _bilinear_form(polynomial, products, polynomial), (1 - partials**2).prod(axis=0)
    )


def _gradient_and_hessian(
    partials: np.ndarray, products: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the score's gradient and Hessian with respect to ``arctanh(partials)``."""
    order = len(partials)
    variance_ratios = 1 - partials**2
    # [:, 0, 0] is the polynomial, [:, i, 0] its derivative w.r.t. partial i, and [:, i, j] the mixed derivative.
    terms = np.zeros((order + 1, order + 1, order + 1, len(n)))
    terms[0, 0, 0] = 1
    for lag, partial in enumerate(partials, 1):
        reversed_terms = terms[lag::-1].copy()
        terms[: lag + 1] -= partial * reversed_terms
        terms[: lag + 1, lag] = terms[: lag + 1, :, lag] = (
            -variance_ratios[lag - 1] * reversed_terms[:, 0]
        )
    forms = np.einsum("aijw,abw,bw->ijw", terms, products, terms[:, 0, 0])
    cross_terms = np.einsum(
        "aiw,abw,bjw->ijw", terms[:, 0, 1:], products, terms[:, 0, 1:]
    )
    slopes = forms[0, 1:] / forms[0, 0]
    lags = np.arange(1, order + 1)[:, None]
    hessian = n * (
        2 * slopes[:, None] * slopes - (forms[1:, 1:] + cross_terms) / forms[0, 0]
    )
    hessian[np.diag_indices(order)] += (
        2 * n * partials * slopes - lags * variance_ratios
    )
    return -lags * partials - n * slopes, hessian


def _newton_step(
    partials: np.ndarray, best_score: np.ndarray, products: np.ndarray, n: np.ndarray
):
    """Update all partials jointly with the best of several damped Newton steps, if it improves the score."""
    gradient, hessian = _gradient_and_hessian(partials, products, n)
    eigenvalues, eigenvectors = np.linalg.eigh(hessian.T)
    rotated_gradient = np.einsum("wia,iw->wa", eigenvectors, gradient)
    origin = np.arctanh(partials)
    for damping in _DAMPING_FACTORS:
        trial = np.tanh(
            origin
            + np.einsum(
                "wia,wa->iw",
                eigenvectors,
                rotated_gradient / (np.abs(eigenvalues) + damping),
            )
        )
        polynomial = _partials_to_polynomial(trial)
        score = _score(
            trial, _bilinear_form(polynomial, products, polynomial), n, _MIN_NOISE_SHARE
        )
        partials = np.where(score > best_score, trial, partials)
        best_score = np.fmax(score, best_score)
    return partials, best_score


def _line_search(
    start: np.ndarray,
    end: np.ndarray,
    best_score: np.ndarray,
    products: np.ndarray,
    n: np.ndarray,
):
    """Search along the last sweep's direction, since coordinate ascent alone converges slowly on a narrow ridge."""
    partials = end
    for step_size in _LINE_SEARCH_STEPS:
        trial = np.clip(end + step_size * (end - start), -1, 1)
        polynomial = _partials_to_polynomial(trial)
        score = _score(
            trial, _bilinear_form(polynomial, products, polynomial), n, _MIN_NOISE_SHARE
        )
        partials = np.where(score > best_score, trial, partials)
        best_score = np.fmax(score, best_score)
    return partials, best_score


def _coordinate_sweep(
    partials: np.ndarray, best_score: np.ndarray, products: np.ndarray, n: np.ndarray
):
    partials = partials.copy()
    variance_ratios = 1 - partials**2
    log_terms = np.arange(1, len(partials) + 1)[:, None] * np.log(variance_ratios)
    for lag, partial in enumerate(partials, 1):
        previous = (
            partial.copy(),
            variance_ratios[lag - 1].copy(),
            log_terms[lag - 1].copy(),
        )
        partial[:] = 0
        base = _partials_to_polynomial(partials)
        partial[:] = 1
        slope = _partials_to_polynomial(partials) - base
        weighted_slope = np.einsum("ijw,jw->iw", products, slope)
        a = _bilinear_form(base, products, base)
        b = np.einsum("iw,iw->w", base, weighted_slope)
        c = np.einsum("iw,iw->w", slope, weighted_slope)
        # The sum of squares is a + 2bx + cx^2. The score's derivative then has the sign of this cubic,
        # which is positive at -1 and negative at 1.
        partial[:] = x = _middle_root(
            (n - lag) * c, (n - 2 * lag) * b, -n * c - lag * a, -n * b
        )
        variance_ratios[lag - 1], sum_squares = 1 - x**2, a + (2 * b + c * x) * x
        log_terms[lag - 1] = lag * np.log(variance_ratios[lag - 1])
        score = (
            sum(log_terms) - n * np.log(sum_squares)
        ) / 2  # Same as _score, with one term updated
        improved = (score > best_score) & (
            np.minimum(sum_squares, variance_ratios.prod(axis=0)) > _MIN_NOISE_SHARE
        )
        for values, old in zip((partials, variance_ratios, log_terms), previous):
            np.copyto(values[lag - 1], old, where=~improved)
        best_score = np.where(improved, score, best_score)
    return partials, best_score


def _middle_root(
    cubic: np.ndarray, quadratic: np.ndarray, linear: np.ndarray, constant: np.ndarray
) -> np.ndarray:
    """Compute the result of ``_bisect`` with Viete's formula, falling back to bisection if the sign check fails."""
    coefficients = (cubic, quadratic, linear, constant)
    step = 0.5**_BISECTION_STEPS
    shift = quadratic / (3 * cubic)
    slope = linear / cubic
    radius = np.sqrt(shift**2 - slope / 3)
    sine = ((2 * shift**2 - slope) * shift + constant / cubic) / (
        2 * radius * radius**2
    )
    root = 2 * radius * np.sin(np.arcsin(sine) / 3) - shift
    x = (2 * np.floor(root * (0.5 / step)) + 1) * step
    is_bracketed = (
        (np.abs(x) < 1)
        & (_evaluate_cubic(x - step, *coefficients) > 0)
        & (_evaluate_cubic(x + step, *coefficients) < 0)
    )
    if len(unresolved := np.flatnonzero(~is_bracketed)):
        x[unresolved] = _bisect(
            *(coefficient[unresolved] for coefficient in coefficients)
        )
    return x


def _bisect(*coefficients: np.ndarray) -> np.ndarray:
    x = np.zeros(len(coefficients[0]))
    for iteration in range(1, _BISECTION_STEPS + 1):
        x += np.copysign(0.5**iteration, _evaluate_cubic(x, *coefficients))
    return x


def _evaluate_cubic(
    x: np.ndarray,
    cubic: np.ndarray,
    quadratic: np.ndarray,
    linear: np.ndarray,
    constant: np.ndarray,
):
    return ((cubic * x + quadratic) * x + linear) * x + constant
