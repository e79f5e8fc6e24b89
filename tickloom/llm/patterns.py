"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

A *pattern* is a combination of piece lengths packed into one sequence. Planning uses only the histogram, so its
cost depends on the sequence capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

from tickloom.llm.hashing import mix64

_MAX_PATTERNS = 500_000
_STEPS_PER_PASS = 100
_MIN_PROGRESS = 1e-4


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times. Each (length, count) in ``runs`` is ``count`` pieces of that length."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns with exactly one slot per piece. ``histogram[n]`` counts the pieces of length ``n``.

    The histogram's last index is the capacity, and ``histogram[0]`` must be 0.
    """
    candidates = exact_patterns(histogram)
    fitted, residual = round_repeats(
        candidates, fit_repeats(candidates, histogram), histogram
    )
    return fitted + best_fit(residual)


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate combinations of up to three observed lengths that exactly fill a sequence, as zero-padded columns.

    Above a capacity of about 2,400, triples are subsampled at a fixed stride to bound their number.
    """
    capacity = len(histogram) - 1
    stride = capacity**2 // 12 // _MAX_PATTERNS + 1
    usable = histogram > 0
    usable[0] = True
    blocks = []
    for shortest in np.flatnonzero(usable[: capacity // 3 + 1]):
        middle = np.arange(
            shortest, (capacity - shortest) // 2 + 1, stride if shortest else 1
        )
        block = np.stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
        blocks.append(block[:, usable[block].all(axis=0)])
    return np.ascontiguousarray(np.concatenate(blocks, axis=1))


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each pattern's repeat count to the histogram by non-negative least squares.

    An active-set method keeps the solution sparse, which limits rounding loss. For every length, each pass
    activates the pattern that reduces the error fastest, then refits the active set. Iteration stops when
    the improvement falls within the convergence tolerance.
    """
    repeats = np.zeros(patterns.shape[1])
    tie_break = 1 + mix64(np.arange(len(repeats))) / 2.0**84
    residual = _histogram_residual(patterns, repeats, histogram)
    while True:
        gains = residual[patterns].sum(axis=0) * tie_break
        best_gains = np.zeros(len(histogram))
        for lengths in patterns:
            np.maximum.at(best_gains, lengths, gains)
        active = np.flatnonzero(
            (repeats > 0) | (gains > 0) & (gains == best_gains[patterns]).any(axis=0)
        )
        active_patterns = patterns.take(active, axis=1)
        repeats[active] = _projected_gradient_descent(
            active_patterns, repeats[active], histogram
        )
        prev_error = residual @ residual
        residual = _histogram_residual(active_patterns, repeats[active], histogram)
        if prev_error - residual @ residual <= _MIN_PROGRESS * max(prev_error, 1):
            return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], np.ndarray]:
    """Round repeat counts without exceeding the available pieces. Return the patterns and the residual histogram."""
    residual, rounded = histogram.copy(), []
    for index in sorted(
        np.flatnonzero(repeats > 0.5),
        key=lambda index: (-patterns[0, index], -repeats[index]),
    ):
        runs = Counter(length for length in patterns[:, index].tolist() if length)
        if num_repeats := min(
            round(repeats[index]),
            *(int(residual[length]) // count for length, count in runs.items()),
        ):
            rounded.append(PackingPattern(tuple(runs.items()), num_repeats))
            for length, count in runs.items():
                residual[length] -= num_repeats * count
    return rounded, residual


def best_fit(histogram: np.ndarray) -> list[PackingPattern]:
    """Run best-fit-decreasing bin packing, updating sequences with identical contents as one batch."""
    capacity = len(histogram) - 1
    bins = [
        (capacity, PackingPattern((), int(histogram.sum())))
    ]  # start with one empty sequence per piece
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, (runs, repeats) = bins.pop(bisect_left(bins, (length,)))
            count = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // count)
            insort(
                bins,
                (
                    free_space - count * length,
                    PackingPattern((*runs, (length, count)), num_filled),
                ),
            )
            if num_filled < repeats:
                insort(bins, (free_space, PackingPattern(runs, repeats - num_filled)))
            remaining -= num_filled * count
    return [pattern for _, pattern in bins if pattern.runs]


def _histogram_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the piece count minus the allocated slots for each length. Negative values mean surplus slots."""
    residual = histogram - np.bincount(
        patterns.ravel(), np.tile(repeats, len(patterns)), len(histogram)
    ).astype(float)
    residual[0] = 0
    return residual


def _projected_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent. A pattern's step size shrinks as more patterns share its lengths."""
    length_counts = np.bincount(patterns[patterns > 0], minlength=len(histogram))
    step_sizes = 1 / length_counts[patterns].sum(axis=0)
    lookahead = repeats
    for iteration in range(_STEPS_PER_PASS):
        updated = np.maximum(
            lookahead
            + step_sizes
            * _histogram_residual(patterns, lookahead, histogram)[patterns].sum(axis=0),
            0,
        )
        lookahead = updated + iteration / (iteration + 3) * (updated - repeats)
        repeats = updated
    return repeats
