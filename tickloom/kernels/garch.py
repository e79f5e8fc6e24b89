"""GARCH(1,1) log-likelihood for a segment of returns, maximized by pattern search.

Squared returns and variances are normalized by the long-run variance. Alpha and beta are in thousandths.
"""

from itertools import product
from typing import NamedTuple

import numpy as np

UNIT = 0.001
MAX_PERSISTENCE = 999  # Upper bound on alpha + beta

_ALPHAS = (10, 30, 60, *range(0, 1000, 100))
_BETAS = (850, 930, 960, 980, *range(0, 1000, 100))
_NEXT_STEP = {100: 25, 25: 6, 6: 1, 1: 0}
_MIN_GAIN = 1e-7
_CHUNK_SIZE = 64


class Search(NamedTuple):
    """Pattern search state: the best (alpha, beta) so far and the next step size (100 initially, 0 once converged)."""

    alpha: int = 0
    beta: int = 0
    step: int = 100
    mean_score: float = -np.inf
    next_variance: float = 1.0

    def candidates(self) -> np.ndarray:
        """Return sorted (alpha, beta) pairs: first a grid over the feasible region, then one around the best pair."""
        offsets = self.step * np.arange(-2, 3)
        alphas, betas = (
            (_ALPHAS, _BETAS)
            if self.step == 100
            else (self.alpha + offsets, self.beta + offsets)
        )
        alpha, beta = np.clip(list(product(alphas, betas)), 0, MAX_PERSISTENCE).T
        return np.unique(
            np.column_stack([alpha, np.minimum(beta, MAX_PERSISTENCE - alpha)]), axis=0
        )

    def advance(self, mean_scores: np.ndarray, next_variances: np.ndarray) -> "Search":
        """Move to the best candidate if it improves the score.

        The step size shrinks unless the improvement is on the local grid's boundary or was found at step size 1.
        """
        best_index = mean_scores.argmax()
        if not mean_scores[best_index] > self.mean_score + _MIN_GAIN:
            return self._replace(step=_NEXT_STEP[self.step])
        alpha, beta = map(int, self.candidates()[best_index])
        on_boundary = (
            self.step < 100
            and max(abs(alpha - self.alpha), abs(beta - self.beta)) >= 2 * self.step
        )
        step = self.step if on_boundary or self.step == 1 else _NEXT_STEP[self.step]
        return Search(
            alpha,
            beta,
            step,
            float(mean_scores[best_index]),
            float(next_variances[best_index]),
        )


def evaluate_candidates(
    candidates: np.ndarray,
    squares: np.ndarray,
    initial_excesses: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's log-likelihood (excluding constants) and one-step-ahead variance.

    The variance is 1 + alpha * excess, where excess is the sum of past (squared return - 1) terms, exponentially
    decayed by beta. ``initial_excesses`` holds the excess carried over from earlier returns, indexed by beta.
    The sum is computed by recursive doubling (a prefix scan) to avoid looping over returns.
    """
    scores, next_variances = np.empty((2, len(candidates)))
    for beta in np.unique(candidates[:, 1]):
        excess = np.append(
            0.0 if initial_excesses is None else initial_excesses[beta], squares - 1
        )
        lag = 1
        decay = beta * UNIT
        while lag < len(excess) and decay:
            excess[lag:] += decay * excess[:-lag]
            lag, decay = 2 * lag, decay * decay
        beta_mask = candidates[:, 1] == beta
        variances = 1 + np.outer(candidates[beta_mask, 0] * UNIT, excess)
        scores[beta_mask] = (
            -(np.log(variances[:, :-1]) + squares / variances[:, :-1]).sum(axis=1) / 2
        )
        next_variances[beta_mask] = variances[:, -1]
    return scores, next_variances


def final_excesses(squares: np.ndarray) -> np.ndarray:
    """Compute the final excess for every beta from these returns alone, applying Horner's rule in chunks."""
    decays = np.arange(MAX_PERSISTENCE + 1) * UNIT
    chunks = np.pad(squares - 1, (-len(squares) % _CHUNK_SIZE, 0)).reshape(
        -1, _CHUNK_SIZE
    )
    excesses = np.zeros(len(decays))
    for chunk_excesses in chunks @ decays ** np.arange(_CHUNK_SIZE)[::-1, None]:
        excesses = excesses * decays**_CHUNK_SIZE + chunk_excesses
    return excesses


def fit(squares: np.ndarray) -> Search:
    """Run the pattern search to convergence on a series small enough for a single task."""
    search = Search()
    while search.step:
        scores, next_variances = evaluate_candidates(search.candidates(), squares)
        search = search.advance(scores / len(squares), next_variances)
    return search
