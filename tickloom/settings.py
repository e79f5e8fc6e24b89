"""Default model and mart settings used by the operators."""

from dataclasses import dataclass

MART_SYMBOL = "BINANCE:BTCUSDT"

HISTORY_LENGTH = 100  # prices per rolling window, including the current tick
VOLATILITY_DECIMALS = 6


@dataclass(frozen=True)
class ForecastModel:
    """Settings for ARIMA(``ar_order``,1,0) plus boosted trees on its residuals, both refitted at every tick."""

    history: int = HISTORY_LENGTH
    min_history: int = 10  # shorter windows count as warm-up and are not modelled
    ar_order: int = 5
    trees: int = 20
    tree_depth: int = 3
    drop_first_residual: bool = (
        False  # the first residual is a full price level and biases the forecast upward
    )
    by_likelihood: bool = (
        False  # fit the linear component by maximum likelihood instead of in closed form
    )

    def __post_init__(self):
        if not 3 <= self.ar_order + 2 <= self.min_history <= self.history:
            raise ValueError(
                "Need ar_order >= 1 and ar_order + 2 <= min_history <= history."
            )
        if self.trees < 1 or self.tree_depth < 1:
            raise ValueError("Need at least one tree, of depth 1 or more.")

    @property
    def reach(self) -> int:
        """The forecast's total lookback in ticks, including the window needed for its oldest volatility."""
        return 2 * (self.history - 1)


DEFAULT_MODEL = ForecastModel()
