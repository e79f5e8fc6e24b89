"""Test that medians are exact and that only values near the median are ranked."""

import statistics

import numpy as np
import pytest

from tickloom.operators import medians
from tickloom.operators.joins import BROADCAST_BYTES_SETTING

GROUPS = {
    "one": [3.0],
    "far apart": [1e-300, 1e-9, 1e9, 1e300],
    "zeros": [0.0, 0.0, 0.0, 5.0],
    "half zeros": [0.0, 4.0],
    "infinite": [1.0, float("inf"), float("inf")],
    "crowd": [0.5] * 500 + [0.1, 0.501, 9.0],
    "even": np.random.default_rng(1).exponential(size=1000).tolist(),
    "odd": np.random.default_rng(2).exponential(size=1001).tolist(),
}


def compute_medians(spark, groups: dict[str, list[float]]) -> dict[str, float]:
    rows = [
        (name, seq, value)
        for name, values in groups.items()
        for seq, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "name string, seq bigint, value double")
    return dict(medians.medians(df, ["name"], "value").collect())


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_medians_are_exact(spark, configured, broadcast_bytes):
    with configured(BROADCAST_BYTES_SETTING, broadcast_bytes):
        assert compute_medians(spark, GROUPS) == {
            name: statistics.median(values) for name, values in GROUPS.items()
        }


def test_ranks_only_values_near_median(spark, monkeypatch):
    original_split_series = medians.split_series
    row_counts = []

    def split_series_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_split_series(df, *args, **kwargs)

    monkeypatch.setattr(medians, "split_series", split_series_spy)
    assert compute_medians(spark, {"even": GROUPS["even"]}) == {
        "even": statistics.median(GROUPS["even"])
    }
    assert 0 < sum(row_counts) < 100
