"""Check that change point detection finds the globally optimal segmentation into steady-load periods."""

import math
import subprocess
import sys
from itertools import pairwise

import numpy as np
import pytest
from pyspark import cloudpickle

from meterworks.models.change_points import best_bounds
from meterworks.models.level_shifts import find_steady_periods
from meterworks.queries.consumption import load_level_shifts
from tests.building import at, reading, table


def period_cost(loads: np.ndarray, start: int, end: int) -> float:
    return loads[start:end].var() * (end - start) + 2 * math.log(
        len(loads)
    ) * loads.var(ddof=1)


def brute_force_min_cost(loads: np.ndarray, min_length: int) -> float:
    """Return the minimum segmentation cost by evaluating every valid (start, end) pair."""
    min_cost = {0: 0.0}
    for end in range(min_length, len(loads) + 1):
        starts = [start for start in min_cost if end - start >= min_length]
        min_cost[end] = min(
            min_cost[start] + period_cost(loads, start, end) for start in starts
        )
    return min_cost[len(loads)]


def assert_optimal_segmentation(
    loads: np.ndarray, bounds: np.ndarray, min_length: int
) -> None:
    assert (bounds[0], bounds[-1]) == (0, len(loads))
    if len(loads) < 2 * min_length or np.ptp(loads.round(9)) == 0:
        assert len(bounds) == 2
    else:
        assert np.diff(bounds).min() >= min_length
        cost = sum(period_cost(loads, *period) for period in pairwise(bounds))
        assert cost == pytest.approx(brute_force_min_cost(loads, min_length), rel=1e-9)


@pytest.mark.parametrize("min_length", [1, 2, 5, 24])
def test_pruning_preserves_optimal_segmentation(min_length):
    rng = np.random.default_rng(min_length)
    for _ in range(20):
        levels = np.repeat(rng.normal(size=8), rng.integers(1, min_length + 9, size=8))
        loads = levels + rng.normal(scale=rng.choice([0.0, 0.2, 1.0]), size=len(levels))
        assert_optimal_segmentation(loads, best_bounds(loads, min_length), min_length)


def test_detects_level_shift_and_ignores_rounding_noise(spark):
    loads_by_meter = {1: [1.0] * 30 + [3.0] * 24, 2: [0.3] * 30 + [0.1 + 0.2] * 30}
    rows = [
        reading(
            100 * meter_id + hour,
            load,
            meter_id=meter_id,
            ts=at(hours=2 * hour, minutes=5),
        )
        for meter_id, loads in loads_by_meter.items()
        for hour, load in enumerate(loads)
    ]
    assert sorted(find_steady_periods(table(spark, "model_ready", rows)).collect()) == [
        (1, 1, at(hours=0), at(hours=58), 30, 1.0, None),
        (1, 2, at(hours=60), at(hours=106), 24, 3.0, 1.0),
        (2, 1, at(hours=0), at(hours=118), 60, pytest.approx(0.3), None),
    ]


def test_segmentation_function_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['meterworks'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(best_bounds)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
