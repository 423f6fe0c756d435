"""Change point detection: optimally segment a load series into periods of constant mean."""

import math

import numpy as np

# Loads that agree to this many decimal places differ only by rounding error.
_LOAD_DECIMALS = 9


def best_bounds(loads: np.ndarray, min_length: int) -> np.ndarray:
    """Return the start indices of the optimal segments, followed by the length of the series.

    Uses exact dynamic programming with PELT pruning (Killick, Fearnhead and Eckley, 2012).
    Endpoints less than ``min_length`` apart cannot depend on each other and are solved as a batch.
    """
    n = len(loads)
    if n < 2 * min_length or not np.ptp(loads.round(_LOAD_DECIMALS)) > 0:
        return np.array([0, n])

    # After scaling to unit variance, a segment's cost is sum(x**2) - sum(x)**2 / length. The first
    # term has the same total in every segmentation, so it is omitted.
    scaled = loads / np.abs(loads).max()
    prefix_sums = np.append(
        0.0, np.cumsum((scaled - scaled.mean()) / scaled.std(ddof=1))
    )
    penalty = 2 * math.log(n)
    min_cost = np.zeros(n + 1)
    last_start = np.zeros(n + 1, dtype=int)
    starts = np.array([0])
    for first_end in range(min_length, n + 1, min_length):
        ends = np.arange(first_end, min(first_end + min_length, n + 1))
        lengths = ends[:, None] - starts
        costs = (
            min_cost[starts]
            - (prefix_sums[ends, None] - prefix_sums[starts]) ** 2 / lengths
        )
        feasible_costs = np.where(lengths >= min_length, costs, np.inf)
        min_cost[ends] = feasible_costs.min(axis=1) + penalty
        last_start[ends] = starts[feasible_costs.argmin(axis=1)]
        # Any later segment may start at ``first_end``, so starts dominated there can be pruned.
        starts = np.append(starts[costs[0] <= min_cost[first_end]], ends)

    bounds = [n]
    while bounds[-1]:
        bounds.append(last_start[bounds[-1]])
    return np.array(bounds[::-1])
