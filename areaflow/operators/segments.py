"""Cutting series into periods of steady level."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this library


def steady_periods(values: np.ndarray, shortest: int, penalty: float) -> list[tuple[int, int]]:
    """Consecutive periods (first, past the last) with the least squared distance from their means.

    Each cut costs ``penalty``; a period has at least ``shortest`` values, unless all together are
    fewer than two periods need.  The optimum is exact: the best cuts before each position build
    on those before earlier ones.  Ties go to fewer cuts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [(0, n)] if n else []
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    cost, cuts, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(shortest, n + 1):
        starts = np.array([0, *range(shortest, end - shortest + 1)])
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = within + np.where(starts > 0, cost[starts] + penalty, 0.0)
        steps = np.where(starts > 0, cuts[starts] + 1, 0)
        near = np.flatnonzero(total <= total.min() + 1e-12 * max(1.0, abs(total.min())))
        best = near[steps[near].argmin()]
        cost[end], cuts[end], begin[end] = total[best], steps[best], starts[best]
    periods, end = [], n
    while end:
        periods.append((int(begin[end]), end))
        end = int(begin[end])
    return periods[::-1]
