"""The trend of a daily series, apart from weekday effects, noise and gaps."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this library

WEEK = 7


def trend(values: np.ndarray, bend: float, week: float) -> np.ndarray:
    """The trend L that, with a weekday effect W, fits daily values best; NaN marks days without one.

    Minimises the squares of value - L - W, plus ``bend`` times those of L's second differences,
    plus ``week`` times those of the sums of W over seven days.  Among equal choices the one with
    the smallest W counts.  Terms link days at most six apart, so weeks are eliminated one after
    the other and then solved backwards: the work grows with the length of the series.
    """
    n = len(values)
    blocks = -(-n // WEEK)
    wide = 2 * WEEK  # L and W of a week's days
    place = np.arange(n) // WEEK * wide + np.arange(n) % WEEK
    seen = np.flatnonzero(~np.isnan(values))
    main, side, right = np.zeros((blocks, wide, wide)), np.zeros((blocks, wide, wide)), np.zeros(blocks * wide)
    for end in range(n, blocks * WEEK):  # days after the last one
        at = end % WEEK
        main[-1, at, at] = main[-1, at + WEEK, at + WEEK] = 1.0

    def add(where: np.ndarray, factors: np.ndarray, weight: float) -> None:
        """Add one term's square to the matrix; its unknowns lie in one week or in two neighbouring ones."""
        block, at = where // wide, where % wide
        for i, a, x in zip(block, at, factors):
            same, later = block == i, block == i + 1
            main[i, a, at[same]] += weight * x * factors[same]
            side[i, a, at[later]] += weight * x * factors[later]

    for t in seen:
        where = np.array([place[t], place[t] + WEEK])
        add(where, np.ones(2), 1.0)
        right[where] += values[t]
    for t in range(n - 2):
        add(place[t:t + 3], np.array([1.0, -2.0, 1.0]), bend)
    for t in range(n - WEEK + 1):
        add(place[t:t + WEEK] + WEEK, np.ones(WEEK), week)
    # Choices that cost nothing: a straight trend, and an effect that repeats weekly and adds up to 0.
    days = np.arange(n)
    if n >= WEEK:
        free_trend = np.column_stack([np.ones(n), days / n, np.zeros((n, WEEK - 1))])
        free_week = np.column_stack([np.zeros((n, 2)), (days[:, None] % WEEK == np.arange(WEEK - 1)) * 1.0 - (days[:, None] % WEEK == WEEK - 1)])
    else:
        straight = np.column_stack([np.ones(n), days / n]) if n > 2 else np.eye(n)
        free_trend = np.column_stack([straight, np.zeros((n, n))])
        free_week = np.column_stack([np.zeros((n, straight.shape[1])), np.eye(n)])
    _, sizes, mix = np.linalg.svd((free_trend + free_week)[seen])
    open_ = mix[int((sizes > 1e-9 * sizes.max()).sum()):].T
    free_trend, free_week = free_trend @ open_, free_week @ open_
    left = np.concatenate([free_trend, free_week])
    for _ in range(open_.shape[1]):  # hold one unknown at 0 for each open choice, and settle these below
        norms = (left**2).sum(axis=1)
        held = int(norms.argmax())
        at = place[held % n] + (WEEK if held >= n else 0)
        main[at // wide, at % wide, at % wide] += 1.0
        left = left - np.outer(left @ left[held], left[held]) / norms[held]
    right = right.reshape(blocks, wide)
    for i in range(1, blocks):
        factor = np.linalg.solve(main[i - 1], side[i - 1]).T
        main[i] -= factor @ side[i - 1]
        right[i] -= factor @ right[i - 1]
    found = np.zeros((blocks, wide))
    for i in range(blocks - 1, -1, -1):
        found[i] = np.linalg.solve(main[i], right[i] - (side[i] @ found[i + 1] if i + 1 < blocks else 0.0))
    level, effect = found.ravel()[place], found.ravel()[place + WEEK]
    if open_.shape[1]:
        level = level - free_trend @ np.linalg.lstsq(free_week, effect, rcond=None)[0]
    return level
