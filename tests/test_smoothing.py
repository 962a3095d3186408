"""Trends of daily series, against a dense least-squares solution; the series are made up for the test."""

import datetime as dt

import numpy as np
import pytest

from areaflow.operators.smoothing import trend
from areaflow.plans import area
from tests.conftest import data_root


def dense(values, bend, week):
    """All terms as rows of one system; then the smallest weekday effect among its solutions."""
    n = len(values)
    rows, right = [], []

    def add(level, effect, weight, value=0.0):
        rows.append(np.sqrt(weight) * np.concatenate([level, effect]))
        right.append(np.sqrt(weight) * value)

    for t in range(n):
        if not np.isnan(values[t]):
            add(np.eye(n)[t], np.eye(n)[t], 1.0, values[t])
        if 0 < t < n - 1:
            add(np.eye(n)[t - 1] - 2 * np.eye(n)[t] + np.eye(n)[t + 1], np.zeros(n), bend)
        if t >= 6:
            add(np.zeros(n), np.eye(n)[t - 6:t + 1].sum(axis=0), week)
    system = np.array(rows)
    found = np.linalg.lstsq(system, np.array(right), rcond=1e-11)[0]
    _, sizes, basis = np.linalg.svd(system)
    free = basis[int((sizes > 1e-9 * sizes.max()).sum()):].T
    if free.shape[1]:
        found = found - free @ np.linalg.lstsq(free[n:], found[n:], rcond=1e-11)[0]
    return found[:n]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 7, 8, 13, 14, 30, 75])
@pytest.mark.parametrize("kept", [1.0, 0.6, 0.1])
def test_equals_a_dense_solution(n, kept):
    chance = np.random.default_rng(n)
    values = chance.poisson(20, n) + 8.0 * (np.arange(n) % 7 == 2)
    values[1:-1][chance.uniform(size=max(n - 2, 0)) > kept] = np.nan
    found = trend(values, 100.0, 1.0)
    assert np.allclose(found, dense(values, 100.0, 1.0), atol=1e-5)
    assert np.allclose(trend(3 * values + 5, 100.0, 1.0), 3 * found + 5, atol=1e-5)


def test_weekday_effects_leave_a_straight_trend_alone():
    days = np.arange(70.0)
    assert np.allclose(trend(2 * days + np.tile([3.0, 0, 0, -1, 0, -2, 0], 10), 100.0, 1.0), 2 * days, atol=1e-6)


def test_every_calendar_day_has_a_trend(spark):
    folder = f"{data_root()}/sf0.001"
    panel = {(r.area_id, r.date): r.cases_new for r in area.area_panel(spark, folder).collect()}
    rows = {(r.area_id, r.date): r for r in area.smoothed_cases(spark, folder).collect()}
    assert {k: r.cases_new for k, r in rows.items() if r.cases_new is not None} == panel
    for one in {k[0] for k in panel}:
        days = sorted(d for a, d in rows if a == one)
        assert days == [days[0] + dt.timedelta(i) for i in range(len(days))] and {days[0], days[-1]} <= {d for a, d in panel if a == one}
