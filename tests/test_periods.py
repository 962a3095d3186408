"""Periods of steady level, against all ways to cut a short series."""

import datetime as dt
from itertools import combinations

import numpy as np

from areaflow.operators.segments import steady_periods
from areaflow.plans import mobility


def cost(values, cuts, penalty):
    edges = [0, *cuts, len(values)]
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * len(cuts)


def test_equals_exhaustive_search():
    chance = np.random.default_rng(1)
    for n in (0, 1, 5, 6, 11, 13):
        for _ in range(8):
            values = chance.normal(size=n).round(1) + 2 * (np.arange(n) > n // 2)
            found = steady_periods(values, 3, 0.5)
            cuts = [c for k in range(n) for c in combinations(range(1, n), k) if all(b - a >= 3 for a, b in zip([0, *c], [*c, n]))] or [()]
            if n:
                best = min(cost(values, c, 0.5) for c in cuts)
                assert abs(cost(values, [a for a, _ in found[1:]], 0.5) - best) < 1e-9
                assert found[0][0] == 0 and found[-1][1] == n and all(a[1] == b[0] for a, b in zip(found, found[1:]))
            else:
                assert found == []
    assert steady_periods(np.zeros(40), 3, 0.0) == [(0, 40)]  # ties go to fewer cuts


def test_travel_that_halves_for_good(spark, table_dir):
    first = dt.date(2020, 3, 2)
    table_dir("areas", [(1, "Alba", 1, "R"), (2, "Bera", 1, "R"), (3, "Cora", 1, "R")])
    folder = table_dir("trips", [(first + dt.timedelta(i), "Alba", "Bera", 1, 2, 100.0 if i < 28 else 50.0) for i in range(56)]
                       + [(first + dt.timedelta(i), "Cora", "Cora", 3, 3, 7.0) for i in range(20)])
    rows = sorted(tuple(r) for r in mobility.mobility_regimes(spark, folder).where("area_id <> 2").collect())
    assert [r[:3] for r in rows] == [(1, first, first + dt.timedelta(27)), (1, first + dt.timedelta(28), first + dt.timedelta(55)), (3, first, first + dt.timedelta(19))]
    assert rows[0][4] is None and abs(rows[1][4] + 50) < 1e-9 and rows[2][3] == 1
