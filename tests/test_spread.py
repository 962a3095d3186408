"""Outbreak-spread and map jobs against brute force over the smallest tables."""

import datetime
import json
import math
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from areaflow.plans import inputs, locality, maps, spread
from areaflow.plans.incremental import panel_changes
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf():
    return data_root() + "/sf0.001"


@pytest.fixture(scope="module")
def panel(spark, sf):
    return inputs.panel_with_population(spark, sf).toPandas()


@pytest.fixture(scope="module")
def trips(sf):
    return pd.read_parquet(f"{sf}/trips.parquet")


def test_arrival_distance_is_the_shortest_path(spark, sf, trips):
    flows = trips[(trips.origin_id != trips.destination_id) & (trips.flux > 0)].groupby(["origin_id", "destination_id"]).flux.sum()
    length = 1 - np.log(flows / flows.groupby("origin_id").transform("sum"))
    nodes = set(trips.origin_id) | set(trips.destination_id)
    distance = {n: 0.0 if n == 1 else math.inf for n in nodes}
    for _ in nodes:
        for (a, b), x in length.items():
            distance[b] = min(distance[b], distance[a] + x)
    rows = spread.arrival_distance(spark, sf).collect()
    assert {r.area_id for r in rows} == nodes
    for r in rows:
        assert math.isclose(math.inf if r.distance is None else r.distance, distance[r.area_id], rel_tol=1e-9)
        if r.previous_id is not None:
            assert math.isclose(distance[r.previous_id] + length[r.previous_id, r.area_id], r.distance, rel_tol=1e-9)
    assert all(r.distance is None for r in spread.arrival_distance(spark, sf, source=-5).collect())


def test_reproduction_counts_local_and_imported_cases(spark, sf, panel, trips):
    cases = {(r.area_id, r.date): max(r.cases_new, 0) for r in panel.itertuples()}
    population = dict(zip(panel.area_id, panel.population))
    imported = {}
    for r in trips[(trips.origin_id != trips.destination_id) & (trips.flux > 0)].itertuples():
        if population.get(r.origin_id, 0) > 0:
            key = (r.destination_id, r.trip_date)
            imported[key] = imported.get(key, 0) + r.flux * cases.get((r.origin_id, r.trip_date), 0) / population[r.origin_id]
    first = panel.groupby("area_id").date.min()
    rows = spread.reproduction_with_imports(spark, sf).collect()
    assert len(rows) == sum((r.date - first[r.area_id]).days >= 10 for r in panel.itertuples())
    for r in rows[::7]:
        back = [(r.area_id, r.date - datetime.timedelta(d)) for d in range(11)]
        local, arrived = sum(cases.get(k, 0) for k in back[4:]), sum(imported.get(k, 0) for k in back[4:])
        assert (r.cases_7, r.local_7) == (sum(cases.get(k, 0) for k in back[:7]), local)
        assert math.isclose(r.imported_7, arrived, abs_tol=1e-9)
        assert r.r is None if local + arrived == 0 else math.isclose(r.r, r.cases_7 / (local + arrived), rel_tol=1e-9)


def test_projection_follows_the_daily_rule(spark, sf, panel, trips):
    last = panel.date.max()
    infected, susceptible, population = {}, {}, {}
    for area, rows in panel.groupby("area_id"):
        n, recent = rows.population.iloc[0], rows[rows.date > last - datetime.timedelta(14)].cases_new.sum()
        population[area], infected[area] = n, max(recent, 0)
        susceptible[area] = max(n - max(infected[area], rows.sort_values("date").cases_acc.iloc[-1]), 0)
    near = trips[(trips.trip_date > last - datetime.timedelta(28)) & (trips.trip_date <= last) & (trips.flux > 0) & (trips.origin_id != trips.destination_id)]
    flows = near.groupby(["origin_id", "destination_id"]).flux.sum() / 28
    found = {(r.area_id, r.date): r for r in spread.spread_projection(spark, sf, days=3).collect()}
    assert len(found) == 3 * len(population)
    for day in range(1, 4):
        arrivals = dict.fromkeys(population, 0.0)
        for (a, b), flux in flows.items():
            if a in population and b in population:
                arrivals[b] += flux * infected[a] / population[a]
        for area, n in population.items():
            new = min(0.15 * susceptible[area] * (infected[area] + arrivals[area]) / n, susceptible[area])
            infected[area] += new - 0.1 * infected[area]
            susceptible[area] -= new
            row = found[area, last + datetime.timedelta(day)]
            assert np.allclose([row.new_infections, row.infected, row.susceptible], [new, infected[area], susceptible[area]], rtol=1e-9)


def test_lead_lag_finds_the_best_correlation(spark, sf, panel):
    wide = panel.assign(date=pd.to_datetime(panel.date)).pivot(index="date", columns="area_id", values="incidence_14").astype(float).asfreq("D")
    rows = spread.epidemic_lead_lag(spark, sf).collect()
    assert rows
    for r in rows[::6]:
        scores = [wide[r.destination_id].corr(wide[r.origin_id].shift(lag), min_periods=60) for lag in range(29)]
        assert math.isclose(r.correlation, np.nanmax(scores), abs_tol=1e-9)
        assert math.isclose(scores[r.lag_days], r.correlation, abs_tol=2e-9)


def test_hotspots_match_all_pairs(spark, sf):
    centres = {r.locality_code: (r.lon, r.lat) for r in maps.locality_centres(spark.read.parquet(f"{sf}/locality_shapes.parquet")).collect()}
    rates = [r for r in locality.latest_locality_incidence(spark, sf).collect() if r.locality_code in centres]

    def km(a, b):
        (x, y), (u, v) = [map(math.radians, centres[r.locality_code]) for r in (a, b)]
        return 6371 * math.acos(min(1, math.sin(y) * math.sin(v) + math.cos(y) * math.cos(v) * math.cos(x - u)))

    found = {r.locality_code: r for r in maps.locality_hotspots(spark, sf).collect()}
    assert len(found) == len(rates)
    for a in rates:
        near = [b for b in rates if a is b or km(a, b) <= 20]
        r = found[a.locality_code]
        assert (r.neighbours, r.nearby_cases, r.nearby_population) == (len(near), sum(b.cases for b in near), sum(b.population for b in near))


def test_map_files_are_valid_and_keep_every_feature(spark, sf, tmp_path):
    found = {r.feature_id: r for r in maps.geojson_map_files(spark, sf, str(tmp_path / "map")).collect()}
    shapes = spark.read.parquet(f"{sf}/locality_shapes.parquet").collect()
    assert len(found) == len(shapes)
    for s in shapes:
        r = found[s.feature_id]
        assert (r.cod_ine, r.name) == (s.properties.cod_ine, s.properties.name)
        assert (r.geometry and json.loads(r.geometry)) == (s.geometry and json.loads(s.geometry))
    documents = [json.loads(f.read_text()) for f in (tmp_path / "map").glob("*.json")]
    assert sum(len(d["features"]) for d in documents) == len(shapes)
    assert all(d["type"] == "FeatureCollection" and f["type"] == "Feature" and "geometry" in f for d in documents for f in d["features"])


def test_map_files_are_read_once(spark, sf, tmp_path):
    rows = maps.geojson_map_files(spark, sf, str(tmp_path / "map"))
    written = sum(f.stat().st_size for f in (tmp_path / "map").glob("*.json"))

    def bytes_read():
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = bytes_read()
    rows.write.format("noop").mode("overwrite").save()
    assert written <= bytes_read() - before < 2 * written


def test_panel_changes(spark):
    schema = "area_id long, date string, cases_new long, incidence_14 long"
    old = spark.createDataFrame([(1, "a", 5, None), (1, "b", 5, 7), (1, "c", 5, None), (2, "a", 1, 1)], schema)
    new = spark.createDataFrame([(1, "a", 5, None), (1, "b", 6, 7), (1, "c", 5, 3), (3, "a", 1, 1)], schema)
    assert {(r.area_id, r.date, r.change) for r in panel_changes(old, new).collect()} == {
        (1, "b", "revised"), (1, "c", "revised"), (2, "a", "removed"), (3, "a", "added")}
    assert panel_changes(old, old).count() == 0


def infected(panel, trips):
    """(origin, destination, day, infected travellers) of all trips that carry some."""
    days = {(r.area_id, r.date): r for r in panel.itertuples()}
    for t in trips[(trips.origin_id != trips.destination_id) & (trips.flux > 0)].itertuples():
        day = days.get((t.origin_id, t.trip_date))
        if day is not None and day.cases_new > 0 and day.population > 0:
            yield t.origin_id, t.destination_id, t.trip_date, t.flux * day.cases_new / day.population


def test_outbreak_sources_sent_most_infected_travellers(spark, sf, panel, trips):
    start = panel[panel.incidence_14 >= 50].groupby("area_id").date.min().to_dict()
    arrived = {}
    for a, b, day, n in infected(panel, trips):
        if a in start and b in start and start[a] < start[b] and 1 <= (start[b] - day).days <= 14:
            arrived.setdefault(b, {}).setdefault(a, []).append(n)
    rows = {r.area_id: r for r in spread.outbreak_sources(spark, sf).collect()}
    assert {k: r.start_date for k, r in rows.items()} == start and any(r.generation for r in rows.values())
    for r in rows.values():
        if r.area_id not in arrived:
            assert (r.source_id, r.infected_arrivals, r.generation, r.root_id) == (None, None, 0, r.area_id)
            continue
        sums = {a: math.fsum(n) for a, n in arrived[r.area_id].items()}
        assert math.isclose(sums[r.source_id], max(sums.values()), rel_tol=1e-9) and math.isclose(r.infected_arrivals, sums[r.source_id], rel_tol=1e-9)
        assert (r.generation, r.root_id) == (rows[r.source_id].generation + 1, rows[r.source_id].root_id)


def test_closure_plan_is_greedy(spark, sf, panel, trips):
    last = panel.date.max()
    left = [(a, b, n) for a, b, day, n in infected(panel, trips) if 0 <= (last - day).days < 28]
    total, stopped = math.fsum(n for *_, n in left), 0.0
    rows = spread.closure_plan(spark, sf, areas=6).collect()
    assert rows
    for step, r in enumerate(rows, 1):
        sums = {}
        for a, b, n in left:
            sums[a], sums[b] = sums.get(a, 0.0) + n, sums.get(b, 0.0) + n
        most = max(sums.values())
        assert r.step == step and r.area_id == min(k for k, n in sums.items() if n >= most * (1 - 1e-9))
        stopped += sums[r.area_id]
        assert math.isclose(r.stopped, sums[r.area_id], rel_tol=1e-9) and math.isclose(r.stopped_share, stopped / total, rel_tol=1e-9)
        left = [row for row in left if r.area_id not in row[:2]]
    assert len(rows) == 6 or not left


def test_lag_search_memory_is_that_of_some_hundred_pairs():
    def peak(pairs, days=120):
        offsets = pa.array(np.arange(pairs + 1, dtype=np.int32) * days)
        dates = pa.ListArray.from_arrays(offsets, pa.array(np.tile(np.arange(days, dtype=np.int32), pairs)))
        values = pa.ListArray.from_arrays(offsets, pa.array(np.random.default_rng(1).random(pairs * days)))
        ids, flux = pa.array(np.arange(pairs)), pa.array(np.ones(pairs))
        batch = pa.record_batch([ids, ids, flux, dates, values, dates, values],
                                names=["origin_id", "destination_id", "flux", "o_days", "o_values", "d_days", "d_values"])
        tracemalloc.start()
        rows = sum(found.num_rows for found in spread.best_lags(28, 60)(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == pairs
        return most

    peak(10)  # imports count once
    assert peak(2_000) < 1.5 * peak(500)
