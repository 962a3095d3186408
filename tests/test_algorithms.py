"""Jobs without a SQL statement, checked against brute force on the sf0.01 tables."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from areaflow.operators.ranking import top_k
from areaflow.plans import analytics, learning, mobility, refresh
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf(spark):
    return f"{data_root()}/sf0.01"


def test_quantile_ranks_within_tolerance(spark, sf):
    from areaflow.plans import inputs

    panel = inputs.panel(spark, sf).select("date", "incidence_14").toPandas()
    got = {r["date"]: r for r in analytics.approx_incidence_quantiles(spark, sf).collect()}
    for day, grp in panel.groupby("date"):
        vals = sorted(grp.incidence_14)
        n = len(vals)
        r = got[day]
        assert r["areas"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_origins_within_five_percent(spark, sf):
    trips = spark.read.parquet(f"{sf}/trips.parquet").where(F.col("origin_id") != F.col("destination_id"))
    exact = {(r[0], r[1]): r[2] for r in trips.groupBy("destination_id", F.trunc("trip_date", "month"))
             .agg(F.countDistinct("origin_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in mobility.approx_distinct_origins(spark, sf).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_forecast_pairs_trips_once(spark, sf):
    files = learning.incidence_forecast(spark, sf).inputFiles()
    assert files and not [f for f in files if "trips.parquet" in f]


def test_forecast_beats_persistence(spark, sf):
    rows = learning.incidence_forecast(spark, sf).toPandas()
    from areaflow.plans import inputs

    panel = inputs.panel(spark, sf).select("area_id", "date", "incidence_14").toPandas()
    merged = rows.merge(panel, on=["area_id", "date"])
    assert len(merged) == len(rows) > 0
    assert str(merged.date.min()) >= "2021-01-01"
    model_mae = (merged.predicted - merged.actual).abs().mean()
    naive_mae = (merged.incidence_14 - merged.actual).abs().mean()
    assert model_mae < naive_mae


def test_clusters_cover_every_area(spark, sf):
    got = learning.area_curve_clusters(spark, sf, k=3).collect()
    assert len({r["area_id"] for r in got}) == len(got) > 0
    assert {r["cluster"] for r in got} <= {0, 1, 2}


def test_salted_top_k_equals_plain_ranking(spark):
    rows = [(g, i, float((i * 37) % 11)) for g in range(3) for i in range(200)]
    rows += [(9, i, 1.0) for i in range(50)]
    df = spark.createDataFrame(rows, "g int, item int, score double")
    order = [F.col("score").desc(), F.col("item").asc()]
    got = sorted(tuple(r) for r in top_k(df, ["g"], order, 3, salt_on=["item"], salt_buckets=7)
                 .select("g", "rank", "item").collect())
    expected = []
    for g in {r[0] for r in rows}:
        best = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        expected += [(g, k + 1, r[1]) for k, r in enumerate(best)]
    assert got == sorted(expected)


def test_doubling_time_with_corrections(spark):
    import datetime as dt

    acc = [0, 1, 3, 2, 5, 4, 9, 10, 8, 20]
    base = dt.date(2020, 3, 1)
    p = spark.createDataFrame([(7, base + dt.timedelta(days=i), a) for i, a in enumerate(acc)],
                              "area_id long, date date, cases_acc long")
    got = {r["date"]: (r["half_date"], r["doubling_days"])
           for r in p.groupBy("area_id").applyInPandas(analytics.doubling_search(), analytics.DOUBLING_SCHEMA).collect()}
    for i, a in enumerate(acc):
        day = base + dt.timedelta(days=i)
        if a <= 0:
            assert day not in got
            continue
        js = [j for j in range(i) if acc[j] * 2 <= a]
        want = (base + dt.timedelta(days=js[-1]), i - js[-1]) if js else (None, None)
        assert got[day] == want


def test_refresh_coverage_reads_the_written_mobility_table(spark, sf, tmp_path, monkeypatch):
    read, listed, coverage = [], [], mobility.coverage_from
    monkeypatch.setattr(mobility, "coverage_from", lambda rows, **options: read.extend(rows.inputFiles()) or coverage(rows, **options))
    monkeypatch.setattr(mobility, "log_coverage", lambda report, log: listed.extend(report.collect()))
    refresh.refresh_outputs(spark, sf, root=str(tmp_path / "published"))
    assert read and all("/published/mobility/" in file for file in read)
    assert sorted(listed) == sorted(mobility.coverage_report(spark, sf, log=False).collect())


def test_refresh_names_every_missing_input(spark, tmp_path):
    spark.createDataFrame([(1, "a", 1, "r")], "area_id long, area_name string, region_id int, region_name string") \
        .write.parquet(str(tmp_path / "areas.parquet"))
    with pytest.raises(FileNotFoundError) as err:
        refresh.refresh_outputs(spark, str(tmp_path), root=str(tmp_path / "out"))
    for name in refresh.INPUT_TABLES[1:]:
        assert name in str(err.value)
    assert not (tmp_path / "out").exists()


def test_origins_of_any_span_come_from_stored_summaries(spark, sf):
    found = {(r.destination_id, r.days, r.last_day): r.origins_estimate for r in mobility.origins_any_period(spark, sf, (7, 10, 91)).collect()}
    days = defaultdict(lambda: defaultdict(set))
    trips = spark.read.parquet(f"{sf}/trips.parquet").select("trip_date", "origin_id", "destination_id").distinct().collect()
    for r in trips:
        if r.origin_id != r.destination_id:
            days[r.destination_id][r.trip_date].add(r.origin_id)
    first, last = min(r.trip_date for r in trips), max(r.trip_date for r in trips)
    sundays = [day for i in range((last - first).days + 1) if (day := first + dt.timedelta(i)).weekday() == 6]
    exact = {(d, n, s): len(set().union(*(by_day.get(s - dt.timedelta(i), ()) for i in range(n)))) for d, by_day in days.items() for n in (7, 10, 91) for s in sundays}
    exact = {k: n for k, n in exact.items() if n}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
