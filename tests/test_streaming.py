"""Streaming jobs over a feed split into several files, with late rows and a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from areaflow.plans import area, inputs
from areaflow.plans.incremental import merge_delivery, stored_panel
from areaflow.schemas import TABLES
from areaflow.streaming import feeds, tables
from tests.conftest import data_root

OTHER = ("areas", "area_codes", "area_census", "locality_census", "locality_shapes")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def split_feed(spark, tmp_path):
    """A data folder whose case feed arrives as four files; the last holds early, late rows."""
    src = f"{data_root()}/sf0.01"
    for t in OTHER:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(str(tmp_path / f"{t}.parquet"))
    cases = spark.read.parquet(f"{src}/case_reports.parquet")
    late = F.xxhash64("iso_code", "report_date") % 10 == 0
    parts = [
        cases.where(~late & (F.col("report_date") < "2020-07-01")),
        cases.where(~late & (F.col("report_date") >= "2020-07-01") & (F.col("report_date") < "2020-11-01")),
        cases.where(~late & (F.col("report_date") >= "2020-11-01")),
        cases.where(late),
    ]
    return tmp_path, parts


def _deliver(tmp_path, parts, which):
    for i in which:
        parts[i].coalesce(1).write.parquet(str(tmp_path / f"case_reports-{i}.parquet"))


def test_stream_panel_with_late_rows_and_restart(spark, split_feed):
    tmp_path, parts = split_feed
    folder, out = str(tmp_path), str(tmp_path / "streams")
    _deliver(tmp_path, parts, [0, 1])
    feeds.stream_area_incidence(spark, folder, root=out).count()
    _deliver(tmp_path, parts, [2, 3])
    got = feeds.stream_area_incidence(spark, folder, root=out)
    _deliver_all = tmp_path / "all"
    _deliver_all.mkdir()
    for t in OTHER:
        spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(str(_deliver_all / f"{t}.parquet"))
    spark.read.parquet(f"{data_root()}/sf0.01/case_reports.parquet").write.parquet(
        str(_deliver_all / "case_reports.parquet"))
    assert _rows(got) == _rows(area.area_panel(spark, str(_deliver_all)))


def test_stream_ingest_and_totals_resume_exactly_once(spark, split_feed):
    tmp_path, parts = split_feed
    folder, out = str(tmp_path), str(tmp_path / "streams")
    _deliver(tmp_path, parts, [0, 3])
    feeds.stream_case_ingest(spark, folder, root=out).count()
    feeds.stream_area_totals(spark, folder, root=out).count()
    _deliver(tmp_path, parts, [1, 2])
    ingested = feeds.stream_case_ingest(spark, folder, root=out)
    again = feeds.stream_case_ingest(spark, folder, root=out)
    total = spark.read.parquet(f"{data_root()}/sf0.01/case_reports.parquet").count()
    assert ingested.count() == again.count() == total
    totals = {r["area_id"]: r["cases_total"] for r in feeds.stream_area_totals(spark, folder, root=out).collect()}
    batch = {r["area_id"]: r["running"] for r in area.running_total(spark, f"{data_root()}/sf0.01", "cases_new_pcr")
             .groupBy("area_id").agg(F.max_by("running", "date").alias("running")).collect()}
    assert totals == batch


def test_snapshot_upsert_ignores_arrival_order(spark, tmp_path):
    src = f"{data_root()}/sf0.01"
    cases = spark.read.parquet(f"{src}/locality_cases.parquet")
    days = sorted(r[0] for r in cases.select("snapshot_date").distinct().collect())
    late_first = [d for d in days if d.startswith("3")] + [d for d in days if not d.startswith("3")]
    for i, chunk in enumerate([late_first[:20], late_first[20:40], late_first[40:]]):
        cases.where(F.col("snapshot_date").isin(chunk)).write.parquet(str(tmp_path / f"locality_cases-{i}.parquet"))
    got = feeds.locality_snapshot_upsert(spark, str(tmp_path), root=str(tmp_path / "out"))
    whole = feeds.locality_snapshot_upsert(spark, src, root=str(tmp_path / "out_whole"))
    assert _rows(got) == _rows(whole)


def test_stream_weekly_new_with_late_snapshots(spark, tmp_path):
    from areaflow.plans import reference_sql as R
    from tests.compare import assert_same, duck

    src = f"{data_root()}/sf0.01"
    cases = spark.read.parquet(f"{src}/locality_cases.parquet")
    days = sorted(r[0] for r in cases.select("snapshot_date").distinct().collect())
    late_first = [d for d in days if d.startswith("3")] + [d for d in days if not d.startswith("3")]
    out = str(tmp_path / "streams")
    for i, chunk in enumerate([late_first[:20], late_first[20:40], late_first[40:]]):
        cases.where(F.col("snapshot_date").isin(chunk)).write.parquet(str(tmp_path / f"locality_cases-{i}.parquet"))
        got = feeds.stream_locality_weekly_new(spark, str(tmp_path), root=out)
    assert_same(got, duck(src), R.STREAM_LOCALITY_WEEKLY_NEW_SQL)


def test_readers_keep_the_newest_row_and_a_replay_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.range(40).select("id", (F.col("id") * 2).alias("value"))
    assert tables.newest(tables.read_batches(spark, path, first.schema), ["id"]).count() == 0
    change = spark.createDataFrame([(7, -1), (70, None)], "id long, value long")
    for rows, batch in ((first, 0), (change, 1), (first, 0), (change, 1)):
        tables.add_batch(rows, path, batch)
    got = {r["id"]: r["value"] for r in tables.newest(tables.read_batches(spark, path, first.schema), ["id"]).collect()}
    assert got == {i: i * 2 for i in range(40)} | {7: -1, 70: None}


def test_replaying_an_earlier_delivery_changes_nothing(spark, table_dir, tmp_path):
    table_dir("areas", [(1, "Alba", 1, "R"), (2, "Bera", 1, "R")])
    table_dir("area_codes", [("NA", "Alba"), ("NB", "Bera")])
    table_dir("area_census", [("1 Alba", "Total", 2019, "100.000"), ("2 Bera", "Total", 2019, "50.000")])
    folder = table_dir("case_reports", [(code, f"2020-03-{d:02d}", d, d, 0, None, 0, 0) for code in ("NA", "NB") for d in range(1, 10)])
    feed = inputs.case_feed(spark, folder)
    deliveries = {1: feed.where("day(date) % 2 = 0"), 2: feed.where("day(date) % 2 = 1 AND iso_code = 'NA'"), 3: feed.where("day(date) % 2 = 1 AND iso_code = 'NB'")}
    for number in (1, 2, 2, 1, 3, 2):
        merge_delivery(spark, folder, deliveries[number], str(tmp_path / "panel"), number)
    assert _rows(stored_panel(spark, str(tmp_path / "panel"))) == _rows(area.area_panel(spark, folder))


def test_late_and_corrected_snapshots_of_one_locality(spark, table_dir, tmp_path):
    def row(day, cases, deceased=0):
        return {"snapshot_date": day, "locality_code": "001", "locality_name": "Alba", "active": 1, "recovered": 0,
                "cases": cases, "deceased": deceased}

    schema = TABLES["locality_cases"]
    rows = [row("05/01/2021", 10), row("19/01/2021", 30), row("12/01/2021", 25), row("12/01/2021", 24, 3), row("05/01/2021", 10)]
    folder = table_dir("locality_cases", [tuple(r.get(c) for c in schema.fieldNames()) for r in rows])
    new = feeds.stream_locality_weekly_new(spark, folder, root=str(tmp_path / "new"))
    assert [(r["snapshot_day"].day, r["cases"], r["new_cases"]) for r in new.orderBy("snapshot_day").collect()] == [
        (5, 10, None), (12, 25, 15), (19, 30, 5)]
    state = feeds.locality_snapshot_upsert(spark, folder, root=str(tmp_path / "state")).collect()
    assert [(r["snapshot_day"].day, r["cases"]) for r in state] == [(19, 30)]


def test_trips_meet_cases_that_arrive_later(spark, split_feed):
    tmp_path, parts = split_feed
    folder, out, src = str(tmp_path), str(tmp_path / "streams"), f"{data_root()}/sf0.01"
    trips = spark.read.parquet(f"{src}/trips.parquet")
    early = F.col("trip_date") < "2020-08-01"
    trips.where(~early).write.parquet(str(tmp_path / "trips-0.parquet"))
    _deliver(tmp_path, parts, [0, 3])
    feeds.stream_trip_cases(spark, folder, root=out).count()
    trips.where(early).write.parquet(str(tmp_path / "trips-1.parquet"))
    _deliver(tmp_path, parts, [1, 2])
    feeds.stream_trip_cases(spark, folder, root=out).count()
    got = feeds.stream_trip_cases(spark, folder, root=out)
    cases = spark.read.parquet(f"{src}/case_reports.parquet").join(spark.read.parquet(f"{src}/area_codes.parquet"), "iso_code").groupBy(
        F.col("area_name").alias("origin_name"), F.to_date("report_date").alias("trip_date")).agg(F.sum("cases_new_pcr").alias("origin_cases"), F.count("*").alias("report_rows"))
    whole = trips.where("origin_name <> destination_name").join(cases, ["origin_name", "trip_date"]).select(
        "trip_date", "origin_id", "destination_id", "flux", "origin_cases", "report_rows")

    def digest(df):
        return df.toDF(*"abcdef").agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()

    assert digest(got) == digest(whole)


@pytest.mark.parametrize("job", ["stream_area_incidence", "stream_trip_ingest", "stream_area_totals", "stream_weekly_region_cases",
                                 "stream_case_ingest", "stream_locality_weekly_new", "stream_trip_cases"])
def test_a_backlog_of_files_is_one_batch(spark, table_dir, tmp_path, job):
    table_dir("areas", [(1, "Alba", 1, "R"), (2, "Bera", 1, "R")])
    table_dir("area_codes", [("NA", "Alba"), ("NB", "Bera")])
    table_dir("area_census", [("1 Alba", "Total", 2019, "100.000"), ("2 Bera", "Total", 2019, "50.000")])
    cases = [(code, f"2020-03-{d:02d}", d, d, 0, None, 0, 0) for code in ("NA", "NB") for d in range(1, 10)]
    trips = [(dt.date(2020, 3, d), "Alba", "Bera", 1, 2, 5.0) for d in range(1, 10)]
    snapshots = [{"snapshot_date": f"{d:02d}/01/2021", "locality_code": "001", "locality_name": "Alba", "active": 1, "recovered": 0, "cases": d, "deceased": 0} for d in range(1, 10)]
    snapshots = [tuple(r.get(c) for c in TABLES["locality_cases"].fieldNames()) for r in snapshots]
    for name, rows in (("case_reports", cases), ("trips", trips), ("locality_cases", snapshots)):
        spark.createDataFrame(rows, TABLES[name]).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert getattr(feeds, job)(spark, str(tmp_path), root=str(tmp_path / "out")).count() > 0
    for log in (tmp_path / "out").glob("*/*/_checkpoints/*/commits"):
        assert [f.name for f in log.iterdir() if f.name.isdigit()] == ["0"]
