"""Worked examples on small tables built here; every value is invented for the test."""

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from areaflow.plans import area, locality, mobility, quality

D = dt.date


def _area_tables(write, cases, population=200000, areas=None, codes=None):
    write("areas", areas or [(1, "Alba, La", 1, "North/East")])
    write("area_codes", codes or [("NA", "Alba, La"), ("NC", "Alba, La")])
    write("area_census", [
        ("Total", "Total", 2019, "9.999.999"),
        ("000000001 Alba, La", "Total", 2019, f"{population:,}".replace(",", ".")),
        ("000000001 Alba, La", "Hombres", 2019, "1"),
        ("000000001 Alba, La", "Total", 2018, "2"),
    ])
    return write("case_reports", cases)


def _row(code, day, pcr, total=None):
    return (code, day, total if total is not None else pcr, pcr, 0, None, 0, 0)


def test_panel_traps(spark, table_dir):
    days = ["2020-03-01", "2020-03-02", "2020-03-03", "2020-03-04", "2020-03-05", "2020-03-06", "2020-03-07",
            "2020-03-08", "2020-03-10"]
    new = [0, 0, 1, 2, 0, 0, 1, 2, 8]
    cases = [_row("NA", d, n) for d, n in zip(days, new)] + [_row("NC", "2020-03-03", 1)]
    folder = _area_tables(table_dir, cases)
    rows = {r["date"]: r for r in area.area_panel(spark, folder).collect()}
    assert [rows[D(2020, 3, int(d[-2:]))]["cases_new"] for d in days] == [0, 0, 2, 2, 0, 0, 1, 2, 8]
    assert [rows[D(2020, 3, int(d[-2:]))]["cases_acc"] for d in days] == [0, 0, 2, 4, 4, 4, 5, 7, 15]
    growth = [rows[D(2020, 3, int(d[-2:]))]["cases_growth_pct"] for d in days]
    assert growth[:2] == [0.0, 0.0] and growth[2] == math.inf and growth[3] == 100.0
    assert growth[6] == 25.0 and growth[7] == pytest.approx(40.0) and growth[8] == pytest.approx(114.285714)
    inc7 = [rows[D(2020, 3, int(d[-2:]))]["incidence_7"] for d in days]
    assert inc7 == [0, 0, 0, 0, 0, 0, 2, 3, 7]
    assert all(r["incidence_14"] == 0 for r in rows.values())


def test_negative_growth_is_minus_infinity(spark, table_dir):
    folder = _area_tables(table_dir, [_row("NA", "2020-03-01", 0), _row("NA", "2020-03-02", -3)])
    got = {r["date"]: r["cases_growth_pct"] for r in area.area_panel(spark, folder).collect()}
    assert got[D(2020, 3, 2)] == -math.inf
    flags = {r["date"]: r["infinite"] for r in area.growth_pct(spark, folder, "cases_new_pcr").collect()}
    assert flags == {D(2020, 3, 1): False, D(2020, 3, 2): True}


def test_zero_population_gives_null_incidence(spark, table_dir):
    folder = _area_tables(table_dir, [_row("NA", f"2020-03-{d:02d}", 1) for d in range(1, 9)], population=0)
    rows = area.area_panel(spark, folder).collect()
    assert rows and all(r["incidence_7"] is None and r["incidence_14"] is None for r in rows)


def test_unknown_code_fails(spark, table_dir):
    folder = _area_tables(table_dir, [_row("NA", "2020-03-01", 1), _row("ZZ", "2020-03-01", 1)])
    with pytest.raises(PySparkException, match="unknown area code: ZZ"):
        area.area_panel(spark, folder).collect()
    with pytest.raises(PySparkException, match="unknown area code"):
        area.consolidate_codes(spark, folder).collect()


def test_unknown_name_fails(spark, table_dir):
    folder = _area_tables(table_dir, [_row("XX", "2020-03-01", 1)],
                          codes=[("NA", "Alba, La"), ("XX", "Nowhere")])
    with pytest.raises(PySparkException, match="names an unknown area: Nowhere"):
        area.area_panel(spark, folder).collect()
    with pytest.raises(PySparkException, match="Nowhere"):
        area.decode_area_codes(spark, folder).collect()


@pytest.mark.parametrize("bad", ["2020-02-30", "2020-3-01", "01/03/2020"])
def test_invalid_date_fails(spark, table_dir, bad):
    folder = _area_tables(table_dir, [_row("NA", "2020-03-01", 1), _row("NA", bad, 1)])
    with pytest.raises(PySparkException, match="invalid report_date"):
        area.read_case_reports(spark, folder).collect()
    with pytest.raises(PySparkException, match="invalid report_date"):
        area.area_panel(spark, folder).collect()


def test_feed_width_is_checked(spark, tmp_path):
    from areaflow.sources.text import read_case_reports

    path = str(tmp_path / "feed.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c,d,e,f,g\nNA,2020-03-01,1,1,0,0,0\n")
    with pytest.raises(ValueError, match="8 columns"):
        read_case_reports(spark, path, fmt="csv")
    with open(path, "w") as fh:
        fh.write("a,b,c,d,e,f,g,h\nNA,2020-03-01,1,1,0,,0,0\n")
    row = read_case_reports(spark, path, fmt="csv").first()
    assert row["iso_code"] == "NA" and row["cases_new_ag"] is None and row["date"] == D(2020, 3, 1)


def test_census_text(spark, table_dir):
    table_dir("area_census", [
        ("Total", "Total", 2019, "1.622.727"),
        ("02 North", "Total", 2019, "388.160"),
        ("02 North", "Hombres", 2019, "194.000"),
        ("02 North", "Total", 2018, "387.000"),
        (" 28 South West ", "Total", 2019, "1.234.567"),
        ("28 South West", "Total", 2019, "1.234.567"),
        ("30 Twice", "Total", 2019, "10"),
        ("30 Twice", "Total", 2019, "11"),
        ("31 Bad", "Total", 2019, "n/a"),
        ("32 Empty", "Total", 2019, ""),
        ("33 Dots", "Total", 2019, ".."),
        ("Nameless", "Total", 2019, "5"),
    ])
    got = sorted(tuple(r) for r in area.census_population(spark, table_dir.path).collect())
    assert got == [(2, 388160), (28, 1234567)]
    failures = sorted((r["place"], r["reason"]) for r in quality.census_parse_failures(spark, table_dir.path).collect())
    assert failures == [("31 Bad", "bad_total"), ("32 Empty", "bad_total"), ("33 Dots", "bad_total"),
                        ("Nameless", "no_id")]
    table = {(r["area_id"], r["sex"], r["period"], r["population"]) for r in area.census_table(spark, table_dir.path).collect()}
    assert (None, "Total", 2019, 1622727) in table and (28, "Total", 2019, 1234567) in table
    assert (30, "Total", 2019, 10) in table and (30, "Total", 2019, 11) in table


def _mobility_tables(write):
    names = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5}
    write("areas", [(i, n, 1, "R") for n, i in names.items()])
    write("area_codes", [(n, n) for n in names])
    write("area_census", [(f"{i:09d} {n}", "Total", 2019, "100.000") for n, i in names.items()])
    # One case row per area except D; incidence here is warm-up 0, the joins are what matter.
    write("case_reports", [(n, "2020-03-01", 1, 1, 0, 0, 0, 0) for n in "ABCE"])
    day = D(2020, 3, 1)
    trips = [("A", "A", 100.0), ("B", "B", 200.0), ("E", "E", 300.0), ("A", "B", 5.0), ("B", "A", 7.0),
             ("C", "A", 9.0), ("A", "C", 3.0), ("D", "B", 4.0)]
    return write("trips", [(day, o, d, names[o], names[d], f) for o, d, f in trips])


def test_mobility_joins(spark, table_dir):
    folder = _mobility_tables(table_dir)
    long = mobility.mobility_incidence(spark, folder).collect()
    assert sorted((r["area_name"], r["origin_name"], r["flux"], r["flux_intra"]) for r in long) == [
        ("A", "B", 7.0, 100.0), ("A", "C", 9.0, 100.0), ("B", "A", 5.0, 200.0)]
    wide = mobility.mobility_matrix_hot(spark, folder, area_ids=[1, 2, 3]).collect()
    by_area = {r["area_name"]: r for r in wide}
    assert set(by_area) == {"A", "B"}
    assert by_area["A"]["o1_flux"] is None and by_area["A"]["o2_flux"] == 7.0 and by_area["A"]["o3_flux"] == 9.0
    assert by_area["B"]["o1_flux"] == 5.0 and by_area["B"]["o3_flux"] is None


def test_repeated_edge_fails_matrix(spark, table_dir):
    folder = _mobility_tables(table_dir)
    dup = spark.read.parquet(f"{folder}/trips.parquet").where((F.col("origin_name") == "C"))
    dup.write.mode("append").parquet(f"{folder}/trips.parquet")
    with pytest.raises(PySparkException, match="more than once"):
        mobility.mobility_matrix_hot(spark, folder, area_ids=[1, 2, 3]).collect()


def test_weekly_means(spark):
    from areaflow.plans.area import regional_weekly_from

    rows = [(1, "X", 9, "R", D(2020, 3, 1), 2), (1, "X", 9, "R", D(2020, 3, 2), 1), (1, "X", 9, "R", D(2020, 3, 8), 3),
            (1, "X", 9, "R", D(2020, 3, 16), 6), (2, "Y", 9, "R", D(2020, 3, 2), 8)]
    p = spark.createDataFrame(rows, "area_id long, area_name string, region_id int, region_name string, date date, "
                                    "cases_new long")
    for c in ("cases_acc", "incidence_7", "incidence_14"):
        p = p.withColumn(c, F.col("cases_new"))
    p = p.withColumn("cases_growth_pct", F.lit(0.0))
    got = {r["week_end"]: r["cases_new"] for r in regional_weekly_from(p).collect()}
    assert got == {D(2020, 3, 1): 2.0, D(2020, 3, 8): 4.0, D(2020, 3, 15): None, D(2020, 3, 22): 6.0}


@pytest.mark.parametrize("counts,median,flags", [((3, 3, 3, 2, 4), 3.0, [False, False, False, True, True]),
                                                 ((2, 3), 2.5, [True, True])])
def test_coverage_median(spark, counts, median, flags):
    rows = [(D(2020, 1, 1) + dt.timedelta(days=d), i, f"area{i}") for i, n in enumerate(counts) for d in range(n)]
    m = spark.createDataFrame(rows, "date date, area_id long, area_name string")
    got = {r["area_name"]: r for r in mobility.coverage_from(m).collect()}
    assert all(r["median_rows"] == median for r in got.values())
    assert [got[f"area{i}"]["flagged"] for i in range(len(counts))] == flags


def test_localities(spark, table_dir):
    table_dir("locality_census", [("01001", "Uno", "Total", 2019, 2000), ("01002", "Dos", "Total", 2019, 80)])
    table_dir("locality_cases", [("07/06/2020", "01001", "uno ", 5, 0, 5, 0), ("07/06/2020", "01002", "Dos", 0, 0, 0, 0),
                                 ("07/06/2020", "01999", "Lost", 9, 0, 9, 0)])
    folder = table_dir("locality_shapes", [
        (1, {"cod_ine": "01000", "name": "joint"}, '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]}'),
        (2, {"cod_ine": "01001", "name": "Uno"}, '{"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [0, 1], [0, 0]]]]}'),
        (3, {"cod_ine": "01500", "name": "other"}, '{"type": "Polygon", "coordinates": []}'),
        (4, {"cod_ine": None, "name": "none"}, None),
    ])
    li = locality.locality_incidence(spark, folder, code="01000", name="Joint")
    got = {r["locality_code"]: r for r in li.collect()}
    assert set(got) == {"01000", "01001", "01002"}
    assert got["01001"]["incidence_rel"] == 0.0025 and got["01001"]["incidence_100k"] == 250.0
    assert got["01001"]["locality_name"] == "Uno" and got["01000"]["population"] == 0
    layer = spark.read.parquet(f"{folder}/locality_shapes.parquet")
    from areaflow.plans.locality import locality_table, map_layer_from

    rows = map_layer_from(locality_table(spark, folder, "01000", "Joint"), layer).collect()
    assert sorted(r["locality_code"] for r in rows) == ["01000", "01001"]
    assert any('"MultiPolygon"' in r["geometry"] for r in rows)
    kinds = {(r["locality_code"], r["kind"]) for r in locality.locality_name_mismatch(spark, folder).collect()}
    assert kinds == {("01001", "case_or_blank")}


def test_anomalies_skip_constant_weekdays(spark, table_dir):
    # Every area has the same inbound trips each day, so every weekday's spread is 0.
    table_dir("areas", [(1, "A", 1, "R"), (2, "B", 1, "R")])
    days = [D(2020, 3, 1) + dt.timedelta(days=i) for i in range(21)]
    folder = table_dir("trips", [(d, "A", "B", 1, 2, 5.0) for d in days])
    assert mobility.trip_anomalies(spark, folder).count() == 0


def test_full_matrix_equals_hot_matrix_on_shared_origins(spark, table_dir):
    folder = _mobility_tables(table_dir)
    full = {(r["date"], r["area_id"]): r for r in mobility.mobility_matrix_full(spark, folder).collect()}
    hot = {(r["date"], r["area_id"]): r for r in mobility.mobility_matrix_hot(spark, folder, area_ids=[1, 2, 3]).collect()}
    assert set(full) == set(hot)
    for key, h in hot.items():
        for k, name in enumerate(["A", "B", "C"], start=1):
            for m in ("flux", "incidence_14", "incidence_7"):
                assert full[key][f"{name}_{m}"] == h[f"o{k}_{m}"]


def test_full_matrix_fails_on_repeated_edge(spark, table_dir):
    folder = _mobility_tables(table_dir)
    dup = spark.read.parquet(f"{folder}/trips.parquet").where(F.col("origin_name") == "C")
    dup.write.mode("append").parquet(f"{folder}/trips.parquet")
    with pytest.raises(PySparkException, match="more than once"):
        mobility.mobility_matrix_full(spark, folder).collect()


def test_every_validation_rule_counts(spark, table_dir):
    # Each table carries deliberately broken rows, made up for the test.
    table_dir("areas", [(1, "A", 1, "R"), (2, "B", 1, "R"), (2, "B2", 1, "R"), (3, "C", 1, "R")])
    table_dir("area_codes", [("A", "A"), ("B", "B"), ("C", "C"), ("X", "Nowhere")])
    table_dir("area_census", [("000000001 A", "Total", 2019, "10"), ("000000002 B", "Total", 2019, "n/a"),
                              ("000000002 B", "Total", 2019, ".."), ("Total", "Total", 2019, "x")])
    table_dir("case_reports", [_row("A", "2020-03-01", 1), _row("A", "2020-03-01", 1), _row("B", "2020-03-01", 1),
                               _row("C", "2020-3-02", 1), _row("ZZ", "2020-03-01", 1), _row("ZZ", "2020-03-02", 1)])
    day = D(2020, 3, 1)
    table_dir("trips", [(day, "A", "B", 1, 2, 1.0), (day, "A", "B", 1, 2, 2.0), (day, "A", "Q", 1, 9, 1.0),
                        (day, "P", "Q", 8, 9, 1.0)])
    table_dir("locality_census", [("001", "Uno", "Total", 2019, 10)])
    folder = table_dir("locality_cases", [("07/06/2020", "001", "Uno", 1, 0, 1, 0), ("07/06/2020", "002", "Dos", 1, 0, 1, 0),
                                          ("14/06/2020", "002", "Dos", 1, 0, 1, 0)])
    got = {(r["table_name"], r["rule"]): r["violations"] for r in quality.validate_inputs(spark, folder).collect()}
    assert got == {
        ("case_reports", "unknown_code"): 2, ("case_reports", "bad_date"): 1, ("area_codes", "unknown_name"): 1,
        ("areas", "duplicate_id"): 1, ("area_census", "bad_number"): 2, ("areas", "missing_population"): 2,
        ("trips", "duplicate_edge"): 1, ("trips", "unknown_area"): 2, ("locality_cases", "missing_census"): 2,
    }


def test_invalid_snapshot_date_fails(spark, table_dir):
    folder = table_dir("locality_cases", [("07/06/2020", "001", "Uno", 1, 0, 1, 0), ("2020-06-14", "001", "Uno", 1, 0, 2, 0)])
    with pytest.raises(PySparkException, match="invalid snapshot_date"):
        locality.read_locality_snapshot(spark, folder).collect()


def test_stream_ingests_quarantine_bad_rows(spark, table_dir, tmp_path):
    from areaflow.streaming import feeds

    # Broken rows are made up for the test: an unknown code, an impossible date, an unknown area.
    table_dir("areas", [(1, "A", 1, "R"), (2, "B", 1, "R")])
    table_dir("area_codes", [("A", "A"), ("B", "B")])
    table_dir("case_reports", [_row("A", "2020-03-01", 1), _row("ZZ", "2020-03-01", 1), _row("B", "2020-02-30", 1)])
    day = D(2020, 3, 1)
    folder = table_dir("trips", [(day, "A", "B", 1, 2, 1.0), (day, "A", "Q", 1, 9, 2.0), (day, "B", "B", 2, 2, None)])
    out = str(tmp_path / "streams")
    valid = feeds.stream_case_ingest(spark, folder, root=out).collect()
    assert [(r["iso_code"], r["area_id"]) for r in valid] == [("A", 1)]
    home = feeds.stream_home(spark, "case_ingest", folder, out)
    reasons = sorted((r["iso_code"], r["reason"]) for r in spark.read.parquet(f"{home}/quarantine").collect())
    assert reasons == [("B", "bad_date"), ("ZZ", "unknown_code")]
    trips = sorted((r["origin_name"], r["destination_name"], r["internal"])
                   for r in feeds.stream_trip_ingest(spark, folder, root=out).collect())
    assert trips == [("A", "B", False), ("B", "B", True)]
    home = feeds.stream_home(spark, "trip_ingest", folder, out)
    assert [r["destination_name"] for r in spark.read.parquet(f"{home}/quarantine").collect()] == ["Q"]
    assert any(p.name.startswith("date=") for p in (tmp_path / "streams").rglob("date=*"))


def test_text_keeps_blanks_quotes_and_line_breaks(spark, tmp_path):
    from areaflow.sources.text import read_delimited, write_delimited

    df = spark.createDataFrame([(" Alba ",), ('a "b", c',), ("two\nlines",)], "name string")
    write_delimited(df, f"{tmp_path}/out")
    assert sorted(r.name for r in read_delimited(spark, f"{tmp_path}/out", df.schema).collect()) == sorted(r.name for r in df.collect())


def test_a_repeated_trip_fails_without_panel_rows(spark):
    import datetime

    from areaflow.plans.mobility import reject_repeated_trips

    trip = (datetime.date(2020, 3, 1), "Alba", "Nowhere")
    trips = spark.createDataFrame([trip, trip], "trip_date date, origin_name string, destination_name string")
    with pytest.raises(PySparkException, match="more than once"):
        reject_repeated_trips(trips)
    reject_repeated_trips(trips.distinct())
