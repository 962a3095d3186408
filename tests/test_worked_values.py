"""Results worked out by hand on one small set of tables, all invented for the test.

Alba has 100,000 residents and one case a day on 1-15 March 2020, none on the 16th; on the 3rd
its count comes as 2 under an alias and a correction of -1.  Bera reports once.
"""

import datetime as dt

import pytest

from areaflow.plans import analytics, area, mobility, quality


def day(d):
    return dt.date(2020, 3, d)


def _report(code, d, n):
    return (code, f"2020-03-{d:02d}", n, n, 0, None, 0, 0)


@pytest.fixture()
def folder(table_dir):
    table_dir("areas", [(1, "Alba", 1, "R"), (2, "Bera", 1, "R")])
    table_dir("area_codes", [("NA", "Alba"), ("NC", "Alba"), ("NB", "Bera")])
    table_dir("area_census", [("000000001 Alba", "Total", 2019, "100.000"), ("000000002 Bera", "Total", 2019, "50.000")])
    table_dir("case_reports", [_report("NA", d, -1 if d == 3 else int(d < 16)) for d in range(1, 17)]
              + [_report("NC", 3, 2), _report("NB", 2, 5)])
    return table_dir("trips", [
        (day(2), "Alba", "Bera", 1, 2, 5.0), (day(2), "Alba", "Bera", 1, 2, 5.0), (day(2), "Bera", "Alba", 2, 1, 7.0),
        (day(3), "Bera", "Alba", 2, 1, None), (day(2), "Alba", "Alba", 1, 1, 100.0), (day(2), "Bera", "Zeta", 2, 9, 1.0)])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_panel_summaries(spark, folder):
    assert _rows(analytics.peak_incidence_per_area(spark, folder)) == [
        (1, "Alba", 14, day(14), 2, 14), (2, "Bera", 0, day(2), 1, 5)]
    assert _rows(area.weekly_area_cases(spark, folder).where("area_id = 1")) == [
        (1, day(1), 1, 1, 0, 0, 1), (1, day(8), 7, 7, 7, 0, 8), (1, day(15), 7, 7, 7, 14, 15), (1, day(22), 0, 1, 6, 13, 15)]
    assert _rows(area.region_daily_cases(spark, folder))[:2] == [
        (1, day(1), 1, 1, 100000, 1.0), (1, day(2), 2, 6, 150000, pytest.approx(4.0))]


def test_code_reports(spark, folder):
    assert _rows(quality.code_alias_usage(spark, folder)) == [(1, 2, 1, 2)]
    assert _rows(quality.negative_case_reports(spark, folder)) == [("NA", "2020-03-03", 1, 2, -1)]
    assert _rows(quality.unknown_code_report(spark, folder)) == []


def test_codes_without_an_area(spark, table_dir):
    table_dir("areas", [(1, "Alba", 1, "R")])
    table_dir("area_codes", [("NA", "Alba"), ("NX", "alba")])
    path = table_dir("case_reports", [_report("NA", 1, 1), _report("NX", 4, 1), _report("NX", 2, 1), _report("NY", 5, 1)])
    assert _rows(quality.unknown_code_report(spark, path)) == [
        ("NX", "no_area", 2, "2020-03-02", "2020-03-04"), ("NY", "no_code", 1, "2020-03-05", "2020-03-05")]


def test_trip_summaries(spark, folder):
    assert _rows(mobility.top_trip_corridors(spark, folder)) == [(1, 1, 2, 10.0, 1), (2, 2, 1, 7.0, 2), (3, 2, 9, 1.0, 1)]
    assert _rows(mobility.region_flow_weekly(spark, folder)) == [(1, 1, day(8), 117.0, 5, 100.0)]
    assert _rows(quality.duplicate_edge_report(spark, folder)) == [(day(2), "Alba", "Bera", 2, True, 1)]
    assert _rows(quality.trip_area_consistency(spark, folder)) == [(day(2), "destination", "Zeta", 9, "unknown_name")]
