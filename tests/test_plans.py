"""Physical-plan properties that matter at scale, read from ``explain``."""

import contextlib
import datetime as dt
import io
import re

import pytest

from areaflow.operators import flows, graph
from areaflow.plans import analytics, area, locality, mobility, quality
from areaflow.schemas import TABLES
from tests.conftest import data_root


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf():
    return f"{data_root()}/sf0.01"


def test_panel_stays_in_the_jvm_and_prunes_columns(spark, sf):
    plan = plan_of(area.area_panel(spark, sf))
    assert not re.search(r"EvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    scans = re.findall(r"Scan parquet .*?ReadSchema: struct<([^>]*)>", plan, re.S)
    case_scan = [s for s in scans if "report_date" in s]
    assert case_scan and all(set(re.findall(r"(\w+):", s)) == {"iso_code", "report_date", "cases_new_pcr"}
                             for s in case_scan)
    windows = re.findall(r"\(\d+\) Window\s+Input.*?Arguments: (.*?)\n", plan, re.S)
    assert windows and all("], [area_id#" in w for w in windows)


def test_census_filters_reach_the_scan(spark, sf):
    plan = plan_of(area.census_population(spark, sf))
    pushed = re.search(r"PushedFilters: \[(.*?)\]", plan).group(1)
    assert "EqualTo(sex,Total)" in pushed and "EqualTo(period,2019)" in pushed


@pytest.mark.parametrize("job", [
    area.regional_weekly, area.weekly_area_cases, mobility.inbound_exposure, mobility.top_exposure_origins,
    mobility.region_flow_weekly, mobility.coverage_report, locality.locality_map_layer,
    locality.latest_locality_incidence, quality.validate_inputs, quality.trip_area_consistency,
    analytics.area_incidence_rank, analytics.peak_incidence_per_area,
])
def test_no_cartesian_products(spark, sf, job):
    kwargs = {"log": False} if job is mobility.coverage_report else {}
    plan = plan_of(job(spark, sf, **kwargs))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_only_equal_trips_count_as_repeated(spark):
    day = dt.date(2020, 3, 1)
    trips = [(day, "Alba", None, 1, 2, 1.0), (day, None, "Alba", 2, 1, 1.0)]  # equal hashes, as these leave nulls out
    mobility.reject_repeated_trips(spark.createDataFrame(trips, TABLES["trips"]))
    with pytest.raises(Exception, match="more than once"):
        mobility.reject_repeated_trips(spark.createDataFrame([*trips, trips[0]], TABLES["trips"]))


def test_full_matrix_shuffles_narrow_rows_only(spark):
    columns = "date date, area_id long, area_name string, region_id int, region_name string, cases_new long, cases_acc long, cases_growth_pct double, " \
              "incidence_14 long, incidence_7 long, flux_intra double, origin_name string, flux double, origin_incidence_14 long, origin_incidence_7 long"
    day, fixed = dt.date(2020, 3, 1), (1, "r", 5, 5, None, 7, 6, 9.0)
    rows = [(day, 2, "Bera", *fixed, "Alba", None, 3, None), (day, 2, "Bera", *fixed, "Coro", 4.0, 8, 1), (day, 1, "Alba", *fixed, "Coro", 2.0, 8, 1)]
    wide = flows.pivot_all_origins(spark.createDataFrame(rows, columns), ["Alba", "Coro", *map(str, range(20))])
    assert [tuple(r)[2:17] for r in wide.collect()] == [("Alba", *fixed, None, None, None, 2.0, 8, 1), ("Bera", *fixed, None, 3, None, 4.0, 8, 1)]
    moved = re.findall(r"\) Exchange\s+Input \[(\d+)\]", plan_of(wide))
    assert moved and max(map(int, moved)) < 20
    with pytest.raises(Exception, match="more than once"):
        flows.pivot_all_origins(spark.createDataFrame([*rows, rows[0]], columns), ["Alba", "Coro"]).collect()


def test_communities_broadcast_no_nodes(spark):
    links = spark.createDataFrame([(1, 2, 3.0), (2, 1, 3.0)], "node long, other long, weight double")
    members = spark.createDataFrame([(1, 1, 3.0), (2, 2, 3.0)], "node long, community long, strength double")
    assert "Broadcast" not in plan_of(graph._offers(links, members, 6.0))
