"""Jobs over travel and the panel on tables without rows."""

import pytest

from areaflow.plans import area, spread


@pytest.fixture()
def empty_dir(table_dir):
    for name in ("areas", "area_codes", "area_census", "case_reports", "trips"):
        table_dir(name, [])
    return table_dir.path


@pytest.mark.parametrize("job", [area.corrected_cases, spread.outbreak_sources, spread.closure_plan])
def test_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
