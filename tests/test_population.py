"""Population on a date and the case bulletin, worked out by hand on invented tables."""

import datetime as dt

import pytest

from areaflow.plans import area


@pytest.fixture()
def folder(table_dir):
    table_dir("areas", [(1, "Alba", 1, "R"), (2, "Bera", 1, "R"), (3, "Cora", 2, "S"), (4, "Dola", 2, "S")])
    table_dir("area_codes", [("NA", "Alba"), ("NC", "Alba"), ("NB", "Bera"), ("ND", "Cora")])
    figures = [("1 Alba", 2018, "1.000"), ("1 Alba", 2019, "1.365"), ("1 Alba", 2020, "1.000"), ("2 Bera", 2018, "100"), ("2 Bera", 2019, "n/a"),
               ("2 Bera", 2020, "831"), ("2 Bera", 2020, "831"), ("Total", 2019, "9.999")]
    table_dir("area_census", [(place, "Total", year, total) for place, year, total in figures])

    def reports(*rows):
        return table_dir("case_reports", [(code, day, new, pcr, 0, None, 0, 0) for code, day, new, pcr in rows])

    return reports


def test_population_before_between_and_after_the_figures(spark, folder):
    path = folder(("NA", "2017-01-01", 1, 1), ("NA", "2018-07-01", 1, 1), ("NC", "2018-07-11", 1, 1), ("NA", "2018-07-11", 1, 1), ("NA", "2021-01-01", 1, 1),
                  ("NB", "2019-07-01", 1, 1), ("ND", "2019-07-01", 1, 1))
    rows = {(r.area_id, r.date.isoformat()): (None if r.population is None else round(r.population, 9), r.basis_year) for r in area.population_as_of(spark, path).collect()}
    assert rows == {(1, "2017-01-01"): (1000, None), (1, "2018-07-01"): (1000, 2018), (1, "2018-07-11"): (1010, 2018), (1, "2021-01-01"): (1000, 2020),
                    (2, "2019-07-01"): (465, 2018), (3, "2019-07-01"): (None, None)}  # 365 of 731 days, from 100 to 831


def test_unknown_codes_fail(spark, folder):
    with pytest.raises(Exception, match="ZZ"):
        area.population_as_of(spark, folder(("ZZ", "2020-01-01", 1, 1))).collect()


def test_bulletin_levels_add_up(spark, folder):
    path = folder(("NA", "2020-03-01", 5, 3), ("NA", "2020-03-01", 5, 3), ("NC", "2020-03-02", 1, 1), ("NB", "2020-03-02", 2, -1), ("ND", "2020-03-08", 4, 4))
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in area.case_cube(spark, path).collect()}
    first, second = dt.date(2020, 3, 1), dt.date(2020, 3, 8)  # Sundays
    assert rows["area", 1, "week", first] == (10, 6, 1, 1) and rows["area", 1, "week", second] == (1, 1, 1, 1)
    assert rows["region", 1, "week", second] == (3, 0, 2, 1) and rows["nation", 0, "week", second] == (7, 4, 3, 2)
    assert rows["nation", 0, "day", dt.date(2020, 3, 2)] == (3, 0, 2, 1)
    for level in ("area", "region", "nation"):
        for period in ("day", "week"):
            assert sum(v[0] for k, v in rows.items() if k[0] == level and k[2] == period) == 17
