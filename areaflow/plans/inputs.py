"""Shared building blocks of the jobs: typed inputs, the resolved case feed and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.operators.dimensions import census_population, consolidate, resolve_codes
from areaflow.operators.timeseries import growth_pct, rolling_incidence, running_total
from areaflow.schemas import COUNT_COLUMNS, PANEL_COLUMNS
from areaflow.session import shared_dir
from areaflow.sources.tables import read_table, table_path
from areaflow.sources.text import read_case_reports as _read_case_feed


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def case_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case feed bound by position with strictly parsed dates."""
    return _read_case_feed(spark, table_path(data_dir, "case_reports"))


def consolidated(spark: SparkSession, data_dir: str, measures=COUNT_COLUMNS, carry=()) -> DataFrame:
    """One row per area and day with the six counts summed over aliases and repeats."""
    return daily_counts(spark, data_dir, case_feed(spark, data_dir), measures, carry)


def daily_counts(spark: SparkSession, data_dir: str, feed: DataFrame, measures=COUNT_COLUMNS, carry=()) -> DataFrame:
    """Counts of typed case rows per area and day.

    Rows are summed per code and day before the code and area lookups, so the lookups never
    move raw rows, and a code holding a large share of the feed is combined in every task.
    """
    per_code = consolidate(feed, measures, keys=("iso_code", "date"))
    resolved = resolve_codes(per_code, table(spark, data_dir, "area_codes"), table(spark, data_dir, "areas"))
    return consolidate(resolved, measures, carry=carry)


def population(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    return census_population(table(spark, data_dir, "area_census"), year)


def build_panel(daily: DataFrame, pop: DataFrame, windows=(7, 14), per: int = 100000) -> DataFrame:
    """The area panel from daily counts (``cases_new`` per area and date) and population.

    Areas without a population are dropped before the windows run.  The running total,
    growth and both incidence windows share one partitioning by area and one sort by date.
    """
    df = daily.join(pop, on="area_id", how="inner")
    df = running_total(df, "cases_new", "cases_acc")
    df = growth_pct(df, "cases_acc", "cases_growth_pct")
    df = rolling_incidence(df, "cases_new", "population", windows, per)
    return df


def panel_with_population(spark: SparkSession, data_dir: str, value: str = "cases_new_pcr",
                          year: int = 2019) -> DataFrame:
    """The area panel plus its ``population`` column, from the counts column ``value``."""
    return panel_of_feed(spark, data_dir, case_feed(spark, data_dir), value, year)


def panel_of_feed(spark: SparkSession, data_dir: str, feed: DataFrame, value: str = "cases_new_pcr",
                  year: int = 2019) -> DataFrame:
    """The area panel, with ``population``, of one delivery of typed case rows."""
    daily = daily_counts(spark, data_dir, feed, [value], ("area_name", "region_id", "region_name"))
    return build_panel(daily.withColumnRenamed(value, "cases_new"), population(spark, data_dir, year))


def panel(spark: SparkSession, data_dir: str, value: str = "cases_new_pcr", year: int = 2019) -> DataFrame:
    """Daily case panel per area with the published columns."""
    return panel_with_population(spark, data_dir, value, year).select(*PANEL_COLUMNS)


def publish_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder of published tables: ``root`` or ``published`` below the shared folder."""
    return root.rstrip("/") if root else shared_dir(spark) + "/published"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run's intermediate output."""
    from areaflow.sources.publish import new_version

    return f"{shared_dir(spark)}/scratch/{label}-{new_version()}"
