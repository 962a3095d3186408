"""Jobs over the daily area panel: the published panel and its derived series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaflow.functions import pct_change, week_ending
from areaflow.operators.dimensions import census_table as _census_table
from areaflow.operators.dimensions import census_figures, decode_codes, population_on, resolve_codes
from areaflow.operators.smoothing import trend
from areaflow.operators.timeseries import fill_empty_weeks, rolling_sum as _rolling_sum, running_total as _running
from areaflow.operators.timeseries import settle_corrections, weekly_mean
from areaflow.plans import inputs
from areaflow.schemas import COUNT_COLUMNS, PANEL_COLUMNS
from areaflow.sources.publish import publish, read_version

PANEL_METRICS = ("cases_new", "cases_acc", "cases_growth_pct", "incidence_7", "incidence_14")


def read_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the case feed: eight columns by position, strict dates, NA kept."""
    return inputs.case_feed(spark, data_dir)


def decode_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary code with its area id, name and region; unknown names fail."""
    return decode_codes(inputs.table(spark, data_dir, "area_codes"), inputs.table(spark, data_dir, "areas"))


def consolidate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias codes and repeated rows merged into one row of summed counts per area and day."""
    return inputs.consolidated(spark, data_dir).select("area_id", "date", *COUNT_COLUMNS)


def census_population(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """One population figure per area for ``year``, both sexes."""
    return inputs.population(spark, data_dir, year)


def census_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole census text as population per area, sex and year."""
    return _census_table(inputs.table(spark, data_dir, "area_census"))


def running_total(spark: SparkSession, data_dir: str, value: str = "cases_new") -> DataFrame:
    """Cumulative ``value`` per area over its report dates."""
    daily = inputs.consolidated(spark, data_dir, measures=[value]).withColumnRenamed(value, "value")
    return _running(daily, "value", "running").select("area_id", "date", "value", "running")


def growth_pct(spark: SparkSession, data_dir: str, value: str = "cases_new") -> DataFrame:
    """Day-over-day growth of the cumulative series, with a flag for infinite values."""
    run = running_total(spark, data_dir, value)
    prev = F.lag("running").over(Window.partitionBy("area_id").orderBy("date"))
    out = run.withColumn("_prev", prev).withColumn("growth_pct", pct_change(F.col("running"), F.col("_prev")))
    return out.select(
        "area_id", "date", "running", "growth_pct",
        F.coalesce((F.col("_prev") == 0) & (F.col("running") != 0), F.lit(False)).alias("infinite"),
    )


def rolling_sum(spark: SparkSession, data_dir: str, frame: str = "rows", value: str = "cases_new_pcr") -> DataFrame:
    """Trailing 7- and 14-window sums of daily PCR cases, by rows or by calendar days."""
    daily = inputs.consolidated(spark, data_dir, measures=[value])
    daily = _rolling_sum(daily, value, 7, "sum_7", frame=frame)
    daily = _rolling_sum(daily, value, 14, "sum_14", frame=frame)
    return daily.select("area_id", "date", "sum_7", "sum_14")


def rolling_sum_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing sums over the last 7 and 14 calendar days."""
    return rolling_sum(spark, data_dir, frame="days")


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded 7- and 14-row PCR incidence per 100,000 residents per area and day."""
    return inputs.panel_with_population(spark, data_dir).select(
        "area_id", "date", "population", "incidence_7", "incidence_14"
    )


def area_panel(spark: SparkSession, data_dir: str, value: str = "cases_new_pcr") -> DataFrame:
    """The daily panel without publishing it."""
    return inputs.panel(spark, data_dir, value)


def area_incidence(spark: SparkSession, data_dir: str, root: str | None = None,
                   value: str = "cases_new_pcr") -> DataFrame:
    """Build the daily PCR panel, publish it as the table ``area_panel`` and return it.

    The new version replaces the previous one for readers only once fully written.
    """
    root = inputs.publish_root(spark, root)
    name = "area_panel" if value == "cases_new_pcr" else f"area_panel_{value}"
    version = publish(inputs.panel(spark, data_dir, value), root, name)
    return read_version(spark, root, name, version).select(*PANEL_COLUMNS)


def area_incidence_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel computed on cases of all test techniques instead of PCR only."""
    return inputs.panel(spark, data_dir, value="cases_new")


def metric_series(spark: SparkSession, data_dir: str, metrics=PANEL_METRICS) -> DataFrame:
    """Long series for charting: one row per area, day and metric, values as doubles."""
    p = inputs.panel(spark, data_dir).select(
        "area_id", "area_name", "region_id", "date", *[F.col(m).cast("double").alias(m) for m in metrics]
    )
    return p.unpivot(["area_id", "area_name", "region_id", "date"], list(metrics), "metric", "value")


def regional_weekly_from(p: DataFrame) -> DataFrame:
    """Weekly regional means of the five metrics, with empty weeks kept as null rows."""
    weekly = weekly_mean(p, ["region_id"], PANEL_METRICS, label=["region_name"])
    return fill_empty_weeks(weekly, ["region_id"], PANEL_METRICS, label=["region_name"])


def regional_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly regional means of the panel metrics, weeks ending Sunday."""
    return regional_weekly_from(inputs.panel(spark, data_dir))


def weekly_area_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly PCR cases per area with reporting days, highest incidence and closing total."""
    p = inputs.panel(spark, data_dir).withColumn("week_end", week_ending(F.col("date")))
    return p.groupBy("area_id", "week_end").agg(
        F.sum("cases_new").alias("cases_new"),
        F.count(F.lit(1)).alias("report_days"),
        F.max("incidence_7").alias("max_incidence_7"),
        F.max("incidence_14").alias("max_incidence_14"),
        F.max_by("cases_acc", "date").alias("cases_acc_end"),
    )


def region_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regional PCR totals and population-weighted cases per 100,000."""
    p = inputs.panel_with_population(spark, data_dir)
    agg = p.groupBy("region_id", "date").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum("cases_new").alias("cases_new"),
        F.sum("population").alias("population"),
    )
    return agg.withColumn(
        "cases_per_100k",
        F.when(F.col("population") != 0, F.col("cases_new") / F.col("population") * F.lit(100000.0)),
    )


def cases_by_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly new cases per area by test technique, with the PCR share."""
    per_code = inputs.case_feed(spark, data_dir).groupBy("iso_code", "date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNT_COLUMNS],
        F.count("cases_new_ag").alias("_ag_rows"),
    )
    daily = resolve_codes(per_code, inputs.table(spark, data_dir, "area_codes"), inputs.table(spark, data_dir, "areas")).groupBy("area_id", "date").agg(
        *[F.sum(c).alias(c) for c in (*COUNT_COLUMNS, "_ag_rows")])
    weekly = daily.withColumn("week_end", week_ending(F.col("date"))).groupBy("area_id", "week_end").agg(
        F.sum("cases_new").alias("total"),
        F.sum("cases_new_pcr").alias("pcr"),
        F.sum("cases_new_ac").alias("ac"),
        F.sum("cases_new_ag").alias("ag"),
        F.sum("cases_new_elisa").alias("elisa"),
        F.sum("cases_new_unk").alias("unk"),
        F.count(F.when(F.col("_ag_rows") > 0, 1)).alias("reported_ag"),
    )
    return weekly.withColumn(
        "pcr_share", F.when(F.col("total") != 0, F.col("pcr") / F.col("total"))
    )


def population_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's population on every day with case reports, from all census years.

    An area that lacks one year's figure still has a population, and rates of the year's end
    don't rest on a figure from its start.  An unknown code or an invalid date fails the job.
    """
    reported = inputs.case_feed(spark, data_dir).select("iso_code", "date").distinct()
    days = resolve_codes(reported, inputs.table(spark, data_dir, "area_codes"), inputs.table(spark, data_dir, "areas")).select("area_id", "date").distinct()
    return population_on(days, census_figures(inputs.table(spark, data_dir, "area_census")))


def case_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases per area, region and nation, for each day and each week ending Sunday.

    ``cases_new`` counts all test techniques, ``cases_pcr`` PCR only.  ``areas`` and
    ``report_days`` say how many areas and days with reports are behind a row.  The nation's
    place_id is 0.  All levels come from one pass over the counts per area and day.
    """
    daily = inputs.daily_counts(spark, data_dir, inputs.case_feed(spark, data_dir), ["cases_new", "cases_new_pcr"], ("region_id",))
    spread = daily.withColumn("week", week_ending(F.col("date")))
    places, times = (["area_id"], ["region_id"], []), (["date"], ["week"])
    sets = [[F.col(c) for c in place + time] for place in places for time in times]
    columns = ["area_id", "region_id", "date", "week"]
    cube = spread.withColumn("_area", F.col("area_id")).withColumn("_day", F.pow(F.lit(2), F.weekday("date")).cast("int")).groupingSets(
        sets, *[F.col(c) for c in columns]).agg(
        F.sum("cases_new").alias("cases_new"), F.sum("cases_new_pcr").alias("cases_pcr"), F.countDistinct("_area").alias("areas"),
        F.bit_count(F.bit_or("_day")).cast("long").alias("report_days"))
    level = F.when(F.col("area_id").isNotNull(), "area").when(F.col("region_id").isNotNull(), "region").otherwise("nation")
    return cube.select(
        level.alias("level"), F.coalesce("area_id", F.col("region_id").cast("long"), F.lit(0).cast("long")).alias("place_id"),
        F.when(F.col("date").isNotNull(), "day").otherwise("week").alias("period"), F.coalesce("date", "week").alias("period_end"),
        "cases_new", "cases_pcr", "areas", "report_days")


def smoothed_cases(spark: SparkSession, data_dir: str, bend: float = 100.0, week: float = 1.0) -> DataFrame:
    """The course of each area's daily PCR cases without weekday effects, noise and reporting gaps.

    One row for every calendar day between an area's first and last report; ``cases_new`` is
    null where there is none.  A larger ``bend`` gives a smoother trend, a larger ``week``
    weekday effects that cancel out more strictly.
    """
    def smoothed(key, rows):
        import numpy as np
        import pandas as pd

        rows = rows.sort_values("day")
        first = rows["day"].iloc[0]
        at = (rows["day"] - first).to_numpy()
        values = np.full(at[-1] + 1, np.nan)
        values[at] = rows["cases_new"]
        cases = pd.Series(pd.NA, index=range(len(values)), dtype="Int64")
        cases.iloc[at] = rows["cases_new"].to_numpy()
        return pd.DataFrame({"area_id": key[0], "day": first + np.arange(len(values)), "cases_new": cases, "trend": trend(values, bend, week)})

    daily = inputs.panel(spark, data_dir).select("area_id", F.unix_date("date").alias("day"), "cases_new")
    return daily.groupBy("area_id").applyInPandas(smoothed, "area_id long, day int, cases_new long, trend double").select(
        "area_id", F.date_from_unix_date("day").alias("date"), "cases_new", "trend")


def corrected_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cases per area with negative corrections moved back to the days that they correct.

    A day with fewer than 0 new cases withdraws cases of earlier days, the latest first, and
    becomes 0.  What earlier days can't cover stays negative, so an area's total never changes.
    """
    daily = inputs.panel(spark, data_dir).select("area_id", "date", "cases_new", "cases_acc")
    return settle_corrections(daily, "cases_new", "cases_acc").select("area_id", "date", "cases_new", "corrected")
