"""Analyses of the area panel: peaks, rankings, quantiles, doubling times and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from areaflow.plans import inputs


def peak_incidence_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's highest 14-row incidence, the first day it was reached and how often.

    An area without incidence, for want of residents, keeps its row with a null peak.  The
    panel is already partitioned by area, so the per-area window adds no shuffle.
    """
    p = inputs.panel(spark, data_dir)
    w = Window.partitionBy("area_id")
    at_peak = p.withColumn("_peak", F.max("incidence_14").over(w)).where(F.col("incidence_14").eqNullSafe(F.col("_peak")))
    return at_peak.groupBy("area_id").agg(
        F.max("area_name").alias("area_name"),
        F.max("_peak").alias("peak_incidence_14"),
        F.min("date").alias("peak_date"),
        F.count(F.lit(1)).alias("days_at_peak"),
        F.min_by("cases_acc", "date").alias("cases_acc_at_peak"),
    )


def area_incidence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each area by 14-row incidence per day, within its region and nationally.

    Ranks are computed over the distinct incidence values of a day (with how many areas
    hold each), not over its areas: the number of distinct values is bounded by the range
    of incidence, while a day's areas grow with the data, so no task gathers a whole day.
    The panel is written once and read by the three branches.
    """
    from areaflow.plans.mobility import shared_panel

    p = shared_panel(spark, data_dir).select("area_id", "date", "region_id", "incidence_14")
    desc = F.col("incidence_14").desc_nulls_last()
    by_day = Window.partitionBy("date")
    overall = p.groupBy("date", "incidence_14").agg(F.count(F.lit(1)).alias("_n")).select(
        "date", "incidence_14",
        F.dense_rank().over(by_day.orderBy(desc)).alias("overall_rank"),
        F.sum("_n").over(by_day).alias("areas_that_day"),
    )
    regional = p.select("region_id", "date", "incidence_14").distinct().withColumn(
        "region_rank", F.dense_rank().over(Window.partitionBy("region_id", "date").orderBy(desc))
    )
    out = (
        p.alias("p")
        .join(overall.alias("o"), (F.col("p.date") == F.col("o.date"))
              & F.col("p.incidence_14").eqNullSafe(F.col("o.incidence_14")))
        .join(regional.alias("r"), (F.col("p.date") == F.col("r.date")) & (F.col("p.region_id") == F.col("r.region_id"))
              & F.col("p.incidence_14").eqNullSafe(F.col("r.incidence_14")))
    )
    return out.select(
        "p.area_id", "p.date", "p.region_id", "p.incidence_14",
        F.col("region_rank").cast("int"), F.col("overall_rank").cast("int"), F.col("areas_that_day").cast("long"),
    )


def approx_incidence_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Daily median and 90th percentile of 14-row incidence across areas.

    ``percentile_approx`` keeps a fixed-size sketch per day, merged map-side; with the
    default accuracy the rank error is at most one in ten thousand.
    """
    p = inputs.panel(spark, data_dir)
    q = p.groupBy("date").agg(
        F.count(F.lit(1)).alias("areas"),
        F.percentile_approx("incidence_14", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("date", "areas", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


DOUBLING_SCHEMA = StructType([
    StructField("area_id", LongType()),
    StructField("date", DateType()),
    StructField("cases_acc", LongType()),
    StructField("half_date", DateType()),
    StructField("doubling_days", IntegerType()),
])


def doubling_search():
    """The per-area search run inside tasks: for each day, the latest earlier date whose
    total is at most half of that day's.

    Keeps a stack of earlier rows with strictly increasing totals (a later row with a
    total no larger makes an older one irrelevant) and binary-searches it, so an area
    costs O(n log n) instead of comparing every pair of days.  Returned as a nested
    function so it ships to the Python workers by value, needing only pandas there.
    """

    def search(pdf):
        import bisect

        import pandas as pd

        pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
        acc = pdf["cases_acc"].tolist()
        dates = pdf["date"].tolist()
        stack_twice: list = []
        stack_idx: list = []
        half = []
        for i, a in enumerate(acc):
            pos = bisect.bisect_right(stack_twice, a)
            half.append(stack_idx[pos - 1] if pos > 0 else None)
            while stack_twice and stack_twice[-1] >= 2 * a:
                stack_twice.pop()
                stack_idx.pop()
            stack_twice.append(2 * a)
            stack_idx.append(i)
        half_dates = [dates[j] if j is not None else None for j in half]
        out = pd.DataFrame({"area_id": pdf["area_id"], "date": dates, "cases_acc": acc, "half_date": half_dates})
        out["doubling_days"] = pd.array(
            [(d - h).days if h is not None else None for d, h in zip(dates, half_dates)], dtype="Int32"
        )
        return out[out["cases_acc"] > 0]

    return search


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each area's cumulative PCR cases took to double, for every panel day.

    Grouped by area, whose rows are bounded by the number of days in the panel.
    """
    p = inputs.panel(spark, data_dir).select("area_id", "date", "cases_acc")
    return p.groupBy("area_id").applyInPandas(doubling_search(), DOUBLING_SCHEMA)


def outbreak_alerts(spark: SparkSession, data_dir: str, threshold: int = 250) -> DataFrame:
    """Days on which an area's 14-row incidence reaches ``threshold`` from below."""
    p = inputs.panel(spark, data_dir).select("area_id", "date", "incidence_14")
    w = Window.partitionBy("area_id").orderBy("date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    p = p.withColumn("_rn", F.row_number().over(w)).withColumn("previous_14", F.lag("incidence_14").over(w))
    p = p.withColumn("_last_high", F.max(F.when(F.col("incidence_14") >= threshold, F.col("_rn"))).over(before))
    alerts = p.where((F.col("incidence_14") >= threshold) & (F.col("previous_14") < threshold))
    return alerts.select(
        "area_id", "date", "incidence_14", "previous_14",
        (F.col("_rn") - 1 - F.coalesce(F.col("_last_high"), F.lit(0))).cast("long").alias("days_below"),
    )
