"""Learned models over the panel: a short-range incidence forecast and curve clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.functions import week_ending
from areaflow.plans import inputs, mobility
from areaflow.session import materialize

FORECAST_FEATURES = ("incidence_14", "incidence_7", "incidence_14_prev_week", "exposure_14")


def forecast_rows(panel: DataFrame, exposure: DataFrame, horizon: int = 7) -> DataFrame:
    """Feature rows per area and day, using the panel and inbound exposure up to that day,
    with the label: the same area's 14-row incidence ``horizon`` days later."""
    p = panel.select("area_id", "date", "incidence_14", "incidence_7").where(
        F.col("incidence_14").isNotNull() & F.col("incidence_7").isNotNull()
    )
    prev = p.select("area_id", F.date_add("date", 7).alias("date"), F.col("incidence_14").alias("incidence_14_prev_week"))
    label = p.select("area_id", F.date_sub("date", horizon).alias("date"), F.col("incidence_14").alias("label"))
    exp = exposure.select("area_id", "date", "exposure_14")
    rows = p.join(prev, ["area_id", "date"], "left").join(exp, ["area_id", "date"], "left").join(label, ["area_id", "date"], "left")
    return rows.select(
        "area_id", "date", "label",
        *[F.coalesce(F.col(c), F.col("incidence_14")).cast("double").alias(c) if c == "incidence_14_prev_week"
          else F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FORECAST_FEATURES],
    )


def incidence_forecast(spark: SparkSession, data_dir: str, split_date: str = "2021-01-01", horizon: int = 7) -> DataFrame:
    """Forecast each area's 14-row incidence ``horizon`` days ahead.

    A Huber-loss linear model, trained on Spark over rows dated before ``split_date``,
    predicts the change from today's incidence; rows from ``split_date`` on are scored.  The
    feature rows, one per area and day, are written once: training and scoring both read them,
    and without that each would pair all trips with the panel again.
    """
    panel = mobility.shared_panel(spark, data_dir)
    exposure = mobility.exposure_from(mobility.mobility_long_from(panel, inputs.table(spark, data_dir, "trips")))
    rows = materialize(forecast_rows(panel, exposure, horizon).where(F.col("label").isNotNull()), "forecast_rows")
    rows = rows.withColumn("delta", F.col("label").cast("double") - F.col("incidence_14"))
    assembled = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features").transform(rows)
    cut = F.lit(split_date).cast("date")
    train = assembled.where(F.col("date") < cut)
    test = assembled.where(F.col("date") >= cut)
    model = LinearRegression(featuresCol="features", labelCol="delta", loss="huber", regParam=0.0, maxIter=200).fit(train)
    scored = model.transform(test)
    return scored.select(
        "area_id", "date", (F.col("incidence_14") + F.col("prediction")).alias("predicted"),
        F.col("label").cast("long").alias("actual"),
    )


def area_curve_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster areas by the shape of their weekly mean 14-row incidence curve.

    Each curve spans the panel's whole calendar of weeks (missing weeks are 0) and is
    scaled by its own peak, so clusters group epidemics by timing and shape, not size.
    """
    panel = inputs.panel(spark, data_dir).withColumn("week_end", week_ending(F.col("date")))
    weekly = panel.groupBy("area_id", "week_end").agg(F.avg(F.coalesce("incidence_14", F.lit(0))).alias("v"))
    first = weekly.agg(F.min("week_end")).scalar()
    last = weekly.agg(F.max("week_end")).scalar()
    curves = weekly.groupBy("area_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week_end", "v"))).alias("m"),
        F.max("v").alias("peak"),
        F.max_by("week_end", "v").alias("peak_week_end"),
    )
    curves = curves.withColumn("_calendar", F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
    shaped = curves.withColumn(
        "curve",
        F.transform("_calendar", lambda w: F.coalesce(F.col("m")[w], F.lit(0.0)) / F.greatest(F.col("peak"), F.lit(1e-9))),
    ).withColumn("features", array_to_vector("curve"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(shaped)
    out = model.transform(shaped)
    return out.select("area_id", F.col("cluster").cast("int"), "peak", "peak_week_end")
