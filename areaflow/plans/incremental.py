"""Incremental maintenance of the stored area panel from new deliveries of case rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.plans import inputs
from areaflow.schemas import PANEL, PANEL_COLUMNS
from areaflow.session import materialize
from areaflow.streaming.tables import add_batch, newest, read_batches

AREA = ("area_id", "area_name", "region_id", "region_name")


def stored_panel(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The panel stored at ``path``, after all deliveries or those numbered below ``before``."""
    rows = read_batches(spark, path, PANEL)
    return newest(rows if before is None else rows.where(F.col("batch") < before), ["area_id", "date"]).select(*PANEL_COLUMNS)


def merge_delivery(spark: SparkSession, data_dir: str, feed: DataFrame, path: str, number: int) -> DataFrame:
    """Merge delivery ``number`` of typed case rows into the panel stored at ``path``, by (area_id, date).

    The first delivery creates the panel.  A later one adds its daily counts to the stored
    ones, and every area that it touches is rebuilt from its merged counts, since one new day
    changes all later cumulative, growth and window values.  Other areas stay as they are.
    Applying a delivery again builds on the ones before it and so changes nothing.
    """
    daily = inputs.daily_counts(spark, data_dir, feed, ["cases_new_pcr"], AREA[1:]).withColumnRenamed("cases_new_pcr", "cases_new")
    new = materialize(daily, "delivery")
    touched = stored_panel(spark, path, number).join(new.select("area_id").distinct(), "area_id", "left_semi")
    merged = touched.select(*new.columns).unionByName(new).groupBy(*AREA, "date").agg(F.sum("cases_new").alias("cases_new"))
    add_batch(inputs.build_panel(merged, inputs.population(spark, data_dir)).select(*PANEL_COLUMNS), path, number)
    return stored_panel(spark, path)


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Area-days on which two panels differ: added, removed, or revised in cases or incidence.

    Both panels have unique (area_id, date).  A null incidence differs from a number only.
    """
    def side(panel: DataFrame, label: str) -> DataFrame:
        return panel.select("area_id", "date", F.lit(True).alias(f"_{label}"),
                            *[F.col(c).alias(f"{label}_{c}") for c in ("cases_new", "incidence_14")])

    both = side(old, "old").join(side(new, "new"), ["area_id", "date"], "full_outer")
    same = F.col("old_cases_new").eqNullSafe(F.col("new_cases_new")) & F.col("old_incidence_14").eqNullSafe(F.col("new_incidence_14"))
    change = (F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed"))
              .when(~same, F.lit("revised")))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "area_id", "date", "change", "old_cases_new", "new_cases_new", "old_incidence_14", "new_incidence_14")
