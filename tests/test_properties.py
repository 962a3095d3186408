"""Properties that must hold on any input, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from areaflow.operators.dimensions import consolidate, resolve_codes
from areaflow.plans import area, inputs, mobility
from areaflow.schemas import COUNT_COLUMNS
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf():
    return f"{data_root()}/sf0.01"


def test_consolidation_conserves_totals(spark, sf):
    feed = spark.read.parquet(f"{sf}/case_reports.parquet")
    raw = feed.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNT_COLUMNS]).first()
    merged = area.consolidate_codes(spark, sf).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]).first()
    assert raw.asDict() == merged.asDict()


def test_last_running_value_is_the_area_sum(spark, sf):
    run = area.running_total(spark, sf)
    last = run.groupBy("area_id").agg(F.max_by("running", "date").alias("last"), F.sum("value").alias("total"))
    assert last.where(F.col("last") != F.col("total")).count() == 0


def test_flow_halves_partition_the_trips(spark, sf):
    flows = mobility.split_flows(spark, sf)
    total = spark.read.parquet(f"{sf}/trips.parquet").count()
    counts = {r["internal"]: r["count"] for r in flows.groupBy("internal").count().collect()}
    assert set(counts) <= {True, False} and sum(counts.values()) == total == flows.count()


def test_matrix_unpivots_to_the_long_table(spark, sf):
    origins = mobility.hot_origins(spark, sf)
    long = mobility.mobility_long(spark, sf).where(F.col("origin_name").isin(origins))
    wide = mobility.matrix_hot_from(mobility.shared_panel(spark, sf), spark.read.parquet(f"{sf}/trips.parquet"), origins)
    parts = [
        wide.select("date", "area_id", F.lit(name).alias("origin_name"), F.col(f"o{k}_flux").alias("flux"),
                    F.col(f"o{k}_incidence_14").alias("origin_incidence_14"),
                    F.col(f"o{k}_incidence_7").alias("origin_incidence_7"))
        .where(F.col("origin_incidence_14").isNotNull())
        for k, name in enumerate(origins, start=1)
    ]
    unpivoted = parts[0]
    for p in parts[1:]:
        unpivoted = unpivoted.unionByName(p)
    cols = ["date", "area_id", "origin_name", "flux", "origin_incidence_14", "origin_incidence_7"]
    assert sorted(map(tuple, unpivoted.select(*cols).collect())) == sorted(map(tuple, long.select(*cols).collect()))


def test_row_and_day_windows_agree_without_gaps(spark, sf):
    rows = area.rolling_sum(spark, sf).withColumnRenamed("sum_7", "r7").withColumnRenamed("sum_14", "r14")
    days = area.rolling_sum_days(spark, sf).withColumnRenamed("sum_7", "d7").withColumnRenamed("sum_14", "d14")
    w = Window.partitionBy("area_id").orderBy("date")
    joined = rows.join(days, ["area_id", "date"]).withColumn(
        "span", F.datediff("date", F.lag("date", 13).over(w))
    )
    gap_free = joined.where(F.col("span") == 13)
    assert gap_free.count() > 0
    assert gap_free.where((F.col("r7") != F.col("d7")) | (F.col("r14") != F.col("d14"))).count() == 0


def test_panel_ignores_input_order_and_partitioning(spark, sf):
    codes = spark.read.parquet(f"{sf}/area_codes.parquet")
    areas = spark.read.parquet(f"{sf}/areas.parquet")
    pop = inputs.population(spark, sf)
    feed = inputs.case_feed(spark, sf)

    def panel(f):
        daily = consolidate(resolve_codes(f, codes, areas), ["cases_new_pcr"],
                            carry=("area_name", "region_id", "region_name")).withColumnRenamed("cases_new_pcr", "cases_new")
        return sorted(map(tuple, inputs.build_panel(daily, pop).drop("population").collect()))

    base = panel(feed)
    assert panel(feed.repartition(1)) == base
    assert panel(feed.orderBy(F.rand(7)).repartition(37)) == base


def test_matrix_keys_equal_the_long_table_keys(spark, sf):
    panel = inputs.panel(spark, sf)
    trips = spark.read.parquet(f"{sf}/trips.parquet")
    keys = mobility.matrix_keys(panel, trips)
    long = mobility.mobility_long_from(panel, trips).select("date", "area_id", "area_name").distinct()
    assert keys.count() == long.count() > 0
    assert keys.exceptAll(long).count() == 0
