"""Jobs on a copy of the sf0.01 tables where one area holds over a third of the case feed.

The repeated rows are made up for the test: copies of one area's real rows.
"""

import pytest
from pyspark.sql import functions as F

from areaflow.plans import analytics, area, mobility
from areaflow.plans import reference_sql as R
from tests.compare import assert_same, duck
from tests.conftest import data_root

TABLES = ("areas", "area_codes", "area_census", "trips", "locality_census", "locality_cases", "locality_shapes")


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    src = f"{data_root()}/sf0.01"
    out = tmp_path_factory.mktemp("skewed")
    for t in TABLES:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(str(out / f"{t}.parquet"))
    feed = spark.read.parquet(f"{src}/case_reports.parquet")
    hot = feed.groupBy("iso_code").count().orderBy(F.desc("count"), "iso_code").first()["iso_code"]
    copies = feed.where(F.col("iso_code") == hot).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(25)))).drop("_copy")
    feed.unionByName(copies).write.parquet(str(out / "case_reports.parquet"))
    return str(out)


def test_one_area_holds_a_third(spark, skewed):
    feed = spark.read.parquet(f"{skewed}/case_reports.parquet")
    top = feed.groupBy("iso_code").count().agg(F.max("count")).first()[0]
    assert top * 3 > feed.count()


@pytest.mark.parametrize("job,sql", [
    (area.area_panel, R.AREA_INCIDENCE_SQL),
    (area.consolidate_codes, R.CONSOLIDATE_CODES_SQL),
    (area.regional_weekly, R.REGIONAL_WEEKLY_SQL),
    (mobility.inbound_exposure, R.INBOUND_EXPOSURE_SQL),
    (mobility.top_exposure_origins, R.TOP_EXPOSURE_ORIGINS_SQL),
    (analytics.area_incidence_rank, R.AREA_INCIDENCE_RANK_SQL),
    (analytics.doubling_time, R.DOUBLING_TIME_SQL),
])
def test_skewed_feed_matches_reference_sql(spark, skewed, job, sql):
    assert_same(job(spark, skewed), duck(skewed), sql)
