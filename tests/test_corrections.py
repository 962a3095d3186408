"""Negative corrections moved back to earlier days, against a row-by-row version."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from areaflow.operators.timeseries import running_total, settle_corrections
from areaflow.plans import area
from tests.conftest import data_root


def settled(values):
    out = list(values)
    for i, value in enumerate(out):
        for j in range(i - 1, -1, -1):
            if value < 0 < out[j]:
                taken = min(out[j], -value)
                out[j] -= taken
                value += taken
        out[i] = value
    return out


def test_corrections_are_taken_from_the_latest_earlier_days(spark):
    chance = random.Random(8)
    series = {1: [-3, 5, -1, 0, 4, -6, -9, 2], 2: [4, 4, -5, 3, -1], 3: [0], 4: [-2]}
    series |= {k: [chance.randint(-9, 9) for _ in range(40)] for k in range(5, 25)}
    rows = spark.createDataFrame([(k, i, v) for k, values in series.items() for i, v in enumerate(values)], "area_id long, date int, cases_new long")
    found = defaultdict(list)
    for r in settle_corrections(running_total(rows, "cases_new", "total"), "cases_new", "total").orderBy("area_id", "date").collect():
        found[r.area_id].append(r.corrected)
    assert found == {k: settled(values) for k, values in series.items()}
    assert found[2] == [3, 0, 0, 2, 0]


def test_corrected_cases_keep_each_total(spark):
    found = area.corrected_cases(spark, f"{data_root()}/sf0.001")
    sums = found.groupBy("area_id").agg(F.sum("cases_new").alias("before"), F.sum("corrected").alias("after"))
    assert sums.where("before != after").isEmpty() and not sums.isEmpty()
    assert found.where("corrected > greatest(cases_new, 0)").isEmpty()
