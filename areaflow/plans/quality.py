"""Data-quality reports: what in the inputs would make the jobs fail, drop or repeat rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.functions import is_grouped_int
from areaflow.operators.dimensions import census_parse_failures as _census_failures
from areaflow.operators.dimensions import census_population, census_rows, decode_codes, resolve_codes
from areaflow.plans import inputs
from areaflow.schemas import COUNT_COLUMNS


def _violations(keyed: DataFrame, table: str, rule: str) -> DataFrame:
    """Sum the ``n`` column of per-key counts into one (table, rule, violations) row."""
    return keyed.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def validate_inputs(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Violation counts per table and rule, one row per rule even when the count is 0.

    Row-level rules first count rows per key (code, name pair, locality), combined
    map-side, and only those small keyed counts meet the dimension tables.
    """
    def t(name: str) -> DataFrame:
        return inputs.table(spark, data_dir, name)

    cases, codes, areas, census, trips = t("case_reports"), t("area_codes"), t("areas"), t("area_census"), t("trips")
    names = areas.select("area_name").distinct()
    one = F.count(F.lit(1)).alias("n")
    per_code = cases.groupBy("iso_code").agg(one)
    per_pair = trips.groupBy("origin_name", "destination_name").agg(one)
    checks = [
        _violations(per_code.join(codes, "iso_code", "left_anti"), "case_reports", "unknown_code"),
        _violations(cases.where(F.try_to_date("report_date", "yyyy-MM-dd").isNull()).agg(one), "case_reports", "bad_date"),
        _violations(codes.join(areas, "area_name", "left_anti").agg(one), "area_codes", "unknown_name"),
        _violations(areas.groupBy("area_id").count().where(F.col("count") > 1).agg(one), "areas", "duplicate_id"),
        _violations(census_rows(census, year).where(~is_grouped_int("total")).agg(one), "area_census", "bad_number"),
        _violations(
            resolve_codes(per_code.select("iso_code"), codes, areas, strict=False)
            .where(F.col("area_id").isNotNull()).select("area_id").distinct()
            .join(census_population(census, year), "area_id", "left_anti").agg(one),
            "areas", "missing_population",
        ),
        _violations(
            trips.groupBy("trip_date", "origin_name", "destination_name").count().where(F.col("count") > 1).agg(one),
            "trips", "duplicate_edge",
        ),
        _violations(
            per_pair.join(names.select(F.col("area_name").alias("origin_name"), F.lit(1).alias("_o")), "origin_name", "left")
            .join(names.select(F.col("area_name").alias("destination_name"), F.lit(1).alias("_d")), "destination_name",
                  "left")
            .where(F.col("_o").isNull() | F.col("_d").isNull()),
            "trips", "unknown_area",
        ),
        _violations(
            t("locality_cases").groupBy("locality_code").agg(one).join(t("locality_census"), "locality_code", "left_anti"),
            "locality_cases", "missing_census",
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: span of its reports, reporting days and calendar days without a report."""
    daily = inputs.consolidated(spark, data_dir, measures=["cases_new"])
    spans = daily.groupBy("area_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("report_days"),
    )
    out = inputs.table(spark, data_dir, "areas").select("area_id").join(spans, "area_id", "left")
    return out.select(
        "area_id", "first_date", "last_date",
        F.coalesce(F.col("report_days"), F.lit(0)).alias("report_days"),
        (F.datediff("last_date", "first_date") + 1 - F.col("report_days")).cast("long").alias("missing_days"),
    )


def code_alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas reporting under several codes: how many, split days and PCR under aliases."""
    counts = inputs.case_feed(spark, data_dir).groupBy("iso_code", "date").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("cases_new_pcr"), F.lit(0)).alias("pcr"))
    r = resolve_codes(counts, inputs.table(spark, data_dir, "area_codes"), inputs.table(spark, data_dir, "areas"))
    per_code = r.groupBy("area_id", "iso_code").agg(F.sum("n").alias("n"), F.sum("pcr").alias("pcr"))
    per_area = per_code.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("codes"),
        F.sum("pcr").alias("_pcr"),
        F.min(F.struct((-F.col("n")).alias("n"), "iso_code", "pcr")).alias("_top"),
    ).where(F.col("codes") >= 2)
    split = (
        r.groupBy("area_id", "date").count().where(F.col("count") >= 2)
        .groupBy("area_id").agg(F.count(F.lit(1)).alias("split_days"))
    )
    out = per_area.join(split, "area_id", "left")
    return out.select(
        "area_id", "codes", F.coalesce(F.col("split_days"), F.lit(0)).alias("split_days"),
        (F.col("_pcr") - F.col("_top.pcr")).alias("alias_pcr"),
    )


def negative_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case rows carrying negative counts, with their area where the code resolves."""
    raw = inputs.table(spark, data_dir, "case_reports")
    decoded = decode_codes(inputs.table(spark, data_dir, "area_codes"), inputs.table(spark, data_dir, "areas"),
                           strict=False).select("iso_code", "area_id")
    negatives = reduce(lambda a, b: a + b, [F.when(F.col(c) < 0, 1).otherwise(0) for c in COUNT_COLUMNS])
    rows = raw.withColumn("negatives", negatives.cast("int")).where(F.col("negatives") > 0)
    return rows.join(decoded, "iso_code", "left").select(
        "iso_code", "report_date", "area_id", "negatives", "cases_new_pcr"
    )


def census_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows whose place label or total cannot be parsed, one row per reason."""
    return _census_failures(inputs.table(spark, data_dir, "area_census"))


def duplicate_edge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip edges delivered more than once on a day, whether the copies agree and how many
    flux values they carry.  Two map-side-combined aggregations, no per-edge collection."""
    trips = inputs.table(spark, data_dir, "trips")
    key = ["trip_date", "origin_name", "destination_name"]
    variants = trips.groupBy(*key, "origin_id", "destination_id", "flux").agg(F.count(F.lit(1)).alias("n"))
    agg = variants.groupBy(*key).agg(
        F.sum("n").alias("copies"),
        (F.count(F.lit(1)) == 1).alias("identical"),
        F.count_distinct("flux").alias("flux_values"),
    )
    return agg.where(F.col("copies") > 1)


def trip_area_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip sides whose name or id is unknown, or whose name and id name different areas.

    A side has one row, with the first of these reasons that applies.

    Problems are found on the distinct (name, id) pairs, a small table, and only then
    matched back to the trip rows, so the large join is with a tiny right side.
    """
    trips = inputs.table(spark, data_dir, "trips")
    areas = inputs.table(spark, data_dir, "areas")
    sides = trips.select(
        "trip_date",
        F.explode(F.array(
            F.struct(F.lit("origin").alias("side"), F.col("origin_name").alias("name"), F.col("origin_id").alias("id")),
            F.struct(F.lit("destination").alias("side"), F.col("destination_name").alias("name"),
                     F.col("destination_id").alias("id")),
        )).alias("s"),
    ).select("trip_date", "s.*")
    pairs = sides.select("name", "id").distinct()
    by_name = areas.select(F.col("area_name").alias("name"), F.col("area_id").alias("_name_id"))
    by_id = areas.select(F.col("area_id").alias("id"), F.lit(True).alias("_id_known"))
    checked = pairs.join(by_name, "name", "left").join(by_id, "id", "left")
    reason = (
        F.when(F.col("_name_id").isNull(), F.lit("unknown_name"))
        .when(F.col("_id_known").isNull(), F.lit("unknown_id"))
        .when(F.col("_name_id") != F.col("id"), F.lit("mismatch"))
    )
    problems = checked.select(F.col("name").alias("_p_name"), F.col("id").alias("_p_id"), reason.alias("reason")).where(
        F.col("reason").isNotNull())
    joined = sides.join(
        problems, on=[F.col("name").eqNullSafe(F.col("_p_name")), F.col("id").eqNullSafe(F.col("_p_id"))]
    )
    return joined.select("trip_date", "side", "name", "id", "reason")


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case feed codes that do not resolve to an area, with row counts and date span."""
    raw = inputs.table(spark, data_dir, "case_reports")
    per_code = raw.groupBy("iso_code").agg(
        F.count(F.lit(1)).alias("rows"), F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date")
    )
    decoded = decode_codes(inputs.table(spark, data_dir, "area_codes"), inputs.table(spark, data_dir, "areas"),
                           strict=False).select("iso_code", "area_id", F.lit(True).alias("_known"))
    j = per_code.join(decoded, "iso_code", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("no_code")).when(F.col("area_id").isNull(), F.lit("no_area"))
    return j.select("iso_code", reason.alias("reason"), "rows", "first_date", "last_date").where(F.col("reason").isNotNull())
