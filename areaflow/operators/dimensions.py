"""Area dimension work: code lookup, alias consolidation and census parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaflow.functions import is_grouped_int, leading_int, parse_grouped_int, required
from areaflow.schemas import COUNT_COLUMNS

AREA_COLUMNS = ("area_id", "area_name", "region_id", "region_name")


def decode_codes(codes: DataFrame, areas: DataFrame, strict: bool = True) -> DataFrame:
    """Resolve each code of the dictionary to its area and region.

    Names match as exact text.  With ``strict``, a code whose name has no area fails the
    job; otherwise its area columns are null.  Two codes for one name give two rows.
    """
    joined = codes.select("iso_code", "area_name").join(
        areas.select(*AREA_COLUMNS), on="area_name", how="left"
    )
    area_id = F.col("area_id")
    if strict:
        area_id = required(
            area_id,
            F.concat(F.lit("area code "), F.col("iso_code"), F.lit(" names an unknown area: "), F.col("area_name")),
        )
    return joined.select("iso_code", area_id.alias("area_id"), "area_name", "region_id", "region_name")


def resolve_codes(cases: DataFrame, codes: DataFrame, areas: DataFrame, strict: bool = True) -> DataFrame:
    """Attach area id, name and region to every case row through its code.

    Two lookups, code to name and name to area, each against a single table, so the
    planner checks each side's real size before choosing a broadcast.  With ``strict`` an
    unknown code, or a code naming an unknown area, fails the job; the check sits inside
    ``area_id``, which every later grouping uses.  Only codes that occur in ``cases`` are
    checked.
    """
    named = cases.join(codes.select("iso_code", F.col("area_name").alias("_code_name")), on="iso_code", how="left")
    dim = areas.select(F.col("area_name").alias("_code_name"), "area_id", "region_id", "region_name")
    joined = named.join(dim, on="_code_name", how="left")
    area_id = F.col("area_id")
    if strict:
        message = F.when(
            F.col("_code_name").isNull(), F.concat(F.lit("unknown area code: "), F.col("iso_code"))
        ).otherwise(
            F.concat(F.lit("area code "), F.col("iso_code"), F.lit(" names an unknown area: "), F.col("_code_name"))
        )
        area_id = required(area_id, message)
    return joined.select(
        *[c for c in cases.columns],
        area_id.alias("area_id"),
        F.col("_code_name").alias("area_name"),
        "region_id",
        "region_name",
    )


def consolidate(resolved: DataFrame, measures=COUNT_COLUMNS, keys=("area_id", "date"), carry=()) -> DataFrame:
    """One row per key with every measure summed over aliases and repeated rows.

    Nulls are skipped and a sum of only nulls is 0, so totals are conserved.  ``carry``
    names columns that depend on the key only (area name, region) and ride along as
    grouping columns instead of needing a join afterwards.
    """
    return resolved.groupBy(*keys, *carry).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures]
    )


def census_rows(census: DataFrame, year: int = 2019, sex: str = "Total", national: str = "Total") -> DataFrame:
    """Census rows of one year for both sexes, without the national total rows."""
    return census.where(
        (F.col("sex") == sex) & (F.col("period") == year) & (F.trim(F.col("place")) != national)
    )


def census_figures(census: DataFrame, sex: str = "Total", national: str = "Total") -> DataFrame:
    """One population per area and year (``period``), both sexes, parsed from the census text.

    The area id is the leading integer of the trimmed place; thousands dots are removed
    from the total.  National totals and unparseable totals are skipped, exact repeats count
    once, and an area with two different values for a year has none for it.
    """
    parsed = census.where((F.col("sex") == sex) & (F.trim(F.col("place")) != national)).select(
        leading_int("place").alias("area_id"), "period", parse_grouped_int("total").alias("population")
    )
    return (
        parsed.where(F.col("area_id").isNotNull() & F.col("population").isNotNull())
        .groupBy("area_id", "period")
        .agg(F.min("population").alias("population"), F.max("population").alias("_hi"))
        .where(F.col("population") == F.col("_hi"))
        .select("area_id", "period", "population")
    )


def census_population(census: DataFrame, year: int = 2019) -> DataFrame:
    """One population per area for ``year``, both sexes; see :func:`census_figures`."""
    return census_figures(census.where(F.col("period") == year)).select("area_id", "population")


def population_on(days: DataFrame, figures: DataFrame, month: int = 7, day: int = 1) -> DataFrame:
    """``days`` (area_id, date) with the area's population on that date, and basis_year.

    A year's figure holds on its ``month`` and ``day``.  Between two figures population follows
    the straight line through them, by days; before the first and after the last it is the
    nearest one.  basis_year is the year of the latest figure up to the date.  An area without
    figures has nulls.
    """
    dated = F.struct(F.make_date("period", F.lit(month), F.lit(day)).alias("day"), F.col("period").alias("year"), "population")
    by_area = figures.groupBy("area_id").agg(F.array_sort(F.collect_list(dated)).alias("_figures"))
    past = F.filter("_figures", lambda f: f["day"] <= F.col("date"))
    ahead = F.filter("_figures", lambda f: f["day"] > F.col("date"))
    placed = days.join(by_area, "area_id", "left").select(
        *days.columns, F.get(past, F.size(past) - 1).alias("_before"), F.get(ahead, F.lit(0)).alias("_after"))
    before, after = F.col("_before.population").cast("double"), F.col("_after.population").cast("double")
    way = F.datediff("date", "_before.day") / F.datediff("_after.day", "_before.day")
    return placed.select(
        *days.columns, F.coalesce(before + (after - before) * way, before, after).alias("population"), F.col("_before.year").cast("int").alias("basis_year"))


def census_table(census: DataFrame, national: str = "Total") -> DataFrame:
    """The whole census as a typed table of population per area, sex and year.

    National rows keep a null area id.  Exact repeats count once; conflicting values for
    one area, sex and year both stay.
    """
    trimmed = F.trim(F.col("place"))
    rows = census.select(trimmed.alias("place"), "sex", "period", "total").distinct()
    is_national = F.col("place") == national
    return rows.select(
        F.when(~is_national, leading_int("place")).alias("area_id"),
        F.trim(F.regexp_replace("place", r"^\d+", "")).alias("area_label"),
        "sex",
        "period",
        parse_grouped_int("total").alias("population"),
    )


def census_parse_failures(census: DataFrame, national: str = "Total") -> DataFrame:
    """Census rows whose place has no leading id or whose total is not a number."""
    trimmed = F.trim(F.col("place"))
    base = census.where(trimmed != national)
    no_id = base.where(~F.coalesce(trimmed.rlike(r"^[0-9]+ "), F.lit(False))).withColumn(
        "reason", F.lit("no_id")
    )
    bad_total = base.where(~is_grouped_int("total")).withColumn("reason", F.lit("bad_total"))
    return no_id.unionByName(bad_total).select("place", "sex", "period", "total", "reason")
