"""Jobs over trips between areas, alone or paired with the area panel."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaflow.functions import week_ending
from areaflow.operators import flows
from areaflow.operators.ranking import top_k
from areaflow.operators.segments import steady_periods
from areaflow.plans import inputs
from areaflow.session import materialize
from areaflow.sources.publish import publish, read_version
from areaflow.sources.text import write_delimited

LOG = logging.getLogger(__name__)

MOBILITY_COLUMNS = (
    "date", "area_id", "area_name", "region_id", "region_name", "cases_new", "cases_acc",
    "cases_growth_pct", "incidence_14", "incidence_7", "flux_intra", "origin_name", "flux",
    "origin_incidence_14", "origin_incidence_7",
)


def split_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips flagged as inside one area or between two areas."""
    return flows.split_flows(inputs.table(spark, data_dir, "trips"))


def _origin_metrics(panel: DataFrame, trips: DataFrame) -> DataFrame:
    return flows.attach_origin_metrics(trips, panel)


def origin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between two areas with the origin's incidence on the trip's day."""
    return _origin_metrics(inputs.panel(spark, data_dir), inputs.table(spark, data_dir, "trips"))


def internal_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with the area's trips within itself that day."""
    from areaflow.schemas import PANEL_COLUMNS

    p = flows.attach_internal_flux(inputs.panel(spark, data_dir), inputs.table(spark, data_dir, "trips"))
    return p.select(*PANEL_COLUMNS, "flux_intra")


def mobility_long_from(panel: DataFrame, trips: DataFrame) -> DataFrame:
    """Each destination's panel row and own trips, paired with every inbound trip.

    The panel feeds both sides, pruned to different columns, so pass a written panel
    (:func:`shared_panel`, or a published one) to compute it only once.
    """
    inflows = _origin_metrics(panel, trips)
    destinations = flows.attach_internal_flux(panel, trips)
    return flows.attach_inflows(destinations, inflows).select(*MOBILITY_COLUMNS)


def shared_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel written once to the shared folder, for jobs that read it more than once.

    Its two uses prune it to different columns, so Spark cannot reuse one exchange for
    both; writing it once computes it once and cuts its lineage.
    """

    return materialize(inputs.panel(spark, data_dir), "panel")


def mobility_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long mobility table, unordered and unpublished."""
    return mobility_long_from(shared_panel(spark, data_dir), inputs.table(spark, data_dir, "trips"))


def mobility_incidence(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the long mobility table as ``mobility`` and return it ordered by name and date."""
    root = inputs.publish_root(spark, root)
    version = publish(mobility_long(spark, data_dir), root, "mobility")
    return read_version(spark, root, "mobility", version).orderBy("area_name", "date", "origin_name")


def hot_origins(spark: SparkSession, data_dir: str, area_ids=range(1, 9)) -> list[str]:
    """Names of the listed areas in code-point order; a short, bounded list."""
    ids = [int(i) for i in area_ids]
    names = inputs.table(spark, data_dir, "areas").where(F.col("area_id").isin(ids)).select("area_name")
    return sorted(r[0] for r in names.collect())


def reject_repeated_trips(trips: DataFrame) -> None:
    """Fail when two trips share date, origin and destination, whether or not their areas have panel rows.

    Equal trips have equal hashes, so the names are compared only if two hashes are equal.
    """
    hashes = trips.select(F.xxhash64("trip_date", "origin_name", "destination_name").alias("hash"))
    if hashes.groupBy("hash").count().where("count > 1").isEmpty():
        return
    copies = trips.groupBy("trip_date", "origin_name", "destination_name").count()
    copies.agg(F.count(flows.no_repeats(F.col("count")).cast("string"))).collect()


def matrix_hot_from(panel: DataFrame, trips: DataFrame, origins: list[str]) -> DataFrame:
    """The wide matrix of the listed origins, numbered o1, o2, ...; a repeated trip fails the job."""
    reject_repeated_trips(trips)
    rows = flows.attach_internal_flux(panel, trips).join(inbound_days(panel, trips), ["area_name", "date"], "left_semi")
    return flows.pivot_origins(rows, _origin_metrics(panel, trips), origins, [f"o{i + 1}" for i in range(len(origins))])


def mobility_matrix_hot(spark: SparkSession, data_dir: str, area_ids=range(1, 9),
                        out_dir: str | None = None) -> DataFrame:
    """Wide matrix for a fixed list of origins, written as text with one header row.

    Origins are numbered ``o1``, ``o2``, ... in code-point order of their names.  A
    repeated (date, origin, destination) trip fails the job.
    """
    from areaflow.sources.text import read_delimited

    origins = hot_origins(spark, data_dir, area_ids)
    wide = matrix_hot_from(shared_panel(spark, data_dir), inputs.table(spark, data_dir, "trips"), origins)
    path = out_dir or inputs.scratch_path(spark, "mobility_matrix_hot")
    write_delimited(wide, path)
    return read_delimited(spark, path, wide.schema).orderBy("area_name", "date")


def mobility_matrix_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide matrix over every origin that has a panel row, three columns per origin.

    Column groups are named after the origins, sorted in code-point order.  The width grows
    with the number of areas; the long table holds the same values at any size.
    """
    panel = shared_panel(spark, data_dir)
    trips = inputs.table(spark, data_dir, "trips")
    reject_repeated_trips(trips)
    origins = sorted(r[0] for r in _origin_metrics(panel, trips).select("origin_name").distinct().collect())
    return flows.pivot_all_origins(mobility_long_from(panel, trips), origins)


def coverage_from(mobility: DataFrame, materialize: bool = False) -> DataFrame:
    """Rows per destination area, the exact median of those counts and a flag.

    The counts hold one row per area; with ``materialize`` they are written to the shared
    folder once so the median and the listing do not recompute the mobility table.
    """
    counts = (
        mobility.select("date", "area_id", "area_name").distinct()
        .groupBy("area_name").agg(F.count(F.lit(1)).alias("rows"))
    )
    if materialize:
        from areaflow.session import materialize as write_once

        counts = write_once(counts, "coverage")
    median = counts.agg(F.median("rows").cast("double")).scalar()
    return counts.select(
        "area_name", "rows", median.alias("median_rows"),
        (F.col("rows").cast("double") != median).alias("flagged"),
    )


def log_coverage(report: DataFrame, log: logging.Logger = LOG) -> None:
    """Log the coverage listing one line per area, streaming it partition by partition."""
    for row in report.orderBy("area_name").toLocalIterator():
        log.info("%s: %d %s", row["area_name"], row["rows"], "*" if row["flagged"] else "")


def inbound_days(panel: DataFrame, trips: DataFrame) -> DataFrame:
    """The (area_name, date) that a trip from another area reaches whose origin has a panel row that day."""
    origin_keys = panel.select(F.col("area_name").alias("origin_name"), F.col("date").alias("trip_date"))
    return (
        flows.between_areas(trips).join(origin_keys, ["origin_name", "trip_date"], "left_semi")
        .select(F.col("destination_name").alias("area_name"), F.col("trip_date").alias("date")).distinct()
    )


def matrix_keys(panel: DataFrame, trips: DataFrame) -> DataFrame:
    """The (date, area_id, area_name) rows of the mobility matrix, found by existence alone.

    A destination-day has a matrix row when it has a panel row, a trip within itself and an
    inbound trip from another area whose origin has a panel row that day.  Semi-joins and
    distinct keys (combined map-side, so a hub destination collapses early) replace the
    full pairing of every trip, which only counting would discard.
    """
    own = flows.within_areas(trips).select(F.col("origin_name").alias("area_name"), F.col("trip_date").alias("date"))
    destinations = panel.select("date", "area_id", "area_name").join(own.distinct(), ["area_name", "date"], "left_semi")
    return destinations.join(inbound_days(panel, trips), ["area_name", "date"], "left_semi").select("date", "area_id", "area_name")


def coverage_report(spark: SparkSession, data_dir: str, log: bool = True) -> DataFrame:
    """Matrix rows per destination area, their exact median and a flag for areas off it."""
    keys = matrix_keys(shared_panel(spark, data_dir), inputs.table(spark, data_dir, "trips"))
    report = coverage_from(keys, materialize=log)
    if log:
        log_coverage(report)
    return report


def inbound_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination and day: inbound trips and their trip-weighted origin incidence."""
    return exposure_from(mobility_long(spark, data_dir))


def exposure_from(m: DataFrame) -> DataFrame:
    """Inbound trips and trip-weighted origin incidence per destination and day of the long
    mobility table, aggregated map-side so a hub destination costs no single task."""
    weighted = F.col("flux") * F.col("origin_incidence_14")
    agg = m.groupBy("date", "area_id", "area_name").agg(
        F.max("incidence_14").alias("incidence_14"),
        F.max("flux_intra").alias("flux_intra"),
        F.coalesce(F.sum("flux"), F.lit(0.0)).alias("inbound_flux"),
        F.count(F.lit(1)).alias("origins"),
        F.sum(weighted).alias("_weighted"),
        F.coalesce(F.sum(weighted / F.lit(100000.0)), F.lit(0.0)).alias("imported_14"),
    )
    return agg.select(
        "date", "area_id", "area_name", "incidence_14", "flux_intra", "inbound_flux", "origins",
        F.when(F.col("inbound_flux") != 0, F.col("_weighted") / F.col("inbound_flux")).alias("exposure_14"),
        "imported_14",
    )


def top_exposure_origins(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each destination and day, the ``k`` origins sending the most trip-weighted incidence."""
    m = mobility_long(spark, data_dir).where(F.col("flux").isNotNull())
    scored = m.select(
        "date", "area_id", "origin_name", "flux", "origin_incidence_14",
        (F.col("flux") * F.col("origin_incidence_14")).alias("score"),
    )
    # Spark keeps k rows of each group in every task before the shuffle, so no salt is needed.
    ranked = top_k(scored, ["date", "area_id"], [F.col("score").desc(), F.col("origin_name").asc()], k)
    return ranked.select("date", "area_id", F.col("rank").cast("int"), "origin_name", "flux",
                         "origin_incidence_14", "score")


def daily_mobility_from(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area and day: internal, outbound and inbound trips and the share staying inside.

    Every trip contributes to its origin and its destination in one pass, so a single
    aggregation (combined map-side) builds all three sums.
    """
    internal = F.col("origin_id") == F.col("destination_id")
    nul = F.lit(None).cast("double")
    sides = trips.select(
        F.col("trip_date").alias("date"),
        F.explode(
            F.array(
                F.struct(F.col("origin_id").alias("area_id"), F.when(internal, F.col("flux")).alias("internal"),
                         F.when(~internal, F.col("flux")).alias("outbound"), nul.alias("inbound")),
                F.struct(F.col("destination_id").alias("area_id"), nul.alias("internal"), nul.alias("outbound"),
                         F.when(~internal, F.col("flux")).alias("inbound")),
            )
        ).alias("s"),
    ).select("date", "s.*")
    agg = sides.groupBy("area_id", "date").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("internal", "outbound", "inbound")]
    )
    agg = agg.join(areas.select("area_id"), on="area_id", how="left_semi")
    stay = F.col("internal") + F.col("outbound")
    return agg.select(
        "area_id", "date", "internal", "outbound", "inbound",
        F.when(stay != 0, F.col("internal") / stay).alias("containment"),
    )


def area_daily_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily inbound, outbound and internal trips per area and the containment share."""
    return daily_mobility_from(inputs.table(spark, data_dir, "trips"), inputs.table(spark, data_dir, "areas"))


def mobility_change_vs_baseline(spark: SparkSession, data_dir: str, baseline_start: str = "2020-02-24",
                                baseline_end: str = "2020-03-08") -> DataFrame:
    """Each area's daily trips against its own same-weekday mean over a baseline period."""
    d = area_daily_mobility(spark, data_dir).withColumn("total", F.col("internal") + F.col("outbound"))
    in_base = F.col("date").between(F.lit(baseline_start).cast("date"), F.lit(baseline_end).cast("date"))
    w = Window.partitionBy("area_id", F.dayofweek("date"))
    d = d.withColumn("baseline", F.avg(F.when(in_base, F.col("total"))).over(w))
    return d.select(
        "area_id", "date", "total", "baseline",
        F.when(F.col("baseline") != 0, (F.col("total") / F.col("baseline") - 1) * 100).alias("change_pct"),
    )


def trip_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Area-days whose inbound trips lie more than ``threshold`` standard deviations from
    the area's mean for the same weekday."""
    d = area_daily_mobility(spark, data_dir)
    w = Window.partitionBy("area_id", F.dayofweek("date"))
    d = d.withColumn("mean", F.avg("inbound").over(w)).withColumn("std", F.stddev_pop("inbound").over(w))
    d = d.withColumn("z", F.when(F.col("std") > 0, (F.col("inbound") - F.col("mean")) / F.col("std")))
    return d.where((F.col("std") > 0) & (F.abs(F.col("z")) > threshold)).select(
        "area_id", "date", "inbound", "mean", "std", "z"
    )


def region_flow_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trips from region to region, including trips within a region.

    Trips are first summed per (origin, destination, week), which shrinks the input of the
    region lookups about sevenfold.
    """
    trips = inputs.table(spark, data_dir, "trips")
    areas = inputs.table(spark, data_dir, "areas")
    pairs = trips.withColumn("week_end", week_ending(F.col("trip_date"))).groupBy(
        "origin_id", "destination_id", "week_end"
    ).agg(
        F.sum("flux").alias("flux"),
        F.count(F.lit(1)).alias("trip_rows"),
        F.sum(F.when(F.col("origin_id") == F.col("destination_id"), F.col("flux"))).alias("internal_flux"),
    )
    o = areas.select(F.col("area_id").alias("origin_id"), F.col("region_id").alias("origin_region_id"))
    d = areas.select(F.col("area_id").alias("destination_id"), F.col("region_id").alias("destination_region_id"))
    joined = pairs.join(o, "origin_id").join(d, "destination_id")
    return joined.groupBy("origin_region_id", "destination_region_id", "week_end").agg(
        F.coalesce(F.sum("flux"), F.lit(0.0)).alias("flux"),
        F.sum("trip_rows").alias("trip_rows"),
        F.coalesce(F.sum("internal_flux"), F.lit(0.0)).alias("internal_flux"),
    )


def region_import_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trip-weighted incidence arriving in each region from other regions."""
    om = origin_metrics(spark, data_dir).where(F.col("flux").isNotNull())
    areas = inputs.table(spark, data_dir, "areas")
    o = areas.select(F.col("area_name").alias("origin_name"), F.col("region_id").alias("origin_region"))
    d = areas.select(F.col("area_name").alias("destination_name"), F.col("region_id").alias("region_id"))
    # Summed per pair and week before the region lookups, so a hub's trips are combined in every task.
    pairs = om.groupBy("origin_name", "destination_name", week_ending(F.col("date")).alias("week_end")).agg(
        F.sum("flux").alias("f"), F.sum(F.col("flux") * F.col("origin_incidence_14")).alias("w")
    )
    rows = pairs.join(o, "origin_name").join(d, "destination_name").where(F.col("origin_region") != F.col("region_id"))
    per_origin_region = rows.groupBy("region_id", "week_end", "origin_region").agg(F.sum("f").alias("f"), F.sum("w").alias("w"))
    agg = per_origin_region.groupBy("region_id", "week_end").agg(
        F.sum("f").alias("inbound_flux"), F.sum("w").alias("_w"), F.count(F.lit(1)).alias("origin_regions")
    )
    return agg.select(
        "region_id", "week_end", "inbound_flux",
        F.when(F.col("inbound_flux") != 0, F.col("_w") / F.col("inbound_flux")).alias("weighted_incidence_14"),
        "origin_regions",
    )


def top_trip_corridors(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` busiest ordered pairs of different areas over the whole period.

    Per-pair totals are aggregated map-side; the ranking keeps ``k`` rows per partition
    before one final merge, so no task sees more than a few hundred pairs.
    """
    trips = inputs.table(spark, data_dir, "trips").where(F.col("origin_id") != F.col("destination_id"))
    daily = trips.groupBy("origin_id", "destination_id", "trip_date").agg(F.sum("flux").alias("f"))
    pairs = daily.groupBy("origin_id", "destination_id").agg(
        F.sum("f").alias("total_flux"), F.count(F.lit(1)).alias("days")
    )
    order = [F.col("total_flux").desc_nulls_last(), F.col("origin_id").asc(), F.col("destination_id").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "origin_id", "destination_id", "total_flux", "days",
    )


def approx_distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of distinct origins sending trips to each destination per month.

    A destination has few origins a month next to what a sketch of equal accuracy takes, so
    the distinct origins are counted exactly, after repeats are combined in every task.
    """
    trips = inputs.table(spark, data_dir, "trips").where(F.col("origin_id") != F.col("destination_id"))
    origins = trips.select("destination_id", F.trunc("trip_date", "month").alias("month"), "origin_id").distinct()
    return origins.groupBy("destination_id", "month").agg(F.count("origin_id").cast("double").alias("origins_estimate"))


def region_exposure_alerts(spark: SparkSession, data_dir: str, threshold: float = 250.0) -> DataFrame:
    """Weeks in which the trip-weighted incidence arriving in a region from other regions
    reaches ``threshold`` while the region's previous week with imports was below it.

    The window runs per region over its weeks, a partition bounded by the calendar.
    """
    weekly = region_import_weekly(spark, data_dir)
    w = Window.partitionBy("region_id").orderBy("week_end")
    weekly = weekly.withColumn("previous_14", F.lag("weighted_incidence_14").over(w))
    crossed = (F.col("weighted_incidence_14") >= threshold) & (F.col("previous_14") < threshold)
    return weekly.where(crossed).select(
        "region_id", "week_end", "weighted_incidence_14", "previous_14", "inbound_flux"
    )


def mobility_regimes(spark: SparkSession, data_dir: str, shortest: int = 14, penalty: float = 0.5) -> DataFrame:
    """Periods of steady travel in each area: on which days its travel changed for good, and by how much.

    An area's trips within and from it are divided by their mean on the same weekday.  ``level``
    is the mean of that in a period; ``change_pct`` compares it with the period before.  Days on
    weekdays without any trips are left out.
    """
    daily = area_daily_mobility(spark, data_dir).select("area_id", "date", (F.col("internal") + F.col("outbound")).alias("total"))
    usual = F.avg("total").over(Window.partitionBy("area_id", F.dayofweek("date")))
    relative = daily.withColumn("_usual", usual).where("_usual != 0").select("area_id", "date", (F.col("total") / F.col("_usual")).alias("value"))

    def divided(key, rows):
        import pandas as pd

        rows = rows.sort_values("date")
        values, dates = rows["value"].to_numpy(), rows["date"].tolist()
        periods = steady_periods(values, shortest, penalty)
        return pd.DataFrame([(key[0], dates[a], dates[b - 1], values[a:b].mean()) for a, b in periods], columns=["area_id", "start_date", "end_date", "level"])

    periods = relative.groupBy("area_id").applyInPandas(divided, "area_id long, start_date date, end_date date, level double")
    before = F.lag("level").over(Window.partitionBy("area_id").orderBy("start_date"))
    return periods.withColumn("_before", before).select(
        "area_id", "start_date", "end_date", "level", F.when(F.col("_before") != 0, (F.col("level") / F.col("_before") - 1) * 100).alias("change_pct"))


def daily_origin_sketches(trips: DataFrame, precision: int = 14) -> DataFrame:
    """(destination_id, date, origins): a mergeable summary of the other areas that trips came from that day."""
    return trips.where("origin_id <> destination_id").groupBy("destination_id", F.col("trip_date").alias("date")).agg(
        F.hll_sketch_agg("origin_id", precision).alias("origins"))


def origins_in_spans(sketches: DataFrame, spans: Sequence[int], first: dt.date, last: dt.date) -> DataFrame:
    """(destination_id, days, last_day, origins_estimate) for spans of days that end on the Sundays from ``first`` to ``last``.

    Reads the daily summaries alone.  Spans without trips are left out.
    """
    ends = F.filter(F.sequence(week_ending("date"), F.date_add("date", F.col("days") + 6), F.expr("INTERVAL 7 DAYS")),
                    lambda day: (day < F.date_add("date", F.col("days"))) & day.between(F.lit(first), F.lit(last)))
    spread = sketches.withColumn("days", F.explode(F.array(*[F.lit(d) for d in spans]))).withColumn("last_day", F.explode(ends))
    return spread.groupBy("destination_id", "days", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("origins")).cast("double").alias("origins_estimate"))


def origins_any_period(spark: SparkSession, data_dir: str, spans: Sequence[int] = (7, 28, 91)) -> DataFrame:
    """From about how many other areas people reached each destination in spans of days up to each Sunday.

    The trips are read once, into one stored summary for each destination and day; every span
    merges the summaries of its days.
    """
    trips = inputs.table(spark, data_dir, "trips")
    stored = materialize(daily_origin_sketches(trips), "daily_origins")
    first, last = trips.agg(F.min("trip_date"), F.max("trip_date")).first()
    return origins_in_spans(stored, spans, first, last)
