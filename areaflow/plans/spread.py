"""How an outbreak travels: arrival order, reproduction with imports, projection, lead and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaflow.operators.forest import roots
from areaflow.plans import inputs
from areaflow.session import materialize


def positive_flows(trips: DataFrame) -> DataFrame:
    """Total trips from each area to each other one, where they are above 0."""
    rows = trips.where((F.col("origin_id") != F.col("destination_id")) & (F.col("flux") > 0))
    return rows.groupBy("origin_id", "destination_id").agg(F.sum("flux").alias("flux"))


def arrival_distance(spark: SparkSession, data_dir: str, source: int = 1) -> DataFrame:
    """Effective distance of every area from ``source``: the shortest path over trip links.

    A link's length is 1 - ln(share of the origin's outbound trips), so an outbreak tends to
    reach near areas first (Brockmann and Helbing, 2013).  Each round extends the paths of the
    areas that came nearer in the round before; there are as many rounds as the longest
    shortest path has links.
    """
    trips = inputs.table(spark, data_dir, "trips")
    nodes = trips.select(F.explode(F.array("origin_id", "destination_id")).alias("area_id")).where("area_id IS NOT NULL").distinct()
    flows = positive_flows(trips)
    total = flows.groupBy("origin_id").agg(F.sum("flux").alias("total"))
    links = materialize(flows.join(total, "origin_id").select(
        "origin_id", "destination_id", (1 - F.log(F.col("flux") / F.col("total"))).alias("length")), "links")
    at_source = F.col("area_id") == source
    state = materialize(nodes.select("area_id", F.when(at_source, 0.0).alias("distance"), F.lit(None).cast("long").alias("previous_id"),
                                     at_source.alias("nearer")), "distances")
    while state.where("nearer").limit(1).count():
        ahead = state.where("nearer").select(F.col("area_id").alias("origin_id"), "distance").join(links, "origin_id")
        best = ahead.groupBy(F.col("destination_id").alias("area_id")).agg(
            F.min(F.struct((F.col("distance") + F.col("length")).alias("distance"), "origin_id")).alias("new"))
        nearer = F.coalesce(F.col("new.distance") < F.coalesce("distance", F.lit(float("inf"))), F.lit(False))
        state = materialize(state.drop("nearer").join(best, "area_id", "left").select(
            "area_id", F.when(nearer, F.col("new.distance")).otherwise(F.col("distance")).alias("distance"),
            F.when(nearer, F.col("new.origin_id")).otherwise(F.col("previous_id")).alias("previous_id"), nearer.alias("nearer")), "distances")
    return state.select("area_id", "distance", "previous_id")


def reproduction_with_imports(spark: SparkSession, data_dir: str, generation_days: int = 4) -> DataFrame:
    """Daily reproduction number per area, counting infected arrivals as sources of infection.

    Cases of the last 7 days are divided by the local and imported cases of the 7 days that
    end ``generation_days`` earlier.  Days are calendar days; those without a report count 0.
    """
    panel = materialize(inputs.panel(spark, data_dir).select(
        "area_id", "date", F.greatest("cases_new", F.lit(0)).alias("cases")), "daily_cases")
    share = panel.join(inputs.population(spark, data_dir).where("population > 0"), "area_id").select(
        F.col("area_id").alias("origin_id"), F.col("date").alias("trip_date"), (F.col("cases") / F.col("population")).alias("share"))
    trips = inputs.table(spark, data_dir, "trips").where((F.col("origin_id") != F.col("destination_id")) & (F.col("flux") > 0))
    arrivals = trips.join(share, ["origin_id", "trip_date"]).groupBy(
        F.col("destination_id").alias("area_id"), F.col("trip_date").alias("date")).agg(F.sum(F.col("flux") * F.col("share")).alias("imported"))
    # Arrivals count on days without a report too, so both series share the windows.
    days = panel.join(arrivals, ["area_id", "date"], "full_outer").withColumn("day", F.unix_date("date"))
    area = Window.partitionBy("area_id")

    def week(column: str, ago: int):
        return F.coalesce(F.sum(column).over(area.orderBy("day").rangeBetween(-ago - 6, -ago)), F.lit(0))

    sums = days.select(
        "area_id", "date", F.col("cases").isNotNull().alias("reported"),
        F.min(F.when(F.col("cases").isNotNull(), F.col("date"))).over(area).alias("first"),
        week("cases", 0).alias("cases_7"), week("cases", generation_days).alias("local_7"),
        week("imported", generation_days).cast("double").alias("imported_7"))
    pressure = F.col("local_7") + F.col("imported_7")
    return sums.where(F.col("reported") & (F.datediff("date", "first") >= generation_days + 6)).select(
        "area_id", "date", "cases_7", "local_7", "imported_7",
        F.when(pressure != 0, F.col("cases_7") / pressure).alias("r"),
        F.when(pressure != 0, F.col("imported_7") / pressure).alias("import_share"))


def spread_projection(spark: SparkSession, data_dir: str, transmission: float = 0.15, recovery: float = 0.1,
                      days: int = 28) -> DataFrame:
    """Infections per area for the next ``days`` days, spreading locally and through travellers.

    All areas advance one day at a time from the written state of the day before.
    """
    panel = materialize(inputs.panel_with_population(spark, data_dir).where("population > 0").select(
        "area_id", "date", "cases_new", "cases_acc", "population"), "projection_panel")
    last = panel.agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "area_id long, date date, new_infections double, infected double, susceptible double")
    recent = F.datediff(F.lit(last), F.col("date"))
    zero = F.lit(0)
    now = panel.groupBy("area_id", "population").agg(
        F.greatest(F.coalesce(F.sum(F.when(recent < 14, F.col("cases_new"))), zero), zero).cast("double").alias("infected"),
        F.max_by("cases_acc", "date").alias("total"))
    state = materialize(now.select("area_id", "population", "infected", F.greatest(
        F.col("population") - F.greatest("infected", "total"), zero).cast("double").alias("susceptible")), "projection")
    trips = inputs.table(spark, data_dir, "trips").where(F.datediff(F.lit(last), F.col("trip_date")).between(0, 27))
    links = materialize(positive_flows(trips).select("origin_id", F.col("destination_id").alias("area_id"), (F.col("flux") / 28).alias("daily")), "daily_flows")
    out = []
    for day in range(1, days + 1):
        arrivals = links.join(state.select(F.col("area_id").alias("origin_id"), (F.col("infected") / F.col("population")).alias("share")), "origin_id")
        arrivals = arrivals.groupBy("area_id").agg(F.sum(F.col("daily") * F.col("share")).alias("arrivals"))
        sources = F.col("infected") + F.coalesce("arrivals", F.lit(0.0))
        new = F.least(transmission * F.col("susceptible") * sources / F.col("population"), F.col("susceptible"))
        state = materialize(state.drop("new_infections", "date").join(arrivals, "area_id", "left").withColumn("new_infections", new).select(
            "area_id", "population", F.date_add(F.lit(last), day).alias("date"), "new_infections",
            (F.col("infected") + F.col("new_infections") - recovery * F.col("infected")).alias("infected"),
            (F.col("susceptible") - F.col("new_infections")).alias("susceptible")), "projection")
        out.append(state)
    result = out[0]
    for table in out[1:]:
        result = result.unionByName(table)
    return result.select("area_id", "date", "new_infections", "infected", "susceptible")


def best_lags(max_lag: int, min_days: int):
    """The lag search run inside tasks on some hundred pairs of areas at once; ships to the workers by value."""

    def search(batches):
        import numpy as np
        import pyarrow as pa

        def curves(days, values, first, size):
            """One row for each pair: its values by day, and where there are any."""
            out, row = np.zeros((len(days), size)), np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
            known, at = np.zeros((len(days), size), bool), days.flatten().to_numpy() - first
            out[row, at], known[row, at] = values.flatten().to_numpy(), True
            return out, known

        for whole in batches:
            for start in range(0, whole.num_rows, 250):
                part = whole.slice(start, 250)
                o_days, o_values, d_days, d_values = (part.column(c) for c in ("o_days", "o_values", "d_days", "d_values"))
                every = np.concatenate([o_days.flatten().to_numpy(), d_days.flatten().to_numpy()])
                first, size = every.min(), int(every.max() - every.min()) + 1
                (origin, o_known), (destination, d_known) = curves(o_days, o_values, first, size), curves(d_days, d_values, first, size)
                found, days = np.full((max_lag + 1, part.num_rows), np.nan), np.zeros((max_lag + 1, part.num_rows), int)
                for lag in range(min(max_lag + 1, size)):
                    both = o_known[:, :size - lag] & d_known[:, lag:]
                    n = both.sum(axis=1)
                    x, y = (np.where(both, side, 0.0) for side in (origin[:, :size - lag], destination[:, lag:]))
                    x, y = (np.where(both, side - (side.sum(axis=1) / np.maximum(n, 1))[:, None], 0.0) for side in (x, y))
                    varies = [(np.where(both, side, -np.inf).max(axis=1) > np.where(both, side, np.inf).min(axis=1)) for side in (origin[:, :size - lag], destination[:, lag:])]
                    fit = (n >= min_days) & varies[0] & varies[1]
                    scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
                    found[lag, fit], days[lag] = ((x * y).sum(axis=1) / np.where(scale > 0, scale, 1.0))[fit], n
                some = ~np.isnan(found).all(axis=0)
                best = np.nanmax(np.where(some, found, 0.0), axis=0)
                lag = (found >= best - 1e-9).argmax(axis=0)
                yield pa.record_batch(
                    [*(part.column(c) for c in ("origin_id", "destination_id", "flux")), pa.array(lag.astype(np.int32)), pa.array(best),
                     pa.array(days[lag, np.arange(part.num_rows)])],
                    names=["origin_id", "destination_id", "flux", "lag_days", "correlation", "days"]).filter(pa.array(some))

    return search


def epidemic_lead_lag(spark: SparkSession, data_dir: str, max_lag: int = 28, min_days: int = 60) -> DataFrame:
    """For each pair of areas linked by trips, by how many days the destination's incidence trails the origin's.

    An area's curve is one row with a value per day, bounded by the calendar, so each pair is
    compared within its own row.
    """
    curves = materialize(inputs.panel(spark, data_dir).where("incidence_14 IS NOT NULL").groupBy("area_id").agg(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), F.col("incidence_14").cast("double").alias("value"))).alias("c"))
        .select("area_id", F.col("c.day").alias("days"), F.col("c.value").alias("values")), "curves")
    pairs = positive_flows(inputs.table(spark, data_dir, "trips"))
    for side, letter in (("origin_id", "o"), ("destination_id", "d")):
        pairs = pairs.join(curves.select(F.col("area_id").alias(side), F.col("days").alias(f"{letter}_days"), F.col("values").alias(f"{letter}_values")), side)
    return pairs.mapInArrow(best_lags(max_lag, min_days),
                            "origin_id long, destination_id long, flux double, lag_days int, correlation double, days long")


def infected_travellers(trips: DataFrame, panel: DataFrame) -> DataFrame:
    """``trips`` between two areas with ``infected``, the travellers expected to be among the origin's new cases.

    Trips without travellers, or from areas without new cases that day or without population, are left out.
    """
    cases = panel.where("cases_new > 0 AND population > 0").select(
        F.col("area_id").alias("origin_id"), F.col("date").alias("trip_date"), "cases_new", "population")
    between = trips.where((F.col("origin_id") != F.col("destination_id")) & (F.col("flux") > 0))
    return between.select("origin_id", "destination_id", "trip_date", "flux").join(cases, ["origin_id", "trip_date"]).select(
        "origin_id", "destination_id", "trip_date", (F.col("flux") * F.col("cases_new") / F.col("population")).alias("infected"))


def outbreak_sources(spark: SparkSession, data_dir: str, threshold: int = 50, days: int = 14) -> DataFrame:
    """From which area each area's epidemic most likely came, and the chain back to a first outbreak.

    An epidemic starts on the first day with a 14-row incidence of ``threshold``.  Its source is
    the area, of those where it started earlier, that sent most infected travellers in the
    ``days`` days before.  Areas without such a source are first outbreaks.
    """
    panel = materialize(inputs.panel_with_population(spark, data_dir).select("area_id", "date", "cases_new", "incidence_14", "population"), "source_panel")
    starts = materialize(panel.where(F.col("incidence_14") >= threshold).groupBy("area_id").agg(F.min("date").alias("start_date")), "outbreak_starts")
    there = starts.select(F.col("area_id").alias("destination_id"), "start_date")
    earlier = starts.select(F.col("area_id").alias("origin_id"), F.col("start_date").alias("origin_start"))
    trips = inputs.table(spark, data_dir, "trips").select("origin_id", "destination_id", "trip_date", "flux")
    before = trips.join(there, "destination_id").where(F.datediff("start_date", "trip_date").between(1, days)).join(earlier, "origin_id").where("origin_start < start_date")
    arrivals = infected_travellers(before, panel).groupBy("destination_id", "origin_id").agg(F.sum("infected").alias("infected"))
    most = arrivals.groupBy(F.col("destination_id").alias("area_id")).agg(F.max(F.struct("infected", (-F.col("origin_id")).alias("origin"))).alias("most"))
    found = materialize(starts.join(most, "area_id", "left").select(
        "area_id", "start_date", (-F.col("most.origin")).alias("source_id"), F.col("most.infected").alias("infected_arrivals")), "outbreak_sources")
    chains = roots(found.select(F.col("area_id").alias("node"), F.col("source_id").alias("parent"))).withColumnRenamed("node", "area_id")
    return found.join(chains, "area_id").select("area_id", "start_date", "source_id", "infected_arrivals", "generation", F.col("root").alias("root_id"))


def closure_plan(spark: SparkSession, data_dir: str, areas: int = 20, days: int = 28) -> DataFrame:
    """Which areas to close to travel, and in which order, to stop most infected travellers.

    Each step closes the area that stops most of the travellers not stopped before, counted over
    the panel's last ``days`` days; ties go to the smaller area_id.  ``stopped_share`` is the
    share of all infected travellers that the steps so far stop.  The trips are summed for each
    pair of areas once; a step brings one row to the driver.
    """
    panel = materialize(inputs.panel_with_population(spark, data_dir).select("area_id", "date", "cases_new", "population"), "closure_panel")
    last = panel.agg(F.max("date")).first()[0]
    recent = inputs.table(spark, data_dir, "trips").where(F.datediff(F.lit(last).cast("date"), F.col("trip_date")).between(0, days - 1))
    pairs = materialize(infected_travellers(recent, panel).groupBy("origin_id", "destination_id").agg(F.sum("infected").alias("infected")), "infected_pairs")
    total, steps, closed, so_far = pairs.agg(F.sum("infected")).first()[0], [], [], 0.0
    while len(steps) < areas:
        still = pairs.where(~F.col("origin_id").isin(closed) & ~F.col("destination_id").isin(closed)) if closed else pairs
        stops = still.select(F.explode(F.array("origin_id", "destination_id")).alias("area_id"), "infected").groupBy("area_id").agg(F.sum("infected").alias("stopped"))
        most = stops.agg(F.max("stopped").alias("most"))
        best = stops.join(F.broadcast(most), F.col("stopped") >= F.col("most") * (1 - 1e-9)).agg(F.min(F.struct("area_id", "stopped")).alias("best")).first().best
        if best is None:
            break
        closed.append(best.area_id)
        so_far += best.stopped
        steps.append((len(closed), best.area_id, best.stopped, min(so_far / total, 1.0)))
    return spark.createDataFrame(steps, "step int, area_id long, stopped double, stopped_share double")
