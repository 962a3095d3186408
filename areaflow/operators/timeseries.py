"""Per-area time series: running totals, growth, rolling sums and incidence, weekly means.

All windows partition by the area key and order by date, so Spark sorts each area's rows
once and evaluates every window over that sort.  An area holds at most one row per day
after consolidation, so a window partition is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areaflow.functions import pct_change, rounded_rate, week_ending


def _window(keys, order):
    return Window.partitionBy(*keys).orderBy(order)


def running_total(df: DataFrame, value: str, out: str, keys=("area_id",), order: str = "date") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one."""
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def growth_pct(df: DataFrame, running: str, out: str, keys=("area_id",), order: str = "date",
               previous: str | None = None) -> DataFrame:
    """Add ``out``: percentage change of ``running`` against the key's previous row.

    0 on the first row and for 0 after 0; signed infinity after a 0.
    """
    prev = F.lag(running).over(_window(keys, order))
    df = df.withColumn(previous or "_previous", prev)
    df = df.withColumn(out, pct_change(F.col(running), F.col(previous or "_previous")))
    return df if previous else df.drop("_previous")


def rolling_sum(df: DataFrame, value: str, n: int, out: str, keys=("area_id",), order: str = "date",
                frame: str = "rows") -> DataFrame:
    """Add ``out``: the sum of ``value`` over a trailing window of ``n``.

    ``frame="rows"`` counts rows (a missing date makes the window reach further back) and
    is null until ``n`` rows exist.  ``frame="days"`` counts calendar days, from
    ``date - (n-1)`` to ``date``, and sums whatever rows exist.
    """
    if frame == "rows":
        w = _window(keys, order).rowsBetween(-(n - 1), Window.currentRow)
        return df.withColumn(out, F.when(F.count(F.lit(1)).over(w) == n, F.sum(value).over(w)))
    if frame == "days":
        w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(order))).rangeBetween(-(n - 1), 0)
        return df.withColumn(out, F.sum(value).over(w))
    raise ValueError(f"unknown frame {frame!r}")


def rolling_incidence(df: DataFrame, value: str, population: str, windows=(7, 14), per: int = 100000,
                      keys=("area_id",), order: str = "date", prefix: str = "incidence_") -> DataFrame:
    """Add ``incidence_N`` for each window: rounded ``N``-row sums per ``per`` residents.

    Warm-up rows, before ``N`` rows exist, are 0; a population of 0 gives null.
    """
    for n in windows:
        tmp = f"_sum_{n}"
        df = rolling_sum(df, value, n, tmp, keys, order)
        rate = rounded_rate(F.coalesce(F.col(tmp), F.lit(0)), F.col(population), per)
        df = df.withColumn(f"{prefix}{n}", rate).drop(tmp)
    return df


def with_week_end(df: DataFrame, date: str = "date", out: str = "week_end") -> DataFrame:
    return df.withColumn(out, week_ending(F.col(date)))


def weekly_mean(df: DataFrame, keys, metrics, date: str = "date", label=()) -> DataFrame:
    """Plain mean of each metric per key and Monday-to-Sunday week, labelled by its Sunday.

    Every row weighs the same: the mean is not weighted and not a mean of sub-group means.
    ``label`` columns depend on the key only and are carried as their minimum.
    """
    return with_week_end(df, date).groupBy(*keys, "week_end").agg(
        *[F.min(c).alias(c) for c in label],
        *[F.avg(F.col(m).cast("double")).alias(m) for m in metrics],
    )


def fill_empty_weeks(weekly: DataFrame, keys, metrics, label=(), week: str = "week_end") -> DataFrame:
    """Add a null-metric row for each empty week between a key's first and last week.

    One pass: each key's weekly rows (at most one per week, so bounded by the calendar) are
    gathered into a map, and the key's calendar is generated from its first to its last
    week and looked up in it.
    """
    per_key = weekly.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in label],
        F.map_from_entries(F.collect_list(F.struct(F.col(week), F.struct(*metrics)))).alias("_rows"),
        F.sequence(F.min(week), F.max(week), F.expr("INTERVAL 7 DAYS")).alias("_weeks"),
    )
    filled = per_key.select(*keys, *label, F.explode("_weeks").alias(week), "_rows")
    return filled.select(*keys, *label, week, *[F.col("_rows")[F.col(week)][m].alias(m) for m in metrics])


def settle_corrections(df: DataFrame, value: str, total: str, out: str = "corrected", key: str = "area_id", order: str = "date") -> DataFrame:
    """Take negative values of ``value`` back from the latest earlier rows that still have some.

    ``total`` is the running total of ``value``.  A row's cases are numbered by the running
    total, and a withdrawal takes those with the highest numbers.  So of a row that raised the total,
    what lies below the lowest later total stays; of a row that lowers it, only what falls below
    every earlier total, and below 0, finds nothing to take and stays negative.
    """
    rows = Window.partitionBy(key)
    earlier = F.min(total).over(rows.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(total).over(rows.orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0))
    kept = F.greatest(later - (F.col(total) - F.col(value)), F.lit(0))
    uncovered = F.least(F.col(total) - F.least(earlier, F.lit(0)), F.lit(0))
    return df.withColumn(out, F.when(F.col(value) >= 0, kept).otherwise(uncovered).cast("long"))
