"""Flows between areas: splitting trips, pairing them with incidence, wide matrices.

Trips are the table that grows fastest (areas squared times days) and one hub area
receives a large share of them.  Joins here are on (area, day) keys, so a hub's rows are
spread over days; adaptive execution splits any partition that is still skewed, and the
aggregations combine map-side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

DESTINATION_COLUMNS = (
    "date",
    "area_id",
    "area_name",
    "region_id",
    "region_name",
    "cases_new",
    "cases_acc",
    "cases_growth_pct",
    "incidence_14",
    "incidence_7",
    "flux_intra",
)

MATRIX_METRICS = ("flux", "incidence_14", "incidence_7")


def split_flows(trips: DataFrame) -> DataFrame:
    """Trips with ``internal`` true when origin and destination names are equal text."""
    return trips.select(
        F.col("trip_date").alias("date"),
        "origin_name",
        "destination_name",
        "flux",
        (F.col("origin_name") == F.col("destination_name")).alias("internal"),
    )


def between_areas(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("origin_name") != F.col("destination_name"))


def within_areas(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("origin_name") == F.col("destination_name"))


def attach_origin_metrics(trips: DataFrame, panel: DataFrame) -> DataFrame:
    """Each trip between two areas with its origin's incidence on the trip's day."""
    origin = panel.select(
        F.col("area_name").alias("origin_name"),
        F.col("date").alias("trip_date"),
        F.col("incidence_7").alias("origin_incidence_7"),
        F.col("incidence_14").alias("origin_incidence_14"),
    )
    joined = between_areas(trips).join(origin, on=["origin_name", "trip_date"], how="inner")
    return joined.select(
        F.col("trip_date").alias("date"),
        "origin_name",
        "destination_name",
        "flux",
        "origin_incidence_7",
        "origin_incidence_14",
    )


def attach_internal_flux(panel: DataFrame, trips: DataFrame) -> DataFrame:
    """Panel rows with the area's own trips on that day as ``flux_intra``.

    Rows without such a trip are dropped; a repeated self-loop repeats the row.
    """
    intra = within_areas(trips).select(
        F.col("origin_name").alias("area_name"), F.col("trip_date").alias("date"), F.col("flux").alias("flux_intra")
    )
    return panel.join(intra, on=["area_name", "date"], how="inner")


def attach_inflows(destinations: DataFrame, inflows: DataFrame) -> DataFrame:
    """Destination rows (panel plus ``flux_intra``) paired with each inbound trip."""
    inbound = inflows.select(
        "date",
        F.col("destination_name").alias("area_name"),
        "origin_name",
        "flux",
        "origin_incidence_14",
        "origin_incidence_7",
    )
    return destinations.join(inbound, on=["area_name", "date"], how="inner")


def no_repeats(n: F.Column) -> F.Column:
    return F.when(n > 1, F.raise_error(F.lit("a trip (date, origin, destination) is delivered more than once")))


def pivot_origins(destinations: DataFrame, inflows: DataFrame, origins: list[str],
                  labels: list[str] | None = None) -> DataFrame:
    """Wide matrix: each destination row with three columns per listed origin.

    ``destinations`` has unique (area_name, date) and ``inflows`` comes from
    :func:`attach_origin_metrics`; only the trips of listed origins are grouped.  ``labels``
    name the column groups (``<label>_flux``, ...); by default the origin names.  A
    destination's own column group and absent pairs are null.
    """
    labels = labels or list(origins)
    columns = []
    for origin, label in zip(origins, labels):
        for m in MATRIX_METRICS:
            value = F.when(F.col("origin_name") == F.lit(origin), F.col(m if m == "flux" else f"origin_{m}"))
            columns.append(F.max(value).alias(f"{label}_{m}"))
    listed = inflows.where(F.col("origin_name").isin(list(origins)))
    wide = listed.groupBy(F.col("destination_name").alias("area_name"), "date").agg(*columns)
    return destinations.join(wide, ["area_name", "date"], "left").select(
        *DESTINATION_COLUMNS, *[f"{label}_{m}" for label in labels for m in MATRIX_METRICS])


def pivot_all_origins(mobility: DataFrame, origins: list[str]) -> DataFrame:
    """Wide matrix over a long list of origins, ordered by destination name and date.

    A destination's inbound trips of a day are gathered in one narrow row and sorted; only then
    do they become columns, so no shuffle or sort moves wide rows, which are nearly all null.
    A repeated (date, origin, destination) anywhere fails the job.  Column groups are named
    ``<origin>_flux``, ``<origin>_incidence_14``, ``<origin>_incidence_7``.
    """
    keys = ["area_name", "date", "area_id"]
    cell = F.struct("origin_name", *[F.col(m if m == "flux" else f"origin_{m}").alias(m) for m in MATRIX_METRICS])
    narrow = mobility.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in DESTINATION_COLUMNS if c not in keys], F.collect_list(cell).alias("cells")
    ).select(*DESTINATION_COLUMNS, "cells").orderBy("area_name", "date")
    types = {f.name: f.dataType for f in narrow.schema["cells"].dataType.elementType}
    wide = StructType([*narrow.schema[:-1], *[StructField(f"{o}_{m}", types[m]) for o in origins for m in MATRIX_METRICS]])
    return narrow.mapInArrow(_spread_cells(list(origins)), wide)


def _spread_cells(origins: list[str], cells: int = 1 << 22):
    """A function that turns the list column ``cells`` of Arrow batches into columns, about ``cells`` values at a time."""
    metrics = MATRIX_METRICS

    def spread(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        names, step = pa.array(origins, pa.string()), max(1, cells // (len(metrics) * len(origins) + 1))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                n, lists = batch.num_rows, batch.column(batch.num_columns - 1)
                row, trips = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
                slot = pc.index_in(pc.struct_field(trips, "origin_name").cast(pa.string()), names).fill_null(-1).to_numpy()
                listed = slot >= 0
                trips, row, slot = trips.filter(pa.array(listed)), row[listed], slot[listed]
                if len(np.unique(slot.astype("int64") * n + row)) < len(slot):
                    raise ValueError("a trip (date, origin, destination) is delivered more than once")
                present, at = np.unique(slot, return_inverse=True)
                columns = []
                for m in metrics:
                    values = pc.struct_field(trips, m)
                    # Row numbers of the trips in a grid of present origins by rows; -1 is null.
                    grid = np.full((len(present), n), -1)
                    grid[at, row] = np.arange(len(slot))
                    found = values.take(pa.array(grid.ravel(), mask=grid.ravel() < 0))
                    spread_out = [pa.nulls(n, values.type)] * len(origins)
                    for i, s in enumerate(present):
                        spread_out[s] = found.slice(i * n, n)
                    columns.append(spread_out)
                fixed = batch.columns[:-1]
                labels = [*batch.schema.names[:-1], *[f"{o}_{m}" for o in origins for m in metrics]]
                yield pa.RecordBatch.from_arrays([*fixed, *[c for group in zip(*columns) for c in group]], labels)

    return spread
