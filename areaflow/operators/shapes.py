"""Territories on a map: which of them cover the same ground, and how much."""

from __future__ import annotations

import json
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaflow.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this library

CELLS = 1 << 22  # slabs times edges handled at once


def read_polygons(geometry: str) -> list | None:
    """The polygons of a GeoJSON Polygon or MultiPolygon, each a list of closed rings; None for any other text."""
    try:
        found = json.loads(geometry)
        polygons = {"Polygon": lambda c: [c], "MultiPolygon": lambda c: c}[found["type"]](found["coordinates"])
        rings = [[np.array([point[:2] for point in ring], float) for ring in polygon] for polygon in polygons]
    except (ValueError, KeyError, TypeError, IndexError):
        return None
    valid = all(ring.ndim == 2 and ring.shape[1] == 2 and len(ring) >= 4 and (ring[0] == ring[-1]).all() and np.isfinite(ring).all()
                for polygon in rings for ring in polygon)
    return rings if valid else None


def edges_of(geometries: list[str]) -> np.ndarray:
    """One row (x0, y0, x1, y1, polygon) for each edge that isn't level, with y0 below y1."""
    polygons = [polygon for geometry in geometries for polygon in read_polygons(geometry) or []]
    parts = [np.column_stack([ring[:-1], ring[1:], np.full(len(ring) - 1, float(number))]) for number, polygon in enumerate(polygons) for ring in polygon]
    edges = np.concatenate([np.zeros((0, 5)), *parts])
    edges = edges[edges[:, 1] != edges[:, 3]]
    down = edges[:, 1] > edges[:, 3]
    edges[down, :4] = edges[down][:, [2, 3, 0, 1]]
    return edges


def common_area(*territories: np.ndarray) -> float:
    """Area of the points that lie in all territories, given by their edges.

    A point is in a territory if it is inside one of its polygons, and inside a polygon if a ray
    crosses its rings an odd number of times.  Level lines through all corners and crossings cut
    the plane into slabs where no edges cross, so the ground between two edges is a trapezoid.
    """
    if any(not len(edges) for edges in territories):
        return 0.0
    low, high = max(edges[:, 1].min() for edges in territories), min(edges[:, 3].max() for edges in territories)
    polygons = [np.unique(edges[:, 4]) for edges in territories]
    edges = np.concatenate([np.column_stack([edges, np.full(len(edges), side)]) for side, edges in enumerate(territories)])
    edges = edges[(edges[:, 1] < high) & (edges[:, 3] > low)]
    x0, y0, x1, y1, polygon, side = edges.T
    slope = (x1 - x0) / (y1 - y0)
    levels = [np.array([low, high]), y0, y1]
    step = max(1, CELLS // max(len(edges), 1))
    for i in range(0, len(edges), step):  # where edges cross
        part = slice(i, i + step)
        start, end = np.maximum(y0[part, None], y0), np.minimum(y1[part, None], y1)
        before, after = ((x0[part, None] + (y - y0[part, None]) * slope[part, None]) - (x0 + (y - y0) * slope) for y in (start, end))
        cross = (start < end) & (before * after < 0)
        levels.append((start + (end - start) * before / np.where(cross, before - after, 1.0))[cross])
    levels = np.unique(np.clip(np.concatenate(levels), low, high))
    middles, heights = (levels[1:] + levels[:-1]) / 2, np.diff(levels)
    total = 0.0
    for i in range(0, len(middles), step):
        y = middles[i:i + step, None]
        x = np.where((y0 < y) & (y < y1), x0 + (y - y0) * slope, np.inf)
        order = x.argsort(axis=1)
        x = np.take_along_axis(x, order, axis=1)
        inside = np.ones(x.shape, bool)
        for number, own in enumerate(polygons):
            covered = np.zeros(x.shape, bool)
            for one in own:
                covered |= np.cumsum(((side == number) & (polygon == one))[order] & np.isfinite(x), axis=1) % 2 == 1
            inside &= covered
        widths = np.where(np.isfinite(x[:, 1:]), x[:, 1:] - np.where(np.isfinite(x[:, :-1]), x[:, :-1], 0.0), 0.0)
        total += float(((widths * inside[:, :-1]).sum(axis=1) * heights[i:i + step]).sum())
    return total


def territories(features: DataFrame) -> DataFrame:
    """(code, edges, west, south, east, north, area) of each code in ``features`` (code, geometry) with ground of its own.

    Null codes, and geometries that are null or no valid polygons, are skipped.
    """
    def measured(batches):
        for batch in batches:
            found = [(code, edges_of(shapes)) for code, shapes in zip(batch.column("code").to_pylist(), batch.column("shapes").to_pylist())]
            found = [(code, edges, common_area(edges)) for code, edges in found if len(edges)]
            found = [(code, edges.tobytes(), *(float(f(edges[:, i])) for f, i in ((lambda x: x.min(), [0, 2]), (np.min, 1), (lambda x: x.max(), [0, 2]), (np.max, 3))), area)
                     for code, edges, area in found if area > 0]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema=schema)

    schema = pa.schema([("code", pa.string()), ("edges", pa.binary()), *((name, pa.float64()) for name in ("west", "south", "east", "north", "area"))])
    known = features.where("code IS NOT NULL AND geometry IS NOT NULL")
    return known.groupBy("code").agg(F.collect_set("geometry").alias("shapes")).mapInArrow(
        measured, "code string, edges binary, west double, south double, east double, north double, area double")


def overlaps(features: DataFrame, least_share: float = 0.01) -> DataFrame:
    """(a, b, share): pairs of codes whose territories share more than ``least_share`` of the smaller one.

    Boxes around the territories meet in grid cells about as large as the larger box, so a
    territory meets its neighbours only, whatever its size.  The common ground is then measured
    exactly.
    """
    found = materialize(territories(features), "territories")
    boxes = found.select("code", "west", "south", "east", "north", F.ceil(F.log2(F.greatest(
        F.col("east") - F.col("west"), F.col("north") - F.col("south"), F.lit(1e-9)))).cast("int").alias("level"))
    levels = F.broadcast(boxes.select(F.col("level").alias("grid")).distinct())  # one for each doubling of size

    def cells(frame: DataFrame, grid: str) -> DataFrame:
        """A row for each of the up to four cells of size 2 to the ``grid`` that the box touches."""
        size = F.pow(F.lit(2.0), F.col(grid))
        across, up = (F.sequence(F.floor(F.col(a) / size), F.floor(F.col(b) / size)) for a, b in (("west", "east"), ("south", "north")))
        return frame.withColumn("x", F.explode(across)).withColumn("y", F.explode(up))

    small = cells(boxes.join(levels, F.col("grid") >= F.col("level")), "grid")
    large = cells(boxes, "level").select(F.col("code").alias("other"), *[F.col(c).alias(f"_{c}") for c in ("west", "south", "east", "north", "level")], "x", "y")
    size = F.pow(F.lit(2.0), F.col("grid"))
    met = small.join(large.withColumn("grid", F.col("_level")), ["grid", "x", "y"]).where(
        (F.col("code") != F.col("other")) & ((F.col("level") < F.col("grid")) | (F.col("code") < F.col("other")))
        & (F.least("east", "_east") > F.greatest("west", "_west")) & (F.least("north", "_north") > F.greatest("south", "_south"))
        # Boxes may meet in several cells; the one with the lower left corner of what they share counts.
        & (F.floor(F.greatest("west", "_west") / size) == F.col("x")) & (F.floor(F.greatest("south", "_south") / size) == F.col("y")))
    pairs = met.select(F.least("code", "other").alias("a"), F.greatest("code", "other").alias("b"))

    def shared(batches):
        for batch in batches:
            sides = [[np.frombuffer(edges).reshape(-1, 5) for edges in batch.column(c).to_pylist()] for c in ("edges_a", "edges_b")]
            area = [common_area(a, b) for a, b in zip(*sides)]
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(np.array(area) / np.minimum(*(batch.column(c).to_numpy() for c in ("area_a", "area_b"))))],
                                  names=["a", "b", "share"])

    for side in ("a", "b"):
        pairs = pairs.join(found.select(F.col("code").alias(side), F.col("edges").alias(f"edges_{side}"), F.col("area").alias(f"area_{side}")), side)
    return pairs.mapInArrow(shared, "a string, b string, share double").where(F.col("share") > least_share)
