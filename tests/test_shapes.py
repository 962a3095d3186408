"""Common ground of territories, against worked areas and all pairs; the shapes are made up for the test."""

import json
import random

import numpy as np

from areaflow.operators.shapes import common_area, edges_of, overlaps, read_polygons


def ring(x, y, w, h):
    return [[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]


def polygon(*rings):
    return json.dumps({"type": "Polygon", "coordinates": list(rings)})


def multi(*polygons):
    return json.dumps({"type": "MultiPolygon", "coordinates": list(polygons)})


def shared(*shapes):
    return round(common_area(*(edges_of(s if isinstance(s, list) else [s]) for s in shapes)), 9)


def test_worked_areas():
    square, hole = ring(0, 0, 4, 4), ring(1, 1, 2, 2)
    assert shared(polygon(square)) == 16 and shared(polygon(square, hole)) == 12
    assert shared(polygon(square), polygon(ring(4, 0, 4, 4))) == 0                     # a common border
    assert shared(polygon(square, hole), polygon(hole)) == 0                           # a filled hole
    assert shared(polygon(square), polygon([[0, 0], [4, 4], [8, 0], [0, 0]])) == 8     # half of the square
    assert shared([polygon(square), polygon(square), polygon(ring(2, 2, 4, 4))]) == 28  # repeats and overlaps count once
    assert shared(multi([square], [ring(10, 0, 1, 1)]), polygon(ring(3, 0, 8, 1))) == 2
    assert shared([multi([square], [ring(10, 0, 1, 1)])]) == shared([polygon(square), polygon(ring(10, 0, 1, 1))]) == 17
    bow = polygon([[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]])                            # crosses itself
    assert shared(bow) == 2 and shared(bow, polygon(ring(0, 0, 1, 2))) == 1


def test_only_valid_polygons_are_read():
    for text in ("", "{}", "null", '{"type": "Point", "coordinates": [1, 2]}', polygon([[0, 0], [1, 1], [2, 0]]), '{"type": "Polygon", "coordinates": 3}'):
        assert read_polygons(text) is None
    assert len(edges_of(["no json"])) == 0 and common_area(edges_of(["no json"])) == 0


def test_pairs_equal_comparing_all(spark):
    chance = random.Random(9)
    rows = [(None, polygon(ring(0, 0, 99, 99))), ("none", None), ("bad", "{}"), ("flat", polygon([[0, 0], [1, 0], [2, 0], [0, 0]])), ("big", polygon(ring(-50, -50, 120, 120)))]
    for i in range(60):
        spokes = np.sort(np.random.default_rng(i).uniform(0, 2 * np.pi, 9))
        size, x, y = 2 ** chance.uniform(-3, 3), chance.uniform(-9, 9), chance.uniform(-9, 9)
        corners = [[x + size * np.cos(s), y + size * np.sin(s)] for s in spokes]
        rows.append((f"c{i % 50}", polygon([*corners, corners[0]])))
    found = {(r.a, r.b): round(r.share, 9) for r in overlaps(spark.createDataFrame(rows + rows[-3:], "code string, geometry string")).collect()}
    codes = sorted({c for c, g in rows if c and g})
    edges = {c: edges_of([g for code, g in rows if code == c and g]) for c in codes}
    area = {c: common_area(edges[c]) for c in codes}
    wanted = {}
    for a in codes:
        for b in codes:
            if a < b and min(area[a], area[b]) > 0 and (share := common_area(edges[a], edges[b]) / min(area[a], area[b])) > 0.01:
                wanted[a, b] = round(share, 9)
    assert found == wanted and len(found) > 50
    assert overlaps(spark.createDataFrame([], "code string, geometry string")).count() == 0


def test_area_agrees_with_sampled_points():
    chance = np.random.default_rng(3)
    shapes = []
    for centre in (0.4, 0.6):
        spokes = np.sort(chance.uniform(0, 2 * np.pi, 12))
        far = chance.uniform(0.1, 0.4, 12)
        shapes.append([[centre + r * np.cos(s), 0.5 + r * np.sin(s)] for s, r in zip(spokes, far)])
    points = chance.uniform(0, 1, (200_000, 2))

    def inside(corners):
        odd = np.zeros(len(points), bool)
        for (x0, y0), (x1, y1) in zip(corners, corners[1:] + corners[:1]):
            odd ^= ((y0 > points[:, 1]) != (y1 > points[:, 1])) & (points[:, 0] < x0 + (points[:, 1] - y0) * (x1 - x0) / (y1 - y0))
        return odd

    assert abs(shared(*(polygon([*s, s[0]]) for s in shapes)) - (inside(shapes[0]) & inside(shapes[1])).mean()) < 0.005
