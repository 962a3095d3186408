"""Delimited feed readers on small text files written here; names and numbers are made up."""

import datetime as dt

import pytest
from pyspark.sql.types import DoubleType, StructField, StructType

from areaflow.sources import text


def _write(tmp_path, name, content, newline="\n"):
    path = tmp_path / name
    path.write_bytes(content.replace("\n", newline).encode("utf-8"))
    return str(path)


def test_geojson_features_keep_geometry_text(spark, tmp_path):
    import json

    from areaflow.sources.features import read_geojson

    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"COD_INE": "01000", "NAME": "a"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"COD_INE": "01001", "NAME": "b"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [2, 0], [0, 2], [0, 0]]]]}},
        {"type": "Feature", "properties": {"COD_INE": "01002"}, "geometry": None},
    ]}
    path = tmp_path / "shapes.geojson"
    path.write_text(json.dumps(doc, indent=2))
    rows = {r["feature_key"]: r for r in read_geojson(spark, str(path), "COD_INE").collect()}
    assert set(rows) == {"01000", "01001", "01002"}
    assert json.loads(rows["01001"]["geometry"]) == doc["features"][1]["geometry"]
    assert json.loads(rows["01000"]["geometry"])["type"] == "Polygon"
    assert rows["01002"]["geometry"] is None


def test_both_spellings_of_infinity(spark, tmp_path):
    (tmp_path / "growth.csv").write_text("growth\ninf\n-inf\nInfinity\n-Infinity\n1.5\n")
    schema = StructType([StructField("growth", DoubleType())])
    found = [r.growth for r in text.read_delimited(spark, str(tmp_path / "growth.csv"), schema).collect()]
    assert found == [float("inf"), float("-inf"), float("inf"), float("-inf"), 1.5]
