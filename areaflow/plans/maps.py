"""Map files for other tools, and case rates around each locality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.operators.shapes import overlaps
from areaflow.plans import inputs
from areaflow.plans.locality import latest_locality_incidence
from areaflow.session import materialize
from areaflow.sources.features import read_geojson

EARTH_KM = 6371.0
FEATURES_PER_FILE = 1000


def write_map_files(features: DataFrame, path: str) -> None:
    """Write rows of (properties, geometry) as GeoJSON FeatureCollection files of about 1,000 features.

    ``properties`` is a struct with ``feature_id``; ``geometry`` is GeoJSON text or null.
    """
    files = max(1, -(-features.count() // FEATURES_PER_FILE))
    feature = F.struct(F.lit("Feature").alias("type"), "properties", F.parse_json("geometry").alias("geometry"))
    documents = features.groupBy(F.pmod(F.xxhash64("properties.feature_id"), F.lit(files)).alias("file")).agg(F.collect_list(feature).alias("features"))
    documents.select(F.lit("FeatureCollection").alias("type"), "features").write.option("ignoreNullFields", "false").option(
        "maxRecordsPerFile", 1).json(path)


def geojson_map_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every map feature with its locality's latest case rate as GeoJSON files and read them back."""
    latest = latest_locality_incidence(spark, data_dir).select(
        F.col("locality_code").alias("code"), "snapshot_date", "cases", "incidence_100k")
    shapes = inputs.table(spark, data_dir, "locality_shapes").select(
        "feature_id", F.col("properties.cod_ine").alias("COD_INE"), F.col("properties.name").alias("name"), "geometry")
    rows = shapes.join(latest, F.col("COD_INE") == F.col("code"), "left")
    path = out_dir or inputs.scratch_path(spark, "map_files")
    write_map_files(rows.select(F.struct("feature_id", "COD_INE", "name", "snapshot_date", "cases", "incidence_100k").alias("properties"), "geometry"), path)
    p = F.col("properties")
    return read_geojson(spark, path, "feature_id", one_line=True).select(
        F.col("feature_key").cast("long").alias("feature_id"), p["COD_INE"].alias("cod_ine"), p["name"].alias("name"),
        p["snapshot_date"].alias("snapshot_date"), p["cases"].cast("long").alias("cases"),
        p["incidence_100k"].cast("double").alias("incidence_100k"), "geometry")


def locality_centres(shapes: DataFrame) -> DataFrame:
    """Middle of the span of longitude and latitude over all features of each locality, in degrees."""
    number = r"(-?[0-9.]+(?:[eE][-+]?[0-9]+)?)"
    position = F.lit(r"\[\s*" + number + r"\s*,\s*" + number)
    coordinates = F.get_json_object("geometry", "$.coordinates")
    spans = shapes.where("geometry IS NOT NULL").select(
        F.col("properties.cod_ine").alias("locality_code"),
        *[F.regexp_extract_all(coordinates, position, F.lit(i + 1)).cast("array<double>").alias(c) for i, c in enumerate(("lon", "lat"))])
    return spans.groupBy("locality_code").agg(*[
        ((F.min(F.array_min(c)) + F.max(F.array_max(c))) / 2).alias(c) for c in ("lon", "lat")])


def locality_hotspots(spark: SparkSession, data_dir: str, radius_km: float = 20.0) -> DataFrame:
    """Case rate over all localities within ``radius_km`` of each one, and its ratio to the overall rate.

    Centres lie in cubes of the radius' size around the globe's middle, so each locality meets
    only those of its own and the adjoining cubes, at any latitude.
    """
    latest = latest_locality_incidence(spark, data_dir).select("locality_code", "cases", "population")
    places = latest.join(locality_centres(inputs.table(spark, data_dir, "locality_shapes")), "locality_code")
    lon, lat = F.radians("lon"), F.radians("lat")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = materialize(places.select("locality_code", "cases", "population", lon.alias("lon"), lat.alias("lat"), *[
        F.floor(v * EARTH_KM / radius_km).alias(c) for c, v in axes.items()]), "centres")
    around = places.select(F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"), F.col("cases").alias("cases_b"), F.col("population").alias("population_b"), *axes)
    for c in axes:
        around = around.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)))
    half = (F.pow(F.sin((F.col("lat") - F.col("lat_b")) / 2), 2)
            + F.cos("lat") * F.cos("lat_b") * F.pow(F.sin((F.col("lon") - F.col("lon_b")) / 2), 2))
    near = places.join(around, list(axes)).where(2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))) <= radius_km)
    sums = near.groupBy("locality_code").agg(F.count(F.lit(1)).alias("neighbours"), F.sum("cases_b").alias("nearby_cases"),
                                             F.sum("population_b").alias("nearby_population"))
    rate = F.when(F.col("nearby_population") != 0, F.col("nearby_cases") * 100000 / F.col("nearby_population"))
    overall = places.agg(F.when(F.sum("population") != 0, F.sum("cases") * 100000 / F.sum("population"))).scalar()
    return sums.withColumn("nearby_100k", rate).withColumn("overall", overall).select(
        "locality_code", "neighbours", "nearby_cases", "nearby_population", "nearby_100k",
        F.when(F.col("overall") != 0, F.col("nearby_100k") / F.col("overall")).alias("relative_risk"))


def map_overlaps(spark: SparkSession, data_dir: str, least_pct: float = 1.0) -> DataFrame:
    """Pairs of localities whose map shapes cover the same ground, which points to errors in the map.

    ``shared_pct`` is what they share, in percent of the smaller territory; a common border is
    nothing.  All features of a locality make up its territory.
    """
    features = inputs.table(spark, data_dir, "locality_shapes").select(F.col("properties.cod_ine").alias("code"), "geometry")
    return overlaps(features, least_pct / 100).select(
        F.col("a").alias("locality_a"), F.col("b").alias("locality_b"), (F.col("share") * 100).alias("shared_pct"))
