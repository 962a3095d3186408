"""Map features: one row per feature, geometry kept as opaque GeoJSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# A FeatureCollection document.  Declaring geometry as a string keeps its JSON text
# intact whatever mix of Polygon and MultiPolygon coordinates it holds.
FEATURE_COLLECTION = StructType(
    [
        StructField(
            "features",
            ArrayType(
                StructType(
                    [
                        StructField("properties", MapType(StringType(), StringType()), True),
                        StructField("geometry", StringType(), True),
                    ]
                )
            ),
            True,
        )
    ]
)


def read_geojson(spark: SparkSession, path: str, id_property: str, one_line: bool = False) -> DataFrame:
    """GeoJSON FeatureCollection files to rows of (``feature_key``, properties, geometry).

    With ``one_line``, every document takes one line, as Spark writes them.  Spark then has the
    document's text at hand, while it else opens the file again for the text of each geometry.
    """
    docs = spark.read.schema(FEATURE_COLLECTION).option("multiLine", str(not one_line).lower()).json(path)
    feats = docs.select(F.inline("features"))
    return feats.select(
        F.col("properties").getItem(id_property).alias("feature_key"),
        "properties",
        "geometry",
    )


def map_features(shapes: DataFrame) -> DataFrame:
    """Flatten the shapes table: code, name, geometry type and the untouched geometry."""
    return shapes.select(
        "feature_id",
        F.col("properties.cod_ine").alias("cod_ine"),
        F.col("properties.name").alias("name"),
        F.get_json_object("geometry", "$.type").alias("geometry_type"),
        "geometry",
    )
