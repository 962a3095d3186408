"""Jobs over weekly locality snapshots, the locality census and map features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from areaflow.functions import ratio, scaled_rate, strict_date
from areaflow.operators.names import nearest_names
from areaflow.plans import inputs
from areaflow.sources.features import map_features
from areaflow.sources.publish import publish, read_version

SNAPSHOT_FORMAT = "dd/MM/yyyy"

# Jointly run territory: it has a map feature but no census or case rows, and gets an
# all-zero row per snapshot date so the map shows it.
PLACEHOLDER_CODE = "0000000000"
PLACEHOLDER_NAME = "Mancomunidad de Pastos Altos"

LOCALITY_COLUMNS = (
    "snapshot_date", "locality_code", "locality_name", "active", "recovered", "cases", "deceased",
    "population", "incidence_rel", "incidence_100k",
)
MAP_METRICS = ("active", "recovered", "cases", "deceased", "incidence_rel", "incidence_100k")


def snapshot_day(c: str = "snapshot_date"):
    return strict_date(F.col(c), SNAPSHOT_FORMAT, "snapshot_date")


def read_locality_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshot rows: codes kept as text, the snapshot date parsed as dd/MM/yyyy."""
    cases = inputs.table(spark, data_dir, "locality_cases")
    return cases.select(
        "snapshot_date", snapshot_day().alias("snapshot_day"), "locality_code", "locality_name",
        "active", "recovered", "cases", "deceased",
    )


def rates_from(cases: DataFrame, census: DataFrame) -> DataFrame:
    """Snapshot rows with census name and population and per-person and per-100,000 rates.

    Codes match as exact text; rows without a census row are dropped, repeats stay.
    """
    pop = census.select("locality_code", F.col("locality_name").alias("_census_name"), "population")
    joined = cases.drop("locality_name").join(pop, on="locality_code", how="inner")
    return joined.select(
        "snapshot_date", "locality_code", F.col("_census_name").alias("locality_name"),
        "active", "recovered", "cases", "deceased", "population",
        ratio("cases", "population").alias("incidence_rel"),
        scaled_rate("cases", "population").alias("incidence_100k"),
    )


def locality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with population and case rates, without placeholder rows."""
    return rates_from(inputs.table(spark, data_dir, "locality_cases"), inputs.table(spark, data_dir, "locality_census"))


def with_placeholders(rates: DataFrame, code: str = PLACEHOLDER_CODE, name: str = PLACEHOLDER_NAME) -> DataFrame:
    """Add an all-zero row with ``code`` and ``name`` for each distinct snapshot date."""
    dates = rates.select("snapshot_date").distinct()
    zero = dates.select(
        "snapshot_date", F.lit(code).alias("locality_code"), F.lit(name).alias("locality_name"),
        *[F.lit(0).cast("long").alias(c) for c in ("active", "recovered", "cases", "deceased", "population")],
        F.lit(0.0).alias("incidence_rel"), F.lit(0.0).alias("incidence_100k"),
    )
    return rates.unionByName(zero)


def locality_table(spark: SparkSession, data_dir: str, code: str = PLACEHOLDER_CODE,
                   name: str = PLACEHOLDER_NAME) -> DataFrame:
    return with_placeholders(locality_rates(spark, data_dir), code, name)


def locality_incidence(spark: SparkSession, data_dir: str, root: str | None = None,
                       code: str = PLACEHOLDER_CODE, name: str = PLACEHOLDER_NAME) -> DataFrame:
    """Publish the locality rates with placeholder rows as ``localities`` and return them."""
    root = inputs.publish_root(spark, root)
    version = publish(locality_table(spark, data_dir, code, name), root, "localities")
    return read_version(spark, root, "localities", version).select(*LOCALITY_COLUMNS)


def map_layer_from(localities: DataFrame, shapes: DataFrame, metric: str = "cases") -> DataFrame:
    """Each locality row's ``metric`` with the geometry of every feature carrying its code."""
    if metric not in MAP_METRICS:
        raise ValueError(f"metric must be one of {MAP_METRICS}")
    feats = shapes.select(
        F.col("properties.cod_ine").alias("locality_code"), "feature_id", "geometry"
    ).where(F.col("locality_code").isNotNull())
    joined = localities.join(feats, on="locality_code", how="inner")
    return joined.select(
        "locality_code", "locality_name", "snapshot_date", F.col(metric).cast("double").alias("value"),
        "feature_id", "geometry",
    )


def locality_map_layer(spark: SparkSession, data_dir: str, metric: str = "cases") -> DataFrame:
    """Map-ready layer of every locality row, placeholders included."""
    return map_layer_from(locality_table(spark, data_dir), inputs.table(spark, data_dir, "locality_shapes"), metric)


def latest_map_layer(spark: SparkSession, data_dir: str, metric: str = "cases") -> DataFrame:
    """Map layer of the most recent snapshot date of the feed only."""
    cases = inputs.table(spark, data_dir, "locality_cases")
    latest = cases.agg(F.max(snapshot_day())).scalar()
    rows = locality_table(spark, data_dir).where(snapshot_day() == latest)
    return map_layer_from(rows, inputs.table(spark, data_dir, "locality_shapes"), metric)


def _winner(keys, order, rest):
    """One row per key: the greatest ``order`` tuple wins, exact repeats collapse.

    An aggregate of structs, combined map-side, instead of a window over a possibly hot key.
    """
    return F.max(F.struct(*order, *rest)).alias("_w")


def latest_locality_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each locality's row of its latest snapshot (ties: most cases, then most deceased)."""
    rates = locality_rates(spark, data_dir).withColumn("snapshot_day", snapshot_day())
    rest = [c for c in LOCALITY_COLUMNS if c not in ("locality_code", "cases", "deceased")]
    best = rates.groupBy("locality_code").agg(_winner(["locality_code"], ["snapshot_day", "cases", "deceased"], rest))
    return best.select("locality_code", "_w.*").select(*LOCALITY_COLUMNS)


def locality_weekly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases and deaths per locality between consecutive snapshots, per 100,000."""
    rates = locality_rates(spark, data_dir).withColumn("snapshot_day", snapshot_day())
    per_day = rates.groupBy("locality_code", "snapshot_day").agg(
        F.max(F.struct("cases", "deceased", "population")).alias("_w")
    ).select("locality_code", "snapshot_day", "_w.*")
    w = Window.partitionBy("locality_code").orderBy("snapshot_day")
    out = per_day.select(
        "locality_code", "snapshot_day", "population",
        (F.col("cases") - F.lag("cases").over(w)).alias("new_cases"),
        (F.col("deceased") - F.lag("deceased").over(w)).alias("new_deceased"),
    )
    return out.withColumn("new_per_100k", scaled_rate("new_cases", "population"))


def name_difference():
    """Classifier run inside tasks: case_or_blank when two spellings are equal after
    trimming blanks and lower-casing, accent when also equal after removing accents
    (NFD, combining marks dropped), else other.  A nested function, so it ships to the
    Python workers by value."""

    def classify(feed, census):
        import unicodedata

        import pandas as pd

        def bare(s):
            return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))

        def kind(a, b):
            a1, b1 = a.strip().lower(), b.strip().lower()
            if a1 == b1:
                return "case_or_blank"
            if bare(a1) == bare(b1):
                return "accent"
            return "other"

        return pd.Series([kind(a, b) for a, b in zip(feed, census)], dtype=object)

    return classify


def locality_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Localities whose feed spells the name differently from the census.

    Rows are counted per (code, spelling) first, so the classifier only sees the few
    distinct mismatching pairs.
    """
    cases = inputs.table(spark, data_dir, "locality_cases")
    census = inputs.table(spark, data_dir, "locality_census")
    pairs = cases.groupBy("locality_code", F.col("locality_name").alias("feed_name")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    named = pairs.join(
        census.select("locality_code", F.col("locality_name").alias("census_name")), "locality_code"
    ).where(F.col("feed_name") != F.col("census_name"))
    return named.select(
        "locality_code", "feed_name", "census_name", "rows",
        pandas_udf(name_difference(), "string")("feed_name", "census_name").alias("kind"),
    )


def map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every locality code seen anywhere: census, case rows and map features."""
    census = inputs.table(spark, data_dir, "locality_census")
    cases = inputs.table(spark, data_dir, "locality_cases")
    shapes = inputs.table(spark, data_dir, "locality_shapes")
    f, t, z = F.lit(False), F.lit(True), F.lit(0).cast("long")
    parts = [
        census.select("locality_code", t.alias("c"), f.alias("k"), z.alias("n"), z.alias("g")),
        cases.select("locality_code").distinct().select("locality_code", f.alias("c"), t.alias("k"), z.alias("n"), z.alias("g")),
        shapes.select(
            F.col("properties.cod_ine").alias("locality_code"), f.alias("c"), f.alias("k"),
            F.lit(1).cast("long").alias("n"), F.when(F.col("geometry").isNull(), 1).otherwise(0).cast("long").alias("g"),
        ),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("locality_code").agg(
        F.max("c").alias("has_census"), F.max("k").alias("has_cases"),
        F.sum("n").alias("features"), F.sum("g").alias("null_geometry"),
    )


def read_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per map feature with its code, name, geometry type and raw geometry."""
    return map_features(inputs.table(spark, data_dir, "locality_shapes"))


def name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The official name of every locality name in the case feed, found without codes.

    For feeds that lack codes: misspelt names, and names in other case or without accents, get
    the nearest name of the census.
    """
    names = inputs.table(spark, data_dir, "locality_cases").select(F.col("locality_name").alias("name"))
    return nearest_names(names, inputs.table(spark, data_dir, "locality_census").select(F.col("locality_name").alias("name")))
