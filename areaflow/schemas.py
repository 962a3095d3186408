"""Declared schemas of the input tables.  Nothing is inferred on read."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COUNT_COLUMNS = (
    "cases_new",
    "cases_new_pcr",
    "cases_new_ac",
    "cases_new_ag",
    "cases_new_elisa",
    "cases_new_unk",
)

AREAS = _schema(
    ("area_id", LongType()),
    ("area_name", StringType()),
    ("region_id", IntegerType()),
    ("region_name", StringType()),
)

AREA_CODES = _schema(("iso_code", StringType()), ("area_name", StringType()))

AREA_CENSUS = _schema(
    ("place", StringType()),
    ("sex", StringType()),
    ("period", IntegerType()),
    ("total", StringType()),
)

CASE_REPORTS = _schema(
    ("iso_code", StringType()),
    ("report_date", StringType()),
    *[(c, LongType()) for c in COUNT_COLUMNS],
)

TRIPS = _schema(
    ("trip_date", DateType()),
    ("origin_name", StringType()),
    ("destination_name", StringType()),
    ("origin_id", LongType()),
    ("destination_id", LongType()),
    ("flux", DoubleType()),
)

LOCALITY_CENSUS = _schema(
    ("locality_code", StringType()),
    ("locality_name", StringType()),
    ("metric", StringType()),
    ("census_year", IntegerType()),
    ("population", LongType()),
)

LOCALITY_CASES = _schema(
    ("snapshot_date", StringType()),
    ("locality_code", StringType()),
    ("locality_name", StringType()),
    ("active", LongType()),
    ("recovered", LongType()),
    ("cases", LongType()),
    ("deceased", LongType()),
)

LOCALITY_SHAPES = StructType(
    [
        StructField("feature_id", LongType(), True),
        StructField(
            "properties",
            StructType(
                [
                    StructField("cod_ine", StringType(), True),
                    StructField("name", StringType(), True),
                ]
            ),
            True,
        ),
        StructField("geometry", StringType(), True),
    ]
)

TABLES = {
    "areas": AREAS,
    "area_codes": AREA_CODES,
    "area_census": AREA_CENSUS,
    "case_reports": CASE_REPORTS,
    "trips": TRIPS,
    "locality_census": LOCALITY_CENSUS,
    "locality_cases": LOCALITY_CASES,
    "locality_shapes": LOCALITY_SHAPES,
}

# The published area panel.
PANEL = _schema(
    ("area_id", LongType()),
    ("area_name", StringType()),
    ("region_id", IntegerType()),
    ("region_name", StringType()),
    ("date", DateType()),
    ("cases_new", LongType()),
    ("cases_acc", LongType()),
    ("cases_growth_pct", DoubleType()),
    ("incidence_7", LongType()),
    ("incidence_14", LongType()),
)
PANEL_COLUMNS = tuple(PANEL.fieldNames())
