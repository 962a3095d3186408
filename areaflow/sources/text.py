"""Delimited text: the case feed bound by position, and lossless publishing as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from areaflow.functions import strict_date
from areaflow.schemas import COUNT_COLUMNS

CASE_FEED_COLUMNS = ("iso_code", "report_date", *COUNT_COLUMNS)

# Options that make text output read back to equal values: RFC 4180 quoting, so names
# with commas, quotes and outer blanks survive.  Infinity is read in both spellings, as
# "inf", which other tools write, and as "Infinity", which Spark writes.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "nanValue": "NaN",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def bind_case_feed(raw: DataFrame) -> DataFrame:
    """Type a case feed: eight columns renamed by position, dates parsed strictly.

    A feed without exactly eight columns fails at once; an invalid or unpadded date
    fails when the rows are evaluated.  ``NA`` stays a code, never a null.
    """
    if len(raw.columns) != len(CASE_FEED_COLUMNS):
        raise ValueError(
            f"case feed must have {len(CASE_FEED_COLUMNS)} columns, found {len(raw.columns)}: "
            f"{raw.columns}"
        )
    named = raw.toDF(*CASE_FEED_COLUMNS)
    return named.select(
        F.col("iso_code").cast("string").alias("iso_code"),
        strict_date(F.col("report_date").cast("string"), "yyyy-MM-dd", "report_date").alias("date"),
        *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS],
    )


def read_case_reports(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan a case feed in Parquet or comma-separated text and bind it by position."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Every field is read as text: "NA" is an area code, and counts are cast afterwards.
        reader = reader.option("header", "true").option("inferSchema", "false")
    return bind_case_feed(reader.options(**options).load(path))


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV part files with one header row."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read text written by :func:`write_delimited` back with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").option("multiLine", "true").csv(path)
