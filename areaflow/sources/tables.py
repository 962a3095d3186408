"""Typed scans of the input tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areaflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` below ``data_dir`` with its declared schema.

    The scan is lazy; Catalyst prunes columns and pushes filters into the Parquet reader.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def missing_tables(spark: SparkSession, data_dir: str, names) -> list[str]:
    """Names of the tables whose files cannot be found; reads metadata only."""
    from pyspark.errors import AnalysisException

    missing = []
    for name in names:
        try:
            spark.read.parquet(table_path(data_dir, name)).schema
        except AnalysisException:
            missing.append(name)
    return missing
