"""Tables kept current batch by batch, as plain Parquet with one folder for each batch.

A batch adds the new rows of the keys that it changes and touches no earlier file.  Readers
keep one row for each key, by an aggregation that combines in every task.  A batch that is
replayed after a stop adds the same rows again, which changes nothing for readers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def add_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Add the rows that batch number ``batch`` brings or changes."""
    rows.write.mode("append").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches with the column ``batch``; none before the first batch."""
    columns = StructType([*schema, StructField("batch", LongType())])
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], columns)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key, without ``batch``."""
    others = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max(F.struct("batch", *others)).alias("_row")).select(*keys, *[F.col(f"_row.{c}") for c in others])
