"""Top-k per group without gathering a hot group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys, order, k: int, rank_col: str = "rank", salt_on=None,
          salt_buckets: int = 32) -> DataFrame:
    """Keep the ``k`` first rows of each key group under ``order`` and number them.

    Runs in two rounds: first per (key, salt), where the salt hashes ``salt_on`` columns
    into ``salt_buckets`` sub-groups so even a group holding a large share of all rows is
    split over many tasks, then once more per key over at most ``k * salt_buckets`` rows.
    ``order`` should end in a unique tie-breaker so the result is deterministic.
    """
    keys = list(keys)
    if salt_on:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_on]), F.lit(salt_buckets))
        first = Window.partitionBy(*keys, salt).orderBy(*order)
        df = df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
