"""Exact top-k search over integer vectors by score bounds (MaxScore).

A vector's components are terms, and a shard's column of a term is its posting list.  For each
query the terms that can change a score most are *essential*: their postings are traversed for
the whole shard.  The other terms can only add what their bounds allow, so they are probed for
those vectors alone that may still reach the k best (Turtle and Flood, 1995).

Queries and vectors meet as blocks of a grid, each cell being one Spark task's work, and the
cells' best rows merge into each query's result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_ROWS = 8192, 1024


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and has finite components only."""
    x = F.col(column)
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.where(x.isNotNull() & finite)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, ties to the smaller id.

    Both tables have ``id`` long and ``vector`` array<long>; a shorter vector ends in zeros.  A
    query's own id is no candidate.  Returns query_id, rank from 1, vec_id and score.
    """
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // BLOCK_ROWS + 1

    def dealt(table, own, parts, other, others):
        return table.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def dense(column, width):
        lengths = column.str.len().to_numpy()
        out = np.zeros((len(column), width), np.int64)
        out[np.arange(width) < lengths[:, None]] = np.concatenate(column.to_numpy()) if len(column) else []
        return out

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            width = max(asked["vector"].str.len().max(), held["vector"].str.len().max())
            held = held.sort_values("id")
            ids, rows = held["id"].to_numpy(), dense(held["vector"], width)
            postings = np.ascontiguousarray(rows.T.astype(np.float64))
            most, least = rows.max(axis=0, initial=0), rows.min(axis=0, initial=0)
            for query, terms in zip(asked["id"].to_numpy(), dense(asked["vector"], width)):
                high, low = np.maximum(terms * most, terms * least), np.minimum(terms * most, terms * least)
                order = np.argsort(low - high, kind="stable")
                spread = np.cumsum((high - low)[order])
                essential = order[:int(np.searchsorted(spread, 0.8 * spread[-1])) + 1] if width else order
                rest = np.setdiff1d(order, essential)
                score = (terms[essential].astype(np.float64) @ postings[essential]).astype(np.int64)
                others = ids != query
                if others.sum() > k:
                    kth = np.partition(score[others], -k)[-k] + low[rest].sum()
                    near = np.flatnonzero(others & (score + high[rest].sum() >= kth))
                else:
                    near = np.flatnonzero(others)
                total = score[near] + rows[np.ix_(near, rest)] @ terms[rest]
                best = np.argsort(-total, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": total[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    cells = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block").cogroup(
        dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cells.applyInPandas(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """Best matches of every ``every``-th row of ``embeddings`` among all others, components floored at 1/``scale``."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(F.col("vec_id").isNotNull())
    vectors = usable(rows, "embedding").select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")).alias("vector"))
    return top_k(vectors, vectors.where(F.col("id") % every == 0), k)
