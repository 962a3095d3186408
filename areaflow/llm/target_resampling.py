"""Choosing documents that read like a target corpus, by importance resampling.

Words and runs of words fall into hashed buckets.  A bucket's gain says how much commoner it is
in the target texts than in the corpus; a document weighs the mean gain of its features.  Adding
Gumbel noise to the weights and taking the highest sums draws documents in proportion to their
importance, without replacement (Xie et al., 2023).

The words come from a pre-tokeniser that splits a text by a pattern and needs no training.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaflow.llm.texts import slices
from areaflow.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all of ASCII but digits and small letters
BUCKETS = 10_000
CACHED = 1_000_000  # features a task remembers before it starts afresh


def features(docs: DataFrame, shortest: int = 1, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, features): the bucket of each run of ``shortest`` to ``longest`` words.

    A-Z count as a-z, repeats count, and runs are joined by one space.  A null or empty text, or
    one without words, has no features.  Other columns of ``docs`` are left out.
    """
    def hashed(batches):
        from tokenizers import Regex, pre_tokenizers

        split = pre_tokenizers.Split(Regex(SEPARATORS), "removed").pre_tokenize_str
        known: dict[str, int] = {}

        def bucket(feature: str) -> int:
            found = known.get(feature)
            if found is None:
                found = known[feature] = zlib.crc32(feature.encode()) % buckets
            return found

        for batch in slices(batches, "text"):
            counts, offsets, out = [], [0], []
            for text in batch.column("text").to_pylist():
                text = (text or b"").lower().decode("utf-8", "replace")  # bytes have ASCII letters only
                if longest > 1:
                    text = re.sub(SEPARATORS, " ", text)
                words = split(text)
                for width in range(shortest, longest + 1):
                    if width == 1:
                        out += [bucket(word) for word, _ in words]
                    else:
                        out += [bucket(text[start:end]) for (_, (start, _)), (_, (_, end)) in zip(words, words[width - 1:])]
                counts.append(len(words))
                offsets.append(len(out))
            if len(known) > CACHED:
                known.clear()
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(out, pa.int32()))],
                                  names=["doc_id", "n_words", "features"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        hashed, "doc_id long, n_words long, features array<int>")


def histogram(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall into each bucket."""
    def counted(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("features").flatten().to_numpy(), minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in featured.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share of ``target`` and of ``corpus``."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(featured: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of each row's features, rounded down; 0 without any."""
    def weigh(batches):
        for batch in batches:
            lists = batch.column("features")
            sums = np.concatenate([[0], np.cumsum(gain[lists.flatten().to_numpy()])])
            sizes = np.diff(lists.offsets.to_numpy())
            ends = np.cumsum(sizes)
            total = sums[ends] - sums[ends - sizes]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), pa.array(sizes.astype(np.int64)),
                                   pa.array(total // np.maximum(sizes, 1))], names=["doc_id", "n_words", "n_features", "weight"])

    return featured.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def drawn(weights: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """The rows of ``weighted`` with score and rank.

    Of the rows with at least ``least_words`` words, ``percent`` in 100 with the highest scores
    are drawn and ranked from 1, ties by doc_id; other ranks are null.  The noise in a score
    depends on ``seed`` and doc_id alone.  Rows without doc_id have no score and aren't drawn.
    """
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 2.0**32)))
    scored = materialize(weights.withColumn("score", F.col("weight") + noise), "resampling_scores")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Scores are whole numbers within some ten thousands, whatever the number of rows.
    levels = scored.where(able).groupBy(F.col("score").alias("_score")).agg(F.count(F.lit(1)).alias("_here"))
    higher = levels.select("_score", (F.sum("_here").over(Window.orderBy(F.desc("_score"))) - F.col("_here")).alias("_above"))
    quota = scored.where(able).count() * percent // 100
    placed = scored.join(F.broadcast(higher), F.col("score") == F.col("_score"), "left")
    contends = F.coalesce(able & (F.col("_above") < quota), F.lit(False))
    place = F.col("_above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = placed.where(contends).withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
    rest = placed.where(~contends).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("_score", "_above")


def resampled(docs: DataFrame, target: DataFrame, shortest: int = 1, longest: int = 1, percent: int = 10,
              least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of each row of ``docs``; rank is null unless drawn.

    ``target`` holds the texts to come near in its column text.
    """
    featured = materialize(features(docs, shortest, longest, buckets), "resampling_features")
    wanted = features(target.select(F.lit(None).alias("doc_id"), "text"), shortest, longest, buckets)
    gain = gains(histogram(featured, buckets), histogram(wanted, buckets))
    return drawn(weighted(featured, gain), percent, least_words, seed)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of ``documents`` that reads most like the texts of ``benchmark``, drawn with noise."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resampled(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
