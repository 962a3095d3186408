"""Mixing documents to target shares of tokens by source, language and topic.

Iterative proportional fitting rakes the token counts of all (source, language, topic) cells
until each source, language and topic has its target share (Deming and Stephan, 1940).  A cell's
factor then says how likely its documents are sampled.

Sources may be many, so their factors come from the cells in Spark: given factors for languages
and topics, each source's factor follows directly.  Only the sums by language and topic reach
the driver, unless the cells are few: then it rakes them itself.  Topics are clusters of the
hashed word counts of all documents.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from areaflow.llm.texts import mix, slices, word_names
from areaflow.session import materialize

TOPICS = 8
ROUNDS = 20           # of k-means at most
WIDTH = 512           # hashed words of a topic vector
UNIT = 2**14          # stands for 1 in a stored topic vector
POWER = 0.5           # targets are the present shares to this power, which lifts what is rare
BUDGET = 0.5          # share of all tokens to sample
FEW = 50_000          # cells that the driver rakes itself, which saves a Spark job a round
STILL = 5             # rounds without a change of the error after which the targets count as contradictory
LOG = logging.getLogger(__name__)


def word_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and unit vectors of their damped, hashed counts."""
    names, rows = word_names(column, lower=True)
    counts = np.bincount(rows * WIDTH + (mix(names) % np.uint64(WIDTH)).astype(np.int64), minlength=len(column) * WIDTH).reshape(-1, WIDTH)
    vectors = np.log1p(counts)
    return counts.sum(axis=1), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def topic_centres(docs: DataFrame) -> np.ndarray:
    """Centres of ``TOPICS`` clusters of all documents, by k-means over their word vectors.

    Vectors are stored once, as whole numbers, so their sums don't depend on the order of tasks.
    Only the sums of each cluster reach the driver.
    """
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("doc_id", F.length("text")).alias("order"), F.col("text").cast("binary").alias("text"))

    def vectors(batches):
        for batch in slices(batches, "text"):
            found = np.rint(word_counts(batch.column("text"))[1] * UNIT).astype(np.int16)
            yield pa.record_batch([batch.column("order"), pa.array([v.tobytes() for v in found], pa.binary())], names=["order", "vector"])

    stored = materialize(texts.mapInArrow(vectors, "order long, vector binary"), "mixing_vectors")
    first = stored.orderBy("order", "vector").limit(TOPICS).collect()  # in the order of a hash, so any texts
    if not first:
        return np.zeros((1, WIDTH))
    centres = np.stack([np.frombuffer(bytes(r.vector), np.int16) for r in first]) / UNIT

    def summed(batches):
        sums = np.zeros((len(centres), WIDTH), np.int64)
        for batch in batches:
            points = np.frombuffer(b"".join(v.as_buffer() for v in batch.column("vector")), np.int16).reshape(-1, WIDTH)
            nearest = (points.astype(np.float32) @ centres.T.astype(np.float32)).argmax(axis=1)
            for t in range(len(centres)):
                sums[t] += points[nearest == t].sum(axis=0, dtype=np.int64)
        at = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(sums.ravel()[at])], names=["at", "total"])

    for _ in range(ROUNDS):
        sums = np.zeros(len(centres) * WIDTH)
        for r in stored.select("vector").mapInArrow(summed, "at int, total long").groupBy("at").agg(F.sum("total").alias("total")).collect():
            sums[r["at"]] = r.total
        sums = sums.reshape(-1, WIDTH)
        sums = np.where(sums.any(axis=1, keepdims=True), sums, centres)
        moved = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def described(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """The documents with the columns n_tokens, the number of words, and topic."""
    out = [c for c in docs.columns if c not in ("n_tokens", "topic")]

    def describe(batches):
        for batch in slices(batches, "_text"):
            counts, vectors = word_counts(batch.column("_text"))
            yield pa.record_batch([*(batch.column(c) for c in out), pa.array(counts), pa.array((vectors @ centres.T).argmax(axis=1).astype(np.int32))],
                                  names=[*out, "n_tokens", "topic"])

    schema = StructType([docs.schema[c] for c in out] + [StructField("n_tokens", LongType()), StructField("topic", IntegerType())])
    return docs.select(*out, F.col("text").cast("binary").alias("_text")).mapInArrow(describe, schema)


def targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Each value's present share of tokens to the given power, scaled to sum to 1."""
    shares = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("tokens")).withColumn("raised", F.pow("tokens", F.lit(power)))
    return shares.crossJoin(F.broadcast(shares.agg(F.sum("raised").alias("total")))).select(column, (F.col("raised") / F.col("total")).alias("target"))


def rake(cells: DataFrame, power: float = POWER, tolerance: float = 1e-6) -> DataFrame:
    """(source, lang, topic, tokens, factor): what to multiply each cell's tokens by.

    The raked cells sum to 1 and meet the target share of every source, and those of languages
    and topics as closely as the cells that exist allow.  An error that remains is logged.
    """
    cells = cells.where("tokens > 0")
    by_source = materialize(
        cells.groupBy("source").agg(F.collect_list(F.struct("lang", "topic", "tokens")).alias("cells"))
        .join(targets(cells, "source", power), "source"), "mixing_cells")
    wanted = {c: {r[0]: r.target for r in targets(cells, c, power).collect()} for c in ("lang", "topic")}
    langs, topics = list(wanted["lang"]), list(wanted["topic"])
    if not langs:
        return cells.withColumn("factor", F.lit(1.0))
    a, b = np.ones(len(langs)), np.ones(len(topics))
    want_a, want_b = np.array(list(wanted["lang"].values())), np.array(list(wanted["topic"].values()))
    previous, still = np.inf, 0

    def factored() -> DataFrame:
        """Cells with the factor that languages, topics and then their source give them."""
        lang = F.create_map(*[F.lit(x) for pair in zip(langs, a.tolist()) for x in pair])
        topic = F.create_map(*[F.lit(x) for pair in zip(topics, b.tolist()) for x in pair])
        sized = by_source.select("source", "target", F.transform("cells", lambda c: F.struct(
            c["lang"].alias("lang"), c["topic"].alias("topic"), c["tokens"].alias("tokens"), (lang[c["lang"]] * topic[c["topic"]]).alias("factor"))).alias("cells"))
        total = F.aggregate("cells", F.lit(0.0), lambda s, c: s + c["tokens"] * c["factor"])
        return sized.withColumn("own", F.col("target") / total).select("source", "own", F.inline("cells")).select(
            "source", "lang", "topic", "tokens", (F.col("own") * F.col("factor")).alias("factor"))

    few = by_source.agg(F.sum(F.size("cells"))).first()[0] <= FEW
    if few:
        rows = by_source.select("source", "target", F.inline("cells")).orderBy("source", "lang", "topic").collect()
        source = np.unique([r.source for r in rows], return_inverse=True)[1]
        lang_at, topic_at = np.array([langs.index(r.lang) for r in rows]), np.array([topics.index(r.topic) for r in rows])
        tokens, target = np.array([r.tokens for r in rows], float), np.array([r.target for r in rows])

    def shares() -> np.ndarray:
        """Raked shares by language and topic, with every source at its target."""
        if few:
            sized = tokens * a[lang_at] * b[topic_at]
            raked = sized * target / np.bincount(source, sized)[source]
            return np.bincount(lang_at * len(topics) + topic_at, raked, len(langs) * len(topics)).reshape(len(langs), len(topics))
        table = np.zeros((len(langs), len(topics)))
        for r in factored().groupBy("lang", "topic").agg(F.sum(F.col("tokens") * F.col("factor")).alias("share")).collect():
            table[langs.index(r.lang), topics.index(r.topic)] = r.share
        return table

    while True:
        table = shares()
        off = max(np.abs(table.sum(axis=1) - want_a).max(), np.abs(table.sum(axis=0) - want_b).max())
        still = still + 1 if abs(previous - off) <= 1e-6 * off else 0
        if off < tolerance or still == STILL:
            break
        previous = off
        step_a, step_b = np.ones(len(langs)), np.ones(len(topics))
        for _ in range(50):
            step_a = want_a / np.maximum(table @ step_b, 1e-300)
            step_b = want_b / np.maximum(step_a @ table, 1e-300)
        a, b = a * step_a / step_a.max(), b * step_b / step_b.max()
        a, b = np.maximum(a / a.max(), 1e-100), np.maximum(b / b.max(), 1e-100)
    if off >= tolerance:
        LOG.warning("The targets contradict each other: a language or topic stays %.2g of all tokens off its share", off)
    return factored()


def sampling(cells: DataFrame, budget: float) -> DataFrame:
    """The cells with ``probability``, in proportion to ``factor`` and at most 1, so that ``budget`` of all tokens is expected."""
    cells = materialize(cells, "mixing_factors")
    total, top, least = cells.agg(F.sum("tokens"), F.max("factor"), F.min("factor")).first()
    low, high = (budget / top / 2, 1 / least) if total else (0.0, 0.0)
    while high > low * (1 + 1e-5):  # sixteen steps a round, by factors, as those of cells can differ by any power
        scales = np.geomspace(low, high, 17)
        expected = cells.agg(*[F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("factor") * float(s))) for s in scales]).first()
        at = int(np.searchsorted(np.array(expected, float), budget * total))
        low, high = float(scales[max(at - 1, 0)]), float(scales[min(at, 16)])
    return cells.select("source", "lang", "topic", "factor", F.least(F.lit(1.0), F.col("factor") * high).alias("probability"))


def mixed(docs: DataFrame, budget: float = BUDGET, power: float = POWER) -> DataFrame:
    """The documents with n_tokens, topic, probability and kept.

    A missing source or language is a value of its own.  Documents are sampled by a hash of
    doc_id, so a repeated job keeps the same ones; a text without words is kept, as it weighs nothing.
    """
    out = [c for c in docs.columns if c not in ("n_tokens", "topic", "probability", "kept")]
    centres = topic_centres(docs)
    known = described(docs.select(*out), centres)
    value = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("source", "lang")}
    light = described(docs.select("source", "lang", "text"), centres)
    cells = materialize(light.groupBy(value["source"].alias("source"), value["lang"].alias("lang"), "topic").agg(F.sum("n_tokens").alias("tokens")), "mixing_counts")
    chances = sampling(rake(cells, power), budget).select(F.col("source").alias("_source"), F.col("lang").alias("_lang"), F.col("topic").alias("_topic"), "probability")
    chances = materialize(chances, "mixing_probabilities")
    placed = known.join(chances, (value["source"] == F.col("_source")) & (value["lang"] == F.col("_lang")) & (F.col("topic") == F.col("_topic")), "left")
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit("mixing")), F.lit(2**52)) / 2**52
    chance = F.coalesce("probability", F.lit(1.0))
    return placed.select(*out, "n_tokens", "topic", chance.alias("probability"), (draw < chance).alias("kept"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling decision for each row of the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixed(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept")
