"""Toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors of all their words, and of beginnings of words, which catch inflected and
altered forms.  A term weighs more the rarer it is among all documents and the more typical it is
of toxic examples, but none is left out.  Each text's nearest examples by cosine vote with their
similarity, and the vote is calibrated on examples that it leaves out.

Examples lie in an inverted index whose posting lists are cut into blocks with the largest
weight of each, so blocks that can't reach the k nearest are skipped and the result stays exact
(Ding and Suel, 2011).  Terms that many examples have are kept as rows of a matrix instead, and
multiplied for many texts at once.  The index is built from at most ``TOXIC`` and ``CLEAN`` labelled rows, so
it can be sent to every task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.llm.texts import slices
from areaflow.session import materialize

TOXIC, CLEAN = 600, 900  # labelled rows of each kind that a model learns from, chosen by a hash of their ids
BEGINNINGS = (4, 6)  # lengths of word beginnings that are terms
NEIGHBOURS, BLOCK = 15, 256
THRESHOLD = 0.3
COMMON = 1 / 16      # share of examples that have a common term
TEXTS = 256          # texts compared at once
PLAIN = 0.1          # weight of a term that is no more frequent in toxic examples than in others
WORD = re.compile(r"\w+")


def counted(text: str) -> Counter:
    """How often the text has each term: words, their beginnings, and beginnings that several of its words share.

    A beginning ends in one asterisk, a shared one in two.
    """
    words = Counter(WORD.findall(text.lower()))
    terms = words.copy()
    for n in BEGINNINGS:
        shared = Counter([word[:n] for word in words if len(word) > n])
        terms.update({start + "*": times for start, times in shared.items()})
        terms.update({start + "**": times for start, times in shared.items() if times > 1})
    return terms


class Model:
    """Weights of all terms, the index of examples, and the calibration.

    ``terms`` numbers the terms, ``frequency`` says how many of ``documents`` documents have each,
    and ``examples`` holds a document's id, whether it is toxic, and its terms with how often it
    has them.  ``of_kind`` says for how many labelled rows an example stands, clean and toxic.
    """

    def __init__(self, terms: dict[str, int], frequency: np.ndarray, documents: int, examples: list[tuple[int, int, np.ndarray, np.ndarray]], of_kind=(1.0, 1.0)):
        # Similar examples lie together: toxic ones first, then by their most telling term.
        self.terms, toxic = terms, np.array([e[1] for e in examples], float)
        having, in_toxic = np.zeros(len(terms)), np.zeros(len(terms))
        for _, label, at, _ in examples:
            having[at] += 1
            in_toxic[at] += label
        share = toxic.mean() if len(toxic) else 0.0
        surprise = (in_toxic - having * share) / np.sqrt(having * share * (1 - share) + 1)
        self.weights = np.log((documents + 1) / np.maximum(frequency, 1)) * (np.maximum(surprise, 0) + PLAIN)
        first = [int(at[self.weights[at].argmax()]) if len(at) else -1 for _, _, at, _ in examples]
        order = sorted(range(len(examples)), key=lambda i: (-toxic[i], first[i], examples[i][0]))
        self.ids, self.toxic = np.array([examples[i][0] for i in order], np.int64), toxic[order]
        self.votes = np.where(self.toxic > 0, of_kind[1], of_kind[0])
        self.base = (self.votes @ self.toxic + 0.5) / (self.votes.sum() + 2)
        vectors = [self.vector(*examples[i][2:]) for i in order]
        self.blocks = -(-len(examples) // BLOCK)
        common = np.flatnonzero(having > len(examples) * COMMON)
        self.row = np.full(len(terms), -1)
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), self.blocks * BLOCK), np.float32)
        for i, (at, value) in enumerate(vectors):
            row = self.row[at]
            self.matrix[row[row >= 0], i] = value[row >= 0]
        term = np.concatenate([np.zeros(0, int), *[at for at, _ in vectors]])
        where = np.repeat(np.arange(len(vectors)), [len(at) for at, _ in vectors])
        value = np.concatenate([np.zeros(0), *[v for _, v in vectors]]).astype(np.float32)
        order = np.lexsort((where, term))
        self.where, self.value = where[order].astype(np.int32), value[order]
        place = term * self.blocks + where // BLOCK
        self.cuts = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(terms) * self.blocks))]).astype(np.int32)
        self.most = np.zeros(len(terms) * self.blocks, np.float32)
        np.maximum.at(self.most, place, value)
        self.most = self.most.reshape(len(terms), self.blocks)
        self.slope, self.shift = 1.0, 0.0
        self.calibrate(np.array([self.vote(*found) for found in self.nearest(vectors, range(len(vectors)))]))

    def vector(self, at: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = (1 + np.log(times)) * self.weights[at]
        return at, value / max(np.sqrt((value**2).sum()), 1e-300)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], skip=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and cosines of each vector's nearest examples, best first, ties in order of the index.

        ``skip`` names an example for each vector that doesn't count.
        """
        for start in range(0, len(vectors), TEXTS):
            part = vectors[start:start + TEXTS]
            known = np.zeros((len(part), len(self.matrix)), np.float32)
            for i, (at, values) in enumerate(part):
                row = self.row[at]
                known[i, row[row >= 0]] = values[row >= 0]
            for i, ((at, values), common) in enumerate(zip(part, known @ self.matrix)):
                rare = self.row[at] < 0
                yield self.best(at[rare], values[rare], common, skip[start + i] if skip else -1)

    def best(self, at: np.ndarray, values: np.ndarray, common: np.ndarray, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given each one's cosine by common terms alone and the other terms."""
        bound = values @ self.most[at] + common.reshape(self.blocks, BLOCK).max(axis=1)
        places, scores = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(scores) == NEIGHBOURS and bound[block] < scores[-1] * (1 - 1e-6):
                break
            begin = self.cuts[at * self.blocks + block]
            sizes = self.cuts[at * self.blocks + block + 1] - begin
            postings = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
            own = common[block * BLOCK:][:BLOCK] + np.bincount(self.where[postings] - block * BLOCK, self.value[postings] * np.repeat(values, sizes), BLOCK)
            if 0 <= skip - block * BLOCK < BLOCK:
                own[skip - block * BLOCK] = 0
            hit = np.flatnonzero(own > 0)
            places, scores = np.concatenate([places, hit + block * BLOCK]), np.concatenate([scores, own[hit]])
            best = np.lexsort((places, -scores))[:NEIGHBOURS]
            places, scores = places[best], scores[best]
        return places, scores

    def vote(self, places: np.ndarray, scores: np.ndarray) -> float:
        """Log odds of the neighbours' votes, each counting as its squared cosine, with a small vote at the base rate."""
        weight = scores**2 * self.votes[places]
        share = (weight @ self.toxic[places] + 0.01 * self.base) / (weight.sum() + 0.01)
        return float(np.log(share / (1 - share)))

    def calibrate(self, votes: np.ndarray) -> None:
        """Fit the score's log odds as a line through the votes, by penalised logistic regression."""
        if len(set(self.toxic.tolist())) < 2:
            return
        x, line = np.stack([votes, np.ones(len(votes))], 1), np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ line))
            slope = x.T @ (self.votes * (p - self.toxic)) + (line - [1.0, 0.0])
            line = line - np.linalg.solve((x * (self.votes * p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
        if line[0] > 0 and np.isfinite(line).all():
            self.slope, self.shift = line

    def scores(self, texts: list[bytes | None]) -> list[tuple[float, list[dict]]]:
        """Each text's chance to be toxic and its three nearest examples; the base rate without a term in common."""
        vectors = []
        for text in texts:
            terms = counted((text or b"").decode("utf-8", "replace"))
            at, times = np.array([self.terms.get(term, -1) for term in terms], int), np.array(list(terms.values()), float)
            vectors.append(self.vector(at[at >= 0], times[at >= 0]))
        out = []
        for places, near in self.nearest(vectors):
            score = 1 / (1 + np.exp(-self.slope * self.vote(places, near) - self.shift)) if len(places) else self.base
            out.append((float(score), [{"doc_id": int(self.ids[p]), "toxic": int(self.toxic[p]), "similarity": float(s)} for p, s in zip(places[:3], near)]))
        return out


def frequencies(docs: DataFrame, terms: dict[str, int]) -> np.ndarray:
    """In how many of all documents each term occurs."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        known = sent.value
        total = np.zeros(len(known), np.int64)
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                total[[known[term] for term in counted(text.decode("utf-8", "replace")) if term in known]] += 1
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["term", "n"])

    out = np.zeros(len(terms), np.int64)
    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out[found["term"].to_numpy(int)] = found["n"]
    return out


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks; copies of a text count once."""
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    of_kind = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    chosen = [marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind, most in ((1, TOXIC), (0, CLEAN))]
    known = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def terms(frames):
        for frame in frames:
            for start in range(0, len(frame), 200):
                part = frame[start:start + 200]
                found = [counted(t) for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "toxic": part["toxic"], "name": part["name"], "terms": [" ".join(f) for f in found],
                                    "times": [np.array(list(f.values()), np.int32).tobytes() for f in found]})

    bags = materialize(known.withColumn("name", F.xxhash64("text")).mapInPandas(
        terms, "doc_id long, toxic int, name long, terms string, times binary"), "labelled_terms")
    first = bags.groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    numbers: dict[str, int] = {}
    examples = []
    for row in bags.join(first, ["name", "doc_id"], "left_semi").orderBy("doc_id").toLocalIterator():
        at = np.array([numbers.setdefault(term, len(numbers)) for term in row.terms.split()], int)
        examples.append((row.doc_id, row.toxic, at, np.frombuffer(row.times, np.int32).astype(float)))
    stands_for = [of_kind.get(kind, 0) / max(min(of_kind.get(kind, 0), most), 1) for kind, most in ((0, CLEAN), (1, TOXIC))]
    return Model(numbers, frequencies(docs, numbers), docs.count(), examples, stands_for)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score, and as evidence up to three nearest examples of each document.

    Null and empty texts, and texts without a term that an example has, score the share of toxic
    examples and have no evidence.
    """

    def score(batches):
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))
        for batch in slices(batches, "text"):
            found = model.scores(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("doc_id"), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], kind)],
                                  names=["doc_id", "score", "evidence"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, "doc_id long, score double, evidence array<struct<doc_id:long,toxic:int,similarity:double>>")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents whose score stays below the threshold, with all their columns as they are."""

    def clean(batches):
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array([score < THRESHOLD for score, _ in model.scores(batch.column("text").cast(pa.binary()).to_pylist())], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def held_out(column: str = "doc_id"):
    """Rows kept from learning, a quarter of all."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each row of ``documents``, learned from ``labels`` without the held-out rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return scored(docs, fit(docs, labels.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
