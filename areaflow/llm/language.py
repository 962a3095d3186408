"""Language of texts by a linear-chain conditional random field over their words.

Each word's evidence sums learned weights of the word itself, of its three-letter runs, and of
its edges, which the runs that include the gap beside a word stand for.  Learned transitions say
how seldom neighbours differ in language, and the forward-backward algorithm turns both into
each word's language given the whole text, also where a text switches (Lafferty, McCallum and
Pereira, 2001).  Words that follow each other in one language form a span.  A document's language
is the one with most of its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.llm.texts import GAP, mix, runs, slices, word_names
from areaflow.operators.ranking import top_k

DOCUMENTS = 1_500       # labelled documents that a model learns from, as many of each language as there are or fit
PLACES = 17             # spans learned from each, spread over its whole text
RUNS, WORDS = 1 << 16, 1 << 17  # hashed weights of letter runs and of words
SPAN, SPANS = 24, 6     # a training sequence joins spans of words from several documents
UNKNOWN = "und"


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter runs, where each word's begin, the words, and the rows they belong to.  Case of A-Z is ignored."""
    names, rows = word_names(column, lower=True)
    texts = b" ".join(b" " + (t or b"") for t in column.to_pylist()).lower() + b"  "
    data = np.frombuffer(texts, np.uint8).astype(np.uint64)
    gap = GAP[data.astype(np.uint8)]
    data[gap] = 32
    run = (data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]
    run = (mix(run) % np.uint64(RUNS - 1)).astype(np.int64) + 1
    run[gap[1:-1]] = 0  # between words: no evidence
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])[:len(names)]
    return run, starts, (names % np.uint64(WORDS)).astype(np.int64), rows


def evidence(weights: tuple, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's score for each language, and the words' rows."""
    run, starts, words, rows = features(column)
    if len(words) == 0:
        return np.zeros((0, weights[0].shape[1]), np.float32), rows
    return np.add.reduceat(weights[0][run], starts, axis=0) + weights[1][words], rows


def posteriors(scores: np.ndarray, offsets: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once: each word's language probabilities.

    Also returns the forward and backward messages, which training needs.
    """
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), side="right")
    ahead, behind = np.empty_like(local), np.ones_like(local)
    message = np.ones((len(lengths), local.shape[1]), local.dtype)
    for t, n in enumerate(active):
        at = starts[:n] + t
        message = (message[:n] if t == 0 else message[:n] @ moves) * local[at]
        message /= message.sum(axis=1, keepdims=True)
        ahead[at] = message
    message = np.ones((len(lengths), local.shape[1]), local.dtype)
    for t in range(len(active) - 1, 0, -1):
        n = active[t]
        at = starts[:n] + t
        behind[at] = message[:n]
        back = (message[:n] * local[at]) @ moves.T
        message[:n] = back / back.sum(axis=1, keepdims=True)
    if len(active):
        behind[starts[:active[0]]] = message[:active[0]]
    both = ahead * behind
    return both / np.maximum(both.sum(axis=1, keepdims=True), 1e-30), ahead, behind * local


def fit(texts: list[bytes], langs: list[str]) -> tuple[list[str], tuple]:
    """Weights and transitions learned from sequences that join ``texts``, spans of different documents."""
    known = sorted(set(langs))
    chance = np.random.default_rng(5)
    spans = [(text, known.index(lang)) for text, lang in zip(texts, langs)]
    shape = len(known)
    weights = [np.zeros((RUNS, shape), np.float32), np.zeros((WORDS, shape), np.float32), np.zeros((shape, shape), np.float32)]
    squares = [np.full_like(w, 1e-2) for w in weights]
    for _ in range(4):
        order = chance.permutation(len(spans))
        for first in range(0, len(order), 64 * SPANS):
            group = [spans[i] for i in order[first:first + 64 * SPANS]]
            column = pa.array([text for text, _ in group], pa.binary())
            run, starts, words, rows = features(column)
            if len(words) == 0:
                continue
            truth = np.array([label for _, label in group])[rows]
            scores = np.add.reduceat(weights[0][run], starts, axis=0) + weights[1][words]
            moves = np.exp(weights[2])
            offsets = np.append(np.searchsorted(rows, np.arange(0, len(group), SPANS)), len(rows))
            found, ahead, behind = posteriors(scores, offsets, moves)
            found[np.arange(len(truth)), truth] -= 1
            inner = np.setdiff1d(np.arange(len(rows) - 1), offsets[1:] - 1)
            pair = ahead[inner, :, None] * moves * behind[inner + 1, None, :]
            step = (pair / np.maximum(pair.sum(axis=(1, 2), keepdims=True), 1e-30)).sum(axis=0)
            np.subtract.at(step, (truth[inner], truth[inner + 1]), 1)
            word_of = np.clip(np.searchsorted(starts, np.arange(len(run)), side="right") - 1, 0, None)
            for k, (at, change) in enumerate(((run, found[word_of]), (words, found), (slice(None), step))):
                slope = np.zeros_like(weights[k])
                if k < 2:
                    for lang in range(shape):
                        slope[:, lang] = np.bincount(at, change[:, lang], len(slope))
                else:
                    slope = step
                if k == 0:
                    slope[0] = 0
                slope = slope + 1e-3 * weights[k] * (slope != 0)
                squares[k] += slope**2
                weights[k] -= 0.2 * slope / np.sqrt(squares[k])
    return known, (weights[0], weights[1], np.exp(weights[2]))


def train(docs: DataFrame) -> tuple[list[str], tuple]:
    """Learn from at most ``DOCUMENTS`` rows of ``docs`` (doc_id, text, lang) that have a text and a language.

    Each language gives the same number of documents, chosen by a hash of their ids, or all that
    it has, so that a rare one is learned too.
    """
    known = docs.where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    ranked = top_k(known.select("doc_id", "lang"), ["lang"], order, DOCUMENTS, "turn", salt_on=["doc_id"])
    chosen = ranked.orderBy("turn", *order).limit(DOCUMENTS).select("doc_id").distinct()
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    parts = F.ceil(F.size("words") / SPAN).cast("int")
    places = F.least(parts, F.lit(PLACES))
    begins = F.transform(F.sequence(F.lit(0), places - 1), lambda i: F.floor(i * parts / places).cast("int") * SPAN + 1)
    spans = F.transform(begins, lambda at: F.array_join(F.slice("words", at, SPAN), " "))
    texts = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "lang", words.alias("words")).where(F.size("words") > 0)
    once = texts.select("doc_id", F.struct("lang", spans.alias("spans")).alias("part")).groupBy("doc_id").agg(F.min("part").alias("part"))
    rows = once.select("part.lang", F.explode("part.spans").alias("span")).orderBy("lang", "span").collect()
    return fit([r.span.encode() for r in rows], [r.lang for r in rows])


LABELS = "doc_id long, lang_pred string, score double, spans array<struct<word:int,words:int,lang:string>>"


def identified(docs: DataFrame, model: tuple[list[str], tuple]) -> DataFrame:
    """doc_id, lang_pred, score and spans of each text.

    ``spans`` lists the runs of words in one language: the place of the first word, counted from
    0, their number and the language.  ``lang_pred`` is the language with most words, each
    counted by the probability of its label, and ``score`` their share of the text.  A text that
    is null or has no letter is ``und`` with score 0 and no spans, and so is every text where no
    language was learned.
    """
    known, weights = model

    def predict(batches):
        for batch in slices(batches, "text", 8 << 20):
            n = batch.num_rows
            lettered = np.array([bool(known) and any(map(str.isalpha, (text or b"").decode("utf-8", "replace"))) for text in batch.column("text").to_pylist()], bool)
            lang, score = np.full(n, UNKNOWN, object), np.zeros(n)
            word, words, labels, offsets = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(n + 1, np.int64)
            if lettered.any():
                parts = [(part.num_rows, *evidence(weights, part.column("text"))) for part in slices([batch], "text", 1 << 20)]
                rows = np.concatenate([r + before for (_, _, r), before in zip(parts, np.cumsum([0, *(part[0] for part in parts)]))])
                bounds = runs(rows, n)
                found = posteriors(np.concatenate([part[1] for part in parts]), bounds, weights[2])[0]
                label, sure = found.argmax(axis=1), found.max(axis=1)
                sums = np.bincount(rows * len(known) + label, sure, n * len(known)).reshape(n, len(known))
                lang[lettered] = np.array(known, object)[sums.argmax(axis=1)[lettered]]
                score[lettered] = np.minimum(sums.max(axis=1)[lettered] / np.diff(bounds)[lettered], 1.0)
                new = np.ones(len(rows), bool)
                new[1:] = (label[1:] != label[:-1]) | (rows[1:] != rows[:-1])
                starts = np.flatnonzero(new)
                lengths = np.diff(np.append(starts, len(rows)))
                kept = lettered[rows[starts]]
                starts, lengths = starts[kept], lengths[kept]
                word, words, labels, offsets = starts - bounds[rows[starts]], lengths, label[starts], runs(rows[starts], n)
            names = pa.DictionaryArray.from_arrays(pa.array(labels, pa.int32()), pa.array(known or [UNKNOWN], pa.string())).dictionary_decode()
            spans = pa.StructArray.from_arrays([pa.array(word, pa.int32()), pa.array(words, pa.int32()), names], ["word", "words", "lang"])
            yield pa.record_batch([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
                                  names=["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(predict, LABELS)


def held_out(column: str = "doc_id"):
    """Rows kept from learning, a third of all."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each row of ``documents``, learned from the rows that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return identified(docs, train(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
