"""Aligning the tokens of two vocabularies over the same texts.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte, the text can be
cut; between two such cuts lies a group of tokens that stand for each other.  Cuts are found by
divide and conquer: take the common end nearest to the middle, then do the same on both sides.

Counting in how many documents two tokens overlap shows which token of one vocabulary stands for
which of the other, as needed to carry embeddings or teacher probabilities across vocabularies.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areaflow.llm.texts import runs, slices
from areaflow.llm.tokenizing import PATTERN
from areaflow.session import materialize

NEAR = 16           # tokens around the middle that are looked up for all intervals at once
FREQUENT = 500_000  # token pairs sent to every task; rarer ones are joined by a shuffle


def read_byte_vocabulary(path: str | None = None) -> list[bytes]:
    """The bytes of each ordinary token of a byte-level vocabulary, by id, which is also its rank.

    ``path`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.  The file spells
    bytes as characters: printable ones of Latin-1 stand for themselves, the others follow from U+0100.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        found = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelt = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {token["content"] for token in found["added_tokens"]}
    vocabulary = sorted((i, token) for token, i in found["model"]["vocab"].items() if token not in special)
    return [bytes(spelt[c] for c in token) for _, token in vocabulary]


def read_piece_model(path: str | None = None) -> bytes:
    """A sentence-piece model; ``path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_bytes(pieces) -> list[bytes]:
    """The bytes that each id of a loaded piece model stands for."""
    return [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two ascending arrays hold the same numbers: their positions in ``a`` and in ``b``, in order.

    Each round bisects ``b`` for the middle of every open interval of ``a``, or for the number
    nearest to it that both hold, and splits the interval there.  One without such a number is done.
    """
    def matched(i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(b, a[i]), len(b) - 1)
        return at, b[at] == a[i]

    cuts = [np.zeros((2, 0), np.int64)]
    intervals = np.array([[0], [len(a)], [0], [len(b)]])
    while True:
        intervals = intervals[:, (intervals[0] < intervals[1]) & (intervals[2] < intervals[3])]
        if not intervals.shape[1]:
            break
        start, end = intervals[:2]
        cut = np.full((2, len(start)), -1)
        left = np.arange(len(start))
        for step in range(NEAR):
            for side in ((-step, step) if step else (0,)):
                middle = (start[left] + end[left]) // 2 + side
                inside = (start[left] <= middle) & (middle < end[left])
                at, same = matched(np.where(inside, middle, start[left]))
                hit = inside & same
                cut[:, left[hit]] = middle[hit], at[hit]
                left = left[~hit]
            left = left[(end[left] - start[left]) // 2 >= step]
            if not len(left):
                break
        for k in left:  # few intervals have no shared end so near to their middle
            inner = np.arange(start[k], end[k])
            at, same = matched(inner)
            if same.any():
                best = np.abs(inner[same] - (start[k] + end[k]) // 2).argmin()
                cut[:, k] = inner[same][best], at[same][best]
        intervals, cut = intervals[:, cut[0] >= 0], cut[:, cut[0] >= 0]
        cuts.append(cut)
        intervals = np.concatenate([[intervals[0], cut[0], intervals[2], cut[1]], [cut[0] + 1, intervals[1], cut[1] + 1, intervals[3]]], axis=1)
    found = np.concatenate(cuts, axis=1)
    return tuple(found[:, found[0].argsort()])


def aligned(docs: DataFrame, vocabulary: list[bytes], model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, links) of each row of ``docs``.

    A is the byte-level vocabulary, applied to a space and the text; B is the piece model, which
    adds that space itself.  ``groups`` lists token ids as ``a1,a2|b1;a3|b2,b3``.  ``links`` holds
    the pairs of tokens whose bytes overlap, each with how often it does.  Strings of special
    tokens are plain text.  Null and empty texts, and texts that one side doesn't reproduce, have
    no tokens.  Other columns of ``docs`` are left out.
    """
    context = docs.sparkSession.sparkContext
    sent = context.broadcast((vocabulary, model))

    def align(batches):
        import sentencepiece
        import tiktoken

        a_bytes, proto = sent.value
        byte_level = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks={token: i for i, token in enumerate(a_bytes)}, special_tokens={})
        pieces = sentencepiece.SentencePieceProcessor(model_proto=proto)
        b_bytes = piece_bytes(pieces)
        sizes = [np.array([len(token) for token in side]) for side in (a_bytes, b_bytes)]
        names = [np.array([[f"{i}{mark}" for i in range(len(side))] for mark in marks], object) for side, marks in ((a_bytes, ",|"), (b_bytes, ",;"))]
        bits = [len(side).bit_length() for side in (a_bytes, b_bytes)]

        for batch in slices(batches, "text", 1 << 20):
            texts = [(text or b"").decode("utf-8", "replace") for text in batch.column("text").to_pylist()]
            a, b = [], []
            for text, found in zip(texts, pieces.encode(texts, num_threads=1)):
                ids, wanted = byte_level.encode_ordinary(" " + text), b" " + text.encode()
                whole = text and b"".join([a_bytes[i] for i in ids]) == wanted == b"".join([b_bytes[i] for i in found])
                a.append(ids if whole else [])
                b.append(found if whole else [])
            # All texts form one line of bytes: where a text ends, tokens of both sides end.
            counts = [np.array([len(ids) for ids in side]) for side in (a, b)]
            ids = [np.array([i for text in side for i in text], np.int64) for side in (a, b)]
            ends = [np.cumsum(size[side]) for size, side in zip(sizes, ids)]
            cuts = shared_ends(*ends)
            inner = [np.zeros(len(side), np.int64) for side in ids]  # 1 at the last token of a group
            for last, cut in zip(inner, cuts):
                last[cut] = 1
            groups = [np.cumsum(last) - last for last in inner]  # each token's group
            # A group's tokens of A come first, then those of B.
            place = [np.arange(len(ids[0])) + np.append(0, cuts[1] + 1)[groups[0]], np.arange(len(ids[1])) + (cuts[0] + 1)[groups[1]]]
            written = np.empty(len(ids[0]) + len(ids[1]), object)
            for side in (0, 1):
                written[place[side]] = names[side][inner[side], ids[side]]
            bounds = np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
            listed = ["".join(written[start:end])[:-1] for start, end in zip(bounds, bounds[1:])]
            text_ends = np.cumsum(counts[0])
            row_of_group = np.searchsorted(text_ends, cuts[0], side="right")
            # Between neighbouring ends of either side lies the overlap of just one pair.
            every = np.union1d(*ends)
            link_a, link_b = (np.searchsorted(side, every) for side in ends)
            row = np.searchsorted(text_ends, link_a, side="right")
            distinct, times = np.unique((row << bits[0] | ids[0][link_a]) << bits[1] | ids[1][link_b], return_counts=True)
            of_a = distinct >> bits[1]
            pairs = pa.StructArray.from_arrays([pa.array(n.astype(np.int32)) for n in (of_a & (1 << bits[0]) - 1, distinct & (1 << bits[1]) - 1, times)],
                                               names=["a", "b", "times"])
            n = len(texts)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(counts[0]), pa.array(counts[1]), pa.array(np.bincount(row_of_group, minlength=n)),
                 pa.array(np.bincount(row, minlength=n)), pa.array(listed, pa.string()),
                 pa.ListArray.from_arrays(pa.array(runs(of_a >> bits[0], n).astype(np.int32)), pairs)],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,times:int>>")


def pair_counts(alignment: DataFrame) -> DataFrame:
    """(a, b, documents, best): in how many rows each pair of tokens overlaps, and whether no other b has more for this a."""
    counts = alignment.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def support(alignment: DataFrame, pairs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """(key, n_best, count_sum) of each row with links: those to a best counterpart, and the documents that share each link.

    At most ``frequent`` pairs can occur in more than ``total / frequent`` rows, so these go to
    every task.  A pair in the shuffled join of the others has no more rows than that.
    """
    links = alignment.select("key", F.inline("links")).withColumn("pair", F.shiftleft(F.col("a").cast("long"), 32) + F.col("b"))
    known = pairs.select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "documents", "best")
    least = (pairs.agg(F.sum("documents")).first()[0] or 0) // frequent + 1
    common, rare = F.broadcast(known.where(F.col("documents") >= least)), known.where(F.col("documents") < least)
    found = links.join(common, "pair")
    if least > 1:
        found = found.unionByName(links.join(common, "pair", "left_anti").join(rare, "pair"))
    return found.groupBy("key").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("documents") * F.col("times")).alias("count_sum"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of ``documents`` in two vocabularies: its groups, and how well its links agree with the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = aligned(docs, read_byte_vocabulary(), read_piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = materialize(found.withColumn("groups_sha256", digest).drop("groups").withColumn("key", F.monotonically_increasing_id()), "token_alignment")
    pairs = materialize(pair_counts(found), "token_pairs")
    none = F.lit(0).cast("long")
    return found.drop("links").join(support(found, pairs), "key", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
