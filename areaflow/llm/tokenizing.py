"""Byte-level BPE: texts to token ids by a vocabulary's ranked merges, and back.

The bytes of a task's distinct words are folded by ranked merges, many words at a time; every
further occurrence of a word is a lookup.  Decoding joins the byte
strings that the ids stand for.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.llm.texts import slices

# How the vocabulary's authors split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 600_000  # distinct words a task remembers before it starts afresh


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Byte strings and their ranks, which are their token ids, from a rank file.

    ``path`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.  The
    vocabulary is read where the job starts and sent along with it, so workers need no file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of token ids that joins to a third, as one sorted number, and that third id."""
    pairs = sorted(
        (ranks[piece[:cut]] << 32 | ranks[piece[cut:]], rank)
        for piece, rank in ranks.items() for cut in range(1, len(piece)) if piece[:cut] in ranks and piece[cut:] in ranks)
    return np.array([key for key, _ in pairs], np.int64), np.array([rank for _, rank in pairs], np.int64)


def fold(pieces: list[bytes], ranks: dict[bytes, int], table: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Token ids of each piece: its neighbours of lowest rank join, leftmost first, until no pair is left.

    Works on all pieces of about one length at a time: one row of token ids for each, and one
    merge in every row per step.
    """
    keys, joined = table
    single = np.array([ranks[bytes([b])] for b in range(256)])
    none = 1 << 30

    def ranked(left, right):
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted) & (right >= 0), joined[at], none).astype(np.int32)

    of_bytes = ranked(np.repeat(single, 256), np.tile(single, 256)).reshape(256, 256)
    of_bytes = np.pad(of_bytes, ((0, 1), (0, 1)), constant_values=none)  # byte 256 ends a row
    single = np.append(single, -1).astype(np.int32)

    lengths = np.array([len(p) for p in pieces])
    out: list = [None] * len(pieces)
    order = np.argsort(lengths, kind="stable")
    lengths = lengths[order]
    start = 0
    while start < len(order):
        width = int(lengths[start]) * 5 // 4 + 1
        end = min(int(np.searchsorted(lengths, width, side="right")), start + max(1, 400_000 // width))
        rows = order[start:end]
        data = np.full((len(rows), width + 1), 256, np.int32)  # a column more, so that each token has a neighbour
        data[np.arange(width + 1) < lengths[start:end, None]] = np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8)
        start = end
        tokens, pair = single[data], of_bytes[data[:, :-1], data[:, 1:]]
        while len(rows):
            at = pair.argmin(axis=1)
            low = pair[np.arange(len(rows)), at]
            done = low == none
            if done.any():
                for i, found in zip(rows[done], tokens[done]):
                    out[i] = found[found >= 0]
                open_ = ~done
                rows, tokens, pair, at, low = rows[open_], tokens[open_], pair[open_], at[open_], low[open_]
            if len(rows) == 0:
                break
            # Every row loses one token: the right one of its pair.
            each, place = np.arange(len(rows)), np.arange(tokens.shape[1])
            tokens[each, at] = low
            tokens = tokens[place != at[:, None] + 1].reshape(len(rows), -1)
            pair = pair[place[:-1] != at[:, None]].reshape(len(rows), -1)
            if pair.shape[1] == 0:
                pair = np.full((len(rows), 1), none, np.int32)
                continue
            inner = at < pair.shape[1]
            pair[each[inner], at[inner]] = ranked(low[inner], tokens[each[inner], at[inner] + 1])
            inner = at > 0
            pair[each[inner], at[inner] - 1] = ranked(tokens[each[inner], at[inner] - 1], low[inner])
    return out


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The documents with the column ids, the token ids of ``text``; a null text has none.

    Every match of the pattern is encoded by itself.  Special tokens are ordinary text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    out = [c for c in docs.columns if c != "ids"]

    def tokenize(batches):
        import regex

        ranks = sent.value
        table = merge_table(ranks)
        spaces = r"\p{White_Space}"
        split = regex.compile(PATTERN.replace(r"[^\s", "[^" + spaces).replace(r"\s", spaces).replace(r"\S", r"\P{White_Space}"))
        loose = regex.compile(" (?:" + spaces + r"|\Z)")
        known: dict[str, bytes] = {}    # words as they stand after a space, and their ids
        folded: dict[str, bytes] = {}   # matches of the pattern, and their ids

        def matches(word: str) -> list[str]:
            letters = word.rstrip(".,;:!?")
            if letters.isalpha():
                return [" " + letters, word[len(letters):]] if len(letters) < len(word) else [" " + letters]
            return split.findall(" " + word)

        def learn(texts: list[list[str]]) -> None:
            """Encode all matches that are new."""
            new = list({m for text in texts for m in text if m not in folded})
            for match, ids in zip(new, fold([m.encode() for m in new], ranks, table)):
                folded[match] = ids.tobytes()

        def encoded(texts: list[str]) -> list[bytes]:
            # A single space before a word belongs to the word, so words can be encoded apart.
            if len(known) > CACHED or len(folded) > CACHED:
                known.clear()
                folded.clear()
            apart = [None if loose.search(text) else text.split(" ") for text in texts]
            new = list({w for words in apart if words for w in words[1:] if w not in known})
            cut = [matches(w) for w in new]
            rest = [split.findall(words[0] if words else text) for text, words in zip(texts, apart)]
            learn(cut + rest)
            known.update((w, b"".join([folded[m] for m in found])) for w, found in zip(new, cut))
            return [b"".join([folded[m] for m in found] + [known[w] for w in (words or [""])[1:]]) for found, words in zip(rest, apart)]

        for batch in slices(batches, "_text", 1 << 20):
            found = encoded([(text or b"").decode("utf-8", "replace") for text in batch.column("_text").to_pylist()])
            ends = np.cumsum([0, *map(len, found)]) // 4
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.record_batch([*(batch.column(c) for c in out), column], names=[*out, "ids"])

    from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

    schema = StructType([docs.schema[c] for c in out] + [StructField("ids", ArrayType(IntegerType()))])
    return docs.select(*out, F.col("text").cast("binary").alias("_text")).mapInArrow(tokenize, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows with the column decoded, the bytes that ``ids`` stand for."""
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)
    out = [c for c in encoded.columns if c != "decoded"]

    def join(batches):
        pieces = {rank: piece for piece, rank in sent.value.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [b"".join([pieces[i] for i in ids.values.to_numpy().tolist()]) if ids.is_valid else None for ids in part.column("ids")]
                yield pa.record_batch([*(part.column(c) for c in out), pa.array(texts, pa.binary())], names=[*out, "decoded"])

    from pyspark.sql.types import BinaryType, StructField, StructType

    schema = StructType([encoded.schema[c] for c in out] + [StructField("decoded", BinaryType())])
    return encoded.select(*out).mapInArrow(join, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each row of ``documents``, and digests of its ids and of their decoding."""
    ranks = read_ranks()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = encode(docs.select("doc_id", "text"), ranks).select("doc_id", "ids")
    return decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
