"""Repeated passages across documents: every run of 13 words that an earlier document has is removed.

Rounds of naming find the repeats.  A word's name is a hash; each round names the pairs of the
round before, so equal passages get equal names in every task with no dictionary to exchange:
pairs, fours, eights, and two overlapping eights for 13 words.  Recompression (Jez, 2015) names
only the pairs at chosen places, which leaves the words at both ends of a repeat to be matched
one by one.  A repeat of 13 words can consist of little but such ends, so here every place is
named, and equal names alone decide.

A document's names go to Spark partitions by name.  There the smallest doc_id owns each name,
and every other document learns which of its names are taken.  Each batch of documents first
settles the names that it holds itself, so a passage in a third of all documents costs one
entry for each batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.llm.texts import lists, mix, runs, slices, word_names

WINDOW = 13
ROWS_PER_PART = 4000  # documents whose names one part holds on average; a part fits in a task's memory
ROWS_PER_GROUP = 500  # documents whose texts and taken passages meet in one group
NAME_BYTES = 7        # of a name that is sent; its part stands for the rest


def window_names(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name of each run of 13 words that lies within one row, and the index of its first word."""
    level, width = names, 1
    for shift in (1, 2, 4, WINDOW - 8):
        if len(level) <= shift:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        level, width = mix(level[:-shift] * np.uint64(3) + mix(level[shift:] + np.uint64(width))), width + shift
    inside = np.flatnonzero(rows[:len(level)] == rows[WINDOW - 1:])
    return level[inside], inside


def shortened(names: np.ndarray, parts: int) -> np.ndarray:
    """Names small enough that ``NAME_BYTES`` hold a name divided by the number of parts."""
    limit = parts << 8 * NAME_BYTES
    return names % np.uint64(limit) if limit < 2**64 else names


def taken_passages(docs: DataFrame, parts: int, groups: int) -> DataFrame:
    """Names of 13-word passages that a smaller doc_id has too, by the documents that lose them.

    A row holds many documents of one group, doc_id modulo ``groups``: their ids, how many names
    each has, and the names.
    """

    def settle(names, ids):
        """Order by name and doc_id; marks the first entry of each name."""
        order = np.lexsort((ids, names))
        names, ids = names[order], ids[order]
        fresh = np.ones(len(names), bool)
        fresh[1:] = names[1:] != names[:-1]
        start = np.maximum.accumulate(np.where(fresh, np.arange(len(names)), 0))
        return names, ids, fresh, ids != ids[start] if len(ids) else fresh

    def by_group(names, ids, place):
        """A row for each group that ``ids`` fall in."""
        order = np.lexsort((ids, ids % groups))
        names, ids = names[order], ids[order]
        new = np.ones(len(ids), bool)
        new[1:] = ids[1:] != ids[:-1]
        starts = np.flatnonzero(new)
        group, first = np.unique(ids[starts] % groups, return_index=True)
        at = np.append(starts, len(ids))
        docs_at = np.append(first, len(starts))
        return pa.record_batch([
            pa.array(np.arange(len(group)) % parts if place is None else np.full(len(group), place)), pa.array(group),
            lists(ids[starts], docs_at), lists(np.diff(at), docs_at), lists(names, at[docs_at]), pa.nulls(len(group), pa.binary())], schema=packed)

    packed = pa.schema([("part", pa.int64()), ("group", pa.int64()), ("docs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                        ("names", pa.list_(pa.int64())), ("short", pa.binary())])

    def send(batches):
        """Rows with names that are taken within their batch, then the first entry of each name, packed by part."""
        for batch in slices(batches, "text", 8 << 20):
            names, rows = word_names(batch.column("text"))
            found, places = window_names(names, rows)
            names, ids, fresh, later = settle(shortened(found, parts), batch.column("doc_id").to_numpy()[rows[places]])
            yield by_group(names[later], ids[later], None)
            names, ids = names[fresh], ids[fresh]
            part = (names % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((ids, part))
            part, names, ids = part[order], names[order], ids[order]
            short = (names // np.uint64(parts)).view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES].tobytes()
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (part[1:] != part[:-1])
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(ids)))
            full = np.unique(part)
            bounds, docs_at = np.searchsorted(part, [*full, parts]), np.searchsorted(part[starts], [*full, parts])
            docs_at -= docs_at[0] if len(full) else 0
            yield pa.record_batch([
                pa.array(full), pa.nulls(len(full), pa.int64()), lists(ids[starts], docs_at), lists(counts, docs_at),
                pa.nulls(len(full), pa.list_(pa.int64())),
                pa.array([short[x * NAME_BYTES:y * NAME_BYTES] for x, y in zip(bounds, bounds[1:])], pa.binary())], schema=packed)

    def decide(batches):
        """Pass on what is settled, and settle the names of each part."""
        part, held = None, []

        def close():
            if held:
                names, ids, _, later = settle(np.concatenate([n for n, _ in held]), np.concatenate([i for _, i in held]))
                yield by_group(names[later], ids[later], part)

        for batch in batches:
            yield batch.filter(batch.column("group").is_valid())
            for row in range(batch.num_rows):
                short = batch.column("short")[row]
                if not short.is_valid:
                    continue
                if (p := batch.column("part")[row].as_py()) != part:
                    yield from close()
                    part, held = p, []
                names = np.zeros((len(short.as_buffer()) // NAME_BYTES, 8), np.uint8)
                names[:, :NAME_BYTES] = np.frombuffer(short.as_buffer(), np.uint8).reshape(-1, NAME_BYTES)
                ids = np.repeat(batch.column("docs")[row].values.to_numpy(), batch.column("counts")[row].values.to_numpy())
                held.append((names.view(np.uint64).ravel() * np.uint64(parts) + np.uint64(p), ids))
        yield from close()

    schema = "part long, group long, docs array<long>, counts array<long>, names array<long>, short binary"
    return (
        docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(send, schema).repartition("part").sortWithinPartitions("part").mapInArrow(decide, schema)
        .select("group", "docs", "counts", "names")
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with the columns kept_text (binary), n_words and n_removed.

    A word goes when a run of 13 words that covers it also starts in a document with a smaller
    doc_id.  Runs are judged on the input.  ``kept_text`` joins the remaining words by one space;
    a null or empty text has no words.  Rows without doc_id lose nothing and take nothing.
    """
    n_rows, least = docs.count(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts, groups = max(n_rows // ROWS_PER_PART, least), max(n_rows // ROWS_PER_GROUP, least) | 1
    out = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        ids = np.concatenate([np.zeros(0, np.int64), *(np.repeat(d.values.to_numpy(), c.values.to_numpy()) for d, c in zip(found["docs"], found["counts"]))])
        names = np.concatenate([np.zeros(0, np.int64), *(n.values.to_numpy() for n in found["names"])]).view(np.uint64)
        order = np.argsort(ids, kind="stable")
        ids, names = ids[order], names[order]
        parts_ = list(without(texts.combine_chunks().to_batches(), ids, names))
        return pa.Table.from_batches(parts_) if parts_ else pa.Table.from_batches([], pa.schema([]))

    def without(batches, ids, taken):
        for batch in slices(batches, "_bytes", 4 << 20):
            text = batch.column("_bytes")
            names, rows = word_names(text)
            found, places = window_names(names, rows)
            offsets = runs(rows, batch.num_rows)
            covered = np.zeros(len(names) + WINDOW, np.int64)
            bounds = np.searchsorted(places, offsets)
            for row, doc in enumerate(batch.column("doc_id").to_pylist()):
                first, last = np.searchsorted(ids, [doc, doc + 1]) if doc is not None else (0, 0)
                if first < last:
                    own = slice(bounds[row], bounds[row + 1])
                    hit = places[own][np.isin(shortened(found[own], parts), taken[first:last])]
                    covered[hit] += 1
                    covered[hit + WINDOW] -= 1
            gone = np.cumsum(covered)[:len(names)] > 0
            kept = []
            for row, value in enumerate(text.to_pylist()):
                words, lost = (value or b"").split(), gone[offsets[row]:offsets[row + 1]]
                kept.append(b" ".join([w for w, x in zip(words, lost.tolist()) if not x] if lost.any() else words))
            total = np.concatenate([[0], np.cumsum(gone)])
            added = [pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(np.diff(total[offsets]))]
            rest = [batch.column(c) for c in out]
            yield pa.record_batch(rest + added, names=[*out, "kept_text", "n_words", "n_removed"])

    from pyspark.sql.types import BinaryType, LongType, StructField, StructType

    schema = StructType([docs.schema[c] for c in out] + [StructField("kept_text", BinaryType()), StructField("n_words", LongType()),
                                                         StructField("n_removed", LongType())])
    group = F.coalesce(F.pmod("doc_id", F.lit(groups)), F.pmod(F.xxhash64("text"), F.lit(groups)))
    texts = docs.select(*out, F.col("text").cast("binary").alias("_bytes"), group.alias("_group"))
    return texts.groupBy("_group").cogroup(taken_passages(docs, parts, groups).groupBy("group")).applyInArrow(cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept and removed for each row of the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
