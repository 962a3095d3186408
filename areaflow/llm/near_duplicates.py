"""Near-duplicate documents by word shingles: MinHash bands, odd sketches, exact confirmation.

Two texts are linked when their sets of 5-word shingles have a Jaccard similarity of at least
0.75; linked texts form groups, and one document of each group stays.

1. Each text gets the set of its shingles, MinHash values combined into band keys, and an
   *odd sketch*: its MinHash sample, the shingles of least hash, folded into a bitmap that
   keeps the parity of each bit's count.  The bits in which two bitmaps differ count the samples that are not shared,
   most precisely where texts are most alike (Mitzenmacher, Pagh and Pham, 2014).
2. Documents with equal sets collapse to the smallest id, so thousands of copies cost one.
3. Texts that share a band key are compared by sketch inside Spark tasks.  Texts that are like
   no other there drop out.
4. The full sets of the others meet in tasks too, where each pair that the sketches leave open is
   decided.  Pairs already connected are skipped, so a large group yields about one link for
   each member instead of all pairs.  Links become groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.llm.texts import lists, mix, runs, shingles, slices, word_names
from areaflow.operators.graph import connected_components
from areaflow.session import materialize

SIMILARITY = 75       # percent of the union that two sets must share
BANDS, ROWS = 24, 3   # a pair at the threshold shares no band in (1 - 0.75**3)**24 = 0.0002% of cases
SAMPLE = 1024         # shingles that a sample has at most; smaller sets are sampled whole
BITS = 1024           # bits of a sketch
BELOW = 0.06, 0.11    # sketches of whole sets, and of samples, reject a pair so far below the threshold: five standard errors
BLOCK = 2048          # a band key with more texts is compared in blocks of this many
HELD = 1 << 20        # shingles of a bucket that are held at once; more are compared in blocks as well

SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, level int, own int, next int, sketch binary"


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, set name, band keys and odd sketch of each document's shingles."""

    def sketch(batches):
        seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
        for batch in slices(batches, "text"):
            n = batch.num_rows
            found, rows = shingles(*word_names(batch.column("text"), lower=True), n)
            offsets = runs(rows, n)
            full = np.flatnonzero(np.diff(offsets))
            set_a, set_b = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            keys = np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                starts = offsets[full]
                set_a[full] = np.add.reduceat(found, starts)
                set_b[full] = np.add.reduceat(mix(found), starts)
                for band in range(BANDS):
                    for seed in seeds[band * ROWS:(band + 1) * ROWS]:
                        least = np.minimum.reduceat((found ^ seed) * np.uint64(0x9E3779B97F4A7C15), starts)
                        keys[:, band] = mix(keys[:, band] ^ least ^ np.uint64(band + 1))
            # Level k keeps hashes below 2**(64 - k).  Texts of neighbouring levels can be alike, so each has two samples.
            level = np.ceil(np.log2(np.maximum(np.diff(offsets) / SAMPLE, 1))).astype(np.int64)
            sizes, bitmaps = [], []
            for more in (0, 1):
                limit = np.uint64(2**64 - 1) >> (level + more).astype(np.uint64)
                kept = found <= limit[rows]
                places = rows[kept] * BITS + (mix(found[kept]) % np.uint64(BITS)).astype(np.int64)
                bitmaps.append(np.packbits((np.bincount(places, minlength=n * BITS) & 1).astype(np.uint8).reshape(n, BITS), axis=1))
                sizes.append(np.bincount(rows[kept], minlength=n).astype(np.int32))
            width = np.zeros(n, np.int64)
            width[full] = BANDS
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(set_a.view(np.int64)),
                pa.array(set_b.view(np.int64)), lists(keys.ravel(), np.concatenate([[0], np.cumsum(width)])),
                pa.array(level.astype(np.int32)), pa.array(sizes[0]), pa.array(sizes[1]),
                pa.array([x.tobytes() for x in np.hstack(bitmaps)], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "level", "own", "next", "sketch"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(sketch, SIGNATURES)


def in_buckets(rows: DataFrame, key: str, weight, limit: int) -> DataFrame:
    """``rows`` with a ``bucket``, so that any two rows of a ``key`` meet in one; lone rows are left out.

    A key whose rows weigh more than ``limit`` in sum is cut into blocks.  Each has a bucket, with
    ``side`` 0, and shares one with each other block, where their rows have sides -1 and 1.
    """
    totals = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_members"), F.sum(weight).alias("_weight")).where("_members > 1")
    blocks = F.ceil(F.col("_weight") / limit).cast("int")
    own = F.pmod(F.xxhash64("doc_id", key), blocks).cast("int")
    dealt = rows.join(totals.drop("_members"), key).withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumn("bucket", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))).withColumn(
        "side", F.signum(F.col("_other") - F.col("_own")).cast("int")).drop("_weight", "_own", "_other")


def whole_buckets(batches: Iterator[pa.RecordBatch], size: int = 16 << 20) -> Iterator[pa.Table]:
    """Tables of about ``size`` bytes or more that cut no bucket; the batches are sorted by bucket."""
    held, held_bytes = [], 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes < size:
            continue
        last = batch.column("bucket")[-1].as_py()
        if held[0].column("bucket")[0].as_py() != last:
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table.column("bucket").to_numpy(), last))
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            held_bytes = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def possible_pairs(table: pa.Table, wanted: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (left, right) that share a bucket and whose sketches may be alike enough, in parts.

    Two texts meet in the first band that they share only.  ``wanted`` says of each part which
    pairs still matter.
    """
    bucket, band, side = (table.column(c).to_numpy() for c in ("bucket", "band", "side"))
    rows = len(bucket)
    size, level = table.column("n_shingles").to_numpy(), table.column("level").to_numpy()
    bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(rows, BANDS)
    sampled = np.stack([table.column("own").to_numpy(), table.column("next").to_numpy()], 1)
    bitmaps = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(rows, 2, BITS // 64)
    after = np.searchsorted(bucket, bucket, side="right") - np.arange(rows) - 1  # partners that follow in the bucket
    bounds = np.concatenate([[0], np.cumsum(after)])
    row = 0
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + 100_000, side="right")) - 1)
        left = np.repeat(np.arange(row, end), after[row:end])
        right = left + 1 + np.arange(len(left)) - np.repeat(bounds[row:end] - bounds[row], after[row:end])
        row = end
        apart = (side[left] == 0) | (side[left] != side[right])
        left, right = left[apart], right[apart]
        small, large = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
        fits = (100 * small >= SIMILARITY * large) & (np.abs(level[left] - level[right]) < 2) & wanted(left, right)
        left, right = left[fits], right[fits]
        common = np.maximum(level[left], level[right])
        x, y = (left, common - level[left]), (right, common - level[right])
        share = similarity(bitmaps[x], bitmaps[y], sampled[x] + sampled[y])
        near = share - SIMILARITY / 100 > -np.take(BELOW, (common > 0).astype(int))
        left, right = left[near], right[near]
        first = (bands[left] == bands[right]).argmax(axis=1) == band[left]
        if first.any():
            yield left[first], right[first]


def candidates(texts: DataFrame) -> DataFrame:
    """The texts of each bucket that may be alike enough with another text there, by their sketches.

    ``texts`` has unique ``doc_id``.  Every pair that shares a band key is considered.  One row
    for each text and bucket comes out, however many partners the text has.
    """
    keys = in_buckets(texts.select("doc_id", F.posexplode("bands").alias("band", "key")), "key", F.lit(1), BLOCK)
    members = keys.select("doc_id", "band", "bucket", "side").join(
        texts.select("doc_id", "n_shingles", "bands", "level", "own", "next", "sketch"), "doc_id")

    def keep(batches):
        for table in whole_buckets(batches):
            found = np.zeros(table.num_rows, bool)
            for left, right in possible_pairs(table, lambda left, right: ~(found[left] & found[right])):
                found[left] = found[right] = True
            yield from table.filter(pa.array(found)).to_batches()

    return members.repartition("bucket").sortWithinPartitions("bucket", "doc_id").mapInArrow(keep, members.schema)


def similarity(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from odd sketches of samples with ``sizes`` shingles in sum.

    ``z`` differing bits of ``m`` stand for about ``-m/2 ln(1 - 2z/m)`` shingles that only one
    sample has.
    """
    differing = np.minimum(np.bitwise_count(left ^ right).sum(axis=1).astype(float), BITS / 2 - 1)
    apart = -BITS / 2 * np.log1p(-2 * differing / BITS)
    return np.clip((sizes - apart) / (sizes + apart), 0, 1)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The full shingle set of each document, with the name that ``signatures`` gives it."""

    def sets(batches):
        for batch in slices(batches, "text"):
            found, rows = shingles(*word_names(batch.column("text"), lower=True), batch.num_rows)
            offsets = runs(rows, batch.num_rows)
            names = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found)])[offsets]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(names).view(np.int64)), lists(found, offsets)],
                                  names=["doc_id", "set_a", "shingles"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sets, "doc_id long, set_a long, shingles array<long>")


def links(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all ``texts`` alike enough, each compared on its full shingle sets.

    The sets of a bucket's candidates meet in one task.  A pair whose texts are connected there
    already is left out, so a bucket yields fewer links than it has texts.
    """
    near = materialize(candidates(texts), "candidates")
    ends = texts.select("doc_id", "set_a").join(near.select("doc_id").distinct(), "doc_id", "left_semi")
    full = shingle_sets(docs.join(ends, "doc_id", "left_semi")).join(ends, ["doc_id", "set_a"], "left_semi").dropDuplicates(["doc_id"])
    dealt = in_buckets(near.drop("side").withColumnRenamed("bucket", "near"), "near", F.col("n_shingles"), HELD).drop("near")
    members = dealt.join(materialize(full.select("doc_id", "shingles"), "shingle_sets"), "doc_id")

    def compare(batches):
        for table in whole_buckets(batches):
            ids, size = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
            known, label = np.unique(ids, return_inverse=True)
            sets = table.column("shingles").combine_chunks()
            names, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
            ends = np.concatenate([[0], np.cumsum(size)])
            group, has, out = np.arange(len(known)), np.zeros(len(names), bool), []
            for left, right in possible_pairs(table, lambda left, right: group[label[left]] != group[label[right]]):
                for one, start, end in zip(*np.unique(left, return_index=True), [*np.flatnonzero(np.diff(left)) + 1, len(left)]):
                    others = right[start:end]
                    others = others[group[label[others]] != group[label[one]]]
                    if len(others) == 0:
                        continue
                    own = codes[ends[one]:ends[one + 1]]
                    has[own] = True
                    common = np.array([np.count_nonzero(has[codes[ends[k]:ends[k + 1]]]) for k in others])
                    has[own] = False
                    for other in others[100 * common >= SIMILARITY * (size[one] + size[others] - common)]:
                        a, b = group[label[one]], group[label[other]]
                        if a != b:
                            group[group == max(a, b)] = min(a, b)
                            out.append(sorted((ids[one], ids[other])))
            pairs = np.array(out, np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return members.repartition("bucket").sortWithinPartitions("bucket", "doc_id").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links, the document itself included;
    ``kept`` marks that document.  A text without words, null texts among them, is linked with
    nothing.  Where rows repeat a doc_id with different texts, one of the texts, always the
    same, decides the group of all of them.  A row without doc_id is in no group and is kept.
    """
    known = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    marked = materialize(signatures(known), "shingle_signatures")
    chosen = marked.groupBy("doc_id").agg(F.min(F.struct("set_a", "set_b", "n_shingles")).alias("chosen")).select("doc_id", "chosen.*")
    names = ["set_a", "set_b", "n_shingles"]
    # Written, so that Spark can split the join below where thousands of copies share a name.
    first = materialize(chosen.where("n_shingles > 0").groupBy(*names).agg(F.min("doc_id").alias("first")), "distinct_sets")
    texts = marked.join(first.withColumnRenamed("first", "doc_id"), ["doc_id", *names], "left_semi").dropDuplicates(["doc_id"])
    linked = materialize(links(known, texts), "links")
    groups = connected_components(linked.select(F.explode(F.array("a", "b")).alias("first")), linked, "first", "a", "b")
    copies = chosen.join(first, names, "left").select("doc_id", F.coalesce("first", "doc_id").alias("first"))
    placed = copies.join(groups, "first", "left").select("doc_id", F.coalesce("component", "first").alias("component_id"))
    found = marked.join(placed, "doc_id").select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    unnamed = signatures(docs.where(F.col("doc_id").isNull()))
    return found.unionByName(unnamed.select("doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"),
                                            F.lit(True).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
