"""Document fingerprints from closed syncmers, in Spark SQL expressions only.

Of all runs of eight words, those count as anchors whose word of least hash stands at an edge
(closed syncmers, Edgar 2021), about one in four.  Whether a run is an anchor depends on its own
words alone, so an edit changes no anchor outside the words it touches, and shared passages keep
their anchors in order.  Anchors overlap, and a text's first and last runs always count, so every
word lies in one.  A fingerprint holds all anchors in the order of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS = 8
GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """All anchors of a text in order: the number ``at`` of their first word, from 0, and their hash.

    A text of fewer than ``WORDS`` words is its own anchor; a null text or one without words has none.
    """
    def select(h: Column) -> Column:
        last = F.size(h) - WORDS

        def anchor(at: Column) -> Column:
            run = F.slice(h, at + 1, F.lit(WORDS))
            edge = F.least(h[at], h[at + WORDS - 1]) == F.array_min(run)
            return F.when(edge | (at == 0) | (at == last), F.struct(at.alias("at"), F.xxhash64(run).alias("name")))

        return F.when(F.size(h) == 0, F.array().cast("array<struct<at:int,name:bigint>>")).when(
            last < 0, F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(h).alias("name")))).otherwise(
            F.array_compact(F.transform(F.sequence(F.lit(0), last), anchor)))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")
    return let(F.transform(words, lambda w: F.xxhash64(w)), select)


def steps(names: Column) -> Column:
    """The hash of each anchor together with that of the anchor before it, 0 for the first."""
    before = F.concat(F.array(F.lit(0).cast("bigint")), names)
    return F.transform(F.filter(F.arrays_zip(names.alias("own"), before.alias("before")), lambda p: p["own"].isNotNull()), lambda p: F.xxhash64(p["before"], p["own"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of the steps from anchor to anchor that two texts, given by their anchors' hashes, have in common.

    So anchors match in order only.  Two texts without anchors have likeness 1.
    """
    def share(x: Column, y: Column) -> Column:
        every = F.size(F.array_union(x, y))
        return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(x, y)) / every)

    return let(F.struct(steps(a).alias("a"), steps(b).alias("b")), lambda s: share(s["a"], s["b"]))


def written(names: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each anchor."""
    return F.array_join(F.transform(names, lambda name: F.lpad(F.hex(name.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row with ``next_<column>`` of the row of next smaller doc_id; the largest follows the last.

    Rows are dealt into ranges of doc_id, and the first row of each range also ends the range
    before it, so no task needs the whole table.  Rows without doc_id come last.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id"), F.lit(-2**63))
    cuts = docs.select(F.percentile_approx(place, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
    own = F.size(F.filter(cuts, lambda c: c < place))
    tops = [tuple(r) for r in docs.groupBy(own.alias("range")).agg(F.max(place).alias("top")).orderBy(F.desc("range")).collect()]
    # The top of each range closes the range above it; the very first closes the last.
    closing = [(top, tops[i - 1][0]) for i, (_, top) in enumerate(tops)]
    closes = F.broadcast(spark.createDataFrame(closing, "place long, closes int"))
    dealt = (
        docs.withColumn("range", own).withColumn("place", place).join(closes, "place", "left")
        .withColumn("at", F.explode(F.array_compact(F.array(
            F.struct(F.col("range"), F.lit(False).alias("copy")),
            F.when(F.col("closes").isNotNull(), F.struct(F.col("closes").alias("range"), F.lit(True).alias("copy")))))))
    )
    order = Window.partitionBy("at.range").orderBy("at.copy", F.desc("place"), *columns)
    return (
        dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .where(~F.col("at.copy")).select(*docs.columns, *[f"next_{c}" for c in columns])
    )


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, and how alike they are.

    The edited text ends in the beginning of the next document instead of its own last third.
    Null and empty texts have an empty fingerprint and are alike with each other only.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", text.alias("text")).withColumn("anchors", anchors(F.col("text"))["name"])
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    both = with_next(own, ["text", "anchors"]).withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "anchors", "next_anchors", anchors(F.col("edited"))["name"].alias("edited_anchors"))
    return both.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("anchors")).alias("fingerprint"),
        written(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the table ``documents``."""
    return edit_likeness(spark.read.parquet(f"{data_dir}/documents.parquet"))
