"""Matching names that are spelt differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def normal_form():
    """A function on pandas series: small letters, no accents, single blanks and none outside."""
    def normal(names):
        import unicodedata

        def one(name):
            if name is None:
                return None
            plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
            return " ".join(plain.split())

        return names.map(one)

    return normal


def nearest_names(names: DataFrame, official: DataFrame, most: int = 2, part: int = 5) -> DataFrame:
    """(feed_name, official_name, distance, choices) of each distinct ``name`` in ``names``.

    The distance of two names is the number of letters to insert, delete or replace between
    their normal forms.  Official names at a distance of at most ``most``, and at most one in
    ``part`` letters of the longer form, are candidates; ``choices`` counts the nearest.  Of
    these, one equal to the feed's name comes first, then the first in order.  Without
    candidates the name and distance are null and choices is 0.

    Names within the distance differ in few pairs of neighbouring letters, so each has one of
    its rarest pairs in common with the other: only names that share such a pair are compared,
    and only for names without an official one of the same normal form.
    """
    if part < 4:
        raise ValueError("part must be at least 4: shorter names could match without a common pair of letters")
    normal = pandas_udf(normal_form(), "string")
    ours, theirs = (side.select("name").where("name IS NOT NULL").distinct().withColumn("form", normal("name")) for side in (names, official))
    ours, theirs = ours.withColumnRenamed("name", "feed_name"), theirs.withColumnRenamed("name", "official_name")
    same = ours.join(theirs, "form").select("feed_name", "official_name", F.lit(0).alias("distance"))

    def pairs(forms: DataFrame) -> DataFrame:
        letters = F.transform(F.sequence(F.lit(1), F.length("form") - 1), lambda at: F.substring(F.col("form"), at, F.lit(2)))
        return forms.where(F.length("form") > 1).select("form", F.explode(F.array_distinct(letters)).alias("pair"))

    official_forms = theirs.select("form").distinct()
    open_forms = ours.select("form").distinct().join(official_forms, "form", "left_anti")
    in_official, in_open = pairs(official_forms), pairs(open_forms)
    often = in_official.groupBy("pair").agg(F.count(F.lit(1)).alias("often"))

    def rarest(pairs: DataFrame) -> DataFrame:
        """The rarest pairs of each form, one more than the allowed changes can touch."""
        allowed = F.least(F.lit(most), F.floor((F.length("form") + most) / part)).cast("int")
        ranked = pairs.join(often, "pair", "left").groupBy("form").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "pair"))).alias("pairs"))
        return ranked.where(allowed > 0).select("form", F.explode(F.slice("pairs", F.lit(1), 2 * allowed + 1)).alias("_pair")).select("form", "_pair.pair")

    near = rarest(in_open).join(rarest(in_official).withColumnRenamed("form", "other"), "pair").where(
        F.abs(F.length("form") - F.length("other")) <= most).select("form", "other").distinct()
    measured = near.withColumn("distance", F.levenshtein("form", "other", most)).where(
        (F.col("distance") > 0) & (F.col("distance") * part <= F.greatest(F.length("form"), F.length("other"))))
    spelt = measured.join(ours, "form").select("feed_name", F.col("other").alias("form"), "distance").join(theirs, "form")
    found = same.unionByName(spelt.select("feed_name", "official_name", "distance")).groupBy("feed_name", "distance").agg(
        F.min(F.struct((F.col("official_name") != F.col("feed_name")).alias("_other"), "official_name")).alias("first"), F.count(F.lit(1)).alias("choices"))
    best = found.groupBy("feed_name").agg(F.min(F.struct("distance", F.col("first.official_name"), "choices")).alias("best"))
    return ours.select("feed_name").join(best, "feed_name", "left").select(
        "feed_name", "best.official_name", "best.distance", F.coalesce("best.choices", F.lit(0).cast("long")).alias("choices"))
