"""Trees over node ids: in which order groups join, and where chains of parents end.

All functions iterate joins and aggregations on Spark and write each round's state to the shared
folder.  Rounds halve the remaining paths, so their number grows with the logarithm of the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areaflow.session import materialize


def merges(pairs: DataFrame, weight: str = "weight") -> DataFrame:
    """The pairs that join two groups when pairs are added from the heaviest to the lightest.

    ``pairs`` has unique pairs ``a`` < ``b``; ties in weight go to the smaller ``a``, then ``b``.
    Returns (a, b, ``weight``, component, size), where ``component`` is the smallest node of the
    joined group and ``size`` its number of nodes.

    When two groups join, the larger of their smallest nodes stops being the smallest of its
    group.  So each merge belongs to one such node, and the rounds look for it: a pair added
    after one of its nodes has joined a smaller one is handed on to that smaller node, which is in the same
    group by then.  Once no pair moves, each node has one pair left, its merge.  Only the merges
    of one component, at most one for each node, are sorted together.
    """
    at = F.struct((-F.col(weight)).alias("rank"), "a", "b")
    links = materialize(pairs.select(F.col("b").alias("high"), F.col("a").alias("low"), at.alias("at")), "merge_links")
    while True:
        first = links.groupBy("high").agg(F.min(F.struct("at", "low")).alias("first"))
        ends = [first.select(F.col("high").alias(end), F.col("first.at").alias(f"{end}_at"), F.col("first.low").alias(f"{end}_to")) for end in ("high", "low")]
        x, y = [F.when(F.col(f"{end}_at") < F.col("at"), F.col(f"{end}_to")).otherwise(F.col(end)) for end in ("high", "low")]
        passed = links.join(ends[0], "high").join(ends[1], "low", "left").select(
            F.greatest(x, y).alias("high"), F.least(x, y).alias("low"), "at", ((x != F.col("high")) | (y != F.col("low"))).alias("moved"))
        links = materialize(passed.where("high != low").groupBy("high", "low").agg(F.min("at").alias("at"), F.max("moved").alias("moved")), "merge_links")
        if links.where("moved").isEmpty():
            break
    sizes = subtree_sizes(links.select(F.col("high").alias("node"), F.col("low").alias("parent"))).withColumnRenamed("node", "high")
    so_far = Window.partitionBy("low").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return links.join(sizes, "high").select(
        "at.a", "at.b", (-F.col("at.rank")).alias(weight), F.col("low").alias("component"), (1 + F.sum("size").over(so_far)).alias("size"))


def subtree_sizes(parents: DataFrame) -> DataFrame:
    """(node, size): how many nodes are below each row's node, itself included.

    ``parents`` has a row (node, parent) for every node but the roots.
    """
    state = materialize(parents.select("node", F.col("parent").alias("above"), F.lit(1).cast("long").alias("size")), "subtrees")
    while not state.where("above IS NOT NULL").isEmpty():
        below = state.where("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(F.sum("size").alias("below"))
        further = state.select(F.col("node").alias("above"), F.col("above").alias("further"))
        state = materialize(state.join(below, "node", "left").join(further, "above", "left").select(
            "node", F.col("further").alias("above"), (F.col("size") + F.coalesce("below", F.lit(0))).alias("size")), "subtrees")
    return state.select("node", "size")


def roots(parents: DataFrame) -> DataFrame:
    """(node, root, generation): where each node's chain of parents ends, and after how many steps.

    ``parents`` has a row (node, parent) for every node; roots have a null parent.
    """
    is_root = F.col("parent").isNull()
    state = materialize(parents.select("node", F.coalesce("parent", "node").alias("root"), F.when(is_root, 0).otherwise(1).alias("generation"),
                                       (~is_root).alias("moved")), "chains")
    while not state.where("moved").isEmpty():
        further = state.select(F.col("node").alias("root"), F.col("root").alias("further"), F.col("generation").alias("more"))
        state = materialize(state.join(further, "root").select(
            "node", F.col("further").alias("root"), (F.col("generation") + F.col("more")).alias("generation"), (F.col("more") > 0).alias("moved")), "chains")
    return state.select("node", "root", "generation")
