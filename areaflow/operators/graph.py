"""Graph algorithms over edge DataFrames: connected components, weighted PageRank and communities.

All iterate joins and aggregations on Spark, cut the lineage every few rounds by writing
the current state to the shared folder, and only bring single numbers (a
convergence measure) back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areaflow.session import materialize


def _canonical(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Undirected edges as (u, v) with u > v, self-loops and repeats removed."""
    e = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
    return e.where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    spokes = e.join(m, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return spokes.unionByName(m.select("u", F.col("m").alias("v"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Alternates the large-star and small-star steps (Kiveris et al., 2014), which need
    O(log^2 n) rounds whatever the graph's diameter.  At convergence every edge joins a
    node to its component's minimum.  Returns (``node``, ``component``, ``size``).
    """
    e = materialize(_canonical(edges, src, dst), "components")
    while True:
        nxt = materialize(_small_star(_large_star(e)), "components")
        diff = (
            nxt.select("u", "v", F.lit(1).alias("_a"))
            .join(e.select("u", "v", F.lit(1).alias("_b")), ["u", "v"], "full_outer")
            .where(F.col("_a").isNull() | F.col("_b").isNull())
            .limit(1)
            .count()
        )
        e = nxt
        if diff == 0:
            break
    leaders = e.groupBy("u").agg(F.min("v").alias("component"))
    labelled = nodes.select(F.col(node).alias("u")).distinct().join(leaders, "u", "left").select(
        F.col("u").alias(node), F.coalesce(F.col("component"), F.col("u")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select(node, "component", "size")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, block: int = 10) -> DataFrame:
    """Weighted PageRank; returns (``id``, ``score``) with scores summing to 1.

    Nodes are every endpoint of ``edges``; edges with a weight of 0 are ignored.  Rank held
    by nodes without outbound weight is spread evenly over all nodes, like the teleport
    jump.  With both spreads uniform, PageRank is the normalised solution of the linear
    system ``x = (1 - d) / N + d * P^T x`` where dangling rows of ``P`` are zero (Langville
    and Meyer, 2004), so each iteration is one join and one aggregation and needs no
    global sum.  ``block`` iterations run as one plan between checkpoints; iteration stops
    when the largest relative change over a block falls below ``tol``.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    nodes = materialize(e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct(),
                        "pagerank_nodes")
    e = e.where(F.col("w") != 0)
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_weight"))
    links = materialize(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")),
                        "pagerank_links")
    n = nodes.count()
    base = (1.0 - damping) / n
    ranks = nodes.select("id", F.lit(1.0 / n).alias("score"))
    while True:
        start = ranks
        for _ in range(block):
            inflow = links.join(ranks.select(F.col("id").alias("src"), "score"), "src").groupBy("dst").agg(
                F.sum(F.col("score") * F.col("p")).alias("inflow")
            )
            ranks = nodes.join(inflow.withColumnRenamed("dst", "id"), "id", "left").select(
                "id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score")
            )
        ranks = materialize(ranks, "pagerank_ranks")
        change = (
            ranks.join(start.withColumnRenamed("score", "_old"), "id")
            .agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")))
            .first()[0]
        )
        if change is None or change < tol:
            break
    total = ranks.agg(F.sum("score")).scalar()
    return ranks.select("id", (F.col("score") / total).alias("score"))


def _shuffled(side: DataFrame) -> DataFrame:
    """``side``, unique by its join key, to be joined by a shuffle.

    Every broadcast passes through Spark's driver, and communities take hundreds of joins.
    """
    return side.hint("shuffle_hash")


def _offers(links: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """``members`` with the weight of each node's links into its own community and its best move.

    ``gain`` is what modularity wins if the node alone moves to ``target``; both are null for a
    node without links to another community.
    """
    sums = members.groupBy("community").agg(F.sum("strength").alias("sum"))
    into = links.join(_shuffled(members.select(F.col("node").alias("other"), F.col("community").alias("near"))), "other").groupBy("node", "near").agg(F.sum("weight").alias("inside"))
    found = into.join(_shuffled(members), "node").join(_shuffled(sums.withColumnRenamed("community", "near")), "near")
    own = F.col("near") == F.col("community")
    worth = F.col("inside") - F.col("strength") * F.col("sum") / total
    best = found.groupBy("node").agg(
        F.sum(F.when(own, F.col("inside")).otherwise(0.0)).alias("inside"),
        F.max(F.when(~own, F.struct(worth.alias("worth"), (-F.col("near")).alias("near")))).alias("best"))
    stay = F.coalesce("inside", F.lit(0.0)) - F.col("strength") * (F.col("sum") - F.col("strength")) / total
    return members.join(_shuffled(best), "node", "left").join(_shuffled(sums), "community").select(
        "node", "community", "strength", F.coalesce("inside", F.lit(0.0)).alias("inside"), (-F.col("best.near")).alias("target"),
        (2 * (F.col("best.worth") - stay) / total).alias("gain"))


def _settled(links: DataFrame, members: DataFrame, total: float, least: float = 1e-12) -> DataFrame:
    """(node, community, strength) once no node raises modularity by moving alone.

    In a round all nodes move that gain by it, but only towards smaller community ids, or only
    towards larger ones, so that none swap.  Should their moves together lower modularity, only
    those are made that gain most of all that touch the same two communities: such gains add up.
    """
    def measured(members: DataFrame) -> tuple[DataFrame, float, float, float]:
        offers = materialize(_offers(links, members, total), "community_offers")
        better, lower = F.when(F.col("gain") > least, F.col("gain")), F.col("target") < F.col("community")
        quality, down, up = offers.groupBy("community").agg(
            F.sum("strength").alias("sum"), F.sum("inside").alias("inside"), F.sum(F.when(lower, better)).alias("down"), F.sum(F.when(~lower, better)).alias("up")).agg(
            F.sum(F.col("inside") / total - F.pow(F.col("sum") / total, F.lit(2))), F.sum("down"), F.sum("up")).first()
        return offers, quality, down or 0.0, up or 0.0

    def moved(offers: DataFrame, moves) -> DataFrame:
        return offers.select("node", F.when(moves, F.col("target")).otherwise(F.col("community")).alias("community"), "strength")

    offers, quality, down, up = measured(members)
    while down or up:
        one_way = F.col("target") < F.col("community") if down >= up else F.col("target") > F.col("community")
        found = measured(moved(offers, F.coalesce(one_way & (F.col("gain") > least), F.lit(False))))
        if found[1] <= quality + least:
            wins = offers.where(F.col("gain") > least).select("node", F.struct("gain", "node").alias("win"), F.explode(F.array("community", "target")).alias("touched"))
            first = Window.partitionBy("touched")
            alone = wins.withColumn("first", F.col("win") == F.max("win").over(first)).groupBy("node").agg(F.min("first").alias("alone"))
            found = measured(moved(offers.join(_shuffled(alone), "node", "left"), F.coalesce("alone", F.lit(False))))
            if found[1] <= quality:
                break
        offers, quality, down, up = found
    return offers.select("node", "community", "strength")


def communities(nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "src", dst: str = "dst",
                weight: str = "weight") -> DataFrame:
    """(``node``, community): groups that hold more of their edges' weight than chance would give.

    Modularity (Newman, 2004) is raised by moving nodes in parallel rounds, then by moving whole
    groups the same way until none joins another, and last by nodes once more (Blondel et al.,
    2008).  Edges count in both directions, repeats add up, and loops and weights that are null
    or not above 0 are skipped.  A community is named by its smallest node; a node without edges
    is alone.  Ids are numbers.
    """
    valid = edges.select(F.col(src).alias("node"), F.col(dst).alias("other"), F.col(weight).cast("double").alias("weight")).where(
        (F.col("weight") > 0) & (F.col("node") != F.col("other")))
    both = valid.unionByName(valid.select(F.col("other").alias("node"), F.col("node").alias("other"), "weight"))
    links = materialize(both.groupBy("node", "other").agg(F.sum("weight").alias("weight")), "community_links")
    total = links.agg(F.sum("weight")).first()[0]
    every = nodes.select(F.col(node).cast("long").alias("node")).distinct()
    if not total:
        return every.select(F.col("node").alias(node), F.col("node").alias("community"))
    alone = links.groupBy("node").agg(F.sum("weight").alias("strength")).select("node", F.col("node").alias("community"), "strength")
    members, level, between = None, alone, links
    while True:
        groups = materialize(_settled(between, level, total), "community_groups")
        if members is None:
            members = groups
        elif groups.where(F.col("node") != F.col("community")).isEmpty():
            break
        else:
            names = groups.select(F.col("node").alias("community"), F.col("community").alias("_joined"))
            members = materialize(members.join(_shuffled(names), "community").select("node", F.col("_joined").alias("community"), "strength"), "community_members")
        level = members.groupBy("community").agg(F.sum("strength").alias("strength")).select(F.col("community").alias("node"), "community", "strength")
        ends = members.select("node", F.col("community").alias("a")), members.select(F.col("node").alias("other"), F.col("community").alias("b"))
        between = materialize(links.join(_shuffled(ends[0]), "node").join(_shuffled(ends[1]), "other").where("a != b").groupBy(F.col("a").alias("node"), F.col("b").alias("other")).agg(
            F.sum("weight").alias("weight")), "community_links")
    final = _settled(links, members, total)
    smallest = final.withColumn("community", F.min("node").over(Window.partitionBy("community")))
    return every.join(smallest, "node", "left").select(F.col("node").alias(node), F.coalesce("community", "node").alias("community"))
