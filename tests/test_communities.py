"""Communities by modularity, against all partitions of a small graph and planted groups."""

import random
from collections import Counter

from areaflow.operators.graph import communities


def modularity(edges, group):
    """Share of weight inside groups, less what chance would give."""
    total, inside, strength = 0.0, 0.0, Counter()
    for a, b, w in edges:
        total += w
        inside += w * (group[a] == group[b])
        strength[group[a]] += w
        strength[group[b]] += w
    return inside / total - sum((s / total / 2) ** 2 for s in strength.values())


def partitions(nodes):
    """All ways to group the nodes, each as a dict."""
    if not nodes:
        yield {}
        return
    for rest in partitions(nodes[1:]):
        for group in {*rest.values(), nodes[0]}:
            yield {**rest, nodes[0]: group}


def found(spark, nodes, edges):
    rows = communities(spark.createDataFrame([(n,) for n in nodes], "id long"), spark.createDataFrame(edges, "src long, dst long, weight double")).collect()
    group = {r.id: r.community for r in rows}
    assert len(rows) == len(nodes) and all(group[c] == c == min(n for n in nodes if group[n] == c) for c in group.values())
    return group


def test_equals_the_best_partition(spark):
    chance = random.Random(4)
    nodes = list(range(1, 9))
    edges = [(a, b, float(chance.randint(1, 4) + 7 * ((a > 4) == (b > 4)))) for a in nodes for b in nodes if a < b and chance.random() < 0.7]
    best = max(modularity(edges, group) for group in partitions(nodes))
    assert abs(modularity(edges, found(spark, nodes, edges)) - best) < 1e-9


def test_finds_planted_groups(spark):
    chance = random.Random(2)
    nodes = list(range(60))
    edges = [(a, b, 1.0) for a in nodes for b in nodes if a < b and chance.random() < (0.6 if a % 4 == b % 4 else 0.04)]
    odd = [(5, 5, 900.0), (1, 2, None), (2, 3, -5.0), (100, 100, 3.0)]
    assert found(spark, [*nodes, 100], edges + odd) == {n: n % 4 for n in nodes} | {100: 100}


def test_without_edges(spark):
    assert found(spark, [3, 4], []) == {3: 3, 4: 4}
