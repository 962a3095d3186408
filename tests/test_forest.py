"""Merge order, chains of parents and the jobs built on them, against brute force."""

import math
import random

import pandas as pd

from areaflow.operators.forest import merges, roots, subtree_sizes


def kruskal(pairs):
    """{(a, b): (weight, smallest node, nodes)} of the pairs that join two groups."""
    group, out = {}, {}
    for a, b, weight in sorted(pairs, key=lambda p: (-p[2], p[0], p[1])):
        x, y = group.setdefault(a, {a}), group.setdefault(b, {b})
        if x is not y:
            x |= y
            group.update(dict.fromkeys(y, x))
            out[a, b] = weight, min(x), len(x)
    return out


def merged(spark, pairs):
    rows = merges(spark.createDataFrame(pairs, "a long, b long, weight double")).collect()
    assert len({(r.a, r.b) for r in rows}) == len(rows)
    return {(r.a, r.b): (r.weight, r.component, r.size) for r in rows}


def test_merges_with_many_ties(spark):
    chance = random.Random(3)
    pairs = [(a, b, float(chance.randint(1, 6))) for a in range(70) for b in range(a + 1, 70) if chance.random() < 0.05]
    assert merged(spark, pairs) == kruskal(pairs)


def test_merges_of_a_long_chain_and_a_hub(spark):
    names = random.Random(5).sample(range(1_000), 60)
    chain = [(min(p), max(p), float(i * 37 % 59)) for i, p in enumerate(zip(names, names[1:]))]
    hub = [(2_000, 2_001 + i, float(i % 7)) for i in range(40)]
    assert merged(spark, chain + hub) == kruskal(chain + hub)


def test_merges_without_pairs(spark):
    assert merged(spark, []) == {}


def test_chains_of_parents(spark):
    parent = {n: n * 31 % 17 % n or None for n in range(1, 80)} | {n: n - 1 for n in range(100, 140)} | {99: None}

    def chain(n):
        return [n] if parent[n] is None else [n, *chain(parent[n])]

    rows = spark.createDataFrame(list(parent.items()), "node long, parent long")
    assert {r.node: (r.root, r.generation) for r in roots(rows).collect()} == {n: (chain(n)[-1], len(chain(n)) - 1) for n in parent}
    sizes = {r.node: r.size for r in subtree_sizes(rows.where("parent IS NOT NULL")).collect()}
    assert sizes == {n: sum(n in chain(m) for m in parent) for n, p in parent.items() if p is not None}
