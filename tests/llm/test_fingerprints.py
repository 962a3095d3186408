"""Fingerprints that notice every edit, and likeness against a plain version; all texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from areaflow.llm import fingerprints

WORDS = [a + b for a in "badokilumenopirasute" for b in "nrstlm"]


def test_every_word_counts_and_other_anchors_stay(spark):
    chance = random.Random(2)
    words = chance.choices(WORDS, k=5_000)
    texts = [" ".join(words)] + [" ".join([*words[:at], "edit", *words[at + 1:]]) for at in (0, 1, 7, *chance.sample(range(5_000), 30), 4_998, 4_999)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", fingerprints.anchors(F.col("text")).alias("found")).orderBy("i").collect()
    names = [[a.name for a in r.found] for r in rows]
    assert 1_000 < len(names[0]) < 1_600 and all(b.at - a.at <= 7 for a, b in zip(rows[0].found, rows[0].found[1:]))
    for edited in names[1:]:
        assert edited != names[0] and len(set(edited) ^ set(names[0])) <= 16


def test_likeness_counts_steps_in_common(spark):
    chance = random.Random(3)
    base = [chance.choices(WORDS, k=n) for n in (0, 3, 8, 9, 40, 200)]
    texts = [None, ""] + [" ".join(w) for w in base] + [" ".join(w[len(w) // 2:] + w[:len(w) // 2]) for w in base] + ["it " * 50]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", fingerprints.anchors(F.col("text")).alias("x"))
    both = table.crossJoin(table.toDF("j", "y")).select("i", "j", "x", "y", fingerprints.likeness(F.col("x.name"), F.col("y.name")).alias("near")).collect()
    for r in both:
        steps = [{(b, a.name) for b, a in zip([0, *[a.name for a in side]], side)} for side in (r.x, r.y)]
        every = steps[0] | steps[1]
        assert r.near == (len(steps[0] & steps[1]) / len(every) if every else 1.0)
        assert r.i != r.j or r.near == 1.0
