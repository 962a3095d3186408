"""Repairing names, against comparing all names with each other; the names are made up for the test."""

import random
import unicodedata

import pytest

from areaflow.operators.names import nearest_names
from areaflow.plans import locality
from tests.conftest import data_root


def form(name):
    return " ".join("".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M")).split())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute(names, official, most=2, part=5):
    out = {}
    for name in {n for n in names if n is not None}:
        near = []
        for other in {o for o in official if o is not None}:
            d = distance(form(name), form(other))
            if d <= most and d * part <= max(len(form(name)), len(form(other))):
                near.append((d, other != name, other))
        best = min(near) if near else (None, None, None)
        out[name] = (best[2], best[0], sum(n[0] == best[0] for n in near))
    return out


def check(spark, names, official):
    frames = [spark.createDataFrame([(n,) for n in side], "name string") for side in (names, official)]
    assert {r.feed_name: (r.official_name, r.distance, r.choices) for r in nearest_names(*frames).collect()} == brute(names, official)


def test_equals_comparing_all_names(spark):
    chance = random.Random(6)
    parts = "villa torre san de la Ñora nueva peña río zorra aaa aa".split()
    official = [" ".join(chance.choices(parts, k=chance.randint(1, 3))).title() for _ in range(120)] + ["", "A", "Ab", "Villa", "VILLA", "Vílla", "a" * 12, None]
    names = [None, "", " a ", "Villa", "villa ", "aaaaaabaaaaa", "nothing alike"]
    for name in official[:110]:
        letters = list(name)
        for _ in range(chance.randint(0, 3)):
            at = chance.randrange(len(letters) + 1)
            letters[at:at + chance.randint(0, 1)] = chance.choice(["", "x", "é", "a"])
        names.append("".join(letters))
    check(spark, names, official)
    check(spark, names, [])
    check(spark, [], official)


def test_short_parts_are_refused(spark):
    names = spark.createDataFrame([("a",)], "name string")
    with pytest.raises(ValueError):
        nearest_names(names, names, part=3)


def test_codes_confirm_the_repaired_names(spark):
    folder = f"{data_root()}/sf0.01"
    cases, census = (spark.read.parquet(f"{folder}/{t}.parquet").select("locality_code", "locality_name").distinct().collect() for t in ("locality_cases", "locality_census"))
    true = {r.locality_code: r.locality_name for r in census}
    found = {r.feed_name: r for r in locality.name_repair(spark, folder).collect()}
    coded = [(found[r.locality_name], true[r.locality_code]) for r in cases if r.locality_code in true]
    assert sum(f.official_name == name for f, name in coded if f.choices == 1) >= 0.99 * len([1 for f, _ in coded if f.choices == 1]) > 100
