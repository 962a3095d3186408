"""Importance resampling against a plain version; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from areaflow.llm import target_resampling

ODD = [None, "", " \n", "one", "ONE two", "É é ß, x\x00y z-9_9", "日本 語", "a" * 3000, "it's " * 50]


def plain(texts, target, shortest, longest, percent, least_words, buckets):
    def features(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]

    found = {i: features(text) for i, text in texts}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = {}
    for i, (words, f) in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in found if len(found[i][0]) >= least_words), key=lambda i: (-rows[i][2], i))
    rank = {i: n for n, i in enumerate(able[:percent * len(able) // 100], 1)}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("shortest, longest", [(1, 1), (1, 3)])
def test_matches_a_plain_version(spark, shortest, longest):
    chance = random.Random(5)
    words = [a + b for a in "ba do ki lu me no pi".split() for b in "n r s t".split()]
    texts = list(enumerate(ODD + [" ".join(chance.choices(words, k=chance.randint(1, 60))) for _ in range(150)], 3))
    target = [None, " ".join(words[:5] * 4), "dor kin"]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in texts], "doc_id long, text string, rank int, features string")
    found = target_resampling.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), shortest, longest, percent=30, buckets=500)
    rows = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found.collect()}
    assert rows == plain(texts, target, shortest, longest, 30, 20, 500)
    assert sum(r[3] is not None for r in rows.values()) > 20


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    rows = target_resampling.resampled(docs, docs.select("text"), percent=100).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in rows) == [(0, 0), (0, 0), (1, 1), (1, 2)]
    assert target_resampling.resampled(docs.limit(0), docs.limit(0)).count() == 0
    assert target_resampling.resampled(docs, docs.limit(0)).count() == 4
