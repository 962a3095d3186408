"""Groups of texts close to the threshold against brute force; all texts are made up for the tests."""

import random

import pytest

from areaflow.llm import near_duplicates

WORDS = [a + b + c for a in "badokilumenopirasute" for b in "nrstlm" for c in "aeo"]


def variants(seed, bases, each, length):
    """Texts of which many share 0.7 to 0.8 of their shingles with each other."""
    chance = random.Random(seed)
    out = []
    for _ in range(bases):
        base = chance.choices(WORDS, k=length)
        for _ in range(each):
            words = list(base)
            for at in chance.sample(range(length), round(length * chance.uniform(0.005, 0.05))):
                words[at] = chance.choice(WORDS)
            out.append(" ".join(words))
    return out


def groups(texts):
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    lead = list(range(len(texts)))

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    by_size = sorted(range(len(texts)), key=lambda i: len(sets[i]))
    for n, i in enumerate(by_size):
        for j in by_size[:n]:
            if 100 * len(sets[j]) >= 75 * len(sets[i]) and top(i) != top(j):
                common = len(sets[i] & sets[j])
                if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                    lead[max(top(i), top(j))] = min(top(i), top(j))
    return {i: top(i) for i in range(len(texts))}


@pytest.mark.parametrize("bias", [0.0, 0.1])
def test_groups_near_the_threshold(spark, monkeypatch, bias):
    """With a bias, sketches are sure of pairs that the full sets reject, which must cost no other link."""
    plain = near_duplicates.similarity
    monkeypatch.setattr(near_duplicates, "similarity", lambda *args: plain(*args) + bias)
    texts = variants(1, 60, 14, 120) + variants(2, 12, 12, 1_500)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    wanted = groups(texts)
    assert found == wanted and 100 < len(set(wanted.values())) < len(texts) - 100


def test_links_of_a_large_group_near_the_threshold(spark):
    """They grow with the group's texts, not with its pairs, most of which sketches can't decide."""
    texts = variants(3, 1, 400, 120)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    marked = near_duplicates.signatures(docs)
    assert near_duplicates.links(docs, marked).count() < 10 * len(texts)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == groups(texts)


def test_groups_of_a_key_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    monkeypatch.setattr(near_duplicates, "HELD", 700)
    texts = variants(4, 6, 30, 120)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == groups(texts)
