"""The nearest labelled examples against comparing all vectors; all texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from areaflow.llm import toxicity


@pytest.mark.parametrize("common", [1 / 16, 2])
def test_neighbours_equal_comparing_all_examples(monkeypatch, common):
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    monkeypatch.setattr(toxicity, "COMMON", common)
    chance = random.Random(8)
    words = [a + b for a in "badokilumenopirasute" for b in "nrstlm"]
    numbers: dict[str, int] = {}
    examples = []
    for i in range(90):
        bag = Counter(chance.choices(words, weights=range(1, len(words) + 1), k=chance.randint(0, 40)) + ["insult"] * (i % 4 == 0))
        examples.append((i, int(i % 4 == 0), np.array([numbers.setdefault(w, len(numbers)) for w in bag], int), np.array(list(bag.values()), float)))
    model = toxicity.Model(numbers, np.arange(1, len(numbers) + 1), 500, examples)
    by_id = {e[0]: model.vector(*e[2:]) for e in examples}
    full = np.zeros((len(examples), len(numbers)))
    for row, i in enumerate(model.ids.tolist()):
        full[row, by_id[i][0]] = by_id[i][1]
    for at, values in [by_id[i] for i in range(0, 90, 7)] + [(np.zeros(0, int), np.zeros(0))]:
        query = np.zeros(len(numbers))
        query[at] = values
        cosines = full @ query
        places, scores = next(model.nearest([(at, values)]))
        assert len(places) == min(toxicity.NEIGHBOURS, (cosines > 0).sum())
        assert np.allclose(scores, -np.sort(-cosines)[:len(places)], atol=1e-6) and np.allclose(scores, cosines[places], atol=1e-6)


def test_texts_with_a_common_word_have_evidence_and_columns_stay(spark):
    texts = ["plain words here", "such an insultword here", None, "", "here", "nothing shared"] + ["plain talk"] * 5 + ["insultword again"] * 5
    docs = spark.createDataFrame([(i, t, "mine", 7) for i, t in enumerate(texts)], "doc_id long, text string, toxic string, score int")
    labels = spark.createDataFrame([(i, int("insultword" in (texts[i] or ""))) for i in (0, 1, 7, 12)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    rows = {r.doc_id: r for r in toxicity.scored(docs, model).collect()}
    assert [bool(rows[i].evidence) for i in range(6)] == [True, True, False, False, True, False]
    assert rows[2].score == rows[3].score == rows[5].score
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {r.toxic for r in kept.collect()} == {"mine"}
