"""The text-corpus jobs against brute force on small tables; all texts are made up for the tests."""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from areaflow.llm import fingerprints, language, licences, mixing, near_duplicates, page_text, repeated_passages, tokenizing, toxicity, vector_search

ODD = [None, "", " \n\t ", "one", "one", "two words", "x\x1cy  z   　 end ", "a" * 5000, "it " * 300]
WORDS = [a + b for a in "ba do ki lu me no pi ra su te vo zu".split() for b in "n r s t l m".split()]


def documents(spark, texts, langs=None):
    """Documents with ids from 1, an empty id, and columns whose names the jobs use as well."""
    rows = [(i + 1, t, (langs or ["en"] * len(texts))[i], "s%d" % (i % 3), i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], "doc_id long, text string, lang string, source string, ids long")


def sentences(seed, n, length=60):
    chance = random.Random(seed)
    return [" ".join(chance.choices(WORDS, k=length)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Texts with exact copies, copies with a few changed words, and shared passages."""
    chance, base = random.Random(3), sentences(1, 12)
    out = list(ODD) + base + base[:4]
    for text in base[:6]:
        for edits in range(1, 5):
            words = text.split()
            for at in chance.sample(range(len(words)), edits):
                words[at] = "EDIT"
            out.append(" ".join(words))
    return out + [base[7][:90] + " " + t for t in sentences(2, 3)]


def test_repeated_passages_match_brute_force(spark, texts):
    seen, expected = {}, {}
    for i, text in enumerate(texts, 1):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at:at + 13]), i) != i:
                gone |= set(range(at, at + 13))
        expected[i] = (len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone))
    rows = repeated_passages.without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept_text)) for r in rows if r.doc_id} == expected
    assert len(rows) == len(texts) + 1 and sum(r.n_removed for r in rows) > 100


def test_near_duplicates_match_brute_force(spark, texts):
    sets, group = {}, {i: i for i in range(1, len(texts) + 1)}
    for i, text in enumerate(texts, 1):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
        for j in range(1, i):
            common = len(sets[i] & sets[j])
            if sets[i] and 100 * common >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_tokens_match_the_library_and_decode_exactly(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    ranks = tokenizing.read_ranks()
    library = tiktoken.Encoding("own", pat_str=tokenizing.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = texts + ["I'LL don't 's  'll\r\n\n x", "日本語 123abc ½!!!", "  two", "end  "]
    for r in tokenizing.decode(tokenizing.encode(documents(spark, texts), ranks), ranks).where("doc_id IS NOT NULL").collect():
        text = texts[r.doc_id - 1] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_search_matches_brute_force_with_ties_and_odd_vectors(spark):
    chance = np.random.default_rng(1)
    vectors = chance.integers(-9, 9, (200, 16))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {}
    for r in vector_search.top_k(table, table.where("id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 200, 20):
        score = vectors @ vectors[q]
        assert found[q] == [(i, score[i]) for i in sorted(range(200), key=lambda i: (-score[i], i)) if i != q][:7]
    odd = spark.createDataFrame([(1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [float("inf")]), (5, [0.5])], "id long, e array<double>")
    assert [r.id for r in vector_search.usable(odd, "e").collect()] == [5]


def test_page_text_leaves_out_what_frames_the_article(spark):
    page = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>Head {0}</h1>"
            "<p><b>First &amp;\n  &eacute;<p>Second {0}<script>var x='</p>';</script><div class=comments><p>Me too</p></div></article>"
            "<form>Mail</form><footer>&copy;</footer></body>")
    rows = [(i, "http://h.example/%d" % i, page.format(i)) for i in range(5)] + [(8, None, page.format(8)), (9, "http://h.example/x", None)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Head {i}\nFirst & é\nSecond {i}" for i in (0, 1, 2, 3, 4, 8)} | {9: ""}


def test_page_text_comes_from_the_slots_of_the_template(spark):
    """Names on outer elements mislead, one page repeats the article's tag, and a bar without telling names is on all pages."""
    page = ("<html><body class='no-sidebar'><div class=x1>All the offers of our shop, every day anew</div><{1} class='comments-open'><p>Story {0} {2}</p>"
            "<section id='related-work'><p>Others {0} wrote</p></section></{1}>{3}</body></html>")
    words = sentences(9, 12, 20)
    rows = [(i, f"http://{tag}.example/{i}", page.format(i, tag, words[i], f"<{tag} class='comments-open'><p>More</p></{tag}>" * (i == 3)))
            for tag, start in (("article", 0), ("div", 6)) for i in range(start, start + 6)]
    rows.append((20, None, page.format(20, "article", words[0], "")))
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} {words[i % 20]}\nOthers {i} wrote" + "\nMore" * (i == 3) for i in (*range(12), 20)}


def test_fingerprints_follow_edits_and_the_next_document(spark, texts):
    found = {r.doc_id: r for r in fingerprints.edit_likeness(documents(spark, texts)).collect()}
    assert len(found) == len(texts) + 1
    for i in range(len(texts), 1, -1):
        text, after = texts[i - 1] or "", texts[i - 2] or ""
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
    assert found[4].fingerprint == found[5].fingerprint != found[6].fingerprint
    assert found[12].near_edited > 0.2 > found[12].near_next


def test_toxic_texts_are_found_on_rows_not_learned(spark):
    plain = sentences(5, 300, 30)
    marked = [t + " grumbleword nastyword" if i % 5 == 0 else t for i, t in enumerate(plain)]  # made-up insults
    docs = documents(spark, marked + [None, ""])
    labels = spark.createDataFrame([(i + 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    rows = toxicity.scored(docs, toxicity.fit(docs, labels)).where("doc_id > 200").collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.doc_id <= 300 and (r.doc_id - 1) % 5 == 0) for r in rows)
    assert toxicity.scored(docs, toxicity.fit(docs, labels.limit(0))).where("score < 0 OR score > 1").count() == 0


def test_licence_notices(spark):
    lines = ["Released under the MIT License.", "text\nLicensed under CC BY-NC 4.0. " + sentences(8, 1)[0], "My driving licence is new.", "plain", None]
    found = {r.doc_id: (r.licences, r.n_unknown) for r in licences.licence_scan(documents(spark, lines)).collect()}
    assert found == {1: (["MIT"], 0), 2: (["CC-BY-NC-4.0"], 0), 3: ([], 1), 4: ([], 0), 5: ([], 0), None: ([], 0)}


def test_licence_notices_that_are_no_templates(spark):
    header = ("/*\n * {0} is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {1} as published by\n"
              " * the Free Software Foundation, {2}version {3} of the License.\n *\n * It comes without any warranty.\n */")
    cases = {
        header.format("Foo", "General Public License", "either ", "3"): ["GPL-3.0"],
        header.format("Foo", "General Public License", "", "2"): ["GPL-2.0"],
        header.format("Bar", "Lesser General Public License", "either ", "2.1"): ["LGPL-2.1"],
        "Distributed under the GNU General Public License, version 2": ["GPL-2.0"],
        "You may use it under the GPLv2.": ["GPL-2.0"],
        "The code is licensed under the Apache\nLicense, Version 2.0.\n\nThe pictures are licensed\nunder CC BY-SA 3.0.": ["Apache-2.0", "CC-BY-SA-3.0"],
        "Licensed under the Mozilla Public License, version 2.0": ["MPL-2.0"],
        "Licensed under the GNU General Public License, version 7": [],
    }
    found = {r.doc_id: r.licences for r in licences.licence_scan(documents(spark, list(cases))).collect()}
    assert [found[i + 1] for i in range(len(cases))] == list(cases.values())


def test_language_of_whole_and_switching_texts(spark):
    chance = random.Random(4)
    stems = {"aa": ["kal", "kor", "kim"], "bb": ["zel", "zup", "zan"]}  # two made-up languages
    text = {lang: [" ".join(chance.choice(s) + chance.choice("aeiou") for _ in range(40)) for _ in range(40)] for lang, s in stems.items()}
    docs = documents(spark, text["aa"] + text["bb"] + [None, "12 34", "kala kori " * 10 + "zela zupi " * 30], ["aa"] * 40 + ["bb"] * 40 + [None] * 3)
    found = {r.doc_id: r for r in language.identified(docs, language.train(docs.where("doc_id % 2 = 0"))).collect()}
    assert [found[i].lang_pred for i in range(1, 84)] == ["aa"] * 40 + ["bb"] * 40 + ["und", "und", "bb"]
    assert [found[i].spans for i in (1, 81, 82, 83)] == [[(0, 40, "aa")], [], [], [(0, 20, "aa"), (20, 60, "bb")]]
    assert 0.7 < found[83].score <= 0.75  # three quarters of the words, each by the probability of its label


def test_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "DOCUMENTS", 60)
    common, rare = sentences(1, 3_000, 30), [" ".join(["zyx%s" % c for c in "aeiou"] * 6)] * 10
    docs = documents(spark, common + rare, ["aa"] * 3_000 + ["rr"] * 10)
    found = language.identified(docs, language.train(docs)).where("lang_pred = 'rr'").collect()
    assert sorted(r.doc_id for r in found) == list(range(3_001, 3_011))


def test_language_is_learned_from_whole_texts(spark):
    """The texts of both made-up languages begin alike and differ only after 600 words."""
    docs = documents(spark, ["same start " * 300 + w * 600 for w in ("kala kori ", "zela zupi ") for _ in range(10)] + ["kori kala", "zupi zela"], ["aa"] * 10 + ["bb"] * 10 + [None] * 2)
    found = {r.doc_id: r.lang_pred for r in language.identified(docs, language.train(docs)).collect()}
    assert (found[21], found[22]) == ("aa", "bb")


def test_word_languages_equal_enumeration():
    chance = np.random.default_rng(1)
    scores, moves, offsets = chance.normal(size=(9, 3)), np.exp(chance.normal(size=(3, 3))), np.array([0, 5, 5, 6, 9])
    found = language.posteriors(scores, offsets, moves)[0]
    for start, end in zip(offsets, offsets[1:]):
        wanted = np.zeros((end - start, 3))
        for path in itertools.product(range(3), repeat=end - start):
            weight = np.exp(sum(scores[start + i, lang] for i, lang in enumerate(path))) * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
            for i, lang in enumerate(path):
                wanted[i, lang] += weight
        assert np.allclose(found[start:end], wanted / np.maximum(wanted.sum(axis=1, keepdims=True), 1e-30))


def test_raking_meets_the_targets(spark):
    cells = spark.createDataFrame([(s, l, t, 10 + 7 * i) for i, (s, l, t) in enumerate((s, l, t) for s in "abc" for l in "xy" for t in (0, 1))],
                                  "source string, lang string, topic int, tokens long")
    raked = mixing.rake(cells, 0.5).toPandas()
    raked["share"] = raked.tokens * raked.factor
    for column in ("source", "lang", "topic"):
        target = raked.groupby(column).tokens.sum() ** 0.5
        assert np.allclose(raked.groupby(column).share.sum(), target / target.sum(), atol=1e-4)


@pytest.mark.parametrize("few", [0, 1000])
def test_raking_goes_on_while_it_converges_slowly(spark, monkeypatch, few):
    """Each source holds nearly one language, so a round improves little, but the targets can be met."""
    monkeypatch.setattr(mixing, "FEW", few)
    tokens = [[125, 1, 1], [195, 1, 1], [2, 204, 2], [1, 1, 156]]
    cells = spark.createDataFrame([("s%d" % s, "l%d" % l, 0, n) for s, row in enumerate(tokens) for l, n in enumerate(row)],
                                  "source string, lang string, topic int, tokens long")
    raked = mixing.rake(cells, 0.5).toPandas()
    target = raked.groupby("lang").tokens.sum() ** 0.5
    assert np.allclose((raked.tokens * raked.factor).groupby(raked.lang).sum(), target / target.sum(), atol=1e-5)


def test_mixing_keeps_rows_and_columns(spark, texts):
    mixed = mixing.mixed(documents(spark, texts))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "ids", "n_tokens", "topic", "probability", "kept"]
    assert mixed.where("probability > 0 AND probability <= 1").count() == len(texts) + 1


@pytest.mark.parametrize("job", [
    repeated_passages.without_repeats, near_duplicates.near_duplicate_groups, fingerprints.edit_likeness, licences.licence_scan, mixing.mixed,
    lambda d: language.identified(d, language.train(d)), lambda d: tokenizing.encode(d, {bytes([b]): b for b in range(256)}),
    lambda d: toxicity.scored(d, toxicity.fit(d, d.selectExpr("doc_id", "1 AS toxic")))])
def test_empty_table(spark, job):
    assert job(documents(spark, []).limit(0)).count() == 0


def test_topics_come_from_all_documents(spark, monkeypatch):
    rows = [(i, f"{'river' if i % 1000 else 'comet'} " * 3) for i in range(5001)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(mixing, "TOPICS", 1)
    common, rare = (mixing.word_counts(pa.array([f"{w} ".encode() * 3]))[1][0] for w in ("river", "comet"))
    centre = mixing.topic_centres(docs)[0]
    assert abs((centre @ rare) / (centre @ common) - 6 / 4995) < 1e-6
