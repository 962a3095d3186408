"""Token groups and links against the tokenizer libraries and brute force; all texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from areaflow.llm import token_alignment

ODD = [None, "", " ", "one", "one", "  two   blanks ", "tab\tline\n\n end", "é😀日本語 ½", "▁ under", "<0x41><s></s><unk>", "a" * 5000, "ab " * 2000, "\x00 zero"]


def test_shared_ends_equal_an_intersection():
    chance = np.random.default_rng(1)
    for size in (0, 1, 2, 5, 60, 900):
        for span in (1.1, 2, 40):
            a, b = (np.unique(chance.integers(0, int(size * span) + 1, size)) for _ in range(2))
            if len(a) and len(b):
                common, at_a, at_b = np.intersect1d(a, b, return_indices=True)
                found = token_alignment.shared_ends(a, b)
                assert found[0].tolist() == at_a.tolist() and found[1].tolist() == at_b.tolist()
    a, b = np.arange(1, 20_000, 2), np.arange(0, 20_000, 2)  # nothing shared but the end
    assert [len(side) for side in token_alignment.shared_ends(np.append(a, 30_000), np.append(b, 30_000))] == [1, 1]


def expected(texts, vocabulary, model):
    """One tuple for each text, by the libraries and by comparing all tokens with each other."""
    import sentencepiece
    import tokenizers

    byte_level = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    b_bytes = token_alignment.piece_bytes(pieces)
    rows, shared = [], Counter()
    for text in texts:
        a, b = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        wanted = b" " + (text or "").encode()
        if not text or b"".join(vocabulary[i] for i in a) != wanted or b"".join(b_bytes[i] for i in b) != wanted:
            rows.append(None)
            continue
        a_ends, b_ends = np.cumsum([len(vocabulary[i]) for i in a]).tolist(), np.cumsum([len(b_bytes[i]) for i in b]).tolist()
        groups, begin = [], (0, 0)
        for end in sorted(set(a_ends) & set(b_ends)):
            to = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[begin[0]:to[0]])) + "|" + ",".join(map(str, b[begin[1]:to[1]])))
            begin = to
        links = [(x, y) for x, x_from, x_to in zip(a, [0, *a_ends], a_ends) for y, y_from, y_to in zip(b, [0, *b_ends], b_ends) if x_from < y_to and y_from < x_to]
        shared.update(set(links))
        rows.append((len(a), len(b), groups, links))
    most = {}
    for (x, _), n in shared.items():
        most[x] = max(n, most.get(x, 0))
    return [(0, 0, 0, 0, 0, 0, "") if r is None else (
        r[0], r[1], len(r[2]), len(r[3]), sum(shared[x] == most[x[0]] for x in r[3]), sum(shared[x] for x in r[3]),
        hashlib.sha256(";".join(r[2]).encode()).hexdigest()) for r in rows]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 40])
def test_alignment_matches_brute_force(spark, tmp_path, monkeypatch, frequent):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    monkeypatch.setattr(token_alignment.support, "__defaults__", (frequent,))
    words = "the unbelievable dog's Übergröße naïve tokenization 12345 reads, re-reads; über".split()
    texts = [t if t is None else t[:400] for t in ODD] + [" ".join(words[i:] + words[:i]) for i in range(8)]
    rows = [(i + 1, text, "x", 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, groups string, key int").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.document_alignments(spark, str(tmp_path)).collect()}
    wanted = expected(texts, token_alignment.read_byte_vocabulary(), token_alignment.read_piece_model())
    assert found == {i + 1: row for i, row in enumerate(wanted)}


def test_long_and_missing_texts(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    docs = spark.createDataFrame([(None, "x" * 200_000), (1, None)], "doc_id long, text string")
    args = token_alignment.read_byte_vocabulary(), token_alignment.read_piece_model()
    rows = {r.doc_id: r for r in token_alignment.aligned(docs, *args).collect()}
    assert rows[None].n_links >= max(rows[None].n_a, rows[None].n_b) and rows[1].n_a == 0 and rows[1].links == []
    assert token_alignment.aligned(docs.limit(0), *args).count() == 0
