import random
from collections import Counter

import pytest

from shelfspark.llm import repeats
from shelfspark.llm.repeated_text import remove_repeated_passages, remove_repeated_strings


def texts(seed):
    draw = random.Random(seed)
    words = [f"w{i}é" for i in range(300)]
    shared = [draw.choices(words, k=n) for n in (12, 10, 25, 60)]
    found = ["", None, " ", "ab " * 60, "x" * 150, "xy" * 90]
    for _ in range(60):
        text = draw.choices(words, k=draw.randrange(30))
        for _ in range(draw.randrange(3)):
            piece = list(draw.choice(shared))
            if draw.random() < 0.4:
                piece[draw.randrange(len(piece))] = draw.choice(words)
            text += piece + draw.choices(words, k=draw.randrange(6))
        found.append(" ".join(text))
    return found + found[10:14]


def cut_strings(rows, length):
    data = [(text or "").encode() for _, text in rows]
    seen = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    for (i, _), text in zip(rows, data, strict=True):
        gone = {k for p in range(len(text) - length + 1) if seen[text[p:p + length]] > 1 for k in range(p, p + length)}
        yield i, len(text), len(gone), sum(k - 1 not in gone for k in gone), bytes(x for k, x in enumerate(text) if k not in gone)


def cut_passages(rows, length):
    data = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, words in data:
        for p in range(len(words) - length + 1):
            key = tuple(words[p:p + length])
            first[key] = min(first.get(key, i), i)
    for i, words in data:
        gone = {k for p in range(len(words) - length + 1) if first[tuple(words[p:p + length])] < i for k in range(p, p + length)}
        yield i, len(words), len(gone), sum(k - 1 not in gone for k in gone), b" ".join(x for k, x in enumerate(words) if k not in gone)


@pytest.mark.parametrize("step", [1 << 21, 16])
def test_equal_brute_force(spark, monkeypatch, step):
    monkeypatch.setattr(repeats, "STEP", step)
    rows = list(enumerate(texts(step)))
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, row string")
    for operator, brute, length in ((remove_repeated_strings, cut_strings, 40), (remove_repeated_passages, cut_passages, 8)):
        found = [(r.doc_id, r.size, r.removed, r.spans, bytes(r.kept)) for r in operator(docs, length).collect()]
        assert sorted(found) == list(brute(rows, length))


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other " + text), (None, text), (None, None), (2, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.size, r.removed) for r in remove_repeated_strings(docs, 40).collect())
    size = len(text)
    assert found == sorted([(0, 0, 0), (0, size, size), (1, size, size), (1, size, size), (1, size + 6, size), (2, size, size)])
    found = sorted((r.doc_id or 0, r.size, r.removed) for r in remove_repeated_passages(docs, 8).collect())
    assert found == [(0, 0, 0), (0, 20, 0), (1, 20, 20), (1, 20, 20), (1, 21, 20), (2, 20, 20)]
    assert remove_repeated_strings(docs.limit(0)).collect() == remove_repeated_passages(docs.limit(0)).collect() == []
