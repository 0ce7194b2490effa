import random

import pytest

from shelfspark.llm.near_duplicates import near_duplicates, remove_near_duplicates


def brute_force(rows, size, percent):
    sets = []
    for i, text in rows:
        words = (text or "").encode().lower().split()
        count = max(1, len(words) - size + 1) if words else 0
        sets.append({tuple(words[k:k + size]) for k in range(count)})
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if x == group[a] else x for x in group]
    least = {}
    for (i, _), x in zip(rows, group, strict=True):
        least[x] = min(least.get(x, i), i)
    return sorted((i, len(found), least[x], i == least[x]) for (i, _), found, x in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize("size", [2, 5])
def test_equals_brute_force(spark, size):
    draw = random.Random(size)
    words = [f"w{i}" for i in range(400)]
    texts = ["", None, " \n", "one", "ONE", "One two", "É", "é", "a b"]
    for length in (8, 30, 60, 200):
        base = draw.choices(words, k=length)
        for edits in [0, 0, 0] + [draw.randrange(1, length // 8 + 2) for _ in range(25)]:
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(length)] = draw.choice(words)
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, text, "x", 0) for i, text in rows], "doc_id long, text string, kept string, set_id int")
    found = near_duplicates(docs, shingle_words=size).select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(tuple, found.collect())) == brute_force(rows, size, 80)


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (1, "other words"), (2, text.upper()), (None, text), (None, "alone here"), (None, "alone here"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(row.doc_id, row.text_hash): (row.component_id, row.kept) for row in near_duplicates(docs).collect()}
    assert sorted(found.values(), key=str) == sorted([(1, True), (1, True), (1, False), (1, False), (None, True), (3, True)], key=str)
    left = sorted(map(tuple, remove_near_duplicates(docs).collect()), key=str)
    assert left == sorted([(1, text), (1, "other words"), (None, "alone here"), (3, None)], key=str)
    assert near_duplicates(docs.limit(0)).collect() == []
