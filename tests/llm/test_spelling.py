import random
from collections import Counter

from shelfspark.llm.spelling import letter_runs, spelling_variants

ALPHABET = "abcé"


def one_edit(word):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in ALPHABET}
            | {a + c + b for a, b in cuts for c in ALPHABET}) - {word}


def brute_force(words):
    counts = {word: n for word, n in Counter(words).items() if word and len(word) >= 5 and n >= 3}
    forms = {}
    found = {}
    for word, n in counts.items():
        near = one_edit(word) & counts.keys()
        form = min(near, key=lambda other: (-counts[other], other), default=None)
        if form and counts[form] >= 2 * n:
            forms[word] = form
        found[word] = n, len(near)
    for word, (n, n_near) in found.items():
        root = word
        while root in forms:
            root = forms[root]
        yield word, n, n_near, forms.get(word), counts.get(forms.get(word)), root


def test_variants_equal_brute_force(spark):
    draw = random.Random(4)
    words = []
    for _ in range(2500):
        word = "".join(draw.choices(ALPHABET, k=draw.choice([4, 5, 5, 6, 6, 7, 8, 9])))
        words += [word] * draw.choice([1, 3, 3, 4, 6, 12, 25])
    long = "ab" * 3000
    words += [long] * 9 + [long + "a"] * 4 + [long[:100] + "c" + long[100:]] * 3 + ["aaaaaa"] * 40 + [None, ""] * 5
    found = spelling_variants(spark.createDataFrame([(word, 1) for word in words], "word string, n int"))
    assert Counter(map(tuple, found.select("word", "n", "n_near", "form", "form_n", "root").collect())) == Counter(brute_force(words))


def test_no_words(spark):
    empty = spark.createDataFrame([("ab",), (None,)], "word string")
    assert spelling_variants(empty).collect() == []


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "ÀB-c3D ÿĀz", 0), (2, None, 0), (None, "x", 0), (3, "", 0)], "doc_id long, text string, word int")
    assert sorted(map(tuple, letter_runs(docs).collect()), key=str) == sorted(
        [(1, "Àb"), (1, "c"), (1, "d"), (1, "ÿ"), (1, "z"), (None, "x")], key=str)
