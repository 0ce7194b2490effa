import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfspark.llm.quality import divergence, text_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentences(draw, words, size):
    weights = [1 / (place + 1) for place in range(len(words))]
    text = draw.choices(words, weights, k=size)
    return " ".join(word.capitalize() + "." if draw.random() < 0.1 else word for word in text)


def counted(text):
    """The counts by their definition, one window and one line at a time."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
    lines = text.split("\n")
    again = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), again, len(repeated)


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(3)
    letters = {"aa": "abcdefghij", "bb": "klmnopqrstué"}
    words = {lang: ["".join(draw.choices(chars, k=draw.randrange(2, 9))) for _ in range(400)] for lang, chars in letters.items()}
    rows = [(i, lang, sentences(draw, words[lang], draw.randrange(60, 400)), "clean")
            for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200 + i, None, sentences(draw, words["aa"], 300).upper(), "junk") for i in range(5)]
    rows += [(300 + i, "bb", re.sub(" ", "### ", sentences(draw, words["bb"], 300)), "junk") for i in range(5)]
    rows += [(400 + i, "aa", " ".join(draw.choices(["zz", "yyy", "xxxx", "wwwww", "vvv"], k=300)), "junk") for i in range(5)]
    odd = [None, "", " \n\t", "one", "a a a a a", "a b c\n\na b c\n a b c\n", "x\x85y z \x1c \U0001f600#", "w " * 60, "\n".join(["same line here"] * 3)]
    return rows + [(500 + i, "aa", text, "junk") for i, text in enumerate(odd)] + [rows[0], (None, None, "no id", "junk")]


def test_counts_and_verdicts(spark, made_up):
    docs = spark.createDataFrame(made_up, "doc_id long, lang string, text string, kept string")
    found = text_quality(docs).collect()
    counts = Counter(tuple(row)[:6] for row in found)
    assert counts == Counter((doc_id, *counted(text)) for doc_id, _, text, _ in made_up)
    kind = {doc_id: kind for doc_id, _, _, kind in made_up}
    for row in found:
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        assert row.kept == (kind[row.doc_id] == "clean"), row


def test_without_labels_or_rows_nothing_is_compared(spark, made_up):
    docs = spark.createDataFrame([(i, None, text, "x") for i, _, text, _ in made_up[:20]], "doc_id long, lang string, text string, n_words string")
    assert all(row.kept and row.class_distance is None for row in text_quality(docs).collect())
    assert text_quality(docs.limit(0)).collect() == []


def test_divergence():
    found = divergence(np.array([[1.0, 0.0], [0.5, 0.5]]), np.array([[1.0, 0.0], [0.0, 1.0]]))
    assert found == pytest.approx(np.array([[0, 1], [0.5579, 0.5579]]), abs=1e-4)
