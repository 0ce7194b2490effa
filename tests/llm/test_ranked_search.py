import math
import random
import re
from collections import Counter

import pytest

from shelfspark.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, most):
    """Scores every document for every item by the formula."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    n = sum(bool(held) for _, held in counts)
    total = sum(sum(held.values()) for _, held in counts)
    holding = Counter(term for _, held in counts for term in held)
    held_by = {}
    for item_id, text in items:
        held_by.setdefault(item_id, set()).update(terms(text))
    for item_id, wanted in held_by.items():
        found = []
        for doc_id, held in counts:
            factor = 100 - 90 + 90 * sum(held.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1))) *
                        (1_000_000_000 * held[term] // (1000 * held[term] + 8 * factor)) for term in wanted if term in held)
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(found)[:most], 1):
            yield item_id, rank, doc_id, -score


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdÉ9", k=draw.randrange(1, 5))) for _ in range(300)]
    weights = [1 / (place + 1) for place in range(300)]

    def text(size):
        return draw.choice([" ", ", ", "\n"]).join(draw.choices(words, weights, k=size))

    docs = [(i, text(draw.choice([1, 5, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(5, docs[5][1]), (None, docs[6][1]), (2000, None), (2001, ""), (2002, "?! -")]
    items = [(i, text(draw.choice([1, 4, 20]))) for i in range(30)] + [(40, None), (41, "unheard"), (2, "more a"), (42, docs[3][1])]
    return docs, items


@pytest.mark.parametrize("sizes", [(2000, 2000), (50, 7)])
def test_results_equal_brute_force(spark, monkeypatch, made_up, sizes):
    monkeypatch.setattr(search, "TREE_DOCUMENTS", sizes[0])
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", sizes[1])
    docs, items = made_up
    found = search.ranked_search(spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(3),
                                 spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, items, 10))


def test_empty_tables(spark, made_up):
    docs, items = made_up
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    assert search.ranked_search(docs.limit(0), items).collect() == []
    assert search.ranked_search(docs, items.limit(0)).collect() == []
