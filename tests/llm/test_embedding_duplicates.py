import numpy as np
import pytest

from shelfspark.llm import embedding_duplicates
from shelfspark.llm.embedding_duplicates import link_embeddings


def brute_force(rows, least):
    usable = [i for i, (_, x) in enumerate(rows) if x and None not in x and np.isfinite(x).all() and any(x)]
    group, links = list(range(len(rows))), [0] * len(rows)
    for a in usable:
        for b in usable:
            x, y = (np.array(rows[i][1], np.float64) for i in (a, b))
            if a != b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[a] += 1
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min(i for (i, _), other in zip(rows, group, strict=True) if other == g) for g in set(group)}
    return [(i, n, first[g], i == first[g]) for (i, _), n, g in zip(rows, links, group, strict=True)]


@pytest.mark.parametrize("block", [2048, 16])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    draw = np.random.default_rng(block)
    centres = draw.normal(size=(8, 12))
    vectors = [centres[draw.integers(8)] + draw.normal(size=12) * draw.choice([0, 0.1, 0.3]) for _ in range(180)]
    rows = [[float(np.float32(x)) for x in vector] for vector in vectors]
    rows += [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0, 2.0], [2.0, 4.0], [float("inf")] + [1.0] * 11]
    rows = list(enumerate(rows))
    frame = spark.createDataFrame([(i, x, 1) for i, x in rows], "vec_id long, embedding array<float>, content int")
    assert sorted(map(tuple, link_embeddings(frame).collect())) == brute_force(rows, 0.95)
    assert link_embeddings(frame.limit(0)).collect() == []


def test_a_vector_is_shuffled_a_few_times_however_long_the_table(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 16)
    draw = np.random.default_rng(3)
    tables, write = [], embedding_duplicates.written
    monkeypatch.setattr(embedding_duplicates, "written", lambda df: tables.append(write(df)) or tables[-1])
    copies = []
    for count in (400, 1600):
        tables.clear()
        rows = [(i, [float(x) for x in draw.normal(size=32)]) for i in range(count)]
        assert link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == count
        blocks = next(table for table in tables if {"a", "b", "block"} <= set(table.columns))
        copies.append(blocks.groupBy("block").count().agg({"count": "max"}).first()[0])
    assert max(copies) <= embedding_duplicates.STRETCHES + 1
