import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import mixing
from shelfspark.llm.mixing import areas_until, due_time, mix_sources, source_targets, training_order

CURRICULUM = [[6.0, 4.0], [2.0, 2.0], [0.5, 1.5]]


def made_up(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "a", "a", "B", "c", None]), " w\t\n" * draw.randrange(40), 1) for i in range(600)]
    rows += [(None, "a", "one two", 2), (7, "B", None, 3), (7, "B", None, 3), (8, "d", "", 4), (9, "c", "x " * 700, 5)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, text string, size int")


def test_targets_are_met(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 50)
    rows, docs = made_up(spark)
    mix = mix_sources(docs, CURRICULUM).collect()
    assert len(mix) == len(rows)
    sizes, taken, targets, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for row in mix:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        largest[row.source] = max(largest[row.source], row.size)
        targets[row.source] = row.target
        assert row.taken <= 2 * row.size and row.taken == row.size * len(row.times)
        assert list(row.times) == sorted(row.times) and all(0 <= time <= 1 for time in row.times)
    assert all(row.source_size == sizes[row.source] for row in mix)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
    assert sorted(map(str, mix)) == sorted(map(str, mix_sources(docs.repartition(5), CURRICULUM).collect()))


def test_copies_are_numbered_in_training_order(spark):
    rows, docs = made_up(spark)
    mix = mix_sources(docs.repartition(7), CURRICULUM).collect()
    order = sorted((place, time) for row in mix for place, time in zip(row.places, row.times, strict=True))
    assert len(mix) == len(rows) and len(order) > len(rows)
    assert [place for place, _ in order] == list(range(len(order)))
    assert [time for _, time in order] == sorted(time for _, time in order)


def test_excess_is_reshared(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 30, 2.0), ("c", 60, 1.0)], "source string, source_size long, weight double")
    found = {row.source: row.target for row in source_targets(sources, 1.5, 2.0).collect()}
    assert found == pytest.approx({"a": 20, "b": 60, "c": 70})


def test_due_times_follow_the_schedule(spark):
    shares = [0.0, 0.1, 0.5, 0.9, 1.0]
    for shape in ([1.0, 1.0], [0.0, 2.0], [6.0, 4.0], [0.0, 3.0, 1.0]):
        rows = spark.createDataFrame([(x,) for x in shares], "share double").select(
            "share", due_time(F.col("share"), F.array(*map(F.lit, shape)), areas_until(F.array(*map(F.lit, shape)))).alias("time")).collect()
        for share, time in rows:
            steps = 20_000
            place = [i / steps * (len(shape) - 1) for i in range(steps)]
            weight = [shape[int(x)] + (shape[int(x) + 1] - shape[int(x)]) * (x - int(x)) for x in place]
            assert sum(weight[:round(time * steps)]) / sum(weight) == pytest.approx(share, abs=2e-3)


def test_training_order_and_empty_tables(spark):
    _, docs = made_up(spark)
    mix = mix_sources(docs, CURRICULUM)
    ordered = training_order(docs.withColumn("position", F.lit("x")), CURRICULUM).collect()
    positions = [row.position for row in ordered]
    assert positions == sorted(positions) and len(positions) == mix.select(F.sum(F.size("times"))).first()[0]
    assert set(ordered[0].asDict()) == {"doc_id", "source", "text", "size", "position"}
    assert mix_sources(docs.limit(0), CURRICULUM).collect() == []
    assert {row.taken for row in mix_sources(docs.where("size = 3"), CURRICULUM).collect()} == {0}
