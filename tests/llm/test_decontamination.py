import os
import re

from pyspark.sql import functions as F

from shelfspark.llm.decontamination import find_contamination, remove_contaminated, samples


def brute_force(docs, items, size=5, percent=80):
    def sets(rows):
        found = {}
        for i, text in rows:
            words = [word for word in re.split(r"[\W_]+", (text or "").lower()) if word]
            found.setdefault(i, set()).update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
        return found

    documents, items = sets(docs), {i: found for i, found in sets(items).items() if found}
    return sorted((doc, item, len(found & held), len(found)) for doc, held in documents.items() for item, found in items.items()
                  if doc is not None and item is not None and 100 * len(found & held) >= percent * len(found))


def test_equals_brute_force(spark, data_root):
    for scale in ("sf0.001", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, scale, "documents.parquet"))
        items = spark.read.parquet(os.path.join(data_root, scale, "benchmark.parquet"))
        want = brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
        assert want and sorted(map(tuple, find_contamination(docs, items).collect())) == want


def test_odd_rows(spark):
    item = "What is the tallest, of all mountains on earth?"
    filler = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, f"{filler} what is THE tallest of\nall mountains on earth {filler}", 1), (2, filler, 2), (3, None, 3), (4, "", 4),
            (5, "tallest of all", 5), (None, item, 6), (6, item, 7), (6, item, 7), (7, "is the tallest of all mountains on", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, ""), (None, item)], "item_id long, text string")
    assert sorted(map(tuple, find_contamination(docs, items).collect())) == [(1, 1, 5, 5), (6, 1, 5, 5)]
    assert sorted(row.item_id for row in remove_contaminated(docs, items).collect()) == [2, 3, 4, 5, 6, 8]
    assert find_contamination(docs, items.limit(0)).collect() == find_contamination(docs.limit(0), items).collect() == []


def test_short_items_are_found_as_a_whole(spark):
    rows = [(1, "Now: to BE, or not to be!"), (2, "to be"), (3, "be to"), (4, "Forty-two is the answer"), (5, "or not"), (6, ""), (7, None)]
    items = [(1, "To be"), (2, "forty two"), (3, "not to be or"), (4, "or not to be"), (5, "answer"), (6, "?"), (7, "now to be or not to be")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    found = sorted(map(tuple, find_contamination(docs, benchmark).collect()))
    assert found == [(1, 1, 1, 1), (1, 4, 1, 1), (1, 7, 3, 3), (2, 1, 1, 1), (4, 2, 1, 1), (4, 5, 1, 1)]
    assert sorted(row.doc_id for row in remove_contaminated(docs, benchmark).collect()) == [2, 3, 4, 5, 6, 7]


def test_samples_follow_the_size(spark):
    sizes = [len(spark.range(n).agg(F.array_sort(F.collect_list(F.xxhash64("id"))).alias("h")).select(
        samples(F.col("h"), 2.0).alias("s")).first().s) for n in (40, 4000)]
    assert 8 < sizes[0] < 33 and 1000 < sizes[1] < 2500
