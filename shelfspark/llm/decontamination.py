"""Benchmark items inside training documents, by size-partitioned MinHash containment.

A short item inside a long document is hopeless to find by plain MinHash: the two sets
are hardly alike. Here the number of samples follows the document's size. Each text's
shingle hashes are cut into bins, a power of two that grows with the number of
shingles, and the smallest hash of every bin is its sample. An item's shingle is found
if it is the sample of its bin. Items are partitioned by size, each partition holding
those with up to twice as many shingles as the one before. Each partition's smallest item
sets how full the bins may be, so that a document holding it meets it in at least one
bin. Larger bins consist of smaller ones, so a document is sampled once, for the smallest
items, and each sample tells for which bins it counts. Candidates are verified by exact
containment of the item's shingles.

Everything runs in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import written

# Chance that all of an item's shingles in a document hide behind smaller ones.
MISSED = 1e-7


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` reads it in a loop over an array."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text, in lower case and without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")


def shingle_hashes(text: Column, size: int) -> Column:
    """Sorted distinct hashes of ``size`` consecutive words; texts with fewer words have none."""
    none = F.array().cast("array<bigint>")

    def joined(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(hashes) - size))
        found = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(size))))
        return F.when(F.size(hashes) >= size, F.array_sort(F.array_distinct(found))).otherwise(none)

    return F.coalesce(_bind(F.transform(words_of(text), lambda word: F.xxhash64(word)), joined), none)


def bin_load(shingles: int) -> float:
    """Mean shingles per bin at which ``shingles`` of them in a document all stay hidden with chance MISSED."""
    seen = 1 - MISSED ** (1 / max(1, shingles))
    low, high = 1e-9, 64.0
    for _ in range(60):
        load = (low + high) / 2
        low, high = (load, high) if -math.expm1(-load) / load > seen else (low, load)
    return low


def _bin_shift(shingles: Column, load: Column) -> Column:
    """By how many bits hashes are shifted to give their bins, with at most ``load`` of a set's hashes per bin on average."""
    return (F.lit(64) - F.least(F.lit(63), F.greatest(F.lit(1), F.ceil(F.log2(shingles / load))))).cast("int")


def samples(hashes: Column, load: float) -> Column:
    """The smallest hash of every bin of a sorted set, with at most ``load`` hashes per bin on average."""
    def least(values: Column) -> Column:
        return _bind(_bin_shift(F.size(values), F.lit(load)), lambda shift: F.filter(values, lambda x, i: (i == 0) | (
            F.call_function("shiftright", x, shift) != F.call_function("shiftright", F.get(values, i - 1), shift))))

    return _bind(hashes, least)


def _samples_with_gaps(hashes: Column, load: float, words: int) -> Column:
    """Structs (words, hash, gap, shingles) of the samples; ``gap`` holds the bits in which a sample differs from the one before."""
    def every(values: Column) -> Column:
        return _bind(samples(values, load), lambda kept: F.transform(kept, lambda x, i: F.struct(
            F.lit(words).alias("words"), x.alias("hash"), x.bitwiseXOR(F.get(kept, i - 1)).alias("gap"), F.size(values).alias("shingles"))))

    return _bind(hashes, every)


def _tagged(hashes: Column, words: int) -> Column:
    """Structs (words, hash) of an array of hashes."""
    return F.transform(hashes, lambda x: F.struct(F.lit(words).alias("words"), x.alias("hash")))


def _benchmark_shingles(benchmark: DataFrame, longest: int) -> DataFrame:
    """Distinct shingles of the items: item_id, words (in each shingle), hash, n_shingles.

    Shingles have ``longest`` words, or as many as the item has if those are fewer.
    """
    items = benchmark.filter("item_id is not null").withColumn("n_words", F.size(words_of(F.coalesce("text", F.lit("")))))
    words = items.groupBy("item_id").agg(F.least(F.lit(longest), F.max("n_words")).alias("words"))
    by_words = [F.when(F.col("words") == size, shingle_hashes(F.col("text"), size)) for size in range(1, longest + 1)]
    shingles = items.join(words, "item_id").select("item_id", "words", F.explode(F.coalesce(*by_words)).alias("hash")).distinct()
    return shingles.join(shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles")), "item_id")


def find_contamination(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80,
                       id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", least_words: int = 1) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, item_id, n_found, n_shingles.

    A document holds an item if at least ``percent`` per cent of the item's distinct
    word shingles occur in it, anywhere. An item with fewer than ``shingle_words`` words is
    one shingle, so it must occur as a whole; items with fewer than ``least_words`` words are
    left out. Case, punctuation and white space do not matter. Rows without an id or
    without words match nothing. Repeated ids count as one document or item with the
    shingles of all their rows. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    # Written first, so that Spark knows its size and can send a small benchmark to the documents.
    size_class = F.floor(F.log2("n_shingles")).cast("int")
    items = written(_benchmark_shingles(items, shingle_words).filter(F.col("words") >= least_words).withColumn("size_class", size_class))
    # One row per length of shingle and doubling of the item size, so a few dozen at most.
    classes = items.groupBy("words", "size_class").agg(F.min("n_shingles").alias("least")).orderBy("words", "size_class").collect()

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")

    loads = {(row.words, row.size_class): bin_load(math.ceil(row.least * percent / 100)) for row in classes}
    sizes = sorted({row.words for row in classes})
    if not sizes:
        return items.select(F.lit(None).cast(rows.schema["doc_id"].dataType).alias("doc_id"), "item_id",
                            F.lit(None).cast("long").alias("n_found"), "n_shingles")
    sampled = F.concat(*(_samples_with_gaps(
        shingle_hashes(F.col("text"), size), min(load for (words, _), load in loads.items() if words == size), size) for size in sizes))
    load = F.coalesce(*(F.when((F.col("words") == words) & (F.col("size_class") == size), F.lit(value)) for (words, size), value in loads.items()))
    # A sample counts for an item if it is also the first of its bin among the bins for items of that size.
    first = F.col("gap").isNull() | (F.call_function("shiftright", F.col("gap"), _bin_shift(F.col("shingles"), F.col("load"))) != 0)
    candidates = written(rows.select("doc_id", F.inline(sampled)).join(
        items.select("words", "hash", "item_id", load.alias("load")), ["words", "hash"]).filter(first).select("doc_id", "item_id").distinct())

    suspects = rows.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    hashes = F.concat(*(_tagged(shingle_hashes(F.col("text"), size), size) for size in sizes))
    found = suspects.select("doc_id", F.inline(hashes)).join(items, ["words", "hash"])
    found = found.groupBy("doc_id", "item_id", "n_shingles").agg(F.count_distinct("hash").alias("n_found"))
    found = found.where(F.col("n_found") * 100 >= F.col("n_shingles") * percent)
    return found.join(candidates, ["doc_id", "item_id"], "left_semi").select("doc_id", "item_id", "n_found", "n_shingles")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", least_words: int = 5, **options) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item. Rows without an id stay.

    Items with fewer than ``least_words`` words remove nothing: such words occur in texts that have
    nothing to do with the benchmark.
    """
    held = find_contamination(docs, benchmark, id_column=id_column, least_words=least_words, **options).select(
        F.col("doc_id").alias(id_column)).distinct()
    return docs.join(written(held), id_column, "left_anti").select(*docs.columns)
