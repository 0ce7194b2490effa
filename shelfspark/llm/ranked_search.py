"""Ranked lexical search with trees of documents that share their common terms.

Documents are reduced to the terms that the searched items hold, the most frequent
first. Sorted that way, documents with equal beginnings share a path of a tree (an
FP-tree over documents), and each of its nodes is a range of them. A node knows the
largest number of occurrences of every term below it and the smallest length factor.
Together they bound the score that any document below can reach for an item, so a
depth-first search leaves out all nodes that cannot beat the item's best documents so
far. Every task builds small trees of its documents, one after the other, and hands on
its best results only.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.tables import map_columns, written
from shelfspark.session import ship_code

# A term is a run of ASCII letters and digits and all other characters beyond ASCII.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# A tree is closed at so many documents or terms in them.
TREE_DOCUMENTS, TREE_TERMS = 2_000, 2_000_000
ITEMS_AT_ONCE = 2_000
SCALE, STEEPNESS = 1_000_000_000, 1_000


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def document_terms(docs: DataFrame, wanted: list[bytes]) -> DataFrame:
    """Every document's wanted terms: doc_id, size (all its terms), places in ``wanted``, and their occurrences."""
    known = {term: place for place, term in enumerate(wanted)}

    def run(columns: dict) -> dict:
        out: dict[str, list] = {"doc_id": columns["doc_id"], "size": [], "terms": [], "counts": []}
        for text in columns["text"]:
            found = terms(text)
            counts = Counter(map(known.get, found))
            counts.pop(None, None)
            out["size"].append(len(found))
            out["terms"].append(list(counts))
            out["counts"].append(list(counts.values()))
        return out

    return map_columns(docs.select("doc_id", "text"), run, "doc_id long, size long, terms array<int>, counts array<long>")


class ItemIndex:
    """Items by their terms: what each term adds to the score of the items that hold it."""

    def __init__(self, items: list[tuple[object, list[int]]], weights: np.ndarray):
        pairs = np.array([(term, item) for item, (_, held) in enumerate(items) for term in held], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.size, self.items, self.weights = len(items), pairs[:, 1], weights
        self.starts = np.searchsorted(pairs[:, 0], np.arange(len(weights) + 1))

    def scores(self, held: np.ndarray, counts: np.ndarray, factor: int) -> np.ndarray:
        """The score of every item for a document with these terms; exact, as sums stay below 2**53."""
        gains = self.weights[held] * ((SCALE * counts) // (STEEPNESS * counts + 8 * factor))
        starts, sizes = self.starts[held], self.starts[held + 1] - self.starts[held]
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.items[places], np.repeat(gains, sizes).astype(np.float64), self.size).astype(np.int64)


class Best:
    """The best documents of every item, equal scores by ascending id."""

    def __init__(self, items: int, most: int):
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)  # the score that a document needs
        self.most = most

    def add(self, scores: np.ndarray, ids: list[int]) -> None:
        for item in np.flatnonzero(scores >= self.least).tolist():
            found = self.found[item]
            for doc_id in ids[:self.most]:
                entry = (int(scores[item]), -doc_id)
                if len(found) < self.most:
                    heapq.heappush(found, entry)
                elif entry > found[0]:
                    heapq.heapreplace(found, entry)
            if len(found) == self.most:
                self.least[item] = found[0][0]


class DocumentTree:
    """Documents sorted by their terms, the most frequent first; every subtree is a range of them."""

    def __init__(self, docs: list[tuple[np.ndarray, np.ndarray, int, int]]):
        # Documents with equal terms, counts and factors are one leaf.
        leaves: dict[tuple[bytes, bytes, int], list[int]] = {}
        for held, counts, factor, doc_id in docs:
            leaves.setdefault((held.astype(">i4").tobytes(), counts.astype(">i8").tobytes(), factor), []).append(doc_id)
        keys = sorted(leaves)
        self.ids = [sorted(leaves[key]) for key in keys]
        self.held = [np.frombuffer(key[0], ">i4").astype(np.int64) for key in keys]
        self.counts = [np.frombuffer(key[1], ">i8").astype(np.int64) for key in keys]
        self.factors = [key[2] for key in keys]

    def children(self, low: int, high: int, depth: int) -> tuple[int, list[int]]:
        """The depth at which the documents low to high part, and where each part starts."""
        first, last = self.held[low], self.held[high - 1]
        shared = min(len(first), len(last))
        parted = np.flatnonzero(first[depth:shared] != last[depth:shared])
        depth = depth + int(parted[0]) if len(parted) else shared
        steps = [int(held[depth]) if len(held) > depth else -1 for held in self.held[low:high]]
        return depth, [low + i for i in range(len(steps)) if not i or steps[i] != steps[i - 1]]

    def bound(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray, int]:
        """All terms of a range, their largest counts, and the smallest factor."""
        held, counts = np.concatenate(self.held[low:high]), np.concatenate(self.counts[low:high])
        order = np.argsort(held, kind="stable")
        held = held[order]
        starts = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]])) if len(held) else np.empty(0, np.int64)
        return held[starts], np.maximum.reduceat(counts[order], starts) if len(held) else counts, min(self.factors[low:high])

    def search(self, index: ItemIndex, best: Best) -> None:
        """Adds this tree's documents to the best of every item."""
        nodes = [(0, len(self.ids), 0)] if self.ids else []
        while nodes:
            low, high, depth = nodes.pop()
            if high - low == 1:
                best.add(index.scores(self.held[low], self.counts[low], self.factors[low]), self.ids[low])
                continue
            if not (index.scores(*self.bound(low, high)) >= best.least).any():
                continue
            depth, starts = self.children(low, high, depth)
            if len(starts) == 1:  # equal terms in different numbers
                starts = list(range(low, high))
            nodes += reversed([(start, end, depth) for start, end in zip(starts, [*starts[1:], high], strict=True)])


def _search(vectors: DataFrame, index: ItemIndex, ranks: np.ndarray, documents: int, total: int, most: int) -> DataFrame:
    """The best documents of every item in each task: item (its place), doc_id, score."""
    ship_code()
    schema = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentTree]:
        docs, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "size", "terms", "counts")), strict=True):
                doc_id, words, held, counts = row
                held = ranks[held]
                order = np.argsort(held)
                docs.append((held[order], np.array(counts, np.int64)[order], 10 + 90 * words * documents // total, doc_id))
                size += len(held)
                if len(docs) >= TREE_DOCUMENTS or size >= TREE_TERMS:
                    yield DocumentTree(docs)
                    docs, size = [], 0
        yield DocumentTree(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(index.size, most)
        for tree in trees(batches):
            tree.search(index, best)
        rows = [(item, -negative, score) for item, found in enumerate(best.found) for score, negative in found]
        for start in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(
                zip(*rows[start:start + 10_000], strict=True), schema, strict=True)], schema=schema)

    return vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "item int, doc_id long, score long")


def _search_items(docs: DataFrame, items: list, id_field, most: int) -> DataFrame:
    """Searches the documents for some items, rows of (item_id, terms)."""
    wanted = sorted({term for _, held in items for term in held})
    vectors = written(document_terms(docs, [bytes(term) for term in wanted]))
    documents, total = vectors.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(wanted), np.int64)
    for place, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[place] = count
    ranks = np.empty(len(wanted), np.int64)
    ranks[order := np.argsort(-holding, kind="stable")] = np.arange(len(wanted))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1))) for term in order.tolist()], np.int64)
    places = {term: int(ranks[place]) for place, term in enumerate(wanted)}
    index = ItemIndex([(item_id, [places[term] for term in held]) for item_id, held in items], weights)
    found = _search(vectors, index, ranks, documents, total, most)
    names = docs.sparkSession.createDataFrame([(place, item_id) for place, (item_id, _) in enumerate(items)],
                                              f"item int, item_id {id_field.dataType.simpleString()}")
    return written(found.join(names, "item").select("item_id", "doc_id", "score"))


def ranked_search(docs: DataFrame, items: DataFrame, most: int = 10, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``most`` documents that match each item best: item_id, rank, doc_id, score.

    The score sums, over the item's distinct terms, the term's weight (the logarithm of
    its rarity) times its occurrences in the document, damped the more the longer the
    document is. Only scores above 0 count; equal ones rank by ascending doc_id. Every
    document counts in the statistics, those without an id too, though they are never
    found. Repeated rows are separate documents; rows of ``items`` with equal ids are one
    item with the terms of all. Null texts have no terms. Other columns are ignored.

    Items are searched in blocks, each in one pass over the documents.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    id_field = rows.schema["item_id"]

    def item_terms(columns: dict) -> dict:
        return {"item_id": columns["item_id"], "terms": [sorted(set(terms(text))) for text in columns["text"]]}

    named = map_columns(rows, item_terms, f"item_id {id_field.dataType.simpleString()}, terms array<binary>")
    merged = iter(written(named.groupBy("item_id").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))).toLocalIterator())
    found = docs.sparkSession.createDataFrame([], f"item_id {id_field.dataType.simpleString()}, doc_id long, score long")
    while block := [(item_id, [bytes(term) for term in held]) for item_id, held in islice(merged, ITEMS_AT_ONCE)]:
        found = found.unionByName(_search_items(docs, block, id_field, most))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
