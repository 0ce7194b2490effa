"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles. Equal sets are merged first, so exact
copies cost one row each. Every distinct set gets a MinHash signature; runs of its
values (bands) name the buckets in which candidates meet. The signature is also
folded into an odd sketch, a bitmap in which each sampled value flips one bit:
the population count of two sketches' XOR tells how many samples differ, precisely
so for similar sets, and spares the full comparison of dissimilar candidates. A
second bitmap holds the parity of the whole set. Its XOR never has more bits than
the sets have different shingles, so it rules candidates out with certainty, and
nearly exactly for short texts. Candidates that pass both are compared on the full
sets of both texts.

Buckets never emit all their pairs. Each set is first compared with the smallest
set of its bucket; the links found make components, and only pairs that would join
two different components are compared after that.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.components import connected_components
from shelfspark.llm.tables import KEYS, keyed_rows, map_columns, written
from shelfspark.llm.words import WordHashes, mixed, shingles

# 40 bands of 6 samples: sets of similarity 0.8 miss each other in all bands once in 180,000 pairs.
BANDS, BAND_SIZE = 40, 6
SAMPLES = BANDS * BAND_SIZE
SKETCH_WORDS = 16
# Sampling errors that a sketch may be off before a pair at the threshold is dropped.
SKETCH_MARGIN = 5.5


def signature(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of every sampled permutation over a set of 64-bit hashes."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        part = factors[:, None] * values[None, start:start + 1024]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Bitmap in which each hash flips one bit."""
    size = 64 * SKETCH_WORDS
    flips = np.bincount((hashes % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, each hashed together with its place."""
    return parity_bitmap(mixed(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))))


def sketch_limit(percent: int) -> int:
    """Bits in which the sketches of two sets at the threshold differ at most."""
    share = 1 - percent / 100
    share = min(1.0, share + SKETCH_MARGIN * math.sqrt(share * (1 - share) / SAMPLES))
    size = 64 * SKETCH_WORDS
    return math.ceil(size / 2 * (1 - math.exp(-4 * share * SAMPLES / size)))


def _lowered(text: bytes | None) -> bytes:
    return (text or b"").lower()


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    factors = np.random.default_rng(7).integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    hashes = WordHashes()

    def run(columns: dict) -> dict:
        out: dict[str, list] = {"doc_id": columns["doc_id"], "text_hash": columns["text_hash"], "n_shingles": [], "set_id": [], "bands": [],
                                "sketch": [], "parity": []}
        for text in columns["text"]:
            found = shingles(hashes.of(_lowered(text)), shingle_words)
            out["n_shingles"].append(len(found))
            if not len(found):
                for name in ("set_id", "bands", "sketch", "parity"):
                    out[name].append(None)
                continue
            samples = signature(found, factors)
            band = np.arange(BANDS, dtype=np.uint64)
            for column in samples.reshape(BANDS, BAND_SIZE).T:
                band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + column)
            out["set_id"].append(xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63)
            out["bands"].append(band.view(np.int64))
            out["sketch"].append(odd_sketch(samples))
            out["parity"].append(parity_bitmap(found))
        return out

    return map_columns(docs, run, "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>, "
                                  "sketch array<long>, parity array<long>")


def _near(percent: int):
    """Whether the bitmaps of the sets a and b allow the similarity."""
    def bits(name: str):
        return sum(F.bit_count(F.col(f"{name}{i}_a").bitwiseXOR(F.col(f"{name}{i}_b"))) for i in range(SKETCH_WORDS))

    different = (F.col("n_shingles_a") + F.col("n_shingles_b")) * (100 - percent)
    return (bits("parity") * (100 + percent) <= different) & (bits("sketch") <= sketch_limit(percent))


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets are similar enough."""
    hashes = WordHashes()

    def run(columns: dict) -> dict:
        out: dict[str, list] = {"a": [], "b": []}
        last, first = None, None
        for a, b, text_a, text_b in zip(*(columns[x] for x in ("a", "b", "text_a", "text_b")), strict=True):
            if last != text_a:
                last, first = text_a, shingles(hashes.of(_lowered(text_a)), shingle_words)
            second = shingles(hashes.of(_lowered(text_b)), shingle_words)
            union = len(np.union1d(first, second))
            if 100 * (len(first) + len(second) - union) >= percent * union:
                out["a"].append(a)
                out["b"].append(b)
        return out

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = written(docs.join(sets.join(wanted, "set_id").select("doc_id", "set_id"), "doc_id").select("set_id", "text"))
    rows = pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
    return written(map_columns(rows.select("a", "b", "text_a", "text_b"), run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept and text_hash.

    Words are compared with A-Z in lower case. Two documents are linked if their
    sets of ``shingle_words``-word shingles share at least ``percent`` per cent of
    their union; a shorter text is one shingle. ``component_id`` is the smallest id
    that links reach, the document's own included, and ``kept`` marks the document
    that has it. Null, empty and blank texts have no shingles and no links. Repeated
    rows give repeated results. A row without an id is kept unless its set equals
    that of a row with one. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"),
                       F.xxhash64(text_column).alias("text_hash"))
    sketched = written(_sketches(docs, shingle_words))
    firsts = sketched.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sets = written(sketched.join(firsts, ["set_id", "doc_id"]).dropDuplicates(["set_id"]))

    members = sets.select("set_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader < last")
    members = written(members.join(shared.drop("last"), "band"))

    sketches = sets.select("set_id", "n_shingles", *(
        F.col(name)[i].alias(f"{name}{i}") for name in ("parity", "sketch") for i in range(SKETCH_WORDS)))
    near = _near(percent)
    pairs = members.where("set_id <> leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()
    for side in ("b", "a"):
        pairs = pairs.join(sketches.toDF(side, *(f"{x}_{side}" for x in sketches.columns[1:])), side)
    pairs = pairs.where(near)
    tried = written(pairs.select("a", "b"))
    links = _linked(tried, sets, docs, shingle_words, percent)
    components = written(connected_components(links)).toDF("set_id", "component")

    # Buckets whose sets are still in different components hold the pairs left to compare.
    placed = members.select("band", "set_id").join(components, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    mixed_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = written(placed.join(mixed_bands.select("band"), "band").join(sketches, "set_id").join(
        sets.select("set_id", "bands"), "set_id"))
    across = placed.toDF(*(f"{x}_a" if x != "band" else x for x in placed.columns)).join(
        placed.toDF(*(f"{x}_b" if x != "band" else x for x in placed.columns)), "band")
    # A pair counts in the first band that it shares, not in all of them.
    first_band = F.get(F.array_intersect("bands_a", "bands_b"), 0) == F.col("band")
    across = across.where((F.col("component_a") != F.col("component_b")) & (F.col("set_id_a") < F.col("set_id_b")) & near & first_band)
    across = written(across.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct().join(
        tried, ["a", "b"], "left_anti"))
    more = _linked(across, sets, docs, shingle_words, percent)
    components = connected_components(links.unionByName(more)).toDF("set_id", "component")

    groups = written(sets.select("set_id", "doc_id").join(components, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = groups.join(least, "component").select("set_id", "component_id")
    return sketched.select("doc_id", "text_hash", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.col("component_id").isNull()).alias("kept"),
        "text_hash")


def remove_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs``, all columns, with one row of every group of near duplicates; of rows with the same id and text one stays."""
    kept = near_duplicates(docs, id_column, text_column, **options).where("kept").select("doc_id", "text_hash")
    kept = written(keyed_rows(kept, "text_hash", "doc_id").select(*KEYS).distinct())
    rows = docs.withColumn(id_column, F.col(id_column).cast("long")) if dict(docs.dtypes)[id_column] != "bigint" else docs
    rows = keyed_rows(rows, text_column, id_column).join(kept, KEYS).dropDuplicates(KEYS)
    return rows.select(*(F.col("row")[name].alias(name) for name in docs.columns))
