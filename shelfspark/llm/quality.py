"""Quality rules for texts: counts that mark junk, and distance from how a language is written.

Every language has two reference histograms, learned from all its labelled documents:
the share of character classes, and that of its most common words. A document is
compared with the references of every language by Jensen-Shannon distance and judged
by the closest one. Short texts miss a reference by chance alone, so words are compared
only from a minimum length on, and the distance allowed shrinks with the length.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.tables import map_columns, written

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
# Character classes: small letters, capitals, other letters and marks, digits, spaces,
# punctuation of running text, everything else.
CLASSES = 7
PUNCTUATION = ".,;:!?'\"()-"
COMMON_WORDS = 50  # per language
LEAST_WORDS = 50  # shorter texts fail
COMPARED_WORDS = 100  # words are compared from this length on
# Distance allowed for texts of any length, and what chance adds, times the square root of 1 / words.
CLASS_DISTANCE, CLASS_CHANCE = 0.07, 1.4
WORD_DISTANCE, WORD_CHANCE = 0.12, 3.3
# ASCII letters and digits and all bytes of other characters stay, the rest separates words.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def character_classes() -> np.ndarray:
    """The class of every code point of the first plane; all others count as the last class."""
    def of(point: int) -> int:
        char, kind = chr(point), unicodedata.category(chr(point))
        if char in SPACES:
            return 4
        if char in PUNCTUATION:
            return 5
        return {"Ll": 0, "Lu": 1, "Nd": 3}.get(kind, 2 if kind[0] in "LM" else 6)

    return np.fromiter((of(point) for point in range(0x10000)), np.uint8)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that occur more than once, all occurrences counted."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = bytearray(len(words))
    for place, window in enumerate(windows):
        if counts[window] > 1:
            inside[place:place + 3] = b"\1\1\1"
    return sum(inside)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def common_words(docs: DataFrame, per_language: int = COMMON_WORDS) -> list[str]:
    """The most common words of every language of docs (text, lang), counted over all of them."""
    words = F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = docs.where("lang is not null").select("lang", F.explode(words).alias("word")).where("word <> ''").groupBy(
        "lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    return sorted({row.word for row in counts.withColumn("rank", rank).where(F.col("rank") <= per_language).collect()})


def text_measures(docs: DataFrame, common: list[str]) -> DataFrame:
    """Counts of every text: doc_id, lang, the base counts, ``classes`` and ``common``.

    ``classes`` counts characters by class; ``common`` counts each word of ``common``,
    then all other words.
    """
    places = {word.encode(): place for place, word in enumerate(common)}
    classes: list[np.ndarray] = []

    def run(columns: dict) -> dict:
        if not classes:
            classes.append(character_classes())
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common")
        out: dict[str, list] = {"doc_id": columns["doc_id"], "lang": columns["lang"], **{name: [] for name in names}}
        for text in columns["text"]:
            text = text or ""
            packed = text.encode("utf-8", "surrogatepass")
            words = packed.split()
            points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            known = np.fromiter((places.get(w, len(places)) for w in text.lower().encode("utf-8", "surrogatepass").translate(_FOLDED).split()), np.int64)
            values = (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated_lines(packed),
                      repeated_words(words), np.bincount(classes[0][np.minimum(points, 0xFFFF)], minlength=CLASSES),
                      np.bincount(known, minlength=len(places) + 1))
            for name, value in zip(names, values, strict=True):
                out[name].append(value)
        return out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_columns(docs.select("doc_id", "lang", "text"), run, (
        f"doc_id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "classes array<long>, common array<long>"))


def shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def divergence(found: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of every row of ``found`` to every reference; both hold shares."""
    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    distances = [entropy((found + q) / 2) - (entropy(found) + entropy(q)) / 2 for q in references]
    return np.sqrt(np.clip(np.stack(distances, axis=-1), 0, 1))


def repeats_itself() -> Column:
    """Whether over half of a text's words stand in repeated three-word windows."""
    return 100 * F.col("n_repeat_words") > 50 * F.col("n_words")


def language_references(measured: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Typical shares of character classes and common words per language.

    Learned from all labelled texts that are long enough to compare and do not repeat
    themselves; each counts alike. The median of a class keeps the references clean even
    if many texts are junk.
    """
    rows = measured.where(F.col("lang").isNotNull() & (F.col("n_words") >= COMPARED_WORDS) & ~repeats_itself())

    def sums(columns: dict) -> dict:
        """Adds up the texts' shares of common words by language, so that few rows leave a task."""
        found: dict[str, np.ndarray] = {}
        for language, share in zip(columns["lang"], shares(np.array(columns["common"], np.float64)), strict=True):
            found[language] = found.get(language, 0) + np.append(share, share.any())
        return {"lang": list(found), "sums": list(found.values())}

    added = map_columns(rows.select("lang", "common"), sums, "lang string, sums array<double>", rows=10_000)
    common = added.select("lang", F.posexplode("sums").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    letters = F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x)
    classes = rows.select("lang", letters.alias("total"), F.posexplode("classes").alias("place", "n")).groupBy("lang", "place").agg(
        F.median(F.round(F.col("n") / F.col("total"), 4)).alias("value"))

    def by_language(values: DataFrame) -> np.ndarray:
        found = values.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("values"))
        return np.array([[value for _, value in row["values"]] for row in found.orderBy("lang").collect()])

    words = by_language(common)
    return shares(by_language(classes)), shares(words[:, :-1]) if len(words) else words


def text_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 language_column: str = "lang") -> DataFrame:
    """Quality counts and a verdict for every row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, class_distance, word_distance, kept.

    A text fails at once if it has fewer than 50 words or if over half of them stand in
    repeated three-word windows. The others are kept if they are close enough to some
    language. Distances are null if no labelled text is long enough to learn from, and
    then they fail nothing. Null texts count as empty and fail. The label itself plays
    no part in a row's verdict. Repeated rows give repeated results; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(language_column).cast("string").alias("lang"),
                       F.col(text_column).alias("text"))
    measured = written(text_measures(rows, common_words(rows)))
    classes, words = language_references(measured)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(columns: dict) -> dict:
        found = {name: columns[name] for name in ("doc_id", *counts)}
        for name, column, references in (("class_distance", "classes", classes), ("word_distance", "common", words)):
            far = divergence(shares(np.array(columns[column], np.float64)), references).min(axis=1) if len(references) else None
            found[name] = [None] * len(columns["doc_id"]) if far is None else far
        return found

    kind = rows.schema["doc_id"].dataType.simpleString()
    judged = map_columns(measured.drop("lang"), run, f"doc_id {kind}, {', '.join(f'{name} long' for name in counts)}, "
                                                     "class_distance double, word_distance double")
    size = F.col("n_words")
    failed = (size < LEAST_WORDS) | repeats_itself()
    far = (F.col("class_distance") > CLASS_DISTANCE + CLASS_CHANCE / F.sqrt(size)) | (
        (size >= COMPARED_WORDS) & (F.col("word_distance") > WORD_DISTANCE + WORD_CHANCE / F.sqrt(size)))
    return judged.select("doc_id", *counts, failed.alias("base_failed"), "class_distance", "word_distance",
                         (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"))
