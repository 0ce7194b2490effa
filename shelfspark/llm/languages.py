"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of -1 and +1. A letter trigram multiplies
its letters' vectors, each shifted by its place (binding with permutation), and a
text is the sum of its trigrams' vectors (bundling). Languages are bundled the same
way from labelled texts; a text gets the language whose vector lies at the smallest
angle. Words are padded with a blank, so trigrams also tell how words begin and end.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.llm.tables import map_columns

DIMENSIONS = 512
UNKNOWN = "und"
_BITS = 21  # a code point
_MASK = (1 << _BITS) - 1


class Trigrams:
    """Letter trigrams of texts and their vectors, made on first use."""

    limit = 60_000

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.letter: np.ndarray | None = None
        self.letters: dict[int, np.ndarray] = {}
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.int64)
        self.vectors = np.empty((0, self.dimensions), np.float32)

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct trigrams of the text in lower case, and how often each occurs; none without letters."""
        if self.letter is None:
            self.letter = np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), bool)
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        letter = self.letter[points]
        if not letter.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        points = np.concatenate([[0], np.where(letter, points, 0), [0]])
        points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
        points = np.concatenate([points, [0]]) if len(points) < 3 else points
        return np.unique((points[:-2] << 2 * _BITS) | (points[1:-1] << _BITS) | points[2:], return_counts=True)

    def _letter(self, point: int) -> np.ndarray:
        if point not in self.letters:
            self.letters[point] = np.random.default_rng([11, point]).integers(0, 2, self.dimensions, np.int8) * 2 - 1
        return self.letters[point]

    def _bound(self, code: int) -> np.ndarray:
        first, second, third = code >> 2 * _BITS, (code >> _BITS) & _MASK, code & _MASK
        return np.roll(self._letter(first), 2) * np.roll(self._letter(second), 1) * self._letter(third)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """Places of the sorted distinct ``codes`` in ``vectors``."""
        missing = np.setdiff1d(codes, self.known, assume_unique=True)
        if len(missing):
            if len(self.known) + len(missing) > self.limit:
                self._forget()
                missing = codes
            found = np.stack([self._bound(code) for code in missing.tolist()]).astype(np.float32)
            order = np.argsort(known := np.concatenate([self.known, missing]), kind="stable")
            self.known, self.vectors = known[order], np.concatenate([self.vectors, found])[order]
        return np.searchsorted(self.known, codes)

    def bundles(self, texts: list[str | None]) -> np.ndarray:
        """A unit vector per text, the sum of its trigrams' vectors; zero without letters.

        Texts are multiplied with the vectors of their trigrams in groups of bounded size.
        """
        found = [self.counts(text) for text in texts]
        out = np.zeros((len(texts), self.dimensions), np.float32)
        start = 0
        while start < len(texts):
            end = start + 64
            while True:
                codes = np.unique(np.concatenate([codes for codes, _ in found[start:end]]))
                if len(codes) <= self.limit // 4 or end == start + 1:
                    break
                end = start + max(1, (end - start) // 2)
            for first in range(0, len(codes), self.limit // 4):
                part = codes[first:first + self.limit // 4]
                weights = np.zeros((len(found[start:end]), len(part)), np.float32)
                for weight, (own, counts) in zip(weights, found[start:end], strict=True):
                    inside = slice(*np.searchsorted(own, [part[0], part[-1] + 1]))
                    weight[np.searchsorted(part, own[inside])] = counts[inside]
                rows = self.rows(part)
                out[start:end] += weights @ self.vectors[rows]
            start = end
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector per language, bundled from all rows with a label and at least one letter.

    Each text counts alike, whatever its length. Partial sums are made in every task
    and added by Spark; the driver gets one vector per language.
    """
    trigrams = Trigrams()

    def run(columns: dict) -> dict:
        sums: dict[str, np.ndarray] = {}
        for language, bundle in zip(columns["lang"], trigrams.bundles(columns["text"]), strict=True):
            if bundle.any():
                sums[language] = sums.get(language, 0) + bundle.astype(np.float64)
        return {"lang": list(sums), "bundle": list(sums.values())}

    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("lang is not null")
    sums = map_columns(rows, run, "lang string, bundle array<double>").select("lang", F.posexplode("bundle").alias("place", "part"))
    sums = sums.groupBy("lang", "place").agg(F.sum("part").alias("part"))
    found = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "part"))).alias("bundle")).collect()
    vectors = {row.lang: np.array([part for _, part in row.bundle]) for row in sorted(found, key=lambda row: row.lang)}
    return {language: vector / max(np.linalg.norm(vector), 1e-9) for language, vector in vectors.items()}


def identify_languages(docs: DataFrame, languages: dict[str, np.ndarray], text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with lang_pred and score.

    ``score`` is the cosine between the text and its language, 0 at least. Texts that
    are null or have no letter get the language ``und`` and score 0, as does every
    text if no language was learned; of equally close languages the first by name wins.
    """
    names = list(languages)
    profiles = np.stack(list(languages.values())) if names else np.zeros((0, DIMENSIONS))
    trigrams = Trigrams()

    def run(columns: dict) -> dict:
        bundles = trigrams.bundles([row[text_column] for row in columns["row"]])
        cosines = np.column_stack([np.zeros(len(bundles)), bundles @ profiles.T])
        cosines[bundles.any(axis=1), 0] = -2 if names else 0
        cosines[~bundles.any(axis=1), 1:] = -2
        best = cosines.argmax(axis=1)
        found = [[UNKNOWN, *names][place] for place in best]
        scores = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
        return {"row": columns["row"], "lang_pred": found, "score": scores}

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return map_columns(rows, run, StructType([*rows.schema, *StructType.fromDDL("lang_pred string, score double")]))


def held_out(id_column: str = "doc_id"):
    """True for the third of the ids that no language is learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row of docs (doc_id, text, lang).

    Languages are learned from the rows that are not held out. Rows without an id
    count as not held out.
    """
    languages = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), languages)
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, share: float = 0.25) -> DataFrame:
    """The rows of ``docs`` whose text lies close enough to a language, with that language as ``lang``.

    Scores grow with the length of a text. Rejected are texts without letters and those
    whose score is below ``share`` of what three quarters of the labelled texts with a
    similar number of letters reach (or of the next shorter ones, if there are none).
    All columns of ``docs`` stay; ``lang`` is replaced.
    """
    letters = F.length(F.regexp_replace(F.col("row.text"), r"\P{L}+", ""))
    languages = learn_languages(docs.where(~held_out()))

    def identified(rows: DataFrame) -> DataFrame:
        found = identify_languages(rows, languages).where(F.col("lang_pred") != UNKNOWN)
        return found.withColumn("size", F.floor(F.log2(F.greatest(letters, F.lit(1)))).cast("int"))

    # Labelled texts are scored twice, which takes less than to store all texts in between.
    found = identified(docs)
    reached = identified(docs.select("text", "lang").where("lang is not null")).groupBy("size").agg(F.percentile_approx("score", 0.25).alias("score")).collect()
    least = F.lit(0.0)
    for size, score in sorted(map(tuple, reached)):
        least = F.when(F.col("size") < size, least).otherwise(share * score)
    return found.where(F.col("score") >= least).select(*(
        F.col("lang_pred").alias("lang") if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns))
