"""Removal of long strings and long word sequences that repeat in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.llm.repeats import covered, repeated_spans
from shelfspark.llm.tables import map_columns
from shelfspark.llm.words import WordHashes, mixed

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def byte_symbols(text: bytes) -> np.ndarray:
    return _BYTES[np.frombuffer(text, np.uint8)]


def _cut(docs: DataFrame, id_column: str, text_column: str, symbols: Callable[[bytes], np.ndarray], window: int,
         earlier: bool, count: Callable[[bytes], int], keep: Callable[[bytes, np.ndarray], bytes]) -> DataFrame:
    """doc_id, size (symbols), removed, spans (runs of removed symbols) and kept (the bytes left) of every row."""
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"),
                       F.xxhash64(id_column, text_column).alias("row"))
    spans = repeated_spans(rows, symbols, window, earlier)

    def run(columns: dict) -> dict:
        out: dict[str, list] = {"doc_id": columns["doc_id"], "size": [], "removed": [], "spans": [], "kept": []}
        for content, found in zip(columns["text"], columns["spans"], strict=True):
            size = count(content)
            gone = np.zeros(size, bool)
            if found:
                edges = np.array([(span["first"], span["last"] + window) for span in found])
                gone = covered(size, edges[:, 0], edges[:, 1])
            out["size"].append(size)
            out["removed"].append(int(gone.sum()))
            out["spans"].append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            out["kept"].append(keep(content, gone))
        return out

    schema = StructType.fromDDL("doc_id long, size long, removed long, spans long, kept binary")
    return map_columns(rows.join(spans, "row", "left").select("doc_id", "text", "spans"), run, schema)


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Removes every byte of a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes, and no string crosses documents. Strings are judged on the
    input: all copies go, and overlapping ones count. Columns: doc_id, size and removed
    (bytes), spans (removed runs) and kept (the bytes left, which may cut a character).
    Null texts count as empty; repeated rows repeat each other; other columns are ignored.
    """
    return _cut(docs, id_column, text_column, byte_symbols, length, False, len,
                lambda text, gone: np.frombuffer(text, np.uint8)[~gone].tobytes())


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Removes every word of a passage of ``length`` words that also starts in a document with a smaller id.

    The first document keeps the passage. Passages are judged on the input. Columns:
    doc_id, size and removed (words), spans (removed runs) and kept (the words left,
    joined by single blanks). Null texts have no words; a row without an id counts as
    first; rows with the same id leave each other alone; other columns are ignored.
    """
    hashes = WordHashes()

    def keep(text: bytes, gone: np.ndarray) -> bytes:
        words = text.split()
        return b" ".join(words if not gone.any() else [words[i] for i in np.flatnonzero(~gone)])

    return _cut(docs, id_column, text_column, hashes.of, length, True, lambda text: len(text.split()), keep)


def with_digest(cut: DataFrame) -> DataFrame:
    """``cut`` with ``kept_sha256``, the lowercase hexadecimal digest, in place of ``kept``."""
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
