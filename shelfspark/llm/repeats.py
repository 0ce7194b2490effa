"""Windows of a fixed length whose content occurs more than once in a corpus.

Comparing every window with every other would shuffle a row per position. Here ranks
are doubled instead, and most positions drop out at the first step. Ranks are 64-bit
names of content, so equal strings have equal ranks wherever they are computed.

1. Every half-window string gets a rank inside its task. A window is represented by
   the smallest rank among the half windows in it (its anchor). Equal windows have
   equal anchors, so a window whose anchor occurs once in the corpus is unique.
   Neighbouring windows mostly share an anchor, and one row stands for such a run.
2. Runs whose whole content occurs repeatedly are settled as well: near and exact
   copies consist mostly of these.
3. Only where equal anchors lie in different surroundings (at the borders of repeated
   passages) windows are compared by position: by the paired ranks of their two halves,
   or, where the order of documents matters, by searching full-text indexes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.passage_index import earlier_windows
from shelfspark.llm.tables import map_columns, written
from shelfspark.llm.words import mixed

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = np.uint64(2**31 - 1)
# Windows that one step of a long text covers; bounds memory, not results.
STEP = 1 << 21


class Ranks:
    """Ranks of all strings of a text, from running sums over its symbols."""

    powers = np.ones((2, 1), np.uint64)

    def __init__(self, symbols: np.ndarray):
        if len(self.powers[0]) <= len(symbols):
            size = 1 << int(len(symbols)).bit_length()
            Ranks.powers = np.stack([np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]), dtype=np.uint64)
                                     for base in (_BASE, _INVERSE)])
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.powers[0][:len(symbols)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, lengths) -> np.ndarray:
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * self.powers[1][starts])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


def window_runs(symbols: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start, anchor rank and content rank of every run of windows that share an anchor."""
    parts = []
    for begin in range(0, len(symbols) - window + 1, STEP):
        ranks = Ranks(part := symbols[begin:begin + STEP + window - 1])
        half = window // 2
        names = ranks(np.arange(len(part) - half + 1), half)
        places = np.arange(len(names), dtype=np.uint64)
        anchors = (_sliding_least((names & ~_PLACE) | places, window - half + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        last = np.concatenate([first[1:], [len(anchors)]]) - 1
        anchor = anchors[first]
        content = mixed(ranks(first, last - first + window) + (anchor - first).astype(np.uint64) * np.uint64(_BASE)
                        + (last - first).astype(np.uint64))
        parts.append((first + begin, last + begin, names[anchor], content))
    if not parts:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, ends, 1)
    return np.cumsum(edges[:-1]) > 0


def repeated_spans(docs: DataFrame, symbols: Callable[[bytes], np.ndarray], window: int, earlier: bool) -> DataFrame:
    """Rows (row, spans) for rows of docs (row, doc_id, text) with repeated windows.

    ``symbols`` turns a text into an array of 64-bit symbols. With ``earlier``, a window
    counts if its content also starts in a document with a smaller id; otherwise if it
    starts anywhere else, in the same text too. ``spans`` holds pairs of first and last
    start of repeated windows. Rows with equal ``row`` must be copies of each other.
    """
    def find_runs(columns: dict) -> dict:
        found = [window_runs(symbols(text), window) for text in columns["text"]]
        sizes = [len(run[0]) for run in found]
        first, last, anchor, content = (np.concatenate(x) for x in zip(*found, strict=True))
        ids = np.repeat(np.array([-2**63 if i is None else i for i in columns["doc_id"]], np.int64), sizes)
        return {"row": np.repeat(np.array(columns["row"], np.int64), sizes), "doc_id": ids, "first": first, "last": last,
                "anchor": anchor.view(np.int64), "content": content.view(np.int64)}

    runs = written(map_columns(docs, find_runs, "row long, doc_id long, first int, last int, anchor long, content long"))
    contents = written(runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min("doc_id").alias("least"),
                                                             F.max("doc_id").alias("most")))
    settled: Column = F.col("least") < F.col("most") if earlier else F.col("copies") > 1
    open_anchors = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    unsettled = written(contents.join(open_anchors, "anchor").select("content", "copies", "least"))

    # One occurrence of every content around the open anchors.
    samples = runs.join(unsettled, "content").where("doc_id = least").dropDuplicates(["content"])
    samples = samples.groupBy("row").agg(F.collect_list(F.struct("first", "last", "anchor", "content", "copies", "least")).alias("runs"))

    def pair_ranks(columns: dict) -> dict:
        out: dict[str, list] = {name: [] for name in ("rank", "content", "offset", "copies")}
        for text, found in zip(columns["text"], columns["runs"], strict=True):
            sequence = symbols(text)
            for run in found:
                part = sequence[run["first"]:run["last"] + window]
                ranks, starts = Ranks(part), np.arange(run["last"] - run["first"] + 1)
                half = window // 2
                out["rank"].append(mixed(ranks(starts, half) * np.uint64(_BASE) + ranks(starts + half, window - half)).view(np.int64))
                out["offset"].append(starts)
                for name in ("content", "copies"):
                    out[name].append(np.full(len(starts), run[name], np.int64))
        return {name: np.concatenate(values) for name, values in out.items()}

    def cut_passages(columns: dict) -> dict:
        out: dict[str, list] = {name: [] for name in ("key", "content", "offset", "least", "symbols")}
        for text, found in zip(columns["text"], columns["runs"], strict=True):
            sequence = symbols(text)
            for run in found:
                for name, value in (("key", run["anchor"]), ("content", run["content"]), ("offset", 0), ("least", run["least"]),
                                    ("symbols", sequence[run["first"]:run["last"] + window].tobytes())):
                    out[name].append(value)
        return out

    texts = docs.select("row", "text").join(samples, "row").dropDuplicates(["row"])
    if earlier:
        passages = written(map_columns(texts, cut_passages, "key long, content long, offset int, least long, symbols binary"))
        repeated = earlier_windows(passages, window)
    else:
        windows = written(map_columns(texts, pair_ranks, "rank long, content long, offset int, copies long"))
        shared = windows.groupBy("rank").agg(F.sum("copies").alias("all")).where("all > 1")
        repeated = windows.where("copies = 1").join(shared, "rank")
    offsets = repeated.groupBy("content").agg(F.collect_set("offset").alias("offsets"))

    known = written(contents.where(settled).select("content", "least").join(offsets, "content", "full").select(
        "content", "least", "offsets"))
    spans = runs.join(known, "content")
    whole = F.col("doc_id") > F.col("least") if earlier else F.col("least").isNotNull()
    single = F.transform("offsets", lambda x: F.struct((F.col("first") + x).alias("first"), (F.col("first") + x).alias("last")))
    spans = spans.select("row", F.when(F.coalesce(whole, F.lit(False)), F.array(F.struct("first", "last"))).otherwise(single).alias("found"))
    return spans.where("found is not null").groupBy("row").agg(F.flatten(F.collect_set("found")).alias("spans"))
