"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine reaches a threshold lie within a distance epsilon of each
other. Distinct vectors are turned onto their principal axes and sorted by the grid
cells, epsilon wide, of the leading ones. The sorted sequence is cut into blocks, each
with its extent on every leading axis, and the blocks into a few long stretches. A task
joins two stretches: it halves them again and again, skips halves whose extents are
further apart than epsilon, and multiplies the blocks that are left, so that every close
pair of vectors counts. It returns link counts and a spanning forest, never its pairs.

A vector is shuffled once for every stretch that its own may be close to. Stretches grow
with the table up to ``STRETCH_BYTES``, so what is shuffled grows with the table, and faster
only when there are more than ``STRETCHES`` of that size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.components import connected_components
from shelfspark.llm.tables import map_columns, written

BLOCK = 2048
# Stretches that a table is cut into, and the size from which it is cut into more. A task holds two.
STRETCHES = 6
STRETCH_BYTES = 32 << 20
AXES = 8
# Vectors that the axes are fitted on. They only set how many blocks are skipped.
FIT_VECTORS = 5_000


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Which unit vectors reach the cosine; those near the threshold are decided in double precision."""
    cosines = left.astype(np.float32) @ right.astype(np.float32).T
    close = cosines >= least
    rows, columns = np.nonzero(np.abs(cosines - least) < 1e-4)
    for start in range(0, len(rows), 65536):
        i, j = rows[start:start + 65536], columns[start:start + 65536]
        close[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= least
    return close


def spanning_labels(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a link matrix, the first row each is connected to; -1 without links."""
    none = np.int32(len(close))
    rows = np.where(close.any(axis=1), np.arange(len(close), dtype=np.int32), none)
    while True:
        columns = np.where(close, rows[:, None], none).min(axis=0)
        after = np.minimum(rows, np.where(close, columns[None, :], none).min(axis=1))
        if (after == rows).all():
            return np.where(rows == none, -1, rows), np.where(columns == none, -1, columns)
        rows = after


def close_blocks(first: list[dict], second: list[dict], reach: float):
    """Pairs of blocks, one of each sequence, whose extents are at most ``reach`` apart.

    Both sequences are halved until single blocks are left; of a sequence with itself, every
    pair of blocks comes once.
    """
    if not first or not second:
        return
    low, high = ([pick([block[name] for block in side], axis=0) for side in (first, second)]
                 for name, pick in (("low", np.min), ("high", np.max)))
    gaps = np.maximum(0, np.maximum(low[0] - high[1], low[1] - high[0]))
    if gaps @ gaps > reach * reach:
        return
    if len(first) == len(second) == 1:
        yield first[0], second[0]
        return
    halves = [(side[:(len(side) + 1) // 2], side[(len(side) + 1) // 2:]) for side in (first, second)]
    for i in (0, 1):
        for j in (0, 1):
            if first is not second:
                yield from close_blocks(halves[0][i], halves[1][j], reach)
            elif i <= j:
                yield from close_blocks(halves[0][i], halves[0][j], reach)


def links_between(first: dict, second: dict, least: float):
    """Adds the links between two blocks to their counts; yields (block, rows, roots), a forest over the linked vectors."""
    same = first is second
    near = first["unit"] @ second["unit"].T >= least - 1e-4
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    if not len(rows):
        return
    if same:
        rows = columns = np.union1d(rows, columns)
    left, right = (unit(side["vectors"][which]) for side, which in ((first, rows), (second, columns)))
    close = close_pairs(left, right, least)
    if same:
        np.fill_diagonal(close, True)
    first["links"][rows] += close @ second["copies"][columns]
    labels = spanning_labels(close)
    if not same:
        second["links"][columns] += first["copies"][rows] @ close
    for side, which, found in ((first, rows, labels[0]), (second, columns, labels[1]))[:1 if same else 2]:
        linked = np.flatnonzero(found >= 0)
        yield side, which[linked], first["contents"][rows[found[linked]]]


def _axes(distinct: DataFrame, kind: str) -> tuple[int, np.ndarray]:
    """The commonest vector length and the leading principal axes of vectors of that length."""
    sample = distinct.orderBy(F.xxhash64("node", "content"), "content").limit(FIT_VECTORS).select("vector").collect()
    vectors = [np.frombuffer(row.vector, kind) for row in sample]
    if not vectors:
        return 0, np.zeros((0, AXES))
    sizes = [len(vector) for vector in vectors]
    size = max(sorted(set(sizes)), key=sizes.count)
    fitted = unit(np.stack([vector for vector in vectors if len(vector) == size]))
    return size, np.linalg.eigh(np.cov(fitted.T, bias=True).reshape(size, size))[1][:, ::-1][:, :AXES]


def link_embeddings(vectors: DataFrame, least: float = 0.95, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors of equal length with a cosine of ``least`` or more are linked. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the vector that has it. Null, empty and zero
    vectors and those with null or non-finite components have no links. Repeated rows
    are linked like other copies. Other columns are ignored.
    """
    reach = math.sqrt(2 - 2 * least) + 1e-6
    # Single precision holds float components as they are, in half the space.
    kind = "float32" if vectors.schema[vector_column].dataType.simpleString() == "array<float>" else "float64"
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))

    def check(columns: dict) -> dict:
        packed = []
        for vector in columns["vector"]:
            usable = vector and None not in vector and np.isfinite(vector).all() and any(vector)
            packed.append(np.array(vector, kind).tobytes() if usable else None)
        content = [None if x is None else xxhash.xxh3_64_intdigest(x) - 2**63 for x in packed]
        return {"vec_id": columns["vec_id"], "content": content, "vector": packed}

    rows = written(map_columns(rows, check, "vec_id long, content long, vector binary"))
    classes = rows.where("content is not null").groupBy("content").agg(F.count("*").alias("copies"), F.min("vec_id").alias("node"))
    distinct = written(rows.join(classes, "content").where(F.col("vec_id").eqNullSafe(F.col("node"))).dropDuplicates(["content"]))
    size, axes = _axes(distinct, kind)

    def place(columns: dict) -> dict:
        places = np.zeros((len(columns["vector"]), AXES))
        vectors = [np.frombuffer(vector, kind) for vector in columns["vector"]]
        fitting = [i for i, vector in enumerate(vectors) if len(vector) == size]
        if fitting:
            places[fitting, :axes.shape[1]] = unit(np.stack([vectors[i] for i in fitting])) @ axes
        return {"content": columns["content"], "copies": columns["copies"], "vector": columns["vector"],
                "length": [len(vector) for vector in vectors], "place": list(places),
                "cell": list(np.floor(places / reach).astype(np.int32))}

    placed = map_columns(distinct.select("content", "copies", "vector"), place,
                         "content long, copies long, vector binary, length int, place array<double>, cell array<int>")
    order = ["length", "cell", "content"]

    def cut(batches):
        import pandas as pd

        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch])
            while len(held) >= BLOCK:
                yield from blocks(held.iloc[:BLOCK])
                held = held.iloc[BLOCK:]
        if len(held):
            yield from blocks(held)

    def blocks(part):
        import pandas as pd

        for length, same in part.groupby("length", sort=True):
            places = np.stack(same["place"].to_list())
            yield pd.DataFrame([{
                "block": int(same["content"].iloc[0]), "length": int(length), "cell": same["cell"].iloc[0], "low": places.min(axis=0), "high": places.max(axis=0),
                "contents": same["content"].to_numpy(), "copies": same["copies"].to_numpy(), "vectors": b"".join(same["vector"])}])

    sequence = written(placed).repartitionByRange(*order).sortWithinPartitions(*order)
    sequence = written(sequence.select("content", "copies", "vector", "length", "place", "cell").mapInPandas(
        cut, "block long, length int, cell array<int>, low array<double>, high array<double>, contents array<long>, copies array<long>, vectors binary"))

    # Stretches are runs of whole blocks of one vector length, numbered in the order of the sequence.
    total = sequence.agg(F.sum(F.size("contents"))).first()[0] or 0
    longest = F.greatest(F.lit(BLOCK), F.least(
        F.lit(math.ceil(total / STRETCHES)), F.lit(STRETCH_BYTES // np.dtype(kind).itemsize) / F.col("length")))
    earlier = Window.partitionBy("length").orderBy("cell", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("rows")).over(earlier), F.lit(0))
    numbered = written(sequence.select("block", "length", "cell", "low", "high", F.size("contents").alias("rows")).withColumn(
        "stretch", F.floor(before / longest)))

    # Stretches meet in the cells of the first axis that they reach.
    sides = numbered.groupBy("length", "stretch").agg(*(
        F.array(*(pick(F.col(name)[i]) for i in range(AXES))).alias(name) for name, pick in (("low", F.min), ("high", F.max))))
    cells = F.sequence(F.floor(F.col("low")[0] / reach), F.floor(F.col("high")[0] / reach + 1))
    extents = sides.select("length", "stretch", "low", "high", F.explode(cells).alias("cell"))
    pairs = extents.toDF("length", "a", "low_a", "high_a", "cell").join(extents.toDF("length", "b", "low_b", "high_b", "cell"), ["length", "cell"])
    gaps = [F.greatest(F.lit(0.0), F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i]) for i in range(AXES)]
    pairs = pairs.where((F.col("a") <= F.col("b")) & (sum(gap * gap for gap in gaps) <= reach * reach)).select("length", "a", "b").distinct()
    pairs = written(pairs)
    meeting = written(pairs.select("length", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("stretch")).join(
        numbered.select("length", "stretch", "block"), ["length", "stretch"]).drop("length"))

    def multiply(table):
        blocks = []
        for row in table.to_batches(max_chunksize=1):
            block = {name: row.column(name)[0].as_py() for name in ("a", "b", "stretch", "block", "length", "cell")}
            block |= {name: row.column(name)[0].values.to_numpy() for name in ("low", "high", "contents", "copies")}
            block["vectors"] = np.frombuffer(row.column("vectors")[0].as_buffer(), kind).reshape(-1, block["length"])
            block["unit"] = unit(block["vectors"]).astype(np.float32)
            block["links"], block["root"] = np.zeros((2, len(block["contents"])), np.int64)
            block["linked"] = np.zeros(len(block["contents"]), bool)
            blocks.append(block)
        blocks.sort(key=lambda block: (block["cell"], block["block"]))
        first, second = ([block for block in blocks if block["stretch"] == block[side]] for side in "ab")
        joined = []
        for pair in close_blocks(first, first if blocks[0]["a"] == blocks[0]["b"] else second, reach):
            for block, found, roots in links_between(*pair, least):
                # A vector keeps its first root; the others are tied to that one.
                new = ~block["linked"][found]
                block["root"][found[new]] = roots[new]
                block["linked"][found] = True
                ties = np.stack([block["root"][found], roots], axis=1)
                joined.append(np.unique(ties[ties[:, 0] != ties[:, 1]], axis=0))
        ties = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *joined]), axis=0)
        columns = [np.concatenate([block[name][block["linked"]] for block in blocks]) for name in ("contents", "links", "root")]
        return pa.table({"content": np.concatenate([columns[0], ties[:, 0]]), "links": np.concatenate([columns[1], np.zeros(len(ties), np.int64)]),
                         "root": np.concatenate([columns[2], ties[:, 1]])})

    # So many partitions that few tasks get more than one pair of stretches.
    met = sequence.join(meeting, "block").repartition(min(10_000, max(1, 4 * pairs.count())), "length", "a", "b")
    found = written(met.groupBy("length", "a", "b").applyInArrow(multiply, "content long, links long, root long"))
    links = found.groupBy("content").agg((F.sum("links") - 1).alias("n_links"))
    components = written(connected_components(found.select(F.col("content").alias("a"), F.col("root").alias("b")))).toDF("content", "component")
    groups = written(classes.select("content", "node").join(components, "content", "left").withColumn(
        "component", F.coalesce("component", "content")))
    groups = groups.join(groups.groupBy("component").agg(F.min("node").alias("component_id")), "component").join(links, "content", "left")
    return rows.select("vec_id", "content").join(groups.select("content", "component_id", "n_links"), "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.col("component_id").isNull()).alias("kept"))
