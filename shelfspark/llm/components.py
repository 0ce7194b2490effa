"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step of the alternating star algorithm over links (a, b) with a > b.

    The large step points every larger neighbour of a node to the smallest node
    next to it, the small step every smaller one. Minima are aggregated before the
    shuffle, and the join can split the rows of a node with very many links.
    """
    sides = links
    if large:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    moved = sides.join(least, "a")
    moved = moved.where("b > a") if large else moved.where("b <> least")
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Links of a node with itself and rows with a null end are ignored. Only the
    number of links and a checksum of them reach the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = written(_star(_star(links, large=True), large=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
