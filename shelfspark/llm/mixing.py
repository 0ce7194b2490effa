"""Training mixes whose source weights change over time.

A source's weight is a schedule over training time 0 to 1, given by its values at
evenly spaced times and straight lines between them. The area under a schedule is
the source's share of the mix. Every source runs through its documents in a fixed
random order, as often as its share demands; the words it has taken so far, set
against the area under its schedule, tell at which time a document is due. Sorting
by that time puts all sources into one training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.tables import KEYS, keyed_rows, written

WORD = r"[^\x20\x09-\x0D]+"
# Rows of a source that one task orders; larger sources are cut into as many parts as they need.
PART_ROWS = 1_000


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` words to sources (source, source_size, weight).

    The targets split ``share`` times all words by weight, none above ``most`` times
    its source's size: what exceeds that goes to the other sources by weight until no
    target is above. Only two sums a step reach the driver.
    """
    capped, left, weights = F.lit(False), None, None
    limit = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    full = -1
    while True:
        count, taken, weights = sources.agg(
            F.count_if(capped), F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight")))).first()
        if count == full or not weights:
            break
        full, left = count, max(0.0, share * total - (taken or 0.0))
        capped = F.col("weight") * F.lit(left / weights) >= limit
    target = F.when(capped, limit).otherwise(F.col("weight") * F.lit(left / weights)) if weights else limit
    return sources.withColumn("target", target.cast("double"))


def _before(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``before``: the words of the source's rows that come earlier in ``order``.

    Rows are dealt to parts by the leading order column, a uniform number, so that
    even a source with most of the rows spreads over many tasks; running sums over the
    parts' totals link them.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("source_rows") / PART_ROWS))
    rows = written(rows.withColumn("part", F.floor(F.col(order[0]) * parts).cast("int")))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        "source", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return rows.join(starts.withColumnRenamed("source", "_source").withColumnRenamed("part", "_part"),
                     F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))).withColumn(
        "before", F.col("start") + F.col("inside")).drop("_source", "_part", "start", "inside", "part")


def areas_until(schedule: Column) -> Column:
    """The area under a schedule up to each of its times, in units of their distance."""
    return F.transform(F.sequence(F.lit(1), F.size(schedule)), lambda n: F.aggregate(
        F.slice(schedule, 1, n), F.lit(0.0), lambda a, x: a + x) - (schedule[0] + schedule[n - 1]) / 2)


def due_time(reached: Column, schedule: Column, areas: Column) -> Column:
    """When a source has given the share ``reached`` (0 to 1) of its words.

    ``schedule`` is an array of weights at evenly spaced times, ``areas`` the area under
    it up to each. On the line where the share is reached, a quadratic gives the time.
    """
    lines = F.size(schedule) - 1
    wanted = reached * areas[lines]
    line = F.least(lines - 1, F.size(F.filter(areas, lambda x: x <= wanted)) - 1)
    first, slope, rest = schedule[line], schedule[line + 1] - schedule[line], wanted - areas[line]
    root = F.sqrt(F.greatest(F.lit(0.0), first * first + 2 * slope * rest))
    return F.least(F.lit(1.0), (line + F.coalesce(F.try_divide(2 * rest, first + root), F.lit(0.0))) / lines)


def due_documents(docs: DataFrame, schedules: list[list[float]], share: float = 1.5, most: float = 2.0,
                  id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                  seed: int = 0) -> DataFrame:
    """One row per document and the times at which the mix takes it.

    Columns: doc_id, source, size (words), source_size, target (the source's words in
    the mix), taken (this document's words in the mix, repeats counted), times, the
    training times from 0 to 1 at which the document is due, one for each copy, and
    text_hash, which with doc_id and source tells rows apart.

    Sources in code point order, null last, take the ``schedules`` in turn. The mix has
    ``share`` times all words, and no source more than ``most`` times its own. Whole
    documents are taken, so a source misses its target by half a document at most.
    Null and empty texts have size 0; they are in the mix as often as their neighbours.
    The order within a source depends on the ids, the texts' hashes and ``seed`` alone;
    reruns agree. Repeated rows are separate documents. Other columns are ignored.
    """
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text).alias("text_hash"),
        ((F.xxhash64(F.lit(seed), id_column, text_column).bitwiseAND(F.lit(2**52 - 1))) / 2.0**52).alias("order"))
    rows = written(rows)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    shapes = F.array(*(F.array(*map(F.lit, map(float, shape))) for shape in schedules))
    sources = sources.withColumn("schedule", shapes[rank % len(schedules)])
    sources = written(sources.withColumn("areas", areas_until(F.col("schedule"))))
    sources = source_targets(sources.withColumn("weight", F.element_at("areas", -1) / (F.size("schedule") - 1)), share, most)
    named = sources.withColumnRenamed("source", "_source")
    rows = _before(rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), ["order", "doc_id", "text_hash"])

    # A document is taken in pass k if the middle of its words comes before the source's target.
    words, middle = F.col("source_size"), F.col("before") + F.col("size") / 2
    copies = F.when(words > 0, F.greatest(F.lit(0), F.ceil((F.col("target") - middle) / words))).otherwise(F.lit(0)).cast("int")
    rows = rows.withColumn("copies", F.least(copies, F.lit(int(most))))
    passes = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    times = F.transform(passes, lambda k: due_time(
        F.least(F.lit(1.0), (k * words + middle) / F.col("target")), F.col("schedule"), F.col("areas")))
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       times.alias("times"), "text_hash")


def _with_places(mix: DataFrame) -> DataFrame:
    """Adds ``places``: the numbers, from 0, of each document's copies in the training order.

    The copies are range-sorted by training time and numbered within their range; running
    sums over the ranges' counts link the numbers. Only ids and times take part.
    """
    mix = written(mix.withColumn("row_id", F.monotonically_increasing_id()))
    order = ["time", "doc_id", "source", "text_hash", "row_id"]
    copies = mix.select("row_id", "doc_id", "source", "text_hash", F.explode("times").alias("time"))
    copies = written(copies.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = copies.groupBy("range").agg(F.count("*").alias("copies")).select(
        "range", F.coalesce(F.sum("copies").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    places = copies.withColumn("within", within).join(starts, "range").groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.col("start") + F.col("within"))).alias("places"))
    return mix.join(places, "row_id", "left").drop("row_id").withColumn(
        "places", F.coalesce("places", F.array().cast("array<long>")))


def mix_sources(docs: DataFrame, schedules: list[list[float]], **options) -> DataFrame:
    """The mix in its training order: one row per document, with the place of each copy.

    Takes the options of ``due_documents`` and adds ``places`` to its columns: the numbers,
    from 0, that the document's copies have when all copies are sorted by training time.
    """
    return _with_places(due_documents(docs, schedules, **options))


def training_order(docs: DataFrame, schedules: list[list[float]], id_column: str = "doc_id",
                   source_column: str = "source", text_column: str = "text", **options) -> DataFrame:
    """The mix itself: one row per copy of a document, range-sorted by training time.

    All columns of ``docs`` stay, and ``position`` (0 to 1) is added. Documents that
    the mix leaves out go.
    """
    mix = due_documents(docs, schedules, id_column=id_column, source_column=source_column, text_column=text_column, **options)
    mix = mix.where(F.size("times") > 0).select("doc_id", "source", "text_hash", "times")
    # Repeated rows have one entry with the times of all of them.
    times = keyed_rows(mix, "text_hash", "doc_id", "source").groupBy(*KEYS).agg(F.flatten(F.collect_list("row.times")).alias("times"))
    rows = keyed_rows(docs, text_column, id_column, source_column).dropDuplicates(KEYS).join(times, KEYS)
    rows = rows.select("row", F.explode("times").alias("position")).orderBy("position", F.col("row")[id_column])
    return rows.select(*(F.col("row")[name].alias(name) for name in docs.columns if name != "position"), "position")
