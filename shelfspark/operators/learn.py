"""Learning brand rules from site brands, in arrival order, forward only.

Walking rows in order, a row whose name is non-empty and whose site brand is
non-empty, and that no rule known so far matches in its brand or name, teaches
the rule ``brand -> (brand, brand)``; the rule ranks after all earlier rules and
applies to later rows. Adding every unmatched brand at once is wrong: once
``Nova`` is learned, a later ``NovaPlus`` matches it and is never learned.

The exact distributed form works in rounds over the candidates (rows no seed rule
matches):

1. For each brand take its earliest remaining candidate. Accept the brand,
   learned at that row, unless another brand whose earliest remaining candidate
   comes sooner occurs in that row's brand or name.
2. Remove every candidate that an accepted brand occurs in, at or after the row
   that taught it.
3. Repeat until no candidate remains. The earliest remaining candidate is always
   accepted, so every round makes progress.

Substring tests are equi-joins: each distinct brand or name text is cut into its
substrings of the lengths that occur among candidate brands, joined to the brand
list once, and the resulting (candidate, contained brand) pairs drive every round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.classify import keyword_lengths, substrings_of_lengths
from shelfspark.session import checkpoint_dir


def _contained(rows: DataFrame, keywords: DataFrame, lengths: list[int]) -> DataFrame:
    """(seq, keyword) for every keyword that occurs in a row's brand or name.

    Distinct texts are cut into substrings once, however many rows share them
    (item names repeat across pages and markets), and the hits are joined back
    to the rows by text.
    """
    texts = rows.select(F.explode(F.array("brand", "name")).alias("text")).filter("text <> ''").distinct()
    text_hits = (
        texts.select("text", F.explode(substrings_of_lengths(F.col("text"), lengths)).alias("keyword"))
        .join(keywords, "keyword")
        .select("text", "keyword")
    )
    by_brand = rows.select("seq", F.col("brand").alias("text")).filter("text <> ''").join(text_hits, "text")
    by_name = rows.select("seq", F.col("name").alias("text")).filter("text <> ''").join(text_hits, "text")
    return by_brand.unionByName(by_name).select("seq", "keyword").distinct()


def _ranked(rows: DataFrame, order: str, out: str) -> DataFrame:
    """Numbers rows from 1 in ``order``: ranges of it are numbered apart and shifted by the counts before."""
    ranged = rows.repartitionByRange(F.col(order)).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count("*").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return ranged.withColumn("_within", within).join(starts, "_range").withColumn(
        out, (F.col("_start") + F.col("_within")).cast("int")).drop("_range", "_within", "_start")


def learn_rules(candidates: DataFrame) -> DataFrame:
    """The learned rules: (learn_pos, keyword, learn_seq).

    ``candidates`` has a unique orderable ``seq``, ``name`` and ``brand``: the
    rows, in the scope of learning, that no seed rule matches and whose name and
    brand are both non-empty.
    """
    spark = candidates.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/learned-{uuid.uuid4().hex}"
    cands = candidates.select("seq", "name", "brand").checkpoint()
    schema = f"keyword string, learn_seq {cands.schema['seq'].dataType.simpleString()}"
    brands = cands.select(F.col("brand").alias("keyword")).distinct().checkpoint()
    lengths = keyword_lengths(brands)
    if not lengths:
        return spark.createDataFrame([], f"learn_pos int, {schema}")
    hits = _contained(cands, brands, lengths).checkpoint()
    remaining = cands.select("seq", "brand")
    rounds = 0
    while not remaining.isEmpty():
        first = remaining.groupBy("brand").agg(F.min("seq").alias("first_seq"))
        blockers = (
            hits.join(first.withColumnRenamed("first_seq", "seq"), "seq")
            .filter(F.col("keyword") != F.col("brand"))
            .join(first.select(F.col("brand").alias("keyword"), F.col("first_seq").alias("other_seq")), "keyword")
            .filter(F.col("other_seq") < F.col("seq"))
            .select("brand").distinct()
        )
        # Every round adds a folder to one table, so the final plan has one scan for any number of rounds.
        first.join(blockers, "brand", "left_anti").select(
            F.col("brand").alias("keyword"), F.col("first_seq").alias("learn_seq")
        ).write.parquet(f"{path}/round={rounds}")
        taken = spark.read.schema(schema).parquet(f"{path}/round={rounds}")
        absorbed = (
            hits.join(taken, "keyword")
            .filter(F.col("seq") >= F.col("learn_seq"))
            .select("seq").distinct()
        )
        remaining = remaining.join(absorbed, "seq", "left_anti").checkpoint()
        rounds += 1
    learned = spark.read.schema(schema).parquet(path).select("keyword", "learn_seq")
    return _ranked(learned, "learn_seq", "learn_pos").select("learn_pos", "keyword", "learn_seq")


def apply_learned(rows: DataFrame, learned: DataFrame) -> DataFrame:
    """Adds ``learned_pos``: the first learned rule, taught at or before the row, found in its brand or name.

    ``rows`` has ``seq``, ``name`` and ``brand``; ``learned`` is the output of
    ``learn_rules``. Rows with no such rule get null.
    """
    lengths = keyword_lengths(learned)
    if not lengths:
        return rows.withColumn("learned_pos", F.lit(None).cast("int"))
    keywords = learned.select("keyword", "learn_pos", "learn_seq")
    scope = rows.select("seq", F.coalesce("brand", F.lit("")).alias("brand"),
                        F.coalesce("name", F.lit("")).alias("name"))
    # A rule applies from the row that taught it onwards: learn_seq <= seq.
    best = (
        _contained(scope, keywords.select("keyword").distinct(), lengths)
        .join(keywords, "keyword")
        .filter(F.col("learn_seq") <= F.col("seq"))
        .groupBy("seq").agg(F.min("learn_pos").alias("learned_pos"))
    )
    return rows.join(best, "seq", "left")
