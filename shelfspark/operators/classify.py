"""Ordered keyword rules: the first rule whose keyword a text contains wins.

Matching is literal and case-sensitive, and rule order decides, not the position
in the text or the keyword length. An empty keyword matches every non-empty text.

Every distinct text is cut into its substrings of the lengths that occur among the
keywords, and those are equi-joined to the keywords; the smallest matching rank wins
and is joined back. This holds for rule tables of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def substrings_of_lengths(text: Column, lengths: list[int]) -> Column:
    """Distinct substrings of ``text`` whose lengths are in ``lengths`` (0 gives '')."""
    length_array = F.array(*[F.lit(int(n)) for n in sorted(set(lengths))])
    fitting = F.filter(length_array, lambda n: n <= F.length(text))
    pieces = F.transform(
        fitting,
        lambda n: F.transform(
            F.sequence(F.lit(1), F.length(text) - n + 1),
            lambda i: F.substring(text, i, n),
        ),
    )
    return F.array_distinct(F.flatten(pieces))


def keyword_lengths(rules: DataFrame, keyword: str = "keyword") -> list[int]:
    """Distinct keyword lengths (bounded by the longest keyword, so small)."""
    return [r[0] for r in rules.select(F.length(keyword)).distinct().collect() if r[0] is not None]


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _joined(df: DataFrame, texts: list[Column], rules: DataFrame, payload: list[str],
            guard: Column, out: str) -> DataFrame:
    lengths = keyword_lengths(rules)
    best_rank = rules.groupBy("keyword").agg(F.min("rank").alias("rank"))
    result = df.withColumn("_guard", guard)
    rank_cols = []
    for i, t in enumerate(texts):
        name = f"_t{i}"
        result = result.withColumn(name, t)
        distinct_texts = result.filter("_guard").select(F.col(name).alias("_text")).filter(
            F.col("_text").isNotNull()).distinct()
        hits = (
            distinct_texts.select("_text", F.explode(substrings_of_lengths(F.col("_text"), lengths)).alias("keyword"))
            .join(best_rank, "keyword")
            .groupBy("_text").agg(F.min("rank").alias(f"_r{i}"))
        )
        result = result.join(hits, F.col(name) == F.col("_text"), "left").drop("_text", name)
        rank_cols.append(F.col(f"_r{i}"))
    rank = F.least(*rank_cols) if len(rank_cols) > 1 else rank_cols[0]
    result = result.withColumn("_rank", F.when(F.col("_guard"), rank)).drop(
        "_guard", *[f"_r{i}" for i in range(len(texts))])
    values = rules.select(F.col("rank").alias("_rank"),
                          F.struct(F.col("rank"), *[F.col(p).cast("string").alias(p) for p in payload]).alias(out))
    return result.join(values, "_rank", "left").drop("_rank")


def first_match(df: DataFrame, texts: list, rules: DataFrame, payload: list[str],
                out: str = "match", guard: Column | None = None) -> DataFrame:
    """Adds struct ``out`` (``rank`` and the ``payload`` columns) of the first matching rule.

    A rule matches when its ``keyword`` occurs in any of ``texts``. ``out`` is null
    when no rule matches or ``guard`` is false (by default: the first text is null
    or empty).
    """
    cols = [F.col(t) if isinstance(t, str) else t for t in texts]
    guard = _non_empty(cols[0]) if guard is None else guard
    return _joined(df, cols, rules.select("rank", "keyword", *payload), payload, guard, out)


def keyword_rules_of(keyword_rules: DataFrame, rule_set: str) -> DataFrame:
    """One rule set as (rank, keyword, value), ranked by priority, then keyword, then value."""
    w = Window.partitionBy("rule_set").orderBy("priority", "keyword", "value")
    return (
        keyword_rules.filter(F.col("rule_set") == rule_set)
        .withColumn("rank", F.row_number().over(w))
        .select("rank", "keyword", "value")
    )


def brand_rules_ranked(brand_rules: DataFrame) -> DataFrame:
    """Brand rules as (rank, keyword, brand, manufacturer), ranked by priority, keyword, brand."""
    w = Window.partitionBy(F.lit(1)).orderBy("priority", "keyword", "brand")
    return brand_rules.withColumn("rank", F.row_number().over(w)).select(
        "rank", "keyword", "brand", "manufacturer"
    )


def classify(df: DataFrame, text: str, rules: DataFrame, out: str) -> DataFrame:
    """Value of the first rule whose keyword ``text`` contains; '' for no match, empty or null text."""
    matched = first_match(df, [text], rules, ["value"], out="_m")
    return matched.withColumn(out, F.coalesce(F.col("_m.value"), F.lit(""))).drop("_m")


def resolve_brand(df: DataFrame, texts: list, rules: DataFrame, brand_out: str = "brand",
                  manufacturer_out: str = "manufacturer", guard: Column | None = None) -> DataFrame:
    """(brand, manufacturer) of the first brand rule found in any of ``texts``; ('', '') otherwise.

    The manufacturer is kept as the rule has it, null included.
    """
    matched = first_match(df, texts, rules, ["brand", "manufacturer"], out="_m", guard=guard)
    hit = F.col("_m").isNotNull()
    return (
        matched.withColumn(brand_out, F.when(hit, F.col("_m.brand")).otherwise(F.lit("")))
        .withColumn(manufacturer_out, F.when(hit, F.col("_m.manufacturer")).otherwise(F.lit("")))
        .drop("_m")
    )
