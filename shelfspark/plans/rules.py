"""Rule tables: loading them in order, exporting keywords, finding rules that never fire.

Rules are small, fixed dictionaries whose order carries meaning. They live as
tables ``(rule_set, priority, keyword, value)`` and ``(priority, keyword, brand,
manufacturer)``; a rule file in the JSON-object layout (rule set -> ordered
keyword -> value) can be loaded keeping file order, and learned rules can be
saved as a new version next to the seed rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.operators.classify import brand_rules_ranked, keyword_lengths, substrings_of_lengths
from shelfspark.plans import profiles as P

# Order of rule sets in the keyword export.
EXPORT_ORDER = [P.ITEM_TO_SUBCATEGORY, P.SUBCATEGORY_TO_CATEGORY, P.ITEM_TO_CATEGORY, P.BRAND_RULE_SET]


def ordered_rules(keyword_rules: DataFrame, brand_rules: DataFrame) -> DataFrame:
    """Every rule with its 1-based rank in its set: rule_set, rank, priority, keyword, value, manufacturer.

    Rank orders by priority, then keyword, then value, in binary order. Brand
    rules form the set ``product2brand2manufacturer`` with the brand as value.
    """
    words = keyword_rules.select("rule_set", "priority", "keyword", "value",
                                 F.lit(None).cast("string").alias("manufacturer"))
    brands = brand_rules.select(F.lit(P.BRAND_RULE_SET).alias("rule_set"), "priority", "keyword",
                                F.col("brand").alias("value"), "manufacturer")
    rank = F.row_number().over(Window.partitionBy("rule_set").orderBy("priority", "keyword", "value"))
    return words.unionByName(brands).select(
        "rule_set", rank.cast("int").alias("rank"), "priority", "keyword", "value", "manufacturer")


def export_keywords(ranked: DataFrame, order: list[str] | None = None) -> DataFrame:
    """All keywords in set order, then rank: pos, rule_set, keyword. Duplicates across sets stay."""
    order = order or EXPORT_ORDER
    set_pos = F.create_map(*[x for i, name in enumerate(order) for x in (F.lit(name), F.lit(i))])
    listed = ranked.withColumn("set_pos", set_pos[F.col("rule_set")]).filter(F.col("set_pos").isNotNull())
    sizes = listed.groupBy("set_pos").agg(F.max("rank").alias("size"))
    offsets = sizes.select(
        "set_pos",
        (F.sum("size").over(Window.orderBy("set_pos").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    )
    return listed.join(offsets, "set_pos").select(
        (F.coalesce(F.col("offset"), F.lit(0)) + F.col("rank")).cast("int").alias("pos"),
        "rule_set", "keyword",
    )


def shadowed_rules(ranked: DataFrame) -> DataFrame:
    """Rules an earlier rule of the same set always pre-empts: its keyword is inside theirs.

    An equal keyword shadows too, and an empty keyword shadows every later rule.
    Each rule's keyword is cut into substrings of the lengths keywords have and
    equi-joined to the set's keywords, so no pair of rules is ever enumerated.
    Columns: rule_set, rank, keyword, shadow_rank, shadow_keyword (the earliest).
    """
    lengths = keyword_lengths(ranked)
    pieces = ranked.select(
        "rule_set", "rank", "keyword",
        F.explode(substrings_of_lengths(F.col("keyword"), lengths)).alias("piece"),
    )
    earlier = ranked.select("rule_set", F.col("keyword").alias("piece"),
                            F.col("rank").alias("shadow_rank"), F.col("keyword").alias("shadow_keyword"))
    hits = pieces.join(earlier, ["rule_set", "piece"]).filter(F.col("shadow_rank") < F.col("rank"))
    return hits.groupBy("rule_set", "rank", "keyword").agg(
        F.min(F.struct("shadow_rank", "shadow_keyword")).alias("s")
    ).select("rule_set", "rank", "keyword", F.col("s.shadow_rank").alias("shadow_rank"),
             F.col("s.shadow_keyword").alias("shadow_keyword"))


def scan_rule_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Reads a JSON rule file (set -> keyword -> value, brand set -> keyword -> {brand: maker}) in file order.

    Returns (keyword_rules, brand_rules) shaped like the rule tables, with
    priority = 1-based position in the file. Keys keep file order because the
    object is read as a map and its keys are listed with ``json_object_keys``.
    """
    text = spark.read.text(path, wholetext=True)
    sets = text.select(F.posexplode(F.json_object_keys("value")).alias("set_pos", "rule_set"), "value")
    entries = sets.select(
        "rule_set",
        F.from_json("value", "map<string,string>")[F.col("rule_set")].alias("rules"),
    ).select("rule_set", "rules", F.posexplode(F.json_object_keys("rules")).alias("pos", "keyword"))
    valued = entries.select(
        "rule_set", (F.col("pos") + 1).cast("int").alias("priority"), "keyword",
        F.from_json("rules", "map<string,string>")[F.col("keyword")].alias("value"),
    )
    keyword_rules = valued.filter(F.col("rule_set") != P.BRAND_RULE_SET)
    brand_entries = valued.filter(F.col("rule_set") == P.BRAND_RULE_SET).select(
        "priority", "keyword", F.col("value").alias("inner"))
    brand_rules = brand_entries.select(
        "priority", "keyword",
        F.get(F.json_object_keys("inner"), 0).alias("brand"), "inner",
    ).select("priority", "keyword", "brand",
             F.from_json("inner", "map<string,string>")[F.col("brand")].alias("manufacturer"))
    return keyword_rules, brand_rules


def save_rules(brand_rules: DataFrame, learned: DataFrame, path: str) -> None:
    """Writes a new version of the brand rules: the present ones in rank order, then the learned ones.

    ``priority`` counts from 1 through both.
    """
    present = brand_rules_ranked(brand_rules).select(F.col("rank").alias("priority"), "keyword", "brand", "manufacturer")
    added = learned.select((F.lit(present.count()) + F.col("learn_pos")).cast("int").alias("priority"),
                           "keyword", "brand", "manufacturer")
    present.unionByName(added).write.mode("errorifexists").parquet(path)


# Reference SQL (DuckDB dialect) for the rule queries, over views named after the tables.

ORDERED_RULES_SQL = """
WITH r AS (
  SELECT rule_set, priority, keyword, value, CAST(NULL AS VARCHAR) AS manufacturer FROM keyword_rules
  UNION ALL
  SELECT 'product2brand2manufacturer', priority, keyword, brand, manufacturer FROM brand_rules
)
SELECT rule_set, CAST(row_number() OVER (PARTITION BY rule_set ORDER BY priority, keyword, value) AS INT) AS rank,
       priority, keyword, value, manufacturer
FROM r
"""

EXPORT_KEYWORDS_SQL = f"""
WITH ordered AS ({ORDERED_RULES_SQL}),
sets(rule_set, set_pos) AS (VALUES ('product2subcategory', 0), ('subcategory2category', 1),
                                   ('product2category', 2), ('product2brand2manufacturer', 3))
SELECT CAST(row_number() OVER (ORDER BY s.set_pos, o.rank) AS INT) AS pos, o.rule_set, o.keyword
FROM ordered o JOIN sets s USING (rule_set)
"""

SHADOWED_RULES_SQL = f"""
WITH ordered AS ({ORDERED_RULES_SQL})
SELECT b.rule_set, b.rank, b.keyword,
       min(a.rank) AS shadow_rank, arg_min(a.keyword, a.rank) AS shadow_keyword
FROM ordered b JOIN ordered a
  ON a.rule_set = b.rule_set AND a.rank < b.rank AND contains(b.keyword, a.keyword)
GROUP BY b.rule_set, b.rank, b.keyword
"""


def write_keyword_csv(keywords: DataFrame, path: str) -> None:
    """Writes the keyword export as one CSV file with the single header ``keyword`` (UTF-8 with BOM), in order."""
    from shelfspark.sources.sinks import sink_csv

    sink_csv(keywords.select("keyword", "pos"), path, headers=["keyword", "pos"], order_by=["pos"],
             single_file=True, columns=["keyword"])
