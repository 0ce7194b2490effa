"""Brand rules as they grew over time, and brands by the rules that were valid at a capture.

The paged retailer's pages teach new brand rules in the order in which they were
captured. Each learned rule is saved with the capture that taught it, so that later
loads go on from there and an old capture keeps the brands of its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.classify import brand_rules_ranked, classify, first_match, keyword_rules_of
from shelfspark.operators.learn import learn_rules
from shelfspark.plans import profiles as P
from shelfspark.sources.tables import kept_table

LEARNED_SCHEMA = "learn_pos int, keyword string, learned_at timestamp, capture_id long, item_pos int"


def _cards(store: DataFrame, source: str) -> DataFrame:
    return store.filter((F.col("kind") == "card") & (F.col("source") == source))


def read_learned(spark: SparkSession, path: str) -> DataFrame:
    return kept_table(spark, path, LEARNED_SCHEMA)


def first_seen_cards(captures: DataFrame, store: DataFrame) -> DataFrame:
    """Every distinct name and site brand of the paged retailer, and where it was first seen: name, brand, seq.

    Later rows with the same texts teach nothing that the first one did not.
    """
    first = captures.filter(F.col("source") == "paged_mart").groupBy("digest").agg(
        F.min(F.struct("captured_at", "capture_id")).alias("first"))
    shown = F.when(F.col("f3") == "null", F.lit("")).otherwise(F.coalesce("f3", F.lit("")))
    cards = _cards(store, "paged_mart").select("digest", F.col("f1").alias("name"), shown.alias("brand"), "item_pos")
    seq = F.struct("first.captured_at", "first.capture_id", "item_pos")
    return cards.join(first, "digest").groupBy("name", "brand").agg(F.min(seq).alias("seq"))


def learn_from(cards: DataFrame, keyword_rules: DataFrame, brand_rules: DataFrame, path: str) -> None:
    """Learns rules from ``cards`` (name, brand, seq) and appends them to the learned rules at ``path``.

    A card teaches its site brand if it has a category and no rule known by then occurs
    in its name or brand. Loads must come in capture order; then they teach the same
    rules as one load of everything.
    """
    texts = cards.filter((F.col("name") != "") & (F.col("brand") != ""))
    scope = classify(texts, "name", keyword_rules_of(keyword_rules, P.ITEM_TO_CATEGORY), "category").filter("category <> ''")
    saved = read_learned(cards.sparkSession, path)
    known = saved.count()
    # For this test only the keywords matter, not their order.
    rules = brand_rules_ranked(brand_rules).select("rank", "keyword").unionByName(
        saved.select(F.col("learn_pos").alias("rank"), "keyword"))
    open_cards = first_match(scope, ["name", "brand"], rules, [], out="rule").filter(F.col("rule").isNull())
    learned = learn_rules(open_cards.select("seq", "name", "brand"))
    learned.select((F.col("learn_pos") + known).alias("learn_pos"), "keyword", F.col("learn_seq.captured_at").alias("learned_at"),
                   "learn_seq.capture_id", "learn_seq.item_pos").write.mode("append").parquet(path)


def promo_brands(captures: DataFrame, store: DataFrame, keyword_rules: DataFrame, brand_rules: DataFrame,
                 learned: DataFrame) -> DataFrame:
    """Brands of every promotion card ever captured, by the rules of its time.

    Columns: capture_id, item_pos, captured_at, title, brand, manufacturer, learned_at (null
    unless a learned rule decided). Cards without a category are left out.

    Learned rules are numbered in the order in which they became valid. So of those that
    occur in a title, the first is valid whenever any is, and one rule per title is enough.
    """
    cards = _cards(store, "promo_mart").select("digest", "item_pos", F.col("f1").alias("title"))
    titles = classify(cards.select("title").distinct(), "title", keyword_rules_of(keyword_rules, P.ITEM_TO_CATEGORY), "category")
    titles = first_match(titles.filter("category <> ''"), ["title"], brand_rules_ranked(brand_rules), ["brand", "manufacturer"], out="rule")
    later = learned.select(F.col("learn_pos").alias("rank"), "keyword")
    titles = first_match(titles, ["title"], later, ["keyword"], out="taught", guard=F.col("rule").isNull())
    since = learned.select(F.col("learn_pos").alias("_pos"), "learned_at")
    titles = titles.join(since, F.col("taught.rank") == F.col("_pos"), "left").select("title", "rule", "taught", "learned_at")
    branded = captures.filter(F.col("source") == "promo_mart").join(cards, "digest").join(titles, "title")
    valid = F.col("learned_at") < F.col("captured_at")

    def decided(field: str):
        return (F.when(F.col("rule").isNotNull(), F.col("rule")[field]).when(valid, F.col("taught.keyword")).otherwise(F.lit(""))).alias(field)

    return branded.select("capture_id", "item_pos", "captured_at", "title", decided("brand"), decided("manufacturer"),
                          F.when(valid, F.col("learned_at")).alias("learned_at"))
