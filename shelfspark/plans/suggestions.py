"""Suggestions for what exact rules leave open: likely matches of catalog items, and categories by shelf."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions import text as T
from shelfspark.operators.classify import brand_rules_ranked, first_match, substrings_of_lengths
from shelfspark.plans.comparisons import item_key
from shelfspark.sources.tables import stored


def _described(keys: DataFrame, brand_rules: DataFrame) -> DataFrame:
    """Item keys with their brand ('' for none), their digits, and their distinct pairs of neighbouring characters."""
    rules = brand_rules_ranked(brand_rules).withColumn("keyword", item_key(F.col("keyword"))).filter("keyword <> ''")
    digits = F.regexp_replace(T.ascii_digits("item_key"), "[^0-9]", "")
    return first_match(keys, ["item_key"], rules, ["brand"], out="rule").select(
        "item_key", F.coalesce("rule.brand", F.lit("")).alias("brand"), digits.alias("digits"),
        substrings_of_lengths(F.col("item_key"), [2]).alias("pairs"))


def _rarest(described: DataFrame, tenths: int) -> DataFrame:
    """Every key once per pair among its rarest, of which two keys alike enough share at least one.

    Keys of which a share s of all pairs agree have s of either's own pairs in common. In an
    order that both follow, the first (1 - s) of a key's pairs plus one must then hold a
    common one. Ordered by rarity, frequent pairs bring hardly any keys together.
    """
    single = described.select("item_key", "brand", "digits", F.size("pairs").alias("n_pairs"), F.explode("pairs").alias("pair"))
    counts = single.groupBy("pair").agg(F.count("*").alias("n_keys"))
    place = F.row_number().over(Window.partitionBy("item_key").orderBy("n_keys", "pair"))
    needed = F.ceil(F.col("n_pairs") * tenths / F.lit(10))
    return single.join(counts, "pair").withColumn("place", place).filter(F.col("place") <= F.col("n_pairs") - needed + 1).select(
        "item_key", "brand", "digits", "pair")


def match_candidates(coverage: DataFrame, prices: DataFrame, brand_rules: DataFrame, tenths: int = 6) -> DataFrame:
    """The retail item most like each catalog item that no retailer sells: source, item_key, match_key, similarity, min_price.

    ``coverage`` comes from ``catalog_coverage``, ``prices`` from ``item_prices``. Two items can
    match only if the brand rules give them the same brand, or neither one, and if their keys hold
    the same digits in the same order, so that sizes agree. Similarity is the share of distinct
    pairs of neighbouring characters that both keys hold, at least ``tenths`` / 10. Among equals
    the first key in code point order is named.
    """
    unsold = coverage.filter("n_retailers = 0").select("source", "item_key")
    sold = prices.groupBy("item_key").agg(F.min("price").alias("min_price"))
    keys = unsold.select("item_key", F.lit(False).alias("sold")).distinct().unionByName(sold.select("item_key", F.lit(True).alias("sold")))
    described = stored(_described(keys.select("item_key"), brand_rules))
    rare = stored(_rarest(described, tenths).join(keys, "item_key"))
    left = rare.filter("not sold").drop("sold")
    right = rare.filter("sold").drop("sold").withColumnRenamed("item_key", "match_key")
    alike = left.join(right, ["brand", "digits", "pair"]).select("item_key", "match_key").distinct()
    pairs = described.select("item_key", "pairs")
    compared = alike.join(pairs, "item_key").join(pairs.toDF("match_key", "match_pairs"), "match_key")
    common = F.size(F.array_intersect("pairs", "match_pairs"))
    counted = compared.select("item_key", "match_key", common.alias("common"), (F.size("pairs") + F.size("match_pairs") - common).alias("every"))
    similar = counted.filter(F.col("common") * 10 >= F.col("every") * tenths)
    best = similar.groupBy("item_key").agg(F.min(F.struct((-F.col("common") / F.col("every")).alias("rank"), "match_key")).alias("best"))
    named = best.select("item_key", F.col("best.match_key").alias("match_key"), (-F.col("best.rank")).alias("similarity"))
    return unsold.join(named, "item_key").join(sold.withColumnRenamed("item_key", "match_key"), "match_key").select(
        "source", "item_key", "match_key", "similarity", "min_price")


def _first_most(votes: Column) -> Column:
    """The category with most votes; among equals the first by code point."""
    return F.array_min(F.transform(votes, lambda x: F.struct((-x.n).alias("rank"), x.category.alias("category"))))


def categories_by_shelf(listings: DataFrame, shelves: DataFrame) -> DataFrame:
    """A category for each listed item without one, by the items beside it: request_url, name, category, n_votes, n_all.

    ``listings`` are shop listing rows, ``shelves`` the items (shelf, item_url) of each of the
    shop's own categories; repeated rows count once, null items not at all. Every shelf that
    holds an item votes for each category as often as it has items of it. Without votes the
    category is null.
    """
    listed = stored(listings.filter("request_url is not null").select("request_url", F.col("product_name").alias("name"), "category"))
    items = stored(shelves.select("shelf", F.col("item_url").alias("request_url")).filter("request_url is not null").distinct())
    # One row per shelf: its votes, one for each category of the rules at most.
    votes = items.join(listed.filter("category <> ''"), "request_url").groupBy("shelf", "category").agg(
        F.count("*").alias("n")).groupBy("shelf").agg(F.collect_list(F.struct("category", "n")).alias("votes"))
    open_items = listed.filter("category = ''").select("request_url", "name")
    cast = open_items.join(items, "request_url").join(votes, "shelf").select("request_url", F.inline("votes")).groupBy(
        "request_url", "category").agg(F.sum("n").alias("n"))
    won = cast.groupBy("request_url").agg(F.collect_list(F.struct("category", "n")).alias("votes"), F.sum("n").alias("n_all"))
    best = won.select("request_url", "n_all", _first_most(F.col("votes")).alias("best"))
    return open_items.join(best, "request_url", "left").select(
        "request_url", "name", F.col("best.category").alias("category"),
        F.coalesce(-F.col("best.rank"), F.lit(0)).cast("long").alias("n_votes"), F.coalesce("n_all", F.lit(0)).cast("long").alias("n_all"))
