"""Comparisons across retailers, manufacturers and captures.

Items are matched by a key that ignores case, character width, spacing and brackets,
so the same item is found under the different spellings of the sites.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import text as T
from shelfspark.operators.classify import classify, substrings_of_lengths
from shelfspark.operators.extract import extract_html, extract_json_array
from shelfspark.plans import crawl, extracts
from shelfspark.plans import profiles as P
from shelfspark.plans.crawl import captures_of
from shelfspark.session import ship_code
from shelfspark.sources.captures import with_previous

RETAILERS = ("paged_mart", "promo_mart", "shop_mall")

# Terms of Han characters have 2 to 6 of them; other letters count as whole runs.
HAN_LENGTHS = [2, 3, 4, 5, 6]
HAN_RUN = r"\p{IsHan}{2,}"
LETTER_RUN = r"[\p{L}&&[^\p{IsHan}]]{2,}"


def item_key(text: Column) -> Column:
    """The text in Unicode NFKC, lower-cased, without white space and round brackets."""
    ship_code()

    @F.pandas_udf("string")
    def key(texts: pd.Series) -> pd.Series:
        def of(value: str) -> str:
            folded = unicodedata.normalize("NFKC", value).lower()
            return "".join(folded.replace("(", "").replace(")", "").split())
        return texts.map(of, na_action="ignore").astype(object)

    return key(text)


def retailer_cards(latest: DataFrame) -> DataFrame:
    """Every listing card of the three retailers: source, name as shown, price_text."""
    promo = extracts.promo_cards(captures_of(latest, "promo_mart")).withColumnRenamed("title", "name")
    paged = extracts.attribute_cards(latest)
    shop = crawl.shop_cards(latest)
    cards = [df.select(F.lit(source).alias("source"), "name", "price_text")
             for source, df in (("promo_mart", promo), ("paged_mart", paged), ("shop_mall", shop))]
    return cards[0].unionByName(cards[1]).unionByName(cards[2])


def item_prices(cards: DataFrame, by: tuple[str, ...] = ("source",)) -> DataFrame:
    """The least price for one unit of every item at every retailer: source, item_key, price.

    ``by`` names columns, ``source`` among them, within which prices are compared. Cards
    without a price or a name are left out. Repeated cards are reduced before their keys
    are computed.
    """
    amount, units = T.price_amount_and_units("price_text")
    name = F.when(F.col("source") == "shop_mall", F.replace("name", F.lit(P.SHOP_TITLE_TAG), F.lit(""))).otherwise(F.col("name"))
    priced = cards.select(*by, name.alias("name"), F.try_divide(amount.cast("double"), units).alias("price")).filter(
        F.col("price").isNotNull() & F.col("name").isNotNull())
    named = priced.groupBy(*by, "name").agg(F.min("price").alias("price"))
    keyed = named.select(*by, item_key(F.col("name")).alias("item_key"), "price").filter("item_key <> ''")
    return keyed.groupBy(*by, "item_key").agg(F.min("price").alias("price"))


def price_comparison(prices: DataFrame) -> DataFrame:
    """Items sold by two or more retailers: the price at each, and who is cheapest.

    Among equal prices the alphabetically first retailer is named.
    """
    price = {source: F.min(F.when(F.col("source") == source, F.col("price"))) for source in RETAILERS}
    items = prices.groupBy("item_key").agg(
        price["promo_mart"].alias("promo_price"), price["paged_mart"].alias("paged_price"),
        price["shop_mall"].alias("shop_price"), F.count("*").cast("int").alias("n_retailers"), F.min("price").alias("_least"))
    cheapest = (F.when(F.col("paged_price") == F.col("_least"), "paged_mart")
                .when(F.col("promo_price") == F.col("_least"), "promo_mart").otherwise("shop_mall"))
    return items.filter("n_retailers >= 2").withColumn("cheapest", cheapest).drop("_least")


def catalog_items(latest: DataFrame) -> DataFrame:
    """Every item of the manufacturers' catalogs: source (the maker), name, spec."""
    api = extracts.json_records(latest).select("name", F.col("capacity").alias("spec"))
    cells = extracts.capacity_cards(latest).select("name", "spec")
    titles = extract_json_array(captures_of(latest, "collection_maker"), "products", [("title", "name")], ["url"]).select(
        "name", F.lit(None).cast("string").alias("spec"))
    boxes = extract_html(captures_of(latest, "tile_maker", contains="/brand/"), P.ITEM_BOXES, ["url"]).select(
        F.substring_index("url", "/brand/", 1).alias("base"), F.col("item_id").alias("request_key"), "name")
    details = extracts.embedded_specs(latest).select(F.substring_index("url", "/api/", 1).alias("base"), "request_key", "spec")
    tiles = boxes.join(details, ["base", "request_key"], "left").select("name", "spec")
    makers = {"api_maker": api, "keyword_maker": cells, "collection_maker": titles, "tile_maker": tiles}
    parts = [items.select(F.lit(source).alias("source"), "name", "spec") for source, items in makers.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def catalog_coverage(items: DataFrame, prices: DataFrame) -> DataFrame:
    """How many retailers sell each catalog item, and the least price (null if none does)."""
    full_name = F.concat("name", F.coalesce("spec", F.lit("")))
    named = items.filter(F.col("name").isNotNull()).select("source", full_name.alias("name")).distinct()
    keyed = named.select("source", item_key(F.col("name")).alias("item_key")).filter("item_key <> ''").distinct()
    sold = prices.groupBy("item_key").agg(F.count("*").cast("int").alias("n_retailers"), F.min("price").alias("min_price"))
    return keyed.join(sold, "item_key", "left").select(
        "source", "item_key", F.coalesce("n_retailers", F.lit(0)).alias("n_retailers"), "min_price")


def promo_changes(usable: DataFrame) -> DataFrame:
    """What each capture of a promotion page added, removed or repriced since the one before.

    ``usable`` are the promotion retailer's usable captures, copies included. Titles
    compare exactly, each with its least amount in the capture.
    """
    amount, _ = T.price_amount_and_units("price_text")
    cards = extracts.promo_cards(usable, ["capture_id"]).filter(F.col("title").isNotNull()).select(
        F.col("capture_id").alias("side_id"), "title", amount.alias("amount"))
    steps = with_previous(usable.select("url", "capture_id", "captured_at").dropDuplicates(["capture_id"]),
                          ["url"], ["capture_id"]).filter(F.col("previous").isNotNull())
    # Each capture's cards count as the newer side of one step and the older side of the next.
    sides = F.array(F.struct(F.col("capture_id").alias("side_id"), F.lit(True).alias("newer")),
                    F.struct(F.col("previous.capture_id").alias("side_id"), F.lit(False).alias("newer")))
    both = steps.select("url", "capture_id", F.inline(sides)).join(cards, "side_id")
    titles = both.groupBy("url", "capture_id", "title").agg(
        F.max(F.col("newer")).alias("in_new"), F.min(F.col("newer")).alias("only_new"),
        F.min(F.when(~F.col("newer"), F.col("amount"))).alias("old_amount"),
        F.min(F.when(F.col("newer"), F.col("amount"))).alias("new_amount"))
    change = (F.when(F.col("only_new"), "added").when(~F.col("in_new"), "removed")
              .when(~F.col("old_amount").eqNullSafe(F.col("new_amount")), "repriced"))
    return titles.select("url", "capture_id", "title", change.alias("change"), "old_amount", "new_amount").filter(
        F.col("change").isNotNull())


def uncovered_terms(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Terms that two or more item names without a category share, as candidates for keywords.

    A term is 2 to 6 Han characters in a row, or a whole run of two or more other
    letters. A Han term is left out if a longer one occurs in as many names and contains
    it; one character more is enough to look at, as any longer term implies that one.
    """
    shop_name = T.clean_title(F.col("name"), P.SHOP_TITLE_TAG)
    name = F.when(F.col("source") == "shop_mall", shop_name).otherwise(F.col("name"))
    names = cards.select(name.alias("name")).filter("name <> ''").distinct()
    open_names = classify(names, "name", rules, "category").filter("category = ''")
    han = F.flatten(F.transform(F.regexp_extract_all("name", F.lit(HAN_RUN), F.lit(0)),
                                lambda run: substrings_of_lengths(run, HAN_LENGTHS)))
    runs = F.regexp_extract_all("name", F.lit(LETTER_RUN), F.lit(0))
    terms = open_names.select(F.explode(F.array_distinct(F.concat(han, runs))).alias("term")).groupBy("term").agg(
        F.count("*").alias("n_names")).filter("n_names >= 2")
    longer = terms.filter(F.col("term").rlike(r"^\p{IsHan}{3,}$"))
    size = F.length("term") - 1
    inner = F.array(F.substring("term", F.lit(1), size), F.substring("term", F.lit(2), size))
    contained = longer.select(F.explode(inner).alias("term"), "n_names").distinct()
    return terms.join(contained, ["term", "n_names"], "left_anti").select("term", "n_names")
