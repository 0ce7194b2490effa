"""Retailer listing jobs: cards to classified, branded item rows.

The three retailers differ on purpose, as their jobs always have:

* promotion retailer: classify by title, brand only categorized rows, split the
  spec off the title, parse the price; every row is kept.
* paged retailer: follow the pager, classify, resolve brands from the rules or the
  site's brand, learn new brand rules in arrival order, keep rows with both a
  category and a brand.
* shop: follow next links, keep the first card per item URL, take the size
  from the name, classify and brand every row.

Arrival order (``seq``) is seed id, then page number, then card position. As seed ids
may alternate between markets, ``seed_order`` can name seed columns that come first:
``("base_url", "seed_pos")`` finishes one market before the next.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import text as T
from shelfspark.operators.classify import (
    brand_rules_ranked,
    classify,
    first_match,
    keyword_rules_of,
    resolve_brand,
)
from shelfspark.operators.learn import apply_learned, learn_rules
from shelfspark.plans import extracts
from shelfspark.plans import profiles as P
from shelfspark.plans.crawl import captures_of
from shelfspark.sources.tables import stored

def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def promo_listings(latest: DataFrame, requests: DataFrame, keyword_rules: DataFrame,
                   brand_rules: DataFrame) -> DataFrame:
    """Promotion retailer rows, one per card of each seed's page, none dropped.

    Uncategorized rows keep a null brand and manufacturer; categorized rows with
    no brand rule get ''. Keywords inside the parenthesised spec count, because
    the title is classified before it is split.
    """
    seeds = requests.filter(F.col("source") == "promo_mart").select(
        "seed_id", F.col("start_url").alias("url"))
    pages = captures_of(latest, "promo_mart").filter(F.col("request_key") == "").join(
        seeds.select("url").distinct(), "url", "left_semi")
    cards = extracts.promo_cards(pages).join(seeds, "url")
    classified = classify(cards, "title", keyword_rules_of(keyword_rules, P.ITEM_TO_CATEGORY), "category")
    categorized = F.col("category") != ""
    branded = resolve_brand(classified, ["title"], brand_rules_ranked(brand_rules),
                            brand_out="_brand", manufacturer_out="_manufacturer",
                            guard=categorized & _non_empty(F.col("title")))
    name, spec = T.split_name_spec(F.col("title"))
    return branded.select(
        "category",
        F.when(categorized, F.col("_manufacturer")).alias("manufacturer"),
        F.when(categorized, F.col("_brand")).alias("brand"),
        name.alias("product_name"),
        spec.alias("spec"),
        T.first_int(F.col("price_text")).alias("price"),
        "price_text",
        "promo",
        F.col("url").alias("request_url"),
        "seed_id",
        F.lit(1).alias("page_no"),
        "item_pos",
    )


def paged_cards(tiles: DataFrame, chains: DataFrame, requests: DataFrame,
                keyword_rules: DataFrame, seed_order: tuple[str, ...] = ()) -> DataFrame:
    """Every card of every page the paged seeds reach, classified, with its arrival ``seq``.

    ``tiles`` are the parsed item tiles (url, item_pos, name, price_text,
    site_brand, variant) of the listing pages.
    """
    seeds = requests.filter(F.col("source") == "paged_mart").select("seed_id", F.struct(*seed_order, "seed_id").alias("_seed"))
    paged_chains = chains.join(seeds, "seed_id")
    cards = tiles.join(paged_chains, "url")
    classified = classify(cards, "name", keyword_rules_of(keyword_rules, P.ITEM_TO_CATEGORY), "category")
    site_brand = F.when(F.col("site_brand") == "null", F.lit("")).otherwise(F.col("site_brand"))
    # Narrow rows read by every learning round: keep them rather than re-derive them.
    return classified.select(
        "*",
        site_brand.alias("shown_brand"),
        F.struct("_seed", "page_no", "item_pos").alias("seq"),
    ).drop("_seed").persist(StorageLevel.MEMORY_AND_DISK)


def _paged_resolution(rows: DataFrame, brand_rules: DataFrame):
    """Resolves brands of the categorized rows and learns the new rules."""
    rules = brand_rules_ranked(brand_rules)
    scope = rows.filter(F.col("category") != "").select(
        "seq", F.col("name"), F.coalesce(F.col("shown_brand"), F.lit("")).alias("brand"))
    seeded = first_match(scope, [F.col("name"), F.col("brand")], rules, ["brand", "manufacturer"],
                         out="seed_rule", guard=_non_empty(F.col("name")))
    candidates = seeded.filter(
        F.col("seed_rule").isNull() & _non_empty(F.col("name")) & _non_empty(F.col("brand"))
    ).select("seq", "name", "brand")
    learned = learn_rules(candidates)
    resolved = apply_learned(seeded.filter(F.col("seed_rule").isNull()).select("seq", "name", "brand"), learned)
    learned_names = learned.select(F.col("learn_pos").alias("learned_pos"), F.col("keyword").alias("learned_brand"))
    by_learning = resolved.join(learned_names, "learned_pos", "left").select("seq", "learned_brand")
    outcome = seeded.join(by_learning, "seq", "left").select(
        "seq",
        F.when(~_non_empty(F.col("name")), F.lit(""))
        .when(F.col("seed_rule").isNotNull(), F.col("seed_rule.brand"))
        .otherwise(F.coalesce(F.col("learned_brand"), F.lit(""))).alias("_brand"),
        F.when(~_non_empty(F.col("name")), F.lit(""))
        .when(F.col("seed_rule").isNotNull(), F.col("seed_rule.manufacturer"))
        .otherwise(F.coalesce(F.col("learned_brand"), F.lit(""))).alias("_manufacturer"),
    )
    return outcome, learned


def paged_listings(tiles: DataFrame, chains: DataFrame, requests: DataFrame,
                   keyword_rules: DataFrame, brand_rules: DataFrame, keep_all: bool = False,
                   seed_order: tuple[str, ...] = ()):
    """Paged retailer rows with brands resolved and learned; returns (rows, learned rules).

    Rows keep only those with a category and a brand, unless ``keep_all``. The
    learned rules are (learn_pos, keyword, brand, manufacturer, first_url,
    first_item_pos): the brand is its own keyword, brand and manufacturer, and the
    url and position are those of the row that taught it.
    """
    rows = paged_cards(tiles, chains, requests, keyword_rules, seed_order)
    outcome, learned = _paged_resolution(rows, brand_rules)
    categorized = F.col("category") != ""
    merged = rows.join(outcome, "seq", "left").select(
        "category",
        F.when(categorized, F.col("_manufacturer")).alias("manufacturer"),
        F.when(categorized, F.col("_brand")).otherwise(F.col("shown_brand")).alias("brand"),
        F.col("name").alias("product_name"),
        F.col("variant").alias("spec"),
        T.first_int(F.col("price_text")).alias("price"),
        "price_text",
        F.lit(None).cast("string").alias("promo"),
        F.col("url").alias("request_url"),
        "seed_id", "page_no", "item_pos",
    )
    if not keep_all:
        merged = merged.filter(categorized & (F.col("brand") != ""))
    origin = rows.select(F.col("seq").alias("learn_seq"), F.col("url").alias("first_url"),
                         F.col("item_pos").alias("first_item_pos"))
    rules = learned.join(origin, "learn_seq").select(
        F.col("learn_pos").cast("int").alias("learn_pos"),
        "keyword",
        F.col("keyword").alias("brand"),
        F.col("keyword").alias("manufacturer"),
        "first_url",
        F.col("first_item_pos").cast("int").alias("first_item_pos"),
    )
    return merged, rules


def dedup_keep_first(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first row per key in ``order``; a map-side partial min keeps hot keys cheap."""
    others = [c for c in df.columns if c != key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(key).agg(first).select(key, *[F.col("_first." + c).alias(c) for c in order + others])


def exclude_seen(df: DataFrame, seen: DataFrame, key: str = "request_url") -> DataFrame:
    """Drops rows whose key is already stored."""
    return df.join(seen.select(key).distinct(), key, "left_anti")


def shop_listings(shop_cards: DataFrame, chains: DataFrame, requests: DataFrame,
                  keyword_rules: DataFrame, brand_rules: DataFrame,
                  seen: DataFrame | None = None) -> DataFrame:
    """Shop rows: the first card per item URL, size from the name, every row classified and branded.

    ``shop_cards`` are the parsed cards (url, item_pos, item_url, raw_name,
    price_text, prefix) of the listing pages.
    """
    shop_chains = chains.join(requests.filter(F.col("source") == "shop_mall").select("seed_id"), "seed_id")
    cards = shop_cards.join(shop_chains, "url").select(
        "item_url", "seed_id", "page_no", "item_pos",
        T.clean_title(F.col("raw_name"), P.SHOP_TITLE_TAG).alias("name"),
        "price_text", "prefix",
    )
    if seen is not None:
        cards = exclude_seen(cards.withColumnRenamed("item_url", "request_url"), seen).withColumnRenamed(
            "request_url", "item_url")
    # Matching reads its rows twice, once for their distinct texts: keep them rather than re-derive them.
    first = stored(dedup_keep_first(cards, "item_url", ["seed_id", "page_no", "item_pos"]))
    classified = stored(classify(first, "name", keyword_rules_of(keyword_rules, P.ITEM_TO_CATEGORY), "category"))
    branded = resolve_brand(classified, ["name"], brand_rules_ranked(brand_rules))
    return branded.select(
        "category", "manufacturer", "brand",
        F.col("name").alias("product_name"),
        T.unit_spec(F.col("name")).alias("spec"),
        T.first_int(F.col("price_text")).alias("price"),
        "price_text",
        F.col("prefix").alias("promo"),
        F.col("item_url").alias("request_url"),
        "seed_id", "page_no", "item_pos",
    )


def to_load_rows(listings: DataFrame, retailer: str, price_col: str = "price_text",
                 new: int | None = 0, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 13-column load shape: job tags, then the listing fields, NEW and STATUS, then ``extra`` columns."""
    price = F.col(price_col)
    return listings.select(
        F.lit(f"{retailer}.py").alias("CRAWLER_NAME"),
        F.col("request_url").alias("REQUEST_URL"),
        F.lit(P.LOAD_SOURCE_TAG).alias("SOURCE"),
        F.lit(f"WebCrawler_{retailer}").alias("RETAILER"),
        F.col("product_name").alias("PRODUCT_NAME"),
        F.col("category").alias("CATEGORY"),
        F.col("manufacturer").alias("MANUFACTURER"),
        F.col("brand").alias("BRAND"),
        F.col("spec").alias("SPEC"),
        price.alias("PRICE"),
        F.col("promo").alias("PROMO"),
        F.lit(new).cast("int").alias("NEW"),
        F.lit("").alias("STATUS"),
        *extra,
    )


# Column order and upper-case headers of the listing CSV export.
LISTING_CSV_COLUMNS = ["category", "manufacturer", "brand", "product_name", "spec", "price", "promo", "request_url"]


def write_listings_csv(listings: DataFrame, path: str, price_col: str = "price_text",
                       single_file: bool = False) -> None:
    """Writes listing rows as the retailer CSV: upper-case headers, arrival order, UTF-8 with BOM.

    The promotion job writes the parsed integer ``price``; the other two write
    the price text as shown.
    """
    from shelfspark.sources.sinks import sink_csv

    cols = [price_col if c == "price" else c for c in LISTING_CSV_COLUMNS]
    shaped = listings.select(*cols, "seed_id", "page_no", "item_pos")
    sink_csv(shaped, path, headers=[c.upper() for c in LISTING_CSV_COLUMNS] + ["SEED_ID", "PAGE_NO", "ITEM_POS"],
             order_by=["seed_id", "page_no", "item_pos"], single_file=single_file,
             columns=[c.upper() for c in LISTING_CSV_COLUMNS])
