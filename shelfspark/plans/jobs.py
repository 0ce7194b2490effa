"""Job entry points: each takes a session and the folder of input tables and returns a DataFrame.

These are the functions a scheduler or a notebook calls. Each reads only the
tables it needs, with declared schemas, and leaves the plan lazy.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import text
from shelfspark.operators.classify import keyword_rules_of
from shelfspark.plans import card_store, catalogs, comparisons, crawl, extracts, listings, loads, offers, price_periods as periods, profiles, reports, rule_history, rules, suggestions
from shelfspark.plans.context import Inputs
from shelfspark.session import kept_folder
from shelfspark.sources import captures as C
from shelfspark.sources.tables import stored, table_path
from shelfspark.streaming import captures as streams


def capture_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Captures no extractor may read, one per capture_id, with the first failing check.

    Writes the clean and the quarantine table to a new folder of this run first.
    """
    _, failing = C.write_checked_captures(Inputs(spark, root).checked, streams.run_folder(spark, "checked_captures"))
    return C.quarantine(failing)


def latest_captures(spark: SparkSession, root: str) -> DataFrame:
    """The current usable response per (url, request_key)."""
    return Inputs(spark, root).latest


def late_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures that reached the table more than a day after they were fetched."""
    return C.late_captures(Inputs(spark, root).captures)


def changed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Recaptures whose body changed since the previous usable capture of the request."""
    return C.changed_pages(Inputs(spark, root).usable)


def flatten_category_tree(spark: SparkSession, root: str) -> DataFrame:
    """The shop's category trees as path -> key rows in pre-order."""
    return Inputs(spark, root).tree


def seed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Start URL of every crawlable seed."""
    return Inputs(spark, root).requests


def missing_seed_codes(spark: SparkSession, root: str) -> DataFrame:
    """Seeds that cannot be crawled, with the reason."""
    inputs = Inputs(spark, root)
    return crawl.missing_seed_codes(inputs.seeds, inputs.tree_captures, inputs.tree)


def uncaptured_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Start URLs never captured successfully, with their failed capture count."""
    inputs = Inputs(spark, root)
    urls = inputs.requests.select(F.col("start_url").alias("url"))
    checked = C.capture_checks(inputs.captures_of_urls(urls))
    latest = C.latest_captures(C.usable_captures(checked))
    return crawl.uncaptured_seeds(inputs.requests, latest, C.quarantine(checked))


def extract_next_link(spark: SparkSession, root: str) -> DataFrame:
    """Next-page URL of every listing page."""
    links, _, _ = Inputs(spark, root).chain_parts
    return links


def resolve_page_chain(spark: SparkSession, root: str) -> DataFrame:
    """Pages reached from each listing seed, numbered in crawl order."""
    return Inputs(spark, root).chains


def renewed_page_chains(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """The pages reached from each listing seed, brought up to date with the last days' captures.

    ``renewed`` marks the chains that those captures touched; only they are resolved again.
    """
    now = Inputs(spark, root)
    newest = now.captures.agg(F.max("captured_at")).first()[0]
    before = Inputs(spark, root, until=newest and newest - timedelta(days=days))
    return crawl.renew_page_chains(now.requests, now.chain_parts[1], before.chain_parts[1], before.chains)


def broken_page_chains(spark: SparkSession, root: str) -> DataFrame:
    """How each listing seed's page chain ended."""
    inputs = Inputs(spark, root)
    _, visitable, stops = inputs.chain_parts
    return crawl.broken_page_chains(inputs.requests, inputs.chains, visitable, stops)


def empty_result_pages(spark: SparkSession, root: str) -> DataFrame:
    """Shop listing pages showing the no-results text."""
    return crawl.empty_result_pages(Inputs(spark, root).latest_where(F.col("url").contains("/category/")))


# Extraction per page type.

def html_records(spark: SparkSession, root: str) -> DataFrame:
    """Every hyperlink of the raw web pages table with its position and text."""
    return extracts.html_records(Inputs(spark, root).table("pages"))


def json_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per item object of the API maker's item lists."""
    return extracts.json_records(Inputs(spark, root).latest_where(F.col("url").endswith("/products")))


def extract_attribute_cards(spark: SparkSession, root: str) -> DataFrame:
    """Paged retailer tiles read from their link attributes."""
    return extracts.attribute_cards(Inputs(spark, root).latest_of("paged_mart"))


def extract_promo_cards(spark: SparkSession, root: str) -> DataFrame:
    """Promotion cards of every current promotion page."""
    return extracts.promo_cards(Inputs(spark, root).latest_of("promo_mart"))


def extract_shop_cards(spark: SparkSession, root: str) -> DataFrame:
    """Shop listing cards: item URL, name, price text and promotion prefix."""
    return crawl.shop_cards(Inputs(spark, root).latest_where(F.col("url").contains("/category/")))


def parse_price_text(spark: SparkSession, root: str) -> DataFrame:
    """Amount and number of units of every price text that the retailers show."""
    texts = _retailer_cards(spark, root).select("price_text").filter(F.col("price_text").isNotNull()).distinct()
    amount, units = text.price_amount_and_units("price_text")
    return texts.select("price_text", amount.alias("amount"), units.alias("units"))


def extract_brand_links(spark: SparkSession, root: str) -> DataFrame:
    """Brand names and links of the keyword maker's brand index."""
    return extracts.brand_links(Inputs(spark, root).latest_where(F.col("url").endswith("/brands")))


def extract_capacity_cards(spark: SparkSession, root: str) -> DataFrame:
    """Item names and capacities of the keyword maker's brand pages."""
    return extracts.capacity_cards(Inputs(spark, root).latest_where(F.col("url").contains("/brand/")))


def extract_category_tabs(spark: SparkSession, root: str) -> DataFrame:
    """Category code to label from the tile maker's tabs."""
    return extracts.category_tabs(Inputs(spark, root).latest_where(F.col("url").endswith("/brands")))


def extract_brand_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Brands and their tab categories from the tile maker's brand grid."""
    latest = Inputs(spark, root).latest_where(F.col("url").endswith("/brands"))
    return extracts.brand_tiles(latest, extracts.category_tabs(latest))


def extract_item_refs(spark: SparkSession, root: str) -> DataFrame:
    """Item ids and names on the tile maker's brand pages."""
    return extracts.item_refs(Inputs(spark, root).latest_where(F.col("url").contains("/brand/")))


def extract_embedded_html(spark: SparkSession, root: str) -> DataFrame:
    """Item specs from the HTML held in the tile maker's JSON detail responses."""
    return extracts.embedded_specs(Inputs(spark, root).latest_where(F.col("url").endswith("/api/product")))


def extract_spec_table(spark: SparkSession, root: str) -> DataFrame:
    """Content quantity from the shop's item detail tables."""
    return extracts.spec_table(Inputs(spark, root).latest_where(F.col("url").contains("/product/")))


def flyer_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Viewer URL, file name, file id and download URL of every flyer page."""
    inputs = Inputs(spark, root)
    return extracts.flyer_manifest(inputs.latest_where(F.col("url").contains("/dm/")), inputs.latest_of_urls)


# Retailer listings.

def _listing_inputs(spark, root):
    inputs = Inputs(spark, root)
    return inputs, inputs.listing_parsed, inputs.requests, inputs.keyword_rules, inputs.brand_rules


def promo_listings_csv(spark: SparkSession, root: str) -> DataFrame:
    """Promotion retailer listing rows as the CSV export writes them (every row)."""
    inputs = Inputs(spark, root)
    return listings.promo_listings(inputs.start_pages("promo_mart"), inputs.requests, inputs.keyword_rules, inputs.brand_rules)


def paged_listings_csv(spark: SparkSession, root: str) -> DataFrame:
    """Paged retailer listing rows with a category and a brand, brands learned in arrival order."""
    inputs, parsed, requests, words, brands = _listing_inputs(spark, root)
    rows, _ = listings.paged_listings(crawl.paged_cards_of(parsed), inputs.chains, requests, words, brands)
    return rows


def learn_brand_rules(spark: SparkSession, root: str) -> DataFrame:
    """Brand rules the paged retailer job learns, in learning order."""
    inputs, parsed, requests, words, brands = _listing_inputs(spark, root)
    _, rules = listings.paged_listings(crawl.paged_cards_of(parsed), inputs.chains, requests, words, brands)
    return rules


def shop_listings_csv(spark: SparkSession, root: str) -> DataFrame:
    """Shop listing rows: first card per item URL, every row classified and branded."""
    inputs, parsed, requests, words, brands = _listing_inputs(spark, root)
    return listings.shop_listings(crawl.shop_cards_of(parsed), inputs.chains, requests, words, brands)


def shop_listings_unseen(spark: SparkSession, root: str) -> DataFrame:
    """Shop listing rows whose item URL the item table does not hold yet."""
    inputs, parsed, requests, words, brands = _listing_inputs(spark, root)
    seen = inputs.table("loaded_products")
    return listings.shop_listings(crawl.shop_cards_of(parsed), inputs.chains, requests, words, brands, seen=seen)


def promo_load_rows(spark: SparkSession, root: str) -> DataFrame:
    """Promotion retailer rows in the 13-column load shape; uncategorized rows are left out."""
    rows = promo_listings_csv(spark, root).filter(F.col("category") != "")
    return listings.to_load_rows(rows, profiles.PROMO_RETAILER, price_col="price")


def paged_load_rows(spark: SparkSession, root: str) -> DataFrame:
    """Paged retailer rows in the 13-column load shape."""
    return listings.to_load_rows(paged_listings_csv(spark, root), profiles.PAGED_RETAILER)


def shop_load_rows(spark: SparkSession, root: str) -> DataFrame:
    """Shop rows with a category and a brand in the 13-column load shape."""
    rows = shop_listings_csv(spark, root).filter((F.col("category") != "") & (F.col("brand") != ""))
    load = listings.to_load_rows(rows, profiles.SHOP_RETAILER, new=None).withColumnRenamed("PRODUCT_NAME", "name")
    return load.toDF(*(name.lower() for name in load.columns))


def repeatable_load(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows of all three retailers after this load, which adds only rows not stored yet.

    ``create_date`` is the time of the page capture that a row was read from. The table
    lies in a folder of its own for each folder of input tables.
    """
    inputs, parsed, requests, words, brands = _listing_inputs(spark, root)
    pages = parsed.filter("kind = 'page'").select("url", F.col("captured_at").alias("create_date"))
    visited = inputs.chains.join(pages, "url").select("seed_id", "page_no", "create_date")
    starts = inputs.start_pages("promo_mart")
    promo = listings.promo_listings(starts, requests, words, brands).filter(F.col("category") != "").join(
        starts.filter("request_key = ''").select(F.col("url").alias("request_url"), F.col("captured_at").alias("create_date")), "request_url")
    paged, _ = listings.paged_listings(crawl.paged_cards_of(parsed), inputs.chains, requests, words, brands)
    shop = listings.shop_listings(crawl.shop_cards_of(parsed), inputs.chains, requests, words, brands).filter(
        (F.col("category") != "") & (F.col("brand") != ""))
    extra = ("create_date",)
    rows = listings.to_load_rows(promo.withColumn("price", F.col("price").cast("string")), profiles.PROMO_RETAILER, "price", extra=extra)
    rows = rows.unionByName(listings.to_load_rows(paged.join(visited, ["seed_id", "page_no"]), profiles.PAGED_RETAILER, extra=extra))
    rows = rows.unionByName(listings.to_load_rows(shop.join(visited, ["seed_id", "page_no"]), profiles.SHOP_RETAILER, new=None, extra=extra))
    rows = rows.withColumnRenamed("PRODUCT_NAME", "name")
    return loads.append_missing(rows.toDF(*map(str.lower, rows.columns)),
                                kept_folder(spark, f"loaded_items/{hashlib.sha256(root.encode()).hexdigest()[:16]}"))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and branded rows per retailer and category across the three retailer jobs."""
    inputs, parsed, requests, words, brands = _listing_inputs(spark, root)
    paged, _ = listings.paged_listings(crawl.paged_cards_of(parsed), inputs.chains, requests, words, brands)
    return reports.category_counts({
        "promo_mart": listings.promo_listings(inputs.start_pages("promo_mart"), requests, words, brands),
        "paged_mart": paged,
        "shop_mall": listings.shop_listings(crawl.shop_cards_of(parsed), inputs.chains, requests, words, brands),
    })


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile shop price per category."""
    return reports.approx_price_quantiles(shop_listings_csv(spark, root))


def weekly_deal_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Appearance window and price range of each title on the weekly deals page."""
    usable = Inputs(spark, root).usable_where(F.col("url") == profiles.WEEKLY_DEALS_URL)
    return reports.price_history(usable, profiles.WEEKLY_DEALS_URL)


# Comparisons across retailers, manufacturers and captures.

def _retailer_cards(spark, root):
    return comparisons.retailer_cards(Inputs(spark, root).latest_of(*comparisons.RETAILERS))


def price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The price of every item that two or more retailers sell, and the cheapest of them."""
    return comparisons.price_comparison(comparisons.item_prices(_retailer_cards(spark, root)))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many retailers sell each manufacturer's catalog items, and the least price."""
    makers = Inputs(spark, root).latest_of("api_maker", "keyword_maker", "collection_maker", "tile_maker")
    return comparisons.catalog_coverage(
        comparisons.catalog_items(makers), comparisons.item_prices(_retailer_cards(spark, root)))


def catalog_match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The retail item most like each manufacturer's item that no retailer seems to sell."""
    inputs = Inputs(spark, root)
    makers = inputs.latest_of("api_maker", "keyword_maker", "collection_maker", "tile_maker")
    prices = stored(comparisons.item_prices(_retailer_cards(spark, root)))
    coverage = comparisons.catalog_coverage(comparisons.catalog_items(makers), prices)
    return suggestions.match_candidates(stored(coverage), prices, inputs.brand_rules)


def best_pack_size(spark: SparkSession, root: str) -> DataFrame:
    """The pack size and retailer that cost least per litre or kilogram, for every item sold in several sizes."""
    return offers.best_pack_sizes(_retailer_cards(spark, root))


def promo_effective_prices(spark: SparkSession, root: str) -> DataFrame:
    """What one unit of each promoted item costs once its best promotion is used."""
    return offers.effective_prices(extract_promo_cards(spark, root))


def category_by_shelf(spark: SparkSession, root: str) -> DataFrame:
    """A category for every shop item that no keyword covers, from the items beside it in the shop's own categories."""
    inputs, parsed, requests, words, brands = _listing_inputs(spark, root)
    cards = crawl.shop_cards_of(parsed)
    pages = inputs.chains.join(requests.filter("source = 'shop_mall'").select("seed_id", F.col("start_url").alias("shelf")), "seed_id")
    shelves = cards.filter("item_url is not null").join(pages, "url").select("shelf", "item_url")
    return suggestions.categories_by_shelf(
        listings.shop_listings(cards, inputs.chains, requests, words, brands), shelves)


def _card_history(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """The retailers' page captures, and the cards of all their bodies.

    The store of parsed pages is new for this run; a scheduled job keeps its own and adds to it.
    """
    path = streams.run_folder(inputs.spark, "card_store")
    card_store.add_pages(inputs.log, path)
    return card_store.page_captures(inputs.log), card_store.read_store(inputs.spark, path)


def price_periods(spark: SparkSession, root: str) -> DataFrame:
    """What every item cost in every market, from when until when, over the whole capture log."""
    inputs = Inputs(spark, root)
    return periods.price_periods(*_card_history(inputs), inputs.seeds)


def promo_brands_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every promotion card ever captured, branded by the rules that were valid at that time.

    The learned rules are saved, each with the time of the capture that taught it, in a new
    folder of this run; a scheduled job keeps its own and adds to it.
    """
    inputs = Inputs(spark, root)
    captures, store = _card_history(inputs)
    path = streams.run_folder(spark, "learned_brand_rules")
    rule_history.learn_from(rule_history.first_seen_cards(captures, store), inputs.keyword_rules, inputs.brand_rules, path)
    return rule_history.promo_brands(
        captures, store, inputs.keyword_rules, inputs.brand_rules, rule_history.read_learned(spark, path))


def promo_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What each new capture of a promotion page added, removed or repriced."""
    return comparisons.promo_changes(Inputs(spark, root).usable_where(F.col("source") == "promo_mart"))


def uncovered_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms common in item names that no category rule covers."""
    rules = keyword_rules_of(Inputs(spark, root).keyword_rules, profiles.ITEM_TO_CATEGORY)
    return comparisons.uncovered_terms(_retailer_cards(spark, root), rules)


# Manufacturer catalogs: each reads only the page types its maker publishes.

def _api_pages():
    url = F.col("url")
    return url.endswith("/categories") | url.endswith("/brands") | url.endswith("/products")


def _tile_pages():
    url = F.col("url")
    return url.endswith("/brands") | url.contains("/brand/") | url.endswith("/api/product")


def _keyword_pages():
    url = F.col("url")
    return url.endswith("/brands") | url.contains("/brand/")


def api_catalog(spark: SparkSession, root: str) -> DataFrame:
    """API maker catalog rows."""
    return catalogs.api_catalog(Inputs(spark, root).latest_where(_api_pages()))


def tiled_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Tile maker catalog rows."""
    return catalogs.tiled_catalog(Inputs(spark, root).latest_where(_tile_pages()))


def collection_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Collection maker catalog rows."""
    inputs = Inputs(spark, root)
    return catalogs.collection_catalog(inputs.start_pages("collection_maker"), inputs.requests)


def keyword_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Keyword maker catalog rows."""
    inputs = Inputs(spark, root)
    return catalogs.keyword_catalog(inputs.latest_where(_keyword_pages()), inputs.keyword_rules)


def combined_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The four manufacturer catalogs in one table, in maker order."""
    inputs = Inputs(spark, root)
    latest = inputs.latest_where(_api_pages() | _tile_pages() | _keyword_pages())
    return catalogs.combined_catalog([
        catalogs.api_catalog(latest),
        catalogs.tiled_catalog(latest),
        catalogs.collection_catalog(inputs.start_pages("collection_maker"), inputs.requests),
        catalogs.keyword_catalog(latest, inputs.keyword_rules),
    ])


# Rules.

def ordered_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every rule set, brand rules included, ranked in file order."""
    inputs = Inputs(spark, root)
    return rules.ordered_rules(inputs.keyword_rules, inputs.brand_rules)


def export_keywords(spark: SparkSession, root: str) -> DataFrame:
    """All rule keywords in set order and rank, also written as CSV to a new folder of this run."""
    keywords = rules.export_keywords(ordered_rules(spark, root))
    rules.write_keyword_csv(keywords, streams.run_folder(spark, "keywords_csv"))
    return keywords


def next_brand_rules(spark: SparkSession, root: str) -> DataFrame:
    """The next version of the brand rules: the present ones, then those learned from the site.

    The version is written to a new folder of this run; the one read stays as it is.
    """
    path = streams.run_folder(spark, "brand_rules")
    rules.save_rules(Inputs(spark, root).brand_rules, learn_brand_rules(spark, root), path)
    return spark.read.parquet(path)


def shadowed_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules that can never fire because an earlier rule's keyword is inside theirs."""
    return rules.shadowed_rules(ordered_rules(spark, root))


# Stored items.

def seen_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct request URLs already in the item table."""
    return loads.seen_urls(Inputs(spark, root).table("loaded_products"))


def repeated_loads(spark: SparkSession, root: str) -> DataFrame:
    """Item-table rows that repeat an earlier load of the same row (rerun duplicates)."""
    return loads.repeated_loads(Inputs(spark, root).table("loaded_products"))


# Continuous jobs over the capture log, run here until the log is drained.

def capture_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current-capture table as the streaming job maintains it, after the whole log arrived."""
    folder = streams.run_folder(spark, "capture_stream_latest")
    stream = streams.read_capture_stream(spark, table_path(root, "captures"))
    streams.maintain_latest(stream, f"{folder}/table", f"{folder}/checkpoint")
    return streams.read_latest_table(spark, f"{folder}/table")


def captures_per_hour_stream(spark: SparkSession, root: str) -> DataFrame:
    """Crawl volume, failures, late arrivals and URLs per source and capture hour, from the stream."""
    folder = streams.run_folder(spark, "captures_per_hour_stream")
    stream = streams.read_capture_stream(spark, table_path(root, "captures"))
    streams.hourly_volume(stream, f"{folder}/table", f"{folder}/checkpoint")
    return streams.read_hourly_table(spark, f"{folder}/table")


def promo_cards_stream(spark: SparkSession, root: str) -> DataFrame:
    """Classified cards of every usable promotion capture, appended as the log streams in."""
    folder = streams.run_folder(spark, "promo_cards_stream")
    stream = streams.read_capture_stream(spark, table_path(root, "captures"))
    words = Inputs(spark, root).keyword_rules
    streams.classify_promo_stream(stream, words, f"{folder}/table", f"{folder}/checkpoint")
    return streams.read_promo_cards(spark, f"{folder}/table")


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each category rule fires on the names the three retailer jobs classify."""
    inputs, parsed, requests, words, brands = _listing_inputs(spark, root)
    promo_seeds = requests.filter(F.col("source") == "promo_mart").select(F.col("start_url").alias("url"))
    promo = extracts.promo_cards(inputs.start_pages("promo_mart")).join(promo_seeds, "url")
    paged = listings.paged_cards(crawl.paged_cards_of(parsed), inputs.chains, requests, words)
    shop = listings.shop_listings(crawl.shop_cards_of(parsed), inputs.chains, requests, words, brands)
    rules_ranked = keyword_rules_of(words, profiles.ITEM_TO_CATEGORY)
    return reports.rule_hits({
        "promo_mart": promo.select(F.col("title").alias("text")),
        "paged_mart": paged.select(F.col("name").alias("text")),
        "shop_mall": shop.select(F.col("product_name").alias("text")),
    }, rules_ranked, profiles.ITEM_TO_CATEGORY)
