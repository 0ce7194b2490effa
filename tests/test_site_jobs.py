"""Every site job on a small made-up crawl with odd rows, against values worked out by hand."""

import pytest

from shelfspark.plans import jobs, reports
from shelfspark.plans.context import Inputs
from shelfspark.sources.tables import table_path
from site_fixture import API, COLLECT, FLYER, KEYWORD, PAGED, PROMO, SHOP, TILES, VIEWER, write_tables


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("site")))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


MILK = f"{PAGED}/zh/乳品/鮮乳"
LOOP = f"{PAGED}/zh/飲品/茶"


def test_quarantine(spark, site):
    got = rows(jobs.capture_quarantine(spark, site), "url", "reason")
    assert got == sorted([
        (MILK, "http_status"), (MILK + "?start=48", "truncated_html"),
        (f"{SHOP}/category/c1", "http_status"), (f"{API}/brands/9/products", "bad_json"),
    ], key=repr)


def test_next_links_and_chains(spark, site):
    links = dict(rows(jobs.extract_next_link(spark, site), "url", "next_url"))
    assert links[MILK] == MILK + "?start=24"
    assert links[MILK + "?start=48"] is None
    assert links[LOOP + "?start=0"] == LOOP + "?start=24"
    assert links[f"{PAGED}/zh/零食/餅乾"] is None
    assert links[f"{SHOP}/category/c9"] == f"{SHOP}/category/c9?p=2"
    assert links[f"{SHOP}/category/c9?p=3"] is None
    chains = rows(jobs.resolve_page_chain(spark, site), "seed_id", "page_no", "url")
    assert chains == sorted([
        (1, 1, MILK), (1, 2, MILK + "?start=24"), (1, 3, MILK + "?start=48"),
        (2, 1, LOOP), (2, 2, LOOP + "?start=24"), (2, 3, LOOP + "?start=0"),
        (3, 1, f"{PAGED}/zh/零食/餅乾"), (7, 1, f"{SHOP}/category/c9"), (7, 2, f"{SHOP}/category/c9?p=2"),
        (8, 1, f"{SHOP}/category/t2"),
    ], key=repr)
    ends = rows(jobs.broken_page_chains(spark, site), "seed_id", "n_pages", "end_reason", "last_url")
    assert ends == sorted([
        (1, 3, "last_page", MILK + "?start=48"), (2, 3, "cycle", LOOP + "?start=24"),
        (3, 1, "last_page", f"{PAGED}/zh/零食/餅乾"), (4, 0, "uncaptured", f"{PAGED}/zh/沒有"),
        (7, 2, "empty_marker", f"{SHOP}/category/c9?p=3"), (8, 1, "last_page", f"{SHOP}/category/t2"),
    ], key=repr)


def test_seeds(spark, site):
    assert rows(jobs.flatten_category_tree(spark, site), "path", "key", "node_pos", "depth") == sorted([
        ("乳品", "t1", 1, 1), ("乳品-鮮乳", "c9", 2, 2), ("乳品-鮮乳-深", "", 4, 3), ("零食", "t2", 5, 1),
    ], key=repr)
    starts = dict(rows(jobs.seed_requests(spark, site), "seed_id", "start_url"))
    assert starts[7] == f"{SHOP}/category/c9" and starts[8] == f"{SHOP}/category/t2"
    assert starts[11] == f"{COLLECT}/collections/c1/products.json?per=1000"
    assert set(starts) == {1, 2, 3, 4, 5, 7, 8, 11}
    assert rows(jobs.missing_seed_codes(spark, site), "seed_id", "reason") == sorted([
        (6, "blank_code"), (9, "not_in_tree"), (10, "blank_code"), (12, "blank_code")], key=repr)
    assert rows(jobs.uncaptured_seeds(spark, site), "seed_id", "n_failed") == [(4, 0)]


def test_paged_listings_and_learning(spark, site):
    got = rows(jobs.paged_listings_csv(spark, site), "seed_id", "page_no", "item_pos", "brand", "manufacturer", "category")
    assert got == [
        (1, 1, 1, "Nova", "Nova", "乳品"), (1, 2, 1, "Nova", "Nova", "飲品"),
        (1, 2, 2, "Acme", "Acme Foods", "乳品"), (1, 3, 1, "Orbit", "Orbit", "飲品"), (3, 1, 1, "Zed", None, "零食"),
    ]
    learned = rows(jobs.learn_brand_rules(spark, site), "learn_pos", "keyword", "brand", "manufacturer",
                   "first_url", "first_item_pos")
    assert learned == [(1, "Nova", "Nova", "Nova", MILK, 1), (2, "Orbit", "Orbit", "Orbit", MILK + "?start=48", 1)]


def test_promo_listings(spark, site):
    got = rows(jobs.promo_listings_csv(spark, site), "item_pos", "category", "brand", "manufacturer",
               "product_name", "spec", "price", "promo")
    assert got == [
        (1, "乳品", "Acme", "Acme Foods", "Acme 鮮乳", "936ml", 1, "買一送一"),
        (2, "飲品", "", "", "茶", "600ml(4入)", 2, ""),
        (3, "", None, None, None, None, None, None),
        (4, "", None, None, "豆漿(6入)特價", None, 129, None),
    ]
    load = jobs.promo_load_rows(spark, site)
    assert load.count() == 2 and set(load.columns) >= {"CRAWLER_NAME", "NEW", "STATUS"}


def test_shop_listings(spark, site):
    got = rows(jobs.shop_listings_csv(spark, site), "request_url", "product_name", "spec", "category", "brand",
               "manufacturer", "promo", "price_text")
    assert got == [
        (f"{SHOP}/product/1", " Acme 鮮乳 1.5 L", "1.5 l", "乳品", "Acme", "Acme Foods", "限時", "$120"),
        (f"{SHOP}/product/2", "Nova 茶 200ml*6", "200ml", "飲品", "", "", "", "$35"),
        (f"{SHOP}/product/3", "Zed 餅乾 1,000ml", "000ml", "零食", "Zed", None, "", "$1,050"),
    ]
    quantiles = rows(jobs.approx_price_quantiles(spark, site), "category", "n_priced", "p50", "p90")
    assert quantiles == [("乳品", 1, 120, 120), ("零食", 1, 1050, 1050), ("飲品", 1, 35, 35)]
    assert rows(jobs.extract_spec_table(spark, site), "url", "spec") == [
        (f"{SHOP}/product/1", "1.5 L"), (f"{SHOP}/product/2", None)]


def test_category_counts(spark, site):
    got = rows(jobs.category_counts(spark, site), "source", "category", "n_rows", "n_branded")
    assert got == sorted([
        ("promo_mart", "乳品", 1, 1), ("promo_mart", "飲品", 1, 0), ("promo_mart", "", 2, 0),
        ("paged_mart", "乳品", 2, 2), ("paged_mart", "飲品", 2, 2), ("paged_mart", "零食", 1, 1),
        ("shop_mall", "乳品", 1, 1), ("shop_mall", "飲品", 1, 0), ("shop_mall", "零食", 1, 1),
    ], key=repr)


def test_manufacturer_catalogs(spark, site):
    assert rows(jobs.api_catalog(spark, site), "category", "subcategory", "company", "brand", "product", "spec") == sorted([
        ("乳品", "鮮乳", "味全", "Acme", "Acme 鮮乳", "936"), ("乳品", None, "味全", "Acme", "Acme 茶", None),
        (None, None, "味全", "Ghost", "Ghost 水", "1L"),
    ], key=repr)
    assert rows(jobs.json_records(spark, site), "url", "pos") == [
        (f"{API}/brands/7/products", 1), (f"{API}/brands/7/products", 3), (f"{API}/brands/8/products", 1)]
    assert rows(jobs.extract_category_tabs(spark, site), "code", "label", "tab_pos") == [
        ("k0", "乳製品", 1), ("k1", "飲品", 3)]
    assert rows(jobs.extract_brand_tiles(spark, site), "brand", "category", "tile_pos") == [
        ("Acme", "飲品", 1), ("Nova", None, 2)]
    assert rows(jobs.tiled_catalog(spark, site), "category", "brand", "product", "spec") == [
        ("飲品", "Acme", "Acme 茶", None), ("飲品", "Acme", "Acme 豆漿", "10顆")]
    assert rows(jobs.collection_catalog(spark, site), "category", "brand", "product", "spec") == [
        ("餅乾", "義美", "Acme 餅乾", ""), ("餅乾", "義美", "Nova 糖果", "")]
    assert rows(jobs.keyword_catalog(spark, site), "product", "subcategory", "category", "spec", "brand") == [
        ("全脂鮮乳", "鮮乳", "乳品", "936ml", " Acme "), ("礦泉水", "水", "飲品", None, " Acme ")]
    assert jobs.combined_catalog(spark, site).count() == 9
    assert rows(jobs.extract_brand_links(spark, site), "brand", "href") == [(" Acme ", f"{KEYWORD}/brand/0")]


def test_flyers_and_lateness(spark, site):
    got = rows(jobs.flyer_manifest(spark, site), "page_url", "viewer_url", "file_id", "file_name", "download_url")
    assert got == [
        (f"{FLYER}/dm/0", f"{VIEWER}/F1/view", "F1", "第1期.pdf", "https://viewer.docs.test/uc?id=F1&export=download"),
        (f"{FLYER}/dm/1", None, None, None, None),
    ]
    assert rows(jobs.late_captures(spark, site), "url", "lag_seconds") == [(f"{VIEWER}/F1/view", 3 * 86400 + 5)]


def test_price_history_counts_each_capture_once(spark, site):
    usable = Inputs(spark, site).usable
    got = rows(reports.price_history(usable, f"{PROMO}/promo/a"), "title", "n_captures", "n_cards", "min_price")
    assert ("Acme 鮮乳(936ml)", 2, 2, 1) in got
    assert ("茶(600ml(4入))", 2, 2, 2) in got


def test_embedded_specs(spark, site):
    assert rows(jobs.extract_embedded_html(spark, site), "request_key", "spec") == [("101", "10顆"), ("102", None)]
    assert rows(jobs.extract_item_refs(spark, site), "url", "item_id") == [
        (f"{TILES}/brand/Acme", "101"), (f"{TILES}/brand/Acme", "102")]


def test_rule_hit_counts(spark, site):
    got = rows(jobs.rule_hit_counts(spark, site), "source", "rank", "keyword", "n_hits")
    assert ("paged_mart", 1, "鮮乳", 2) in got and ("paged_mart", 2, "茶", 4) in got
    assert ("paged_mart", None, None, 1) in got
    assert ("promo_mart", 3, "餅乾", 0) in got and ("promo_mart", None, None, 2) in got
    assert ("shop_mall", 2, "茶", 1) in got


def test_shop_cards(spark, site):
    cards = rows(jobs.extract_shop_cards(spark, site), "url", "item_pos", "item_url", "name", "price_text", "promo")
    pages = [f"{SHOP}/category/{x}" for x in ("c9", "c9?p=2", "t2")]
    items = [f"{SHOP}/product/{i}" for i in range(4)]
    assert cards == sorted([
        (pages[0], 1, items[1], "　【鮮選】 Acme 鮮乳 1.5 L\n", "$120", "限時"), (pages[0], 2, items[2], " Nova 茶 200ml*6 ", "$35", ""),
        (pages[1], 1, items[1], "dup", "$1", ""), (pages[2], 1, items[3], "Zed 餅乾 1,000ml", "$1,050", ""),
        (pages[2], 2, items[2], "again", "$2", "")], key=repr)


def test_load_rows(spark, site):
    load = rows(jobs.shop_load_rows(spark, site), "crawler_name", "request_url", "retailer", "category", "brand", "manufacturer", "price", "new", "status")
    assert load == sorted([
        ("ShopMall.py", f"{SHOP}/product/1", "WebCrawler_ShopMall", "乳品", "Acme", "Acme Foods", "$120", None, ""),
        ("ShopMall.py", f"{SHOP}/product/3", "WebCrawler_ShopMall", "零食", "Zed", None, "$1,050", None, "")], key=repr)
    promo = rows(jobs.promo_load_rows(spark, site), "CRAWLER_NAME", "PRODUCT_NAME", "SPEC", "CATEGORY", "BRAND", "PRICE", "PROMO", "NEW")
    assert promo == sorted([
        ("PromoMart.py", "Acme 鮮乳", "936ml", "乳品", "Acme", 1, "買一送一", 0), ("PromoMart.py", "茶", "600ml(4入)", "飲品", "", 2, "", 0)], key=repr)
    paged = rows(jobs.paged_load_rows(spark, site), "REQUEST_URL", "PRODUCT_NAME", "BRAND", "PRICE", "NEW")
    assert (f"{PAGED}/zh/零食/餅乾", "Zed 餅乾", "Zed", "$1,299", 0) in paged
    assert (MILK + "?start=24", "Acme 鮮乳", "Acme", "99", 0) in paged


def test_next_brand_rules(spark, site):
    assert rows(jobs.next_brand_rules(spark, site), "priority", "keyword", "brand", "manufacturer") == [
        (1, "Acme", "Acme", "Acme Foods"), (2, "Zed", "Zed", None), (3, "Nova", "Nova", "Nova"), (4, "Orbit", "Orbit", "Orbit")]


def test_unseen_shop_rows(spark, tmp_path_factory):
    site = write_tables(spark, str(tmp_path_factory.mktemp("seen")))
    stored = spark.createDataFrame([(f"{SHOP}/product/1",), (f"{SHOP}/product/9",)], "request_url string")
    stored.write.parquet(table_path(site, "loaded_products"))
    assert rows(jobs.shop_listings_unseen(spark, site), "request_url") == [(f"{SHOP}/product/2",), (f"{SHOP}/product/3",)]
