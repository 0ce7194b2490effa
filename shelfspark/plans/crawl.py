"""Crawl structure: seeds to start URLs, next links, page chains and crawl gaps.

Everything reads the current capture per request (``latest_captures``) and the
seed table; page bodies are parsed once per job and only narrow edge tables take
part in the chain rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import text as T
from shelfspark.operators.chains import chain_outcomes, resolve_chains, update_chains
from shelfspark.operators.extract import extract_html_many, first_record
from shelfspark.operators.tree import flatten_category_tree
from shelfspark.plans import profiles as P
from shelfspark.sources.tables import stored


def captures_of(latest: DataFrame, source: str, contains: str | None = None,
                endswith: str | None = None) -> DataFrame:
    """Latest captures of one source, optionally narrowed by URL."""
    cond = F.col("source") == source
    if contains is not None:
        cond = cond & F.col("url").contains(contains)
    if endswith is not None:
        cond = cond & F.col("url").endswith(endswith)
    return latest.filter(cond)


def category_tree(latest: DataFrame) -> DataFrame:
    """The shop's category trees flattened: tree_url, path, key, node_pos, depth."""
    trees = captures_of(latest, "shop_mall", endswith="/api/categories").select("url", "body")
    return flatten_category_tree(trees)


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def seed_requests(seeds: DataFrame, tree: DataFrame) -> DataFrame:
    """Start URL of every seed that has one.

    paged_mart: ``base/zh/label``; promo_mart: ``base/code``; collection_maker:
    ``base/collections/code/products.json?per=1000``; shop_mall: ``base/category/key``
    with the key the category tree at ``base/api/categories`` gives the label.
    Blank or missing codes and keys give no row. Plain concatenation, no encoding.
    """
    cols = ["seed_id", "source", "base_url", "seed_pos", "label"]
    paged = seeds.filter(F.col("source") == "paged_mart").select(
        *cols, T.build_url(F.col("base_url"), "/zh/", F.col("label")).alias("start_url"))
    promo = seeds.filter((F.col("source") == "promo_mart") & ~_blank("code")).select(
        *cols, T.build_url(F.col("base_url"), "/", F.col("code")).alias("start_url"))
    collection = seeds.filter((F.col("source") == "collection_maker") & ~_blank("code")).select(
        *cols,
        T.build_url(F.col("base_url"), "/collections/", F.col("code"), "/products.json?per=1000").alias("start_url"))
    keys = tree.select("tree_url", F.col("path").alias("label"), "key")
    shop = (
        seeds.filter(F.col("source") == "shop_mall")
        .withColumn("tree_url", T.build_url(F.col("base_url"), "/api/categories"))
        .join(keys, ["tree_url", "label"])
        .filter(~_blank("key"))
        .select(*cols, T.build_url(F.col("base_url"), "/category/", F.col("key")).alias("start_url"))
    )
    return paged.unionByName(promo).unionByName(collection).unionByName(shop)


def missing_seed_codes(seeds: DataFrame, latest: DataFrame, tree: DataFrame) -> DataFrame:
    """Seeds that cannot be crawled, with why: blank_code, no_tree or not_in_tree."""
    blank = F.col("code").isNull() | (F.col("code") == "")
    coded = seeds.filter(F.col("source").isin("promo_mart", "collection_maker") & blank).select(
        "seed_id", "source", "label", F.lit("blank_code").alias("reason"))
    tree_urls = captures_of(latest, "shop_mall", endswith="/api/categories").select(
        F.col("url").alias("tree_url"), F.lit(True).alias("_has_tree"))
    keys = tree.select("tree_url", F.col("path").alias("label"), "key", F.lit(True).alias("_in_tree"))
    shop = (
        seeds.filter(F.col("source") == "shop_mall")
        .withColumn("tree_url", T.build_url(F.col("base_url"), "/api/categories"))
        .join(tree_urls, "tree_url", "left")
        .join(keys, ["tree_url", "label"], "left")
        .select(
            "seed_id", "source", "label",
            F.when(F.col("_has_tree").isNull(), F.lit("no_tree"))
            .when(F.col("_in_tree").isNull(), F.lit("not_in_tree"))
            .when(F.col("key").isNull() | (F.col("key") == ""), F.lit("blank_code"))
            .alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
    return coded.unionByName(shop)


def uncaptured_seeds(requests: DataFrame, latest: DataFrame, rejected: DataFrame) -> DataFrame:
    """Start URLs with no usable capture (GET), and how many rejected captures they had."""
    got = latest.filter(F.col("request_key") == "").select(F.col("url").alias("start_url"))
    failed = rejected.groupBy(F.col("url").alias("start_url")).agg(
        F.countDistinct("capture_id").alias("n_failed"))
    return (
        requests.join(got, "start_url", "left_anti")
        .join(failed, "start_url", "left")
        .select("seed_id", "source", "start_url",
                F.coalesce(F.col("n_failed"), F.lit(0)).cast("bigint").alias("n_failed"))
    )


def listing_captures(latest: DataFrame) -> DataFrame:
    """Latest listing pages (GET): paged retailer URLs with /zh/, shop URLs with /category/."""
    return latest.filter(F.col("request_key") == "").filter(
        ((F.col("source") == "paged_mart") & F.col("url").contains("/zh/"))
        | ((F.col("source") == "shop_mall") & F.col("url").contains("/category/"))
    )


# Page types read from every listing page, parsed together in one pass.
LISTING_PROFILES = {
    "paged_mart": [("pager", P.PAGER_ITEMS), ("card", P.ATTRIBUTE_CARDS)],
    "shop_mall": [("next", P.NEXT_LINKS), ("card", P.SHOP_CARDS)],
}


def parse_listings(listings: DataFrame) -> DataFrame:
    """Every listing page parsed once: url, captured_at, source, empty, kind, item_pos, f1..f4.

    ``kind`` is ``page`` (one row per page), ``pager`` / ``next`` (next-link
    material) or ``card``; ``empty`` marks shop pages showing the no-results text.
    The result is narrow, so it is what later stages keep instead of bodies.
    """
    parts = []
    for source, chosen in LISTING_PROFILES.items():
        pages = listings.filter(F.col("source") == source).select(
            "url", "captured_at", "source", F.coalesce(F.col("body").contains(P.SHOP_EMPTY_MARKER), F.lit(False)).alias("empty")
            if source == "shop_mall" else F.lit(False).alias("empty"), "body")
        parts.append(extract_html_many(pages, chosen, ["url", "captured_at", "source", "empty"]))
    return parts[0].unionByName(parts[1])


def paged_cards_of(parsed: DataFrame) -> DataFrame:
    """Paged retailer tiles: url, item_pos, name, price_text, site_brand, variant."""
    return parsed.filter((F.col("source") == "paged_mart") & (F.col("kind") == "card")).select(
        "url", "item_pos", F.col("f1").alias("name"), F.col("f2").alias("price_text"),
        F.col("f3").alias("site_brand"), F.col("f4").alias("variant"))


def shop_cards_of(parsed: DataFrame) -> DataFrame:
    """Shop cards: url, item_pos, item_url, raw_name, price_text, prefix."""
    return parsed.filter((F.col("source") == "shop_mall") & (F.col("kind") == "card")).select(
        "url", "item_pos", F.col("f1").alias("item_url"), F.col("f2").alias("raw_name"),
        F.col("f3").alias("price_text"), F.col("f4").alias("prefix"))


def shop_cards(latest: DataFrame) -> DataFrame:
    """Shop listing cards as shown: url, item_pos, item_url, name, price_text, promo ('' when absent)."""
    pages = captures_of(latest, "shop_mall", contains="/category/")
    cards = shop_cards_of(parse_listings(listing_captures(pages)).filter(~F.col("empty")))
    return cards.select("url", "item_pos", "item_url", F.col("raw_name").alias("name"),
                        "price_text", F.coalesce("prefix", F.lit("")).alias("promo"))


def next_links(parsed: DataFrame) -> DataFrame:
    """Next-page URL of every listing page (null on the last page): url, source, next_url.

    Paged retailer: the second-last pager item, unless its class is exactly
    ``disabled``; the query of its onclick target is put on this page's URL. Shop:
    the first ``link rel=next``, unless the page shows the no-results text.
    """
    pages = parsed.filter(F.col("kind") == "page").select("url", "source", "empty")
    items = parsed.filter(F.col("kind") == "pager").select(
        "url", "item_pos", F.col("f1").alias("item_class"), F.col("f2").alias("onclick"))
    second_last = (
        items.groupBy("url")
        .agg(F.sort_array(F.collect_list(F.struct("item_pos", "item_class", "onclick"))).alias("items"))
        .select("url", F.try_element_at("items", F.lit(-2)).alias("cand"), F.size("items").alias("n"))
    )
    query = T.onclick_query(F.col("cand.onclick"))
    paged_next = F.when(
        (F.col("n") >= 2) & ~F.coalesce(F.col("cand.item_class") == "disabled", F.lit(False))
        & F.col("cand.onclick").isNotNull() & query.isNotNull(),
        T.build_url(F.substring_index(F.col("url"), "?", 1), "?", query),
    )
    links = first_record(parsed.filter(F.col("kind") == "next").select("url", "item_pos", F.col("f1").alias("href")),
                         ["url"])
    joined = pages.join(second_last, "url", "left").join(links, "url", "left")
    next_url = F.when(F.col("source") == "paged_mart", paged_next).otherwise(
        F.when(~F.col("empty"), F.col("href")))
    return joined.select("url", "source", next_url.alias("next_url"))


def empty_result_pages(latest: DataFrame) -> DataFrame:
    """Shop listing pages that show the no-results text: url, capture_id, captured_at."""
    return captures_of(latest, "shop_mall", contains="/category/").filter(
        F.col("body").contains(P.SHOP_EMPTY_MARKER)
    ).select("url", "capture_id", "captured_at")


def chain_inputs(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(next links, pages a chain may visit, stop pages) from the parsed listing pages."""
    links = stored(next_links(parsed))
    stops = parsed.filter((F.col("kind") == "page") & F.col("empty")).select("url")
    visitable = links.join(stops, "url", "left_anti")
    return links, visitable, stops


def page_chains(requests: DataFrame, visitable: DataFrame) -> DataFrame:
    """(seed_id, page_no, url) of every listing page reached from each paged or shop seed."""
    starts = requests.filter(F.col("source").isin("paged_mart", "shop_mall")).select(
        F.col("seed_id").alias("chain_id"), "start_url")
    return resolve_chains(starts, visitable).withColumnRenamed("chain_id", "seed_id")


def renew_page_chains(requests: DataFrame, visitable: DataFrame, old_visitable: DataFrame, old_chains: DataFrame) -> DataFrame:
    """``page_chains`` from the chains of an earlier crawl: seed_id, page_no, url, renewed."""
    starts = requests.filter(F.col("source").isin("paged_mart", "shop_mall")).select(
        F.col("seed_id").alias("chain_id"), "start_url")
    renewed = update_chains(starts, visitable, old_visitable, old_chains.withColumnRenamed("seed_id", "chain_id"))
    return renewed.withColumnRenamed("chain_id", "seed_id")


def broken_page_chains(requests: DataFrame, chains: DataFrame, visitable: DataFrame,
                       stops: DataFrame) -> DataFrame:
    """How each paged or shop seed's chain ended: seed_id, source, n_pages, end_reason, last_url."""
    listing_seeds = requests.filter(F.col("source").isin("paged_mart", "shop_mall"))
    starts = listing_seeds.select(F.col("seed_id").alias("chain_id"), "start_url")
    outcome = chain_outcomes(starts, chains.withColumnRenamed("seed_id", "chain_id"), visitable, stops)
    return (
        outcome.withColumnRenamed("chain_id", "seed_id")
        .join(listing_seeds.select("seed_id", "source"), "seed_id")
        .select("seed_id", "source", "n_pages", "end_reason", "last_url")
    )


# Reference SQL (DuckDB dialect) for the crawl-structure queries; see
# shelfspark.sources.captures for the shared capture checks.

CATEGORY_TREE_SQL = """
trees AS (
  SELECT url AS tree_url,
         (CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END)::JSON AS doc
  FROM latest WHERE source = 'shop_mall' AND ends_with(url, '/api/categories')
),
nodes AS (
  SELECT t.tree_url, [g.i + 1] AS pos_path,
         json_extract_string(g.e, '$.displayName.zh_TW') AS path,
         json_extract_string(g.e, '$.shopCategoryKey') AS key,
         json_extract(g.e, '$.children') AS children, 1 AS depth
  FROM trees t, LATERAL (
    SELECT r.i, json_extract(t.doc, '$.categories[' || r.i || ']') AS e
    FROM range(CAST(coalesce(json_array_length(t.doc, '$.categories'), 0) AS BIGINT)) AS r(i)) AS g
  UNION ALL
  SELECT n.tree_url, list_append(n.pos_path, g.i + 1),
         n.path || '-' || json_extract_string(g.e, '$.displayName.zh_TW'),
         json_extract_string(g.e, '$.shopCategoryKey'),
         json_extract(g.e, '$.children'), n.depth + 1
  FROM nodes n, LATERAL (
    SELECT r.i, json_extract(n.children, '$[' || r.i || ']') AS e
    FROM range(CAST(coalesce(json_array_length(n.children), 0) AS BIGINT)) AS r(i)) AS g
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY tree_url ORDER BY pos_path) AS node_pos FROM nodes),
tree AS (
  SELECT tree_url, path, first(key ORDER BY node_pos DESC) AS key, min(node_pos) AS node_pos,
         first(depth ORDER BY node_pos) AS depth
  FROM numbered GROUP BY tree_url, path
)"""

SEED_REQUESTS_SQL = """
requests AS (
  SELECT seed_id, source, base_url, seed_pos, label, base_url || '/zh/' || label AS start_url
  FROM seeds WHERE source = 'paged_mart'
  UNION ALL
  SELECT seed_id, source, base_url, seed_pos, label, base_url || '/' || code
  FROM seeds WHERE source = 'promo_mart' AND code IS NOT NULL AND code <> ''
  UNION ALL
  SELECT seed_id, source, base_url, seed_pos, label,
         base_url || '/collections/' || code || '/products.json?per=1000'
  FROM seeds WHERE source = 'collection_maker' AND code IS NOT NULL AND code <> ''
  UNION ALL
  SELECT s.seed_id, s.source, s.base_url, s.seed_pos, s.label, s.base_url || '/category/' || t.key
  FROM seeds s JOIN tree t ON t.tree_url = s.base_url || '/api/categories' AND t.path = s.label
  WHERE s.source = 'shop_mall' AND t.key IS NOT NULL AND t.key <> ''
)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip() for p in parts)


def _capture_ctes() -> str:
    from shelfspark.sources.captures import USABLE_CAPTURES_SQL

    return USABLE_CAPTURES_SQL


FLATTEN_CATEGORY_TREE_SQL = _with(_capture_ctes(), CATEGORY_TREE_SQL) + "\nSELECT * FROM tree\n"

SEED_REQUESTS_QUERY_SQL = _with(_capture_ctes(), CATEGORY_TREE_SQL, SEED_REQUESTS_SQL) + "\nSELECT * FROM requests\n"

MISSING_SEED_CODES_SQL = _with(_capture_ctes(), CATEGORY_TREE_SQL) + """
SELECT seed_id, source, label, 'blank_code' AS reason FROM seeds
WHERE source IN ('promo_mart', 'collection_maker') AND (code IS NULL OR code = '')
UNION ALL
SELECT s.seed_id, s.source, s.label,
       CASE WHEN NOT EXISTS (SELECT 1 FROM latest l WHERE l.source = 'shop_mall'
                                AND l.url = s.base_url || '/api/categories') THEN 'no_tree'
            WHEN t.path IS NULL THEN 'not_in_tree'
            WHEN t.key IS NULL OR t.key = '' THEN 'blank_code' END AS reason
FROM seeds s LEFT JOIN tree t ON t.tree_url = s.base_url || '/api/categories' AND t.path = s.label
WHERE s.source = 'shop_mall'
  AND (t.path IS NULL OR t.key IS NULL OR t.key = ''
       OR NOT EXISTS (SELECT 1 FROM latest l WHERE l.source = 'shop_mall' AND l.url = s.base_url || '/api/categories'))
"""

UNCAPTURED_SEEDS_SQL = _with(_capture_ctes(), CATEGORY_TREE_SQL, SEED_REQUESTS_SQL) + """
SELECT r.seed_id, r.source, r.start_url,
       (SELECT count(DISTINCT c.capture_id) FROM checked c WHERE c.url = r.start_url AND c.reason IS NOT NULL) AS n_failed
FROM requests r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.url = r.start_url AND l.request_key = '')
"""

EMPTY_RESULT_PAGES_SQL = _with(_capture_ctes()) + """
SELECT url, capture_id, captured_at FROM latest
WHERE source = 'shop_mall' AND contains(url, '/category/') AND contains(body, '查無符合條件的商品。')
"""
