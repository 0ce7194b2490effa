"""Record extraction per site and page type, over the current capture of each page.

Each function takes the latest captures (and for some, other extracts) and
returns one row per record with its 1-based position on the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import text as T
from shelfspark.operators.extract import extract_embedded_html, extract_html, extract_json_array, html_links
from shelfspark.plans import profiles as P
from shelfspark.plans.crawl import captures_of


def html_records(pages: DataFrame) -> DataFrame:
    """Every hyperlink of raw web pages: page_id, item_pos, href, text."""
    return html_links(pages.select("page_id", "html"), ["page_id"], body_col="html")


def attribute_cards(latest: DataFrame) -> DataFrame:
    """Paged retailer item tiles: url, item_pos, name, price_text, site_brand, variant."""
    pages = captures_of(latest, "paged_mart").filter(F.col("request_key") == "")
    return extract_html(pages, P.ATTRIBUTE_CARDS, ["url"])


def promo_cards(captures: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Promotion cards: key columns, item_pos, title, promo, price_text."""
    return extract_html(captures, P.PROMO_CARDS, keys or ["url"])


def brand_links(latest: DataFrame) -> DataFrame:
    """Keyword manufacturer brand index: url, item_pos, brand, href."""
    pages = captures_of(latest, "keyword_maker", endswith="/brands")
    return extract_html(pages, P.BRAND_LINKS, ["url"])


def capacity_cards(latest: DataFrame) -> DataFrame:
    """Keyword manufacturer items: url, item_pos, name, spec (second detail block, cleaned)."""
    pages = captures_of(latest, "keyword_maker", contains="/brand/")
    cells = extract_html(pages, P.CAPACITY_CARDS, ["url"])
    spec = T.strip_label(T.remove_whitespace(F.col("raw_spec")), P.CAPACITY_LABEL)
    return cells.select("url", "item_pos", "name", spec.alias("spec"))


def category_tabs(latest: DataFrame) -> DataFrame:
    """Tile manufacturer tabs: url, code, label (of the last tab), tab_pos (of the first tab)."""
    pages = captures_of(latest, "tile_maker", endswith="/brands")
    tabs = extract_html(pages, P.CATEGORY_TABS, ["url"])
    return (
        tabs.filter(F.col("code").isNotNull() & (F.col("code") != ""))
        .groupBy("url", "code")
        .agg(F.max(F.struct("item_pos", "label")).alias("last"), F.min("item_pos").alias("tab_pos"))
        .select("url", "code", F.col("last.label").alias("label"), "tab_pos")
    )


def brand_tiles(latest: DataFrame, tabs: DataFrame) -> DataFrame:
    """Tile manufacturer brands: url, brand, category (of its last tile), tile_pos (of its first)."""
    pages = captures_of(latest, "tile_maker", endswith="/brands")
    tiles = extract_html(pages, P.BRAND_TILES, ["url"]).filter(F.col("has_img").isNotNull())
    coded = tiles.select("url", "item_pos", "brand", T.last_token(F.col("tile_class")).alias("code"))
    labelled = coded.join(tabs.select("url", "code", F.col("label").alias("category")), ["url", "code"], "left")
    return (
        labelled.groupBy("url", "brand")
        .agg(F.max(F.struct("item_pos", "category")).alias("last"), F.min("item_pos").alias("tile_pos"))
        .select("url", "brand", F.col("last.category").alias("category"), "tile_pos")
    )


def item_refs(latest: DataFrame) -> DataFrame:
    """Tile manufacturer brand pages: url, item_pos, item_id, name."""
    pages = captures_of(latest, "tile_maker", contains="/brand/").filter(F.col("request_key") == "")
    return extract_html(pages, P.ITEM_REFS, ["url"])


def embedded_specs(latest: DataFrame) -> DataFrame:
    """Tile manufacturer item details: url, request_key, spec (first span of the JSON html)."""
    details = captures_of(latest, "tile_maker", endswith="/api/product")
    return extract_embedded_html(details, "html", "span", "spec", ["url", "request_key"])


def spec_table(latest: DataFrame) -> DataFrame:
    """Shop item pages: url, spec from the first row whose first cell has the content label."""
    pages = captures_of(latest, "shop_mall", contains="/product/").filter(F.col("request_key") == "")
    rows = extract_html(pages, P.SPEC_TABLE_ROWS, ["url"])
    labelled = (
        rows.filter(F.col("label").contains(P.CONTENT_QUANTITY_LABEL))
        .groupBy("url").agg(F.min(F.struct("item_pos", "value")).alias("first"))
        .select("url", F.col("first.value").alias("spec"))
    )
    return pages.select("url").join(labelled, "url", "left")


def json_records(latest: DataFrame) -> DataFrame:
    """Manufacturer API items: url, pos, subcategory, name, capacity."""
    bodies = captures_of(latest, "api_maker", endswith="/products")
    return extract_json_array(
        bodies, "data",
        [("brand_sub_category_name_zh", "subcategory"), ("name_zh", "name"), ("capacity", "capacity")],
        ["url"],
    )


def flyer_manifest(latest: DataFrame, latest_of_urls=None) -> DataFrame:
    """One row per flyer page: page_url, viewer_url, file_id, file_name, download_url.

    The viewer page is whatever capture of the viewer URL is current; a page
    without an embedded viewer has nulls. ``latest_of_urls`` maps a DataFrame of
    URLs to their current captures (default: look them up in ``latest``).
    """
    pages = captures_of(latest, "flyer_mart", contains="/dm/")
    frames = extract_html(pages, P.FLYER_FRAMES, ["url"]).filter(F.col("item_pos") == 1)
    viewer_url, file_id = T.viewer_to_download(F.col("src"))
    linked = pages.select(F.col("url").alias("page_url")).join(
        frames.select(F.col("url").alias("page_url"), viewer_url.alias("viewer_url"), file_id.alias("file_id")),
        "page_url", "left",
    )
    wanted = linked.select(F.col("viewer_url").alias("url")).filter(F.col("url").isNotNull()).distinct()
    found = latest_of_urls(wanted) if latest_of_urls is not None else latest.join(wanted, "url", "left_semi")
    viewers = found.filter(F.col("request_key") == "")
    titles = extract_html(viewers, P.VIEWER_TITLES, ["url"]).filter(F.col("item_pos") == 1).select(
        F.col("url").alias("viewer_url"), F.col("content").alias("file_name"))
    return linked.join(titles, "viewer_url", "left").select(
        "page_url", "viewer_url", "file_id", "file_name",
        T.build_url(P.FLYER_DOWNLOAD_PREFIX, F.col("file_id"), P.FLYER_DOWNLOAD_SUFFIX).alias("download_url"),
    )


def _json_records_sql() -> str:
    from shelfspark.sources.captures import USABLE_CAPTURES_SQL

    return f"""
WITH {USABLE_CAPTURES_SQL},
bodies AS (
  SELECT url, (CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END)::JSON AS doc
  FROM latest WHERE source = 'api_maker' AND ends_with(url, '/products')
),
items AS (
  SELECT b.url, g.i + 1 AS pos, g.e FROM bodies b, LATERAL (
    SELECT r.i, json_extract(b.doc, '$.data[' || r.i || ']') AS e
    FROM range(CAST(CASE WHEN json_type(b.doc, '$.data') = 'ARRAY' THEN json_array_length(b.doc, '$.data') ELSE 0 END AS BIGINT))
      AS r(i)) AS g
)
SELECT url, CAST(pos AS INT) AS pos,
       json_extract_string(e, '$.brand_sub_category_name_zh') AS subcategory,
       json_extract_string(e, '$.name_zh') AS name,
       json_extract_string(e, '$.capacity') AS capacity
FROM items WHERE json_type(e) = 'OBJECT'
"""


# Reference SQL (DuckDB dialect) for the generic JSON record extraction.
JSON_RECORDS_SQL = _json_records_sql()
