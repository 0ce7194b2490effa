"""Manufacturer catalog jobs: brand directories to items, one six-column shape.

Catalog rows are (category, subcategory, company, brand, product, spec). Each
manufacturer publishes differently:

* API maker: categories, brands and per-brand item lists as JSON; categories
  are left-joined to brands, so brands of unlisted categories drop out.
* tile maker: brand tiles with tab categories, brand pages of item references,
  and one POSTed detail response per item holding the spec.
* collection maker: one JSON item list per seeded collection.
* keyword maker: a brand index, brand pages of item cells; both categories
  come from the item name by keyword rules.

Every market (``base`` URL) of a maker is handled in the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import text as T
from shelfspark.operators.classify import classify, keyword_rules_of
from shelfspark.operators.extract import extract_json_array
from shelfspark.plans import extracts
from shelfspark.plans import profiles as P
from shelfspark.plans.crawl import captures_of

CATALOG_COLUMNS = ["category", "subcategory", "company", "brand", "product", "spec"]
# Headers of the catalog CSV, in column order.
CATALOG_HEADERS = ["類別", "子類別", "公司", "品牌", "產品", "規格"]


def _seq(base, a, b, c=None):
    """Catalog order key: market, then up to three positions."""
    return F.struct(
        base.cast("string").alias("base"), a.cast("bigint").alias("a"), b.cast("bigint").alias("b"),
        (c if c is not None else F.lit(0)).cast("bigint").alias("c"),
    ).alias("seq")


def _base(url_col: str, suffix: str):
    return F.expr(f"substr({url_col}, 1, length({url_col}) - {len(suffix)})")


def api_catalog(latest: DataFrame) -> DataFrame:
    """API maker items, in category, brand and item order."""
    cats = captures_of(latest, "api_maker", endswith="/categories")
    categories = extract_json_array(cats, "data", [("name_zh", "category")], ["url"], pos_col="cat_pos").select(
        _base("url", "/categories").alias("base"), "cat_pos", "category")
    brand_pages = captures_of(latest, "api_maker", endswith="/brands")
    brands = extract_json_array(
        brand_pages, "data",
        [("brand_category_name_zh", "category"), ("name_zh", "brand"), ("brand_id", "brand_id")],
        ["url"], pos_col="brand_pos",
    ).select(_base("url", "/brands").alias("base"), "brand_pos", "category", "brand", "brand_id")
    joined = categories.join(
        brands, (categories.base == brands.base) & categories.category.eqNullSafe(brands.category), "left"
    ).select(categories.base, "cat_pos", categories.category, "brand_pos", "brand",
             T.build_url(categories.base, "/brands/", F.col("brand_id"), "/products").alias("brand_url"))
    items = extracts.json_records(latest).withColumnRenamed("url", "brand_url")
    return joined.join(items, "brand_url").select(
        "category", "subcategory", F.lit(P.COMPANY_API).alias("company"), "brand",
        F.col("name").alias("product"), F.col("capacity").alias("spec"),
        _seq(F.col("base"), F.col("cat_pos"), F.col("brand_pos"), F.col("pos")),
    )


def tiled_catalog(latest: DataFrame) -> DataFrame:
    """Tile maker items: tab category for both category columns, spec from the detail call."""
    tabs = extracts.category_tabs(latest)
    tiles = extracts.brand_tiles(latest, tabs).select(
        _base("url", "/brands").alias("base"), "brand", "category", "tile_pos")
    refs = extracts.item_refs(latest)
    brand_pages = tiles.select("base", "brand", "category", "tile_pos",
                               T.build_url(F.col("base"), "/brand/", F.col("brand")).alias("url"))
    items = brand_pages.join(refs, "url")
    specs = extracts.embedded_specs(latest).select(
        F.col("url").alias("detail_url"), F.col("request_key").alias("item_id"), "spec")
    with_spec = items.withColumn("detail_url", T.build_url(F.col("base"), "/api/product")).join(
        specs, ["detail_url", "item_id"], "left")
    return with_spec.select(
        "category", F.col("category").alias("subcategory"), F.lit(P.COMPANY_TILES).alias("company"),
        "brand", F.col("name").alias("product"), "spec",
        _seq(F.col("base"), F.col("tile_pos"), F.col("item_pos")),
    )


def collection_catalog(latest: DataFrame, requests: DataFrame) -> DataFrame:
    """Collection maker items: the seed label is both categories; spec ''."""
    seeds = requests.filter(F.col("source") == "collection_maker").select(
        "seed_id", "label", F.col("start_url").alias("url"))
    pages = latest.filter(F.col("request_key") == "").join(seeds.select("url").distinct(), "url", "left_semi")
    titles = extract_json_array(pages, "products", [("title", "title")], ["url"])
    return titles.join(seeds, "url").select(
        F.col("label").alias("category"), F.col("label").alias("subcategory"),
        F.lit(P.COMPANY_COLLECTIONS).alias("company"), F.lit(P.COMPANY_COLLECTIONS).alias("brand"),
        F.col("title").alias("product"), F.lit("").alias("spec"),
        _seq(F.lit(""), F.col("seed_id"), F.col("pos")),
    )


def keyword_catalog(latest: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Keyword maker items: subcategory and category both from the item name."""
    index = extracts.brand_links(latest).select(
        _base("url", "/brands").alias("base"), F.col("item_pos").alias("brand_pos"), "brand", "href")
    brand_url = F.when(F.col("href").startswith("http"), F.col("href")).otherwise(
        T.build_url(F.col("base"), F.col("href")))
    brands = index.withColumn("url", brand_url)
    cells = extracts.capacity_cards(latest)
    items = brands.join(cells, "url")
    sub = classify(items, "name", keyword_rules_of(keyword_rules, P.ITEM_TO_SUBCATEGORY), "subcategory")
    both = classify(sub, "name", keyword_rules_of(keyword_rules, P.SUBCATEGORY_TO_CATEGORY), "category")
    return both.select(
        "category", "subcategory", F.lit(P.COMPANY_KEYWORDS).alias("company"), "brand",
        F.col("name").alias("product"), "spec",
        _seq(F.col("base"), F.col("brand_pos"), F.col("item_pos")),
    )


def combined_catalog(parts: list[DataFrame]) -> DataFrame:
    """The catalogs one after another (UNION ALL by name); ``part`` and ``seq`` keep the order."""
    out = None
    for i, part in enumerate(parts, start=1):
        shaped = part.select(*CATALOG_COLUMNS, F.lit(i).alias("part"), "seq")
        out = shaped if out is None else out.unionByName(shaped)
    return out


def write_catalog_csv(catalog: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes catalog rows with the Chinese headers, in maker and arrival order, UTF-8 with BOM."""
    from shelfspark.sources.sinks import sink_csv

    order = ["part", "seq"] if "part" in catalog.columns else ["seq"]
    shaped = catalog.select(*CATALOG_COLUMNS, *order)
    sink_csv(shaped, path, headers=CATALOG_HEADERS + order, order_by=order, single_file=single_file,
             columns=CATALOG_HEADERS)
