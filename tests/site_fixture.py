"""A tiny made-up crawl: every page type of every site, with odd rows, written as input tables.

All pages, names and brands here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from shelfspark.sources.tables import SCHEMAS, table_path

T0 = dt.datetime(2026, 5, 1, 8, 0, 0)
PAGED = "https://www.paged-mart.test/m1"
PROMO = "https://www.promo-mart.test/m1"
SHOP = "https://www.shop-mall.test/m1"
API = "https://api.maker-one.test/m1"
TILES = "https://www.maker-two.test/m1"
COLLECT = "https://shop.maker-three.test/m1"
KEYWORD = "https://www.maker-four.test/m1"
FLYER = "https://www.flyer-mart.test/m1"
VIEWER = "https://viewer.docs.test/file/d"


def page(inner: str) -> str:
    return f'<!DOCTYPE html>\n<html><head><script>if(a</p>b){{}}</script></head><body>{inner}<p>x<b>y</body></html>'


def tile(name, price, brand, variant):
    attrs = f'data-name="{name}" data-price="{price}" data-variant="{variant}"'
    if brand is not None:
        attrs += f' data-brand="{brand}"'
    return f'<div class="prod-tile row"><a class="tile-link" {attrs}><img src="i">{name}</a></div>'


def pager(next_query, disabled=False):
    last = '<li class="disabled">' if disabled else '<li class="">'
    return (f'<ul id="pager"><li><a onclick="goto(\'/zh/x?start=0\')">1</a></li>{last}'
            f'<a onclick="goto(\'/m1/zh/x?{next_query}\')">›</a></li><li><a>»</a></li></ul>')


def captures_rows():
    rows = []
    cid = [0]

    def add(source, url, body, status=200, key="", method="GET", minutes=0, late_days=0):
        cid[0] += 1
        captured = T0 + dt.timedelta(minutes=minutes)
        rows.append((cid[0], source, url, key, method, status, captured,
                     captured + dt.timedelta(days=late_days, seconds=5), body))
        return cid[0]

    # Paged retailer: seed 1 has three pages, seed 2 loops back, seed 3 has no pager.
    milk = f"{PAGED}/zh/乳品/鮮乳"
    add("paged_mart", milk, page('<div id="productgrid">' + tile("Nova 鮮乳 1L", "120", "Nova", "1L")
                                 + tile("green 茶", "35", "null", "6入") + '<div class="prod-tile row"></div>'
                                 + '</div>' + pager("start=24")))
    add("paged_mart", milk + "?start=24", page('<div id="productgrid">' + tile("black 茶", "40", "NovaPlus", "")
                                               + tile("Acme 鮮乳", "99", None, "2L") + "</div>" + pager("start=48")))
    add("paged_mart", milk + "?start=48", page('<div id="productgrid">' + tile("oolong 茶", "50", "Orbit", "")
                                               + "</div>" + pager("start=72", disabled=True)))
    loop = f"{PAGED}/zh/飲品/茶"
    add("paged_mart", loop, page('<div id="productgrid">' + tile("plain 茶", "1", "", "") + "</div>" + pager("start=24")))
    add("paged_mart", loop + "?start=24", page('<div id="productgrid"></div>' + pager("start=0")))
    add("paged_mart", loop + "?start=0", page('<div id="productgrid"></div>' + pager("start=24")))
    add("paged_mart", f"{PAGED}/zh/零食/餅乾", page('<div id="productgrid">' + tile("Zed 餅乾", "$1,299", "Zed", "")
                                                  + "</div>"))
    # An older, different capture of the first page: never the current one.
    add("paged_mart", milk, page('<div id="productgrid">' + tile("old 鮮乳", "1", "Old", "") + "</div>"), minutes=-60)
    # A failed recapture later: must not replace the usable one.
    add("paged_mart", milk, None, status=503, minutes=90)
    add("paged_mart", milk + "?start=48", "<html><body><div id=\"productgrid\">", minutes=95)

    # Promotion retailer.
    promo = page('<div class="promo-card"><h5>Acme 鮮乳(936ml)</h5><ul class="promo-tags"><li>買一</li><li>送一</li>'
                 '</ul><div class="promo-price">$1,299</div></div>'
                 '<div class="promo-card"><h5>茶(600ml(4入))</h5><ul class="promo-tags"></ul>'
                 '<div class="promo-price">2件199元</div></div>'
                 '<div class="promo-card"><div class="promo-price">免費</div></div>'
                 '<div class="promo-card"><h5>豆漿(6入)特價</h5><div class="promo-price">１２９元</div></div>')
    add("promo_mart", f"{PROMO}/promo/a", promo)
    add("promo_mart", f"{PROMO}/promo/a", promo, minutes=1)

    # Shop: category tree (BOM, repeated name), two listing chains, a marker page, item pages.
    tree = {"categories": [
        {"displayName": {"zh_TW": "乳品"}, "shopCategoryKey": "t1", "children": [
            {"displayName": {"zh_TW": "鮮乳"}, "shopCategoryKey": "c1", "children": []},
            {"displayName": {"zh_TW": "鮮乳"}, "shopCategoryKey": "c9", "children": [
                {"displayName": {"zh_TW": "深"}, "shopCategoryKey": "", "children": []}]}]},
        {"displayName": {"zh_TW": "零食"}, "shopCategoryKey": "t2", "children": []}]}
    add("shop_mall", f"{SHOP}/api/categories", "\ufeff" + json.dumps(tree, ensure_ascii=False))

    def card(pid, name, price, prefix=None):
        pre = f'<div class="item-prefix">{prefix}</div>' if prefix is not None else ""
        return (f'<div class="item-card"><a class="item-link" href="{SHOP}/product/{pid}"><img></a>'
                f'<div class="item-name"><span>{name}</span></div><div class="item-price">{price}</div>{pre}</div>')

    add("shop_mall", f"{SHOP}/category/c9", page(f'<link rel="next" href="{SHOP}/category/c9?p=2">'
                                                 '<div class="grid-main">' + card(1, "　【鮮選】 Acme 鮮乳 1.5 L\n", "$120", "限時")
                                                 + card(2, " Nova 茶 200ml*6 ", "$35") + "</div>"))
    add("shop_mall", f"{SHOP}/category/c9?p=2", page(f'<link rel="next" href="{SHOP}/category/c9?p=3">'
                                                     '<div class="grid-main">' + card(1, "dup", "$1") + "</div>"))
    add("shop_mall", f"{SHOP}/category/c9?p=3", page('<div class="grid-main"><p class="empty">查無符合條件的商品。</p></div>'))
    add("shop_mall", f"{SHOP}/category/t2", page('<div class="grid-main">' + card(3, "Zed 餅乾 1,000ml", "$1,050")
                                                 + card(2, "again", "$2") + "</div>"))
    add("shop_mall", f"{SHOP}/product/1", page('<div id="item-detail"><table><tr><td>品牌</td><td>Acme</td></tr>'
                                               '<tr><td>內容量</td><td>1.5 L</td></tr></table></div>'))
    add("shop_mall", f"{SHOP}/product/2", page('<div id="item-detail"><table><tr><td>容量</td><td>x</td></tr></table></div>'))
    add("shop_mall", f"{SHOP}/category/c1", "oops", status=404)

    # API maker.
    add("api_maker", f"{API}/categories", json.dumps({"data": [{"name_zh": "乳品"}, {"name_zh": None}, {"name_zh": "空"}]}))
    add("api_maker", f"{API}/brands", json.dumps({"data": [
        {"brand_category_name_zh": "乳品", "name_zh": "Acme", "brand_id": 7},
        {"brand_category_name_zh": None, "name_zh": "Ghost", "brand_id": "8"},
        {"brand_category_name_zh": "外", "name_zh": "Out", "brand_id": "9"}]}))
    add("api_maker", f"{API}/brands/7/products", json.dumps({"data": [
        {"brand_sub_category_name_zh": "鮮乳", "name_zh": "Acme 鮮乳", "capacity": 936, "barcode": "1"}, "junk",
        {"name_zh": "Acme 茶"}]}))
    add("api_maker", f"{API}/brands/8/products", json.dumps({"data": [{"name_zh": "Ghost 水", "capacity": "1L"}]}))
    add("api_maker", f"{API}/brands/9/products", '{"data": [1, 2')

    # Tile maker.
    tabs = ('<ul class="nav tabs cat"><li><a data-rel="k0">乳品</a></li><li><a data-rel="">其他</a></li>'
            '<li><a data-rel="k1">飲品</a></li><li><a data-rel="k0">乳製品</a></li></ul>')
    tiles = ('<div class="bd"><div class="brand-grid xs"><div class="tile brand k0"><img alt="Acme"></div>'
             '<div class="tile brand k9"><img alt="Nova"></div><div class="tile brand k1"><img alt="Acme"></div>'
             '<div class="tile brand k1"><span>無圖</span></div><p><div class="tile brand k0"><img alt="Deep"></div></p>'
             '</div></div>')
    add("tile_maker", f"{TILES}/brands", page(tabs + tiles))
    add("tile_maker", f"{TILES}/brand/Acme", page('<div class="carousel plist"><div class="pbox">'
                                                  '<a data-rel="101" data-name="Acme 豆漿" href="#">x</a></div>'
                                                  '<div class="pbox"><a data-rel="102" data-name="Acme 茶">y</a></div></div>'))
    add("tile_maker", f"{TILES}/api/product", json.dumps({"html": "<div><span>10顆</span><span>冷藏</span></div>"}),
        key="101", method="POST")
    add("tile_maker", f"{TILES}/api/product", "\ufeff" + json.dumps({"html": 5}), key="102", method="POST")

    # Collection maker.
    add("collection_maker", f"{COLLECT}/collections/c1/products.json?per=1000",
        json.dumps({"products": [{"title": "Acme 餅乾"}, {"title": "Nova 糖果"}]}))

    # Keyword maker.
    add("keyword_maker", f"{KEYWORD}/brands", page('<div class="brand-row wide"><div class="kbrand"><h1> Acme </h1>'
                                                   f'<a href="{KEYWORD}/brand/0">more</a></div></div>'))
    add("keyword_maker", f"{KEYWORD}/brand/0", page(
        '<div class="kitems"><div class="col cell"><h1>全脂鮮乳</h1><div class="mb">保存</div>'
        '<div class="mb">\n 容量： 936 ml\t</div></div><div class="col cell"><h1>礦泉水</h1><div class="mb">x</div></div></div>'))

    # Flyers.
    add("flyer_mart", f"{FLYER}/dm/0", page(f'<div class="custom"><iframe src="{VIEWER}/F1/preview"></iframe></div>'))
    add("flyer_mart", f"{FLYER}/dm/1", page('<div class="custom">none</div>'))
    add("flyer_mart", f"{VIEWER}/F1/view", page('<meta property="og:title" content="第1期.pdf">'), late_days=3)

    rows.append(rows[0])  # the log is at-least-once: one capture twice
    return rows


SEEDS = [
    (1, "paged_mart", PAGED, 1, "乳品/鮮乳", None),
    (2, "paged_mart", PAGED, 2, "飲品/茶", None),
    (3, "paged_mart", PAGED, 3, "零食/餅乾", None),
    (4, "paged_mart", PAGED, 4, "沒有", None),
    (5, "promo_mart", PROMO, 1, "促銷", "promo/a"),
    (6, "promo_mart", PROMO, 2, "空", ""),
    (7, "shop_mall", SHOP, 1, "乳品-鮮乳", None),
    (8, "shop_mall", SHOP, 2, "零食", None),
    (9, "shop_mall", SHOP, 3, "零食 ", None),
    (10, "shop_mall", SHOP, 4, "乳品-鮮乳-深", None),
    (11, "collection_maker", COLLECT, 1, "餅乾", "c1"),
    (12, "collection_maker", COLLECT, 2, "糖", None),
]

KEYWORD_RULES = [
    ("product2category", 1, "鮮乳", "乳品"), ("product2category", 2, "茶", "飲品"),
    ("product2category", 3, "餅乾", "零食"),
    ("product2subcategory", 1, "鮮乳", "鮮乳"), ("product2subcategory", 2, "水", "水"),
    ("subcategory2category", 1, "鮮乳", "乳品"), ("subcategory2category", 2, "礦泉水", "飲品"),
]

BRAND_RULES = [(1, "Acme", "Acme", "Acme Foods"), (2, "Zed", "Zed", None)]


def write_tables(spark, folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    data = {"captures": captures_rows(), "seeds": SEEDS, "keyword_rules": KEYWORD_RULES,
            "brand_rules": BRAND_RULES}
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return folder
