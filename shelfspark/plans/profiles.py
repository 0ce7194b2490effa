"""Page layouts of the captured sites, as declarative extraction profiles, and site constants.

A profile names the container of a page's records, the records, and the fields
of each record (see ``shelfspark.functions.records``). Sites change their markup;
only this module needs to follow.
"""

from __future__ import annotations

from shelfspark.functions.records import Field, HtmlProfile

# Paged retailer: item tiles whose link carries the item data as attributes.
ATTRIBUTE_CARDS = HtmlProfile(
    name="attribute_cards",
    container=("div#productgrid",),
    records='div[class="prod-tile row"]',
    fields=(
        Field("name", ("a.tile-link",), "@data-name"),
        Field("price_text", ("a.tile-link",), "@data-price"),
        Field("site_brand", ("a.tile-link",), "@data-brand"),
        Field("variant", ("a.tile-link",), "@data-variant"),
    ),
)

# Paged retailer: the pager; its second-last item links to the next page.
PAGER_ITEMS = HtmlProfile(
    name="pager_items",
    container=("ul#pager",),
    records="li",
    fields=(
        Field("item_class", (), "@class"),
        Field("onclick", ("a[onclick]",), "@onclick"),
    ),
)

# Promotion retailer: cards with a title, promotion tags and a price text.
PROMO_CARDS = HtmlProfile(
    name="promo_cards",
    container=(),
    records="div.promo-card",
    fields=(
        Field("title", ("h5",)),
        Field("promo", ("ul.promo-tags",)),
        Field("price_text", ("div.promo-price",)),
    ),
)

# Shop: item cards with the item link, name, price and an optional prefix.
SHOP_CARDS = HtmlProfile(
    name="shop_cards",
    container=("div.grid-main",),
    records="div.item-card",
    fields=(
        Field("item_url", ("a.item-link",), "@href"),
        Field("raw_name", ("div.item-name", "span")),
        Field("price_text", ("div.item-price",)),
        Field("prefix", ("div.item-prefix",), missing=""),
    ),
)

# Shop: the next listing page.
NEXT_LINKS = HtmlProfile(
    name="next_links",
    container=(),
    records='link[rel="next"]',
    fields=(Field("href", (), "@href"),),
)

# Shop: rows of the item detail table.
SPEC_TABLE_ROWS = HtmlProfile(
    name="spec_table_rows",
    container=("div#item-detail", "table"),
    records="tr",
    fields=(
        Field("label", ("td",), nth=1),
        Field("value", ("td",), nth=2),
    ),
)

# Keyword manufacturer: brand index entries.
BRAND_LINKS = HtmlProfile(
    name="brand_links",
    container=('div[class="brand-row wide"]',),
    records="div.kbrand",
    fields=(
        Field("brand", ("h1",)),
        Field("href", ("a",), "@href"),
    ),
)

# Keyword manufacturer: item cells; the second detail block holds the capacity.
CAPACITY_CARDS = HtmlProfile(
    name="capacity_cards",
    container=("div.kitems",),
    records='div[class="col cell"]',
    fields=(
        Field("name", ("h1",)),
        Field("raw_spec", ("div.mb",), nth=2),
    ),
)

# Tile manufacturer: category tabs.
CATEGORY_TABS = HtmlProfile(
    name="category_tabs",
    container=('ul[class="nav tabs cat"]',),
    records="a",
    fields=(
        Field("code", (), "@data-rel"),
        Field("label", ()),
    ),
)

# Tile manufacturer: brand tiles, the direct child divs of the grid.
BRAND_TILES = HtmlProfile(
    name="brand_tiles",
    container=("div.bd", 'div[class="brand-grid xs"]'),
    records="div",
    direct=True,
    fields=(
        Field("tile_class", (), "@class"),
        Field("has_img", ("img",), "exists"),
        Field("brand", ("img",), "@alt"),
    ),
)

# Tile manufacturer: every item box of a page, wherever it stands.
ITEM_BOXES = HtmlProfile(
    name="item_boxes",
    container=(),
    records="div.pbox",
    fields=(
        Field("item_id", ("a",), "@data-rel"),
        Field("name", ("a",), "@data-name"),
    ),
)

# Tile manufacturer: item references on a brand page.
ITEM_REFS = HtmlProfile(
    name="item_refs",
    container=('div[class="carousel plist"]',),
    records="div.pbox",
    fields=(
        Field("item_id", ("a",), "@data-rel"),
        Field("name", ("a",), "@data-name"),
    ),
)

# Flyer site: the embedded document viewer, and the viewer page's title.
FLYER_FRAMES = HtmlProfile(
    name="flyer_frames",
    container=("div.custom",),
    records="iframe",
    fields=(Field("src", (), "@src"),),
)
VIEWER_TITLES = HtmlProfile(
    name="viewer_titles",
    container=(),
    records='meta[property="og:title"]',
    fields=(Field("content", (), "@content"),),
)

# Text a shop listing page shows when a category has no items.
SHOP_EMPTY_MARKER = "查無符合條件的商品。"
# Tag the shop puts into item names.
SHOP_TITLE_TAG = "【鮮選】"
# Label in front of capacities on the keyword manufacturer's pages.
CAPACITY_LABEL = "容量："
# Label of the content-quantity row in shop detail tables.
CONTENT_QUANTITY_LABEL = "內容量"
# The promotion page that is recaptured all the time.
WEEKLY_DEALS_URL = "https://www.promo-mart.test/promo/weekly-deals"
# Download endpoint of the flyer viewer.
FLYER_DOWNLOAD_PREFIX = "https://viewer.docs.test/uc?id="
FLYER_DOWNLOAD_SUFFIX = "&export=download"

# Company written on each manufacturer's catalog rows.
COMPANY_API = "味全"
COMPANY_TILES = "統一"
COMPANY_COLLECTIONS = "義美"
COMPANY_KEYWORDS = "光泉"

# Load-table tags: the source tag and each retailer job's name.
LOAD_SOURCE_TAG = "爬蟲"
PROMO_RETAILER = "PromoMart"
PAGED_RETAILER = "PagedMart"
SHOP_RETAILER = "ShopMall"

# Rule set names.
ITEM_TO_CATEGORY = "product2category"
ITEM_TO_SUBCATEGORY = "product2subcategory"
SUBCATEGORY_TO_CATEGORY = "subcategory2category"
BRAND_RULE_SET = "product2brand2manufacturer"
