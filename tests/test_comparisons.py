"""Price comparison, catalog coverage, promotion changes and uncovered terms on made-up cards."""

import datetime as dt

from shelfspark.operators.classify import keyword_rules_of
from shelfspark.plans import comparisons


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


CARDS = [
    ("promo_mart", "山禾 鮮乳（936ML）", "2件198元"), ("promo_mart", "山禾鮮乳 936ml", "$120"), ("promo_mart", "茶", None),
    ("paged_mart", "山禾鮮乳936ml", "99"), ("paged_mart", "茶", "30"), ("paged_mart", None, "5"), ("paged_mart", "( )", "5"),
    ("shop_mall", "【鮮選】山禾鮮乳 (936ml)", "$1,000"), ("shop_mall", "餅乾", "10"),
]


def cards_of(spark, data):
    return spark.createDataFrame(data, "source string, name string, price_text string")


def test_prices_compare_per_unit_and_spelling(spark):
    prices = comparisons.item_prices(cards_of(spark, CARDS))
    assert rows(comparisons.price_comparison(prices).select(
        "item_key", "promo_price", "paged_price", "shop_price", "n_retailers", "cheapest")) == [
        ("山禾鮮乳936ml", 99.0, 99.0, 1000.0, 3, "paged_mart")]


def test_catalog_items_without_a_seller_stay(spark):
    items = spark.createDataFrame(
        [("api_maker", "山禾鮮乳", "936ML"), ("api_maker", "山禾 鮮乳", "936ml"), ("tile_maker", "餅乾", None),
         ("tile_maker", "豆漿", "1L"), ("tile_maker", None, "1L"), ("tile_maker", " ", None)],
        "source string, name string, spec string")
    got = comparisons.catalog_coverage(items, comparisons.item_prices(cards_of(spark, CARDS)))
    assert rows(got) == sorted([("api_maker", "山禾鮮乳936ml", 3, 99.0), ("tile_maker", "餅乾", 1, 10.0),
                                ("tile_maker", "豆漿1l", 0, None)], key=repr)


def test_promo_changes(spark):
    def body(*cards):
        return "<html><body>" + "".join(
            f'<div class="promo-card"><h5>{title}</h5><div class="promo-price">{price}</div></div>' for title, price in cards
        ) + '<div class="promo-card"></div></body></html>'

    start = dt.datetime(2026, 5, 1, 8, 50)
    bodies = [body(("a", "10"), ("b", "20"), ("c", "free")), body(("b", "25"), ("b", "30"), ("c", "free"), ("a", "10")),
              body(("c", "5"), ("a", "10"), ("d", "1")), body()]
    data = [("u", i, start + dt.timedelta(minutes=30 * i), text) for i, text in enumerate(bodies)]
    data += [data[1], ("v", 9, start, bodies[0])]
    usable = spark.createDataFrame(data, "url string, capture_id long, captured_at timestamp, body string")
    assert rows(comparisons.promo_changes(usable)) == sorted([
        ("u", 1, "b", "repriced", 20, 25), ("u", 2, "b", "removed", 25, None), ("u", 2, "c", "repriced", None, 5),
        ("u", 2, "d", "added", None, 1), ("u", 3, "a", "removed", 10, None), ("u", 3, "c", "removed", 5, None),
        ("u", 3, "d", "removed", 1, None)], key=repr)


def test_uncovered_terms(spark):
    rules = keyword_rules_of(spark.createDataFrame(
        [("s", 1, "茶", "飲品")], "rule_set string, priority int, keyword string, value string"), "s")
    names = ["Premium洗衣精", "Premium 洗衣精 2", "洗衣粉x", "烏龍茶葉", "烏龍茶包", "洗衣精premium", "", None]
    cards = cards_of(spark, [("paged_mart", name, None) for name in names + names[:2]])
    assert rows(comparisons.uncovered_terms(cards, rules)) == sorted([("Premium", 2), ("洗衣", 4), ("洗衣精", 3)], key=repr)
