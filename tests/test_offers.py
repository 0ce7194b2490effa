"""Effective promotion prices, best pack sizes, match candidates and shelf votes on made-up cards."""

import random

import pytest

from shelfspark.plans import offers, suggestions


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("promo,price_text,expected", [
    ("買2送1", "$90", (90.0, 60.0, 3)), ("第二件6折", "100", (100.0, 80.0, 2)), ("第二件 85 折", "100", (100.0, 92.5, 2)),
    ("任選3件$99", "$50", (50.0, 33.0, 3)), ("任選３件＄1,299", "500", (500.0, 433.0, 3)), ("任選3件$99", "20", (20.0, 20.0, 1)),
    ("買1送1 第二件5折", "2件100元", (50.0, 25.0, 2)), ("買2送2買1送1", "10", (10.0, 5.0, 2)), ("買0送1第二件0折任選0件$1", "7", (7.0, 7.0, 1)),
    ("任選2件$200", "2件200元", (100.0, 100.0, 2)), (None, "7", (7.0, 7.0, 1)), ("買1送1", "免費", None), ("買1送1", None, None),
])
def test_effective_prices(spark, promo, price_text, expected):
    cards = spark.createDataFrame([("u", 1, "t", promo, price_text)], "url string, item_pos int, title string, promo string, price_text string")
    assert [tuple(r)[3:] for r in offers.effective_prices(cards).collect()] == ([expected] if expected else [])


@pytest.mark.parametrize("name,expected", [
    ("水 1,000ML", ("水", "l", 1.0)), ("茶330ml*6", ("茶", "l", 1.98)), ("奶（1.5L）(4入)", ("奶4入", "l", 1.5)),
    ("奶1.5l(4入)", ("奶", "l", 6.0)), ("米 2公升 5kg", ("米5kg", "l", 2.0)), ("糖 500 g", ("糖", "kg", 0.5)), ("2 large 蛋 3kg", ("2large蛋", "kg", 3.0)),
    ("水0ml", None), ("500ml", None), ("米", None), ("", None), ("水" + "9" * 5000 + "ml", None),
])
def test_sizes_in_names(name, expected):
    found = offers.size_of(name)
    assert (found and found[:3]) == expected


def test_best_pack_sizes(spark):
    data = [("promo_mart", "茶 500ml", "20"), ("paged_mart", "茶 500ML", "2件40元"), ("shop_mall", "【鮮選】茶1l", "40"), ("shop_mall", "茶1l", "45"),
            ("shop_mall", "米1kg", "9"), ("paged_mart", "米1000g", "8"), ("paged_mart", None, "1"), ("paged_mart", "鹽1g", None), ("paged_mart", "茶 5kg", "1")]
    cards = spark.createDataFrame(data + data, "source string, name string, price_text string")
    assert rows(offers.best_pack_sizes(cards)) == [("茶", "l", 2, 0.5, 40.0, "paged_mart")]


def test_match_candidates_equal_brute_force(spark):
    draw = random.Random(5)
    words = ["山禾", "鮮乳", "低脂", "高鈣", "優格", "豆漿", "nova", "烏龍", "茶葉", "936ml", "1l", "500g"]
    names = sorted({"".join(draw.sample(words, draw.randint(1, 5))) for _ in range(400)})
    unsold, sold = names[::2] + ["a"], names[1::2] + ["b"]
    brands = [(1, "NOVA", "Nova", None), (2, "山禾", "Sunhe", ""), (3, " ", "Blank", "")]

    def brand(key):
        return next((brand for _, word, brand, _ in brands if word.strip() and word.lower() in key), None)

    def pairs(key):
        return {key[i:i + 2] for i in range(len(key) - 1)}

    want = []
    for key in unsold:
        found = [(-len(pairs(key) & pairs(other)) / len(pairs(key) | pairs(other)), other) for other in sold
                 if brand(key) == brand(other) and [c for c in key if c.isdigit()] == [c for c in other if c.isdigit()]
                 and pairs(key) and 5 * len(pairs(key) & pairs(other)) >= 3 * len(pairs(key) | pairs(other))]
        if found:
            want.append(("m", key, min(found)[1], -min(found)[0], 2.0))
    coverage = spark.createDataFrame([("m", key, 0, None) for key in unsold] + [("m", "sold", 1, 5.0)],
                                     "source string, item_key string, n_retailers int, min_price double")
    prices = spark.createDataFrame([(source, key, price) for key in sold for source, price in (("x", 3.0), ("y", 2.0))],
                                   "source string, item_key string, price double")
    rules = spark.createDataFrame(brands, "priority int, keyword string, brand string, manufacturer string")
    assert len(want) > 20 and rows(suggestions.match_candidates(coverage, prices, rules)) == sorted(want, key=repr)


def test_categories_by_shelf(spark):
    listed = [("a", "A", "茶"), ("b", "B", "茶"), ("c", "C", "米"), ("d", "D", ""), ("e", "E", ""), ("f", "F", ""), (None, "G", "")]
    listings = spark.createDataFrame(listed, "request_url string, product_name string, category string")
    shelves = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (1, "d"), (1, "d"), (2, "c"), (2, "d"), (2, "e"), (3, "f"), (2, None), (4, "gone")],
                                    "shelf int, item_url string")
    assert rows(suggestions.categories_by_shelf(listings, shelves)) == [
        ("d", "D", "米", 2, 4), ("e", "E", "米", 1, 1), ("f", "F", None, 0, 0)]
