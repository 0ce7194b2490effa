"""Price periods against a walk over made-up captures; the card store parses each body once."""

import datetime as dt
import random
from collections import defaultdict

from shelfspark.plans import card_store
from shelfspark.plans.price_periods import page_markets, price_periods
from shelfspark.sources.tables import CAPTURES

START = dt.datetime(2026, 5, 1, 8, 50)
SEEDS = [("promo_mart", "https://p.test"), ("promo_mart", "https://p.test/m1"), ("shop_mall", "https://p.test/m1/x")]


def page(cards):
    return "<html>" + "".join(f'<div class="promo-card"><h5>{name}</h5><div class="promo-price">{price}</div></div>'
                              for name, price in cards) + "</html>"


def captures():
    draw = random.Random(2)
    rows = []
    for i in range(300):
        url = draw.choice(["https://p.test/a", "https://p.test/m1/a", "https://p.test/m1x/b", "nowhere"])
        cards = [(draw.choice(["Tea", "Ｔ ea", "Milk"]), draw.choice(["10", "2件20元", "12"])) for _ in range(2)]
        body = draw.choice([page(cards)] * 9 + [page(cards)[:-7]])  # some bodies are cut off
        moment = START + dt.timedelta(minutes=draw.randrange(600))
        rows.append((i, "promo_mart", url, "", "GET", draw.choice([200, 200, 200, 503]), moment, moment, body))
    return rows + rows[:20]


def walked(rows):
    prices = defaultdict(dict)
    for _, _, url, _, _, status, moment, _, body in {row[0]: row for row in rows}.values():
        if status != 200 or not body.endswith("</html>"):
            continue
        market = "https://p.test/m1" if "/m1/" in url else "https://p.test" if "/" in url else ""
        for card in body.split("<h5>")[1:]:
            name = "milk" if card.startswith("Milk") else "tea"
            price = 12.0 if ">12<" in card else 10.0
            seen = prices[market, name]
            seen[moment] = min(price, seen.get(moment, price))
    for (market, name), seen in prices.items():
        periods = []
        for moment in sorted(seen):
            if periods and periods[-1][1] == seen[moment]:
                periods[-1][2] += 1
            else:
                periods.append([moment, seen[moment], 1])
        for place, (begin, price, n_seen) in enumerate(periods):
            yield "promo_mart", market, name, begin, periods[place + 1][0] if place + 1 < len(periods) else None, price, n_seen


def test_periods_equal_a_walk_and_loads_add_up(spark, scratch_dir):
    rows = captures()
    log = spark.createDataFrame(rows, CAPTURES)
    seeds = spark.createDataFrame(SEEDS, "source string, base_url string")
    path = f"{scratch_dir}/store"
    first = card_store.add_pages(log.filter("capture_id < 100"), path)
    second = card_store.add_pages(log, path)
    usable = {row[8] for row in rows if row[5] == 200}
    assert (first, first + second) == (len({row[8] for row in rows if row[0] < 100 and row[5] == 200}), len(usable))
    assert card_store.add_pages(log, path) == 0
    got = price_periods(card_store.page_captures(log), card_store.read_store(spark, path), seeds)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(walked(rows), key=str)


def test_markets(spark):
    pages = spark.createDataFrame([("promo_mart", "https://p.test/m1/a/b"), ("shop_mall", "https://p.test/m1/a"), ("promo_mart", None)],
                                  "source string, url string")
    found = page_markets(pages, spark.createDataFrame(SEEDS, "source string, base_url string"))
    assert {row.source: row.market for row in found.collect() if row.url} == {"promo_mart": "https://p.test/m1", "shop_mall": ""}
