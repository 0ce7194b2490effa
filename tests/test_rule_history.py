"""Brand rules learned over time against a walk over made-up captures."""

import datetime as dt
import random

from shelfspark.plans import rule_history as history
from shelfspark.plans.card_store import STORE_SCHEMA

START = dt.datetime(2026, 5, 1)
SEEDS = [("Nova", "Nova", "Nova Inc"), ("Nil", "Nil", None)]
BRANDS = ["ab", "abc", "abcd", "Nova", "x", "xy", "zz", "null", "", None]


def made_up():
    draw = random.Random(6)
    captures, cards, paged, promo = [], [], [], []
    for i in range(120):
        source = "paged_mart" if i % 2 else "promo_mart"
        moment = START + dt.timedelta(hours=i // 3)
        digest = f"d{i % 60}"
        captures.append((i, source, "u", moment, digest))
        if i < 60:
            for pos in range(1, 4):
                name = draw.choice(["tea ", "milk ", "soap "]) + (draw.choice(BRANDS[:7]) if draw.random() < 0.4 else "q")
                cards.append((source, digest, "card", pos, name, draw.choice(BRANDS[:4] + BRANDS) if source == "paged_mart" else "", draw.choice(BRANDS), None))
        for card in cards:
            if card[:2] == (source, digest):
                (paged if source == "paged_mart" else promo).append((moment, i, card[3], card[4], card[6]))
    return captures, cards, paged, promo


def walk(paged, promo):
    learned = []
    for moment, _, _, name, brand in sorted(paged, key=lambda row: row[:3]):
        brand = "" if brand in (None, "null") else brand
        known = [seed[0] for seed in SEEDS] + [keyword for keyword, _ in learned]
        if brand and not name.startswith("soap") and not any(keyword in name or keyword in brand for keyword in known):
            learned.append((brand, moment))
    rows = []
    for moment, capture_id, pos, title, _ in promo:
        if title.startswith("soap"):
            continue
        rules = [(k, b, m, None) for k, b, m in SEEDS] + [(k, k, k, at) for k, at in learned if at < moment]
        brand, maker, at = next(((b, m, at) for k, b, m, at in rules if k in title), ("", "", None))
        rows.append((capture_id, pos, moment, title, brand, maker, at))
    return learned, rows


def test_rules_apply_from_the_capture_that_taught_them(spark, scratch_dir):
    captures, cards, paged, promo = made_up()
    log = spark.createDataFrame(captures, "capture_id long, source string, url string, captured_at timestamp, digest string")
    store = spark.createDataFrame(cards, STORE_SCHEMA)
    words = spark.createDataFrame([(history.P.ITEM_TO_CATEGORY, 1, "tea", "drinks"), (history.P.ITEM_TO_CATEGORY, 2, "milk", "dairy")],
                                  "rule_set string, priority int, keyword string, value string")
    brands = spark.createDataFrame([(i, *seed) for i, seed in enumerate(SEEDS)], "priority int, keyword string, brand string, manufacturer string")
    learned, rows = walk(paged, promo)

    whole, halves = f"{scratch_dir}/whole", f"{scratch_dir}/halves"
    history.learn_from(history.first_seen_cards(log, store), words, brands, whole)
    for part in (log.filter("capture_id < 50"), log.filter("capture_id >= 50")):
        history.learn_from(history.first_seen_cards(part, store), words, brands, halves)
    for path in (whole, halves):
        saved = history.read_learned(spark, path).orderBy("learn_pos").collect()
        assert [(row.keyword, row.learned_at) for row in saved] == learned
        assert [row.learn_pos for row in saved] == list(range(1, len(learned) + 1))
    got = history.promo_brands(log, store, words, brands, history.read_learned(spark, whole))
    assert len(learned) > 2 and sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
