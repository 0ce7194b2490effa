"""Brand-rule learning: the distributed rounds against the sequential walk."""

import random

from shelfspark.operators.learn import apply_learned, learn_rules
from shelfspark.plans import listings


def sequential(rows, seed_keywords):
    """Walks rows in order; returns (learned brands in order, resolved brand per seq)."""
    rules = list(seed_keywords)
    learned, resolved = [], {}
    for seq, name, brand in rows:
        if not name:
            resolved[seq] = ""
            continue
        hit = next((k for k in rules if k in brand or k in name), None)
        if hit is None and brand:
            rules.append(brand)
            learned.append((brand, seq))
            hit = brand
        resolved[seq] = hit or ""
    return learned, resolved


def distributed(spark, rows, seed_keywords):
    df = spark.createDataFrame(rows, "seq int, name string, brand string")
    seeded = [(s, n, b) for s, n, b in rows
              if n and not any(k in b or k in n for k in seed_keywords)]
    cands = spark.createDataFrame([(s, n, b) for s, n, b in seeded if b], "seq int, name string, brand string")
    learned = learn_rules(cands)
    got_learned = [(r["keyword"], r["learn_seq"]) for r in learned.orderBy("learn_pos").collect()]
    applied = apply_learned(df.filter(df.seq.isin([s for s, _, _ in seeded] or [-1])), learned)
    names = {r["learn_pos"]: r["keyword"] for r in learned.collect()}
    by_learning = {r["seq"]: names.get(r["learned_pos"], "") for r in applied.collect()}
    return got_learned, by_learning


def test_worked_example(spark):
    rows = [
        (0, "Nova tea", ""), (1, "green tea", "Nova"), (2, "Nova milk tea", ""), (3, "black tea", "NovaPlus"),
        (4, "Nova style tea", "Orbit"), (5, "oolong tea", "Orbit"), (6, "Acme tea", "Other"), (7, "plain tea", ""),
    ]
    learned, by_learning = distributed(spark, rows, ["Acme"])
    assert learned == [("Nova", 1), ("Orbit", 5)]
    assert {s: by_learning.get(s, "") for s in (0, 1, 2, 3, 4, 5, 7)} == {
        0: "", 1: "Nova", 2: "Nova", 3: "Nova", 4: "Nova", 5: "Orbit", 7: ""}


def test_random_inputs_match_the_sequential_walk(spark):
    rnd = random.Random(5)
    pieces = ["No", "va", "Or", "bit", "Ac", "me", "X", ""]
    for trial in range(4):
        rows = []
        for seq in range(60):
            brand = "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 2)))
            name = "".join(rnd.choice(pieces + [" tea"]) for _ in range(rnd.randint(0, 3)))
            rows.append((seq, name, brand))
        seeds = ["Acme"]
        want_learned, want_resolved = sequential(rows, seeds)
        got_learned, by_learning = distributed(spark, rows, seeds)
        assert got_learned == want_learned, trial
        for seq, name, brand in rows:
            if name and not any(k in brand or k in name for k in seeds):
                assert by_learning.get(seq, "") == want_resolved[seq], (trial, seq)


def test_learning_does_not_depend_on_partitioning(spark):
    rnd = random.Random(9)
    pieces = ["No", "va", "Or", "bit", "Ze", "d"]
    rows = [(s, "".join(rnd.choice(pieces) for _ in range(2)), "".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 2))))
            for s in range(80)]
    cands = spark.createDataFrame(rows, "seq int, name string, brand string")
    results = []
    for parts in (1, 5, 13):
        learned = learn_rules(cands.repartition(parts))
        results.append([(r["learn_pos"], r["keyword"], r["learn_seq"]) for r in learned.orderBy("learn_pos").collect()])
    assert results[0] == results[1] == results[2]
    assert [k for _, k, _ in results[0]] == [b for b, _ in sequential(rows, [])[0]]


def test_market_order_decides_what_is_learned(spark):
    """Seeds alternate between two markets; a longer brand is learned only if it comes first."""
    requests = spark.createDataFrame(
        [(1, "paged_mart", "a", 1), (2, "paged_mart", "b", 1), (3, "paged_mart", "a", 2)],
        "seed_id long, source string, base_url string, seed_pos int")
    chains = spark.createDataFrame([(i, 1, f"u{i}") for i in (1, 2, 3)], "seed_id long, page_no int, url string")
    tiles = spark.createDataFrame(
        [(f"u{i}", 1, "tea", "1", brand, None) for i, brand in ((1, "Orbit"), (2, "Nova"), (3, "NovaPlus"))],
        "url string, item_pos int, name string, price_text string, site_brand string, variant string")
    words = spark.createDataFrame([("product2category", 1, "tea", "drinks")],
                                  "rule_set string, priority int, keyword string, value string")
    brands = spark.createDataFrame([], "priority int, keyword string, brand string, manufacturer string")

    def learned(*order):
        _, rules = listings.paged_listings(tiles, chains, requests, words, brands, seed_order=order)
        return [r.keyword for r in rules.orderBy("learn_pos").collect()]

    assert learned() == ["Orbit", "Nova"]
    assert learned("base_url", "seed_pos") == ["Orbit", "NovaPlus", "Nova"]
