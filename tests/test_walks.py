"""The paged retailer job on the given tables against a sequential walk of the same pages."""

import os

import pytest
from pyspark.sql import functions as F

from shelfspark.operators.classify import brand_rules_ranked
from shelfspark.plans import crawl, listings
from shelfspark.plans.context import Inputs


def walk_chain(start, nxt):
    seen, url = [], start
    while url is not None and url in nxt and url not in seen:
        seen.append(url)
        url = nxt[url]
    return seen


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_chains_learning_and_brands(spark, data_root, folder_name):
    inputs = Inputs(spark, os.path.join(data_root, folder_name))
    _, visitable, _ = inputs.chain_parts
    nxt = {r["url"]: r["next_url"] for r in visitable.collect()}
    starts = inputs.requests.filter(F.col("source").isin("paged_mart", "shop_mall")).collect()
    want_chains = {(r["seed_id"], i + 1, u) for r in starts for i, u in enumerate(walk_chain(r["start_url"], nxt))}
    assert {tuple(r) for r in inputs.chains.collect()} == want_chains

    raw = listings.paged_cards(crawl.paged_cards_of(inputs.listing_parsed), inputs.chains, inputs.requests, inputs.keyword_rules)
    raw_rows = sorted(raw.collect(), key=lambda r: (r["seed_id"], r["page_no"], r["item_pos"]))
    rules = {}
    for r in brand_rules_ranked(inputs.brand_rules).orderBy("rank").collect():
        rules.setdefault(r["keyword"], (r["brand"], r["manufacturer"]))
    learned, want = [], {}
    for r in raw_rows:
        key = (r["seed_id"], r["page_no"], r["item_pos"])
        if r["category"] == "":
            continue
        name, brand = r["name"], r["shown_brand"] or ""
        if not name:
            want[key] = ("", "")
            continue
        hit = next((bm for k, bm in rules.items() if k in brand or k in name), None)
        if hit is None and brand:
            rules[brand] = (brand, brand)
            learned.append((brand, r["url"], r["item_pos"]))
            hit = (brand, brand)
        want[key] = hit or ("", "")

    rows, rules_df = listings.paged_listings(crawl.paged_cards_of(inputs.listing_parsed), inputs.chains, inputs.requests,
                                             inputs.keyword_rules, inputs.brand_rules, keep_all=True)
    got_learned = [(r["keyword"], r["first_url"], r["first_item_pos"]) for r in rules_df.orderBy("learn_pos").collect()]
    assert got_learned == learned
    got = {(r["seed_id"], r["page_no"], r["item_pos"]): (r["brand"], r["manufacturer"])
           for r in rows.filter(F.col("category") != "").collect()}
    assert got == want
