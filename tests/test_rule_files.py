"""Rule files keep file order when read; learned rules are saved after the seed rules."""

import json
import os

from shelfspark.plans.rules import save_rules, scan_rule_file


def test_rule_file_order_and_brand_entries(spark, scratch_dir):
    # A small rule file in the JSON-object layout, keys deliberately not sorted.
    doc = {
        "product2category": {"鮮乳": "乳品", "茶": "飲品", "Tea ": "飲品", "油": "油"},
        "product2brand2manufacturer": {"Zed": {"Zed": "Zed Co", "Other": "x"}, "Acme": {"Acme": ""}},
    }
    path = os.path.join(scratch_dir, "rules.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(doc, f, ensure_ascii=False, indent=4)
    words, brands = scan_rule_file(spark, path)
    assert [tuple(r) for r in words.orderBy("priority").collect()] == [
        ("product2category", 1, "鮮乳", "乳品"), ("product2category", 2, "茶", "飲品"),
        ("product2category", 3, "Tea ", "飲品"), ("product2category", 4, "油", "油"),
    ]
    assert [tuple(r) for r in brands.orderBy("priority").collect()] == [(1, "Zed", "Zed", "Zed Co"), (2, "Acme", "Acme", "")]

    learned = spark.createDataFrame([(1, "Nova", "Nova", "Nova")], "learn_pos int, keyword string, brand string, manufacturer string")
    out = os.path.join(scratch_dir, "rules_v2")
    save_rules(brands, learned, out)
    assert [tuple(r) for r in spark.read.parquet(out).orderBy("priority").collect()] == [
        (1, "Zed", "Zed", "Zed Co"), (2, "Acme", "Acme", ""), (3, "Nova", "Nova", "Nova")]
