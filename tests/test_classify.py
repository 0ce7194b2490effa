"""Ordered keyword rules on a few invented ones, with answers worked out by hand."""

from shelfspark.operators.classify import classify, keyword_rules_of, resolve_brand


def rule_table(spark, pairs):
    rows = [("s", i, keyword, value) for i, (keyword, value) in enumerate(pairs, 1)]
    return keyword_rules_of(spark.createDataFrame(rows[::-1], "rule_set string, priority int, keyword string, value string"), "s")


def classified(spark, names, pairs):
    df = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    return [row.c for row in classify(df, "name", rule_table(spark, pairs), "c").orderBy("id").collect()]


def test_first_rule_wins(spark):
    pairs = [("bolt", "fastener"), ("old", "vintage"), ("cold", "chilled"), ("Ring", "seal"), ("ring ", "band"), ("ｂ", "wide")]
    names = ["cold bolt", "cold milk", "Ring", "ring", "ring x", "ｂolt", "none", "", None, "cold bolt"]
    assert classified(spark, names, pairs) == ["fastener", "vintage", "seal", "", "band", "wide", "", "", "", "fastener"]


def test_empty_keyword_matches_every_non_empty_text(spark):
    assert classified(spark, ["x", "", None, "zz"], [("zz", "a"), ("", "b")]) == ["b", "", "", "a"]


def test_many_rules(spark):
    pairs = [(f"k{i:04d}", f"v{i}") for i in range(3000)]
    assert classified(spark, ["xx k2999 k0007", "k2998", "none"], pairs) == ["v7", "v2998", ""]


def test_resolve_brand_checks_brand_or_name_by_rule_order(spark):
    rules = spark.createDataFrame(
        [(1, "Acme", "Acme", "Acme Co"), (2, "Nova", "Nova", None), (3, "tea", "TeaBrand", "")],
        "rank int, keyword string, brand string, manufacturer string")
    rows = [(1, "green tea", "Nova"), (2, "Nova tea", "Acme"), (3, "", "Acme"), (4, "juice", "")]
    got = resolve_brand(spark.createDataFrame(rows, "id int, name string, site string"), ["name", "site"], rules)
    assert {r["id"]: (r["brand"], r["manufacturer"]) for r in got.collect()} == {
        1: ("Nova", None), 2: ("Acme", "Acme Co"), 3: ("", ""), 4: ("", "")}
