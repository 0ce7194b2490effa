"""Property tests of column functions and de-duplication."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfspark.functions import text as T
from shelfspark.plans.listings import dedup_keep_first

ALPHABET = "ab茶乳()（）)(12９５0. \n\tmlLKgG*入"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None)
@given(texts)
def test_split_titles_can_be_rebuilt(spark, values):
    name, spec = T.split_name_spec(F.col("v"))
    for row in spark.createDataFrame([(v,) for v in values], "v string").select("v", name.alias("n"), spec.alias("s")).collect():
        assert row.v == row.n if row.s is None else row.v.startswith(f"{row.n}({row.s}") and len(row.v) == len(row.n) + len(row.s) + 2


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3", None]), st.integers(0, 5), st.integers(0, 9)),
                min_size=1, max_size=80))
def test_keep_first_is_order_exact_and_partition_free(spark, rows):
    seen, want = set(), {}
    ordered = sorted(((p, it, k, u) for k, (u, p, it) in enumerate(rows)))
    for p, it, k, u in ordered:
        if u not in seen:
            seen.add(u)
            want[u] = (p, it, k)
    df = spark.createDataFrame([(u, p, it, k) for k, (u, p, it) in enumerate(rows)],
                               "url string, page int, item int, k int")
    for parts in (1, 7):
        got = dedup_keep_first(df.repartition(parts), "url", ["page", "item", "k"]).collect()
        assert {r["url"]: (r["page"], r["item"], r["k"]) for r in got} == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10**12), st.integers(0, 40)), min_size=1, max_size=40))
def test_written_prices_are_read_back(spark, values):
    wide = str.maketrans("0123456789,", "０１２３４５６７８９，")
    texts = [(price, units, form.translate(wide) if price % 2 else form)
             for price, units in values for form in (f"{units}件${price:,}元", f"特價 {price}.50 元 {units} 件")]
    amount, count = T.price_amount_and_units("v")
    for row in spark.createDataFrame(texts, "price long, units long, v string").select("*", amount.alias("a"), count.alias("u")).collect():
        assert (row.a, row.u) == (row.price, row.units or 1)
