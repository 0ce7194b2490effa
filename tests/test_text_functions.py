"""Scalar column functions on the edge cases the catalog jobs depend on."""

import pytest
from pyspark.sql import functions as F

from shelfspark.functions import text as T


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("value,expected", [
    ("\n 容量： 936 ml\t", "容量：936ml"),
    ("a　b c", "a　bc"),
    (None, None),
])
def test_remove_whitespace(spark, value, expected):
    assert one(spark, T.remove_whitespace, value) == expected


def test_strip_label_after_whitespace(spark):
    got = one(spark, lambda c: T.strip_label(T.remove_whitespace(c), "容量："), "\n 容量： 936 ml\t")
    assert got == "936ml"


@pytest.mark.parametrize("value,expected", [
    ("$1,299", 1), ("2件199元", 2), ("99.5", 99), ("１２９元", 129), ("免費", None), ("", None), (None, None),
    ("特價＄１５７", 157),
])
def test_first_int(spark, value, expected):
    assert one(spark, T.first_int, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("鮮乳 1.5 L", "1.5 l"), ("米 2KG", "2kg"), ("200ml*6 1.2L", "200ml"), ("油５００ml", "５００ml"),
    ("水 1,000ml", "000ml"), ("500mg", None), ("2公升", None), ("2 large", "2 l"), (None, None),
])
def test_unit_spec(spark, value, expected):
    assert one(spark, T.unit_spec, value) == expected


@pytest.mark.parametrize("value,name,spec", [
    ("鮮乳(936ml)", "鮮乳", "936ml"),
    ("茶(無糖)(600ml)", "茶(無糖)", "600ml"),
    ("茶()", "茶", ""),
    ("茶(600ml(4入))", "茶", "600ml(4入)"),
    ("茶(a(b))特價", "茶", "a(b))特"),
    ("茶（600ml）", "茶（600ml）", None),
    ("茶(6入)特價", "茶(6入)特價", None),
    ("茶))", "茶))", None),
])
def test_split_name_spec(spark, value, name, spec):
    row = spark.createDataFrame([(value,)], "v string").select(
        *[c.alias(n) for c, n in zip(T.split_name_spec(F.col("v")), ["n", "s"])]).first()
    assert (row["n"], row["s"]) == (name, spec)


def test_clean_title_keeps_inner_space(spark):
    got = one(spark, lambda c: T.clean_title(c, "【愛買】"), " 【愛買】 橄欖油 1L\n")
    assert got == " 橄欖油 1L"


def test_clean_title_strips_ideographic_space(spark):
    got = one(spark, lambda c: T.clean_title(c, "【鮮選】"), "　【鮮選】 安秋 全脂綠茶 12入\n")
    assert got == " 安秋 全脂綠茶 12入"


def test_viewer_to_download(spark):
    df = spark.createDataFrame([("https://h/file/d/ID1/preview",)], "v string")
    viewer, file_id = T.viewer_to_download(F.col("v"))
    row = df.select(viewer.alias("v"), file_id.alias("i")).first()
    assert (row["v"], row["i"]) == ("https://h/file/d/ID1/view", "ID1")


@pytest.mark.parametrize("value,expected", [
    ("go('/zh/c?start=24')", "start=24"), ("go('/zh/c')", "/zh/c"), ("go()", None),
])
def test_onclick_query(spark, value, expected):
    assert one(spark, T.onclick_query, value) == expected


def test_last_token(spark):
    assert one(spark, T.last_token, "tile brand k9") == "k9"
    assert one(spark, T.last_token, "tile ") == ""
