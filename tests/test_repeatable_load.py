"""A load that can be repeated: reruns add nothing, broken loads are completed."""

import datetime as dt

from shelfspark.plans import jobs
from shelfspark.plans.loads import LOAD_SCHEMA, append_missing

NOW = dt.datetime(2026, 5, 1, 8, 0, 0, 123456)


def row(name, promo, moment=NOW):
    return ("c", "u", "s", "r", name, "cat", "m", "b", "", "12", promo, 0, "", moment)


def test_only_missing_rows_are_added(spark, scratch_dir):
    path = f"{scratch_dir}/items"
    rows = [row("a", None), row("a", ""), row("b", "x"), row("b", "x"), row("b", "x", NOW + dt.timedelta(microseconds=1))]
    load = spark.createDataFrame(rows, LOAD_SCHEMA)
    assert append_missing(load.limit(0), path).count() == 0
    assert append_missing(load.filter("name = 'a'"), path).count() == 2
    for _ in range(2):
        assert sorted(map(tuple, append_missing(load, path).collect()), key=str) == sorted(set(rows), key=str)


def test_the_job_loads_all_retailers_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = jobs.repeatable_load(spark, folder).collect()
    assert {item.retailer for item in first} == {"WebCrawler_PromoMart", "WebCrawler_PagedMart", "WebCrawler_ShopMall"}
    assert all(item.create_date for item in first)
    shop = jobs.shop_load_rows(spark, folder).drop("create_date").distinct().count()
    assert sum(item.retailer == "WebCrawler_ShopMall" for item in first) == shop
    assert sorted(map(str, jobs.repeatable_load(spark, folder).collect())) == sorted(map(str, first))
