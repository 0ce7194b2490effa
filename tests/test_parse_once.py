from pyspark.sql import functions as F

from shelfspark.plans import listings, profiles
from shelfspark.plans.context import Inputs


def test_listing_pages_are_parsed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    pages = spark.range(20).select(
        F.concat(F.lit("https://shop.test/category/"), "id").alias("url"), F.timestamp_seconds("id").alias("captured_at"),
        F.lit("shop_mall").alias("source"), F.lit('<html><link rel="next" href="/2"></html>').alias("body"))
    inputs = Inputs(spark, "unused")
    inputs.listing_latest = pages.mapInArrow(count, pages.schema)
    assert inputs.listing_parsed.filter("kind = 'next' AND f1 = '/2'").count() == 20
    # Each retailer's pages are read apart.
    assert read.value == 2 * 20


def test_first_shop_cards_are_picked_once(spark):
    cards = spark.createDataFrame(
        [("/category/1", 2, "/product/1", "Alpen milk 1 L", "$6", ""), ("/category/1", 1, "/product/1", "Alpen milk", "$5", "")],
        "url string, item_pos int, item_url string, raw_name string, price_text string, prefix string")
    chains = spark.createDataFrame([(1, 1, "/category/1")], "seed_id long, page_no int, url string")
    requests = spark.createDataFrame([(1, "shop_mall")], "seed_id long, source string")
    words = spark.createDataFrame([(profiles.ITEM_TO_CATEGORY, 1, "milk", "dairy")], "rule_set string, priority int, keyword string, value string")
    brands = spark.createDataFrame([(1, "Alpen", "Alpen", "Alpen")], "priority int, keyword string, brand string, manufacturer string")
    rows = listings.shop_listings(cards, chains, requests, words, brands)
    assert [tuple(row) for row in rows.select("category", "brand", "price").collect()] == [("dairy", "Alpen", 5)]
    # Category and brand matching each read the picked cards twice; none of that may pick them again.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("min(struct(seed_id") <= 1
