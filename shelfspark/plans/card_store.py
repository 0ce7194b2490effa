"""Cards of every page that the retailers ever served, each distinct body parsed once.

Pages are captured again and again with the same body. The store keeps the cards of a
body under the body's digest, and a row for every body that was looked at, usable or not.
``add_pages`` validates and parses only bodies that the store has not seen; the bodies
of all other captures are not even shuffled. A load that broke off is completed by the
next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.extract import extract_html_many
from shelfspark.plans import profiles as P
from shelfspark.sources import captures as C
from shelfspark.sources.tables import kept_table, stored

# Where each retailer's cards have their name and price text.
CARDS = {
    "promo_mart": (P.PROMO_CARDS, "title", "price_text"),
    "paged_mart": (P.ATTRIBUTE_CARDS, "name", "price_text"),
    "shop_mall": (P.SHOP_CARDS, "raw_name", "price_text"),
}
STORE_SCHEMA = "source string, digest string, kind string, item_pos int, f1 string, f2 string, f3 string, f4 string"


def card_pages() -> Column:
    """Captures that can show cards: answered pages of the retailers, for the shop its category pages."""
    source, page = F.col("source"), F.col("request_key") == ""
    shown = (source == "promo_mart") | ((source == "paged_mart") & page) | (
        (source == "shop_mall") & page & F.col("url").contains("/category/"))
    return shown & (F.col("status_code") == 200) & F.col("body").isNotNull() & (F.col("body") != "")


def page_captures(log: DataFrame) -> DataFrame:
    """Captures that can show cards, once each, with their body's digest instead of the body."""
    return log.filter(card_pages()).select(
        "capture_id", "source", "url", "captured_at", F.sha2("body", 256).alias("digest")).dropDuplicates(["capture_id"])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return kept_table(spark, path, STORE_SCHEMA)


def add_pages(log: DataFrame, path: str) -> int:
    """Parses the bodies of ``log`` that the store at ``path`` lacks, and returns how many those are."""
    seen = read_store(log.sparkSession, path).filter("kind = 'page'").select("source", "digest")
    bodies = page_captures(log).groupBy("source", "digest").agg(F.min("capture_id").alias("capture_id"))
    new = stored(bodies.join(seen, ["source", "digest"], "left_anti"))
    pages = C.fetch_captures(log, new).withColumn("status_code", F.lit(200))
    no_results = (F.col("source") == "shop_mall") & F.col("body").contains(P.SHOP_EMPTY_MARKER)
    usable = C.usable_captures(C.capture_checks(pages)).filter(~no_results)
    usable = stored(usable.select("source", "digest", "body"))
    rows = new.select("source", "digest", F.lit("page").alias("kind"))
    for source, (profile, _, _) in CARDS.items():
        shown = usable.filter(F.col("source") == source)
        cards = extract_html_many(shown, [("card", profile)], ["source", "digest"]).filter("kind = 'card'")
        rows = rows.unionByName(cards, allowMissingColumns=True)
    columns = [field.split()[0] for field in STORE_SCHEMA.split(", ")]
    rows.select(*(F.col(name) for name in columns)).write.mode("append").parquet(path)
    return new.count()


def stored_cards(store: DataFrame) -> DataFrame:
    """The cards of every stored body: source, digest, item_pos, name, price_text."""
    def field(which: int) -> Column:
        column = F.lit(None).cast("string")
        for source, (profile, *names) in CARDS.items():
            place = profile.field_names.index(names[which]) + 1
            column = F.when(F.col("source") == source, F.col(f"f{place}")).otherwise(column)
        return column

    return store.filter("kind = 'card'").select(
        "source", "digest", "item_pos", field(0).alias("name"), field(1).alias("price_text"))
