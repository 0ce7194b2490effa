"""Price histories as periods: what an item cost in a market, from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.plans.card_store import stored_cards
from shelfspark.plans.comparisons import item_prices

ITEM = ["source", "market", "item_key"]


def page_markets(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """The market of every page: source, url and the longest base URL of the source's seeds that it is below, or ''."""
    urls = pages.select("source", "url").distinct()
    # What stands before each slash of the URL may be a base URL.
    slashes = F.sequence(F.lit(1), F.size(F.split("url", "/")) - 1)
    above = urls.filter(F.col("url").contains("/")).select("source", "url", F.explode(
        F.transform(slashes, lambda i: F.call_function("substring_index", F.col("url"), F.lit("/"), i))).alias("base_url"))
    bases = seeds.select("source", "base_url").distinct()
    found = above.join(bases, ["source", "base_url"]).groupBy("source", "url").agg(
        F.max(F.struct(F.length("base_url"), "base_url")).alias("longest"))
    return urls.join(found, ["source", "url"], "left").select(
        "source", "url", F.coalesce("longest.base_url", F.lit("")).alias("market"))


def runs(observed: DataFrame, within: list[str]) -> DataFrame:
    """Merges neighbours with equal prices: one row per run, with its first time and its observations.

    ``observed`` has the item columns, valid_from, price and n_seen; runs do not cross
    the groups that ``within`` names.
    """
    order = Window.partitionBy(*within).orderBy("valid_from")
    changed = ~F.lag("price").over(order).eqNullSafe(F.col("price"))
    numbered = observed.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(order))
    return numbered.groupBy(*within, "_run").agg(
        F.min("valid_from").alias("valid_from"), F.first("price").alias("price"), F.sum("n_seen").alias("n_seen")).drop("_run")


def price_periods(captures: DataFrame, store: DataFrame, seeds: DataFrame) -> DataFrame:
    """Periods of equal price: source, market, item_key, valid_from, valid_to, price, n_seen.

    ``captures`` are the retailers' page captures with the digest of their body, ``store``
    holds the cards of each body. An item's price in a capture is its least one there. A
    period begins with the first capture that shows a new price and ends with the next
    period's begin; the last one is open (null).

    Pages that are captured all the time have long histories. Their observations are first
    merged within each hour, so that only price changes and hours meet in one task.
    """
    prices = item_prices(stored_cards(store), by=("source", "digest"))
    placed = captures.join(page_markets(captures, seeds), ["source", "url"])
    observed = placed.join(prices, ["source", "digest"]).groupBy(*ITEM, "captured_at").agg(F.min("price").alias("price"))
    hourly = observed.select(*ITEM, F.date_trunc("hour", "captured_at").alias("hour"), F.col("captured_at").alias("valid_from"),
                             "price", F.lit(1).cast("long").alias("n_seen"))
    periods = runs(runs(hourly, [*ITEM, "hour"]), ITEM)
    following = F.lead("valid_from").over(Window.partitionBy(*ITEM).orderBy("valid_from"))
    return periods.select(*ITEM, "valid_from", following.alias("valid_to"), "price", "n_seen")
