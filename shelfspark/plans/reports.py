"""Reports over listings and captures: counts, price quantiles, a price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import text as T
from shelfspark.plans import extracts


def category_counts(listings: dict[str, DataFrame]) -> DataFrame:
    """Rows and branded rows per (source, category), '' being a category of its own."""
    out = None
    for source, rows in listings.items():
        part = rows.select(F.lit(source).alias("source"), "category", "brand")
        out = part if out is None else out.unionByName(part)
    branded = F.col("brand").isNotNull() & (F.col("brand") != "")
    return out.groupBy("source", "category").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(branded, 1)).alias("n_branded"),
    )


def approx_price_quantiles(shop: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of shop prices per category.

    Uses Spark's streaming quantile sketch (mergeable, partially aggregated), whose
    rank error is at most n / accuracy.
    """
    amount, _ = T.price_amount_and_units("price_text")
    priced = shop.filter(F.col("category") != "").select("category", amount.alias("amount")).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return priced.groupBy("category").agg(F.count("*").alias("n_priced"), q.alias("q")).select(
        "category", "n_priced",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
    )


def price_history(usable: DataFrame, url: str) -> DataFrame:
    """Per card title on one heavily recaptured page: when it appeared and its price range.

    Every usable capture of the page is parsed where it lies (no shuffle of
    bodies); copies of a capture are dropped on the narrow card rows.
    """
    captures = usable.filter(F.col("url") == url).select("capture_id", "captured_at", "body")
    cards = extracts.promo_cards(captures, ["capture_id", "captured_at"]).select(
        "capture_id", "captured_at", "item_pos", "title", T.first_int(F.col("price_text")).alias("price"),
    ).dropDuplicates(["capture_id", "item_pos"])
    per_capture = cards.groupBy("title", "capture_id").agg(
        F.count("*").alias("n_cards"), F.first("captured_at").alias("captured_at"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
    )
    return per_capture.groupBy("title").agg(
        F.count("*").alias("n_captures"),
        F.sum("n_cards").alias("n_cards"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def rule_hits(texts: dict[str, DataFrame], rules: DataFrame, rule_set: str) -> DataFrame:
    """How often each rule of one set is the one that fires, per retailer job.

    ``texts`` maps a source name to a DataFrame with a ``text`` column (the text
    the job classifies). Columns: source, rule_set, rank, keyword, value, n_hits;
    rules that never fire have n_hits 0, and texts no rule matches are counted on
    a row with a null rank. Complements shadowed_rules: a rule can be reachable
    and still never fire on real names.
    """
    from shelfspark.operators.classify import first_match

    out = None
    for source, df in texts.items():
        matched = first_match(df.select("text"), ["text"], rules, ["value"], out="m")
        counts = matched.groupBy(F.col("m.rank").alias("rank")).agg(F.count("*").alias("n_hits"))
        per_rule = rules.select(F.lit(source).alias("source"), "rank", "keyword", "value").join(
            counts, "rank", "full_outer").select(
            F.lit(source).alias("source"), F.lit(rule_set).alias("rule_set"), "rank", "keyword", "value",
            F.coalesce(F.col("n_hits"), F.lit(0)).cast("bigint").alias("n_hits"))
        out = per_rule if out is None else out.unionByName(per_rule)
    return out
