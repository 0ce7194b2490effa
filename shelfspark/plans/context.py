"""Shared inputs of one job run: the tables of a folder and what every crawler job derives first.

``Inputs(spark, root)`` reads the tables under ``root`` with their declared
schemas and derives, once per run and on first use, the checked captures, the
current capture per request, the category trees and the start URLs.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.bloom import bloom_filter, maybe_in
from shelfspark.sources import captures as C
from shelfspark.sources.tables import read_table, stored


class Inputs:
    def __init__(self, spark: SparkSession, root: str, until: datetime | None = None):
        """``until`` leaves out later captures, as if the jobs ran at that time."""
        self.spark = spark
        self.root = root
        self.until = until

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def captures(self) -> DataFrame:
        log = self.table("captures")
        return log if self.until is None else log.filter(F.col("captured_at") <= self.until)

    @cached_property
    def log(self) -> DataFrame:
        """The capture columns extraction jobs read; pruned before the Python validation stage."""
        return self.captures.select(*C.CHECK_COLUMNS)

    @cached_property
    def checked(self) -> DataFrame:
        return C.capture_checks(self.log)

    @cached_property
    def rejected(self) -> DataFrame:
        return C.quarantine(self.checked)

    @cached_property
    def usable(self) -> DataFrame:
        return C.usable_captures(self.checked)

    @cached_property
    def latest(self) -> DataFrame:
        return C.latest_of_log(self.log)

    def latest_of(self, *sources: str) -> DataFrame:
        """The current usable captures of some sources.

        A request may pass from one source to another, so the current capture is picked
        among all captures of the requests that ever had one of these sources. No others
        are validated.
        """
        wanted = F.col("source").isin(*sources)
        requests = stored(self.log.filter(wanted).select(C.request_id().alias("request")).distinct())
        known = bloom_filter(requests, "request")
        log = self.log if known is None else maybe_in(
            self.log.withColumn("request", C.request_id()), "request", known).drop("request")
        return C.latest_of_log(log).filter(wanted)

    def latest_where(self, url_condition) -> DataFrame:
        """The current usable capture of every request whose URL meets ``url_condition``.

        The condition is on the grouping key, so it is applied to the raw log
        before validation and aggregation (and reaches the Parquet scan) without
        changing which capture is current.
        """
        subset = self.log.filter(url_condition)
        return C.latest_captures(C.usable_captures(C.capture_checks(subset)))

    def captures_of_urls(self, urls: DataFrame) -> DataFrame:
        """Log rows of the URLs in ``urls`` (column ``url``); Spark chooses the join by the list's size."""
        return self.log.join(urls.select("url").distinct(), "url", "left_semi")

    def latest_of_urls(self, urls: DataFrame) -> DataFrame:
        """The current usable capture of each URL in ``urls`` (column ``url``), found by a semi-join first."""
        return C.latest_captures(C.usable_captures(C.capture_checks(self.captures_of_urls(urls))))

    @cached_property
    def seeds(self) -> DataFrame:
        return self.table("seeds")

    @cached_property
    def keyword_rules(self) -> DataFrame:
        return self.table("keyword_rules")

    @cached_property
    def brand_rules(self) -> DataFrame:
        return self.table("brand_rules")

    def usable_where(self, url_condition) -> DataFrame:
        """Usable captures (copies included) of the URLs meeting ``url_condition``."""
        return C.usable_captures(C.capture_checks(self.log.filter(url_condition)))

    @cached_property
    def tree_captures(self) -> DataFrame:
        return self.latest_where(F.col("url").endswith("/api/categories"))

    @cached_property
    def listing_latest(self) -> DataFrame:
        """Current listing pages (GET): paged retailer URLs with /zh/, shop URLs with /category/."""
        from shelfspark.plans.crawl import listing_captures

        cond = F.col("url").contains("/zh/") | F.col("url").contains("/category/")
        return listing_captures(self.latest_where(cond))

    @cached_property
    def listing_parsed(self) -> DataFrame:
        """Every listing page parsed once and stored, since chains, cards and learning all read it."""
        from shelfspark.plans.crawl import parse_listings

        return stored(parse_listings(self.listing_latest))

    @cached_property
    def tree(self) -> DataFrame:
        from shelfspark.plans.crawl import category_tree

        return category_tree(self.tree_captures).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def requests(self) -> DataFrame:
        from shelfspark.plans.crawl import seed_requests

        return seed_requests(self.seeds, self.tree).persist(StorageLevel.MEMORY_AND_DISK)

    def start_pages(self, source: str) -> DataFrame:
        """Current captures of one source's start URLs."""
        urls = self.requests.filter(F.col("source") == source).select(F.col("start_url").alias("url"))
        return self.latest_of_urls(urls)

    @cached_property
    def chain_parts(self):
        from shelfspark.plans.crawl import chain_inputs

        return chain_inputs(self.listing_parsed)

    @cached_property
    def chains(self) -> DataFrame:
        from shelfspark.plans.crawl import page_chains

        _, visitable, _ = self.chain_parts
        return page_chains(self.requests, visitable)
