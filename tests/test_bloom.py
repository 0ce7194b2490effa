"""Bloom filters keep every member, drop nearly everything else, and give way when too large."""

import re

from pyspark.sql import functions as F

from shelfspark.operators.bloom import bloom_filter, maybe_in
from shelfspark.sources import captures as C
from shelfspark.sources.tables import read_table


def test_members_stay_and_most_others_go(spark):
    values = spark.range(0, 60_000, 3).withColumnRenamed("id", "value").unionByName(spark.createDataFrame([(None,)], "value long"))
    found = bloom_filter(values, "value")
    kept = maybe_in(spark.range(60_000).withColumnRenamed("id", "value"), "value", found)
    assert found[1] == 7
    assert kept.where("value % 3 = 0").count() == 20_000
    assert kept.where("value % 3 <> 0").count() < 0.04 * 40_000
    assert maybe_in(spark.createDataFrame([(None,)], "value long"), "value", found).isEmpty()


def test_too_many_values_have_no_filter(spark):
    assert bloom_filter(spark.range(100_000), "id", most_bytes=50_000) is None
    empty = bloom_filter(spark.range(0), "id")
    assert maybe_in(spark.range(100), "id", empty).isEmpty()


def test_bodies_of_other_captures_go_before_the_shuffle(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "captures").select(*C.CHECK_COLUMNS)
    latest = C.latest_of_log(log)
    expected = C.latest_captures(C.usable_captures(C.capture_checks(log)))
    digest = ["url", "request_key", "capture_id", "source", "captured_at", F.sha2("body", 256).alias("digest")]
    assert sorted(map(tuple, latest.select(*digest).collect())) == sorted(map(tuple, expected.select(*digest).collect()))
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftSemi.*bits", plan)
