"""The streaming capture jobs: restart from the checkpoint, then compare with the batch answer."""

import os
import shutil

from pyspark.sql import functions as F

from compare import normalized
from shelfspark.plans import jobs
from shelfspark.sources.tables import CAPTURES, table_path
from shelfspark.streaming import captures as streams


def split_log(spark, folder, scratch, parts=4):
    """Writes the capture log as several files in shuffled arrival order, copies included."""
    log = spark.read.schema(CAPTURES).parquet(table_path(folder, "captures"))
    staged = os.path.join(scratch, "staged")
    log.withColumn("_part", F.pmod(F.xxhash64("capture_id", "ingested_at"), F.lit(parts))) \
        .repartition(parts, "_part").drop("_part").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def feed(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def test_latest_survives_restart(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    files = split_log(spark, folder, scratch_dir)
    landing = os.path.join(scratch_dir, "landing")
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    feed(files[:2], landing)
    streams.maintain_latest(streams.read_capture_stream(spark, landing, max_files_per_trigger=1), table, ckpt)
    feed(files[2:], landing)
    streams.maintain_latest(streams.read_capture_stream(spark, landing, max_files_per_trigger=1), table, ckpt)
    # A third start with nothing new must change nothing.
    streams.maintain_latest(streams.read_capture_stream(spark, landing), table, ckpt)
    got = streams.read_latest_table(spark, table)
    want = jobs.latest_captures(spark, folder)
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())
    # The stored table itself holds these rows and no others.
    stored, upto = streams.newest_merge(spark, table)
    assert upto == len(files) - 1 and spark.read.parquet(stored).count() == want.count()


def test_changes_after_a_merge_are_read(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    files = split_log(spark, folder, scratch_dir)
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "table")
    feed(files, landing)
    stream = streams.read_capture_stream(spark, landing, max_files_per_trigger=1)
    query = streams.maintain_latest(stream, table, os.path.join(scratch_dir, "ckpt"), available_now=False,
                                    trigger_seconds=0, merge_every=3)
    query.processAllAvailable()
    query.stop()
    assert streams.newest_merge(spark, table)[1] == 2
    got, want = streams.read_latest_table(spark, table), jobs.latest_captures(spark, folder)
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_hourly_volume_survives_restart(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    files = split_log(spark, folder, scratch_dir, parts=3)
    landing = os.path.join(scratch_dir, "landing")
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    feed(files[:1], landing)
    streams.hourly_volume(streams.read_capture_stream(spark, landing), table, ckpt)
    feed(files[1:], landing)
    streams.hourly_volume(streams.read_capture_stream(spark, landing), table, ckpt)
    got = streams.read_hourly_table(spark, table)
    log = spark.read.schema(CAPTURES).parquet(table_path(folder, "captures")).dropDuplicates(["capture_id"])
    lag = F.unix_micros("ingested_at") - F.unix_micros("captured_at")
    want = log.groupBy("source", F.date_trunc("hour", "captured_at").alias("hour")).agg(
        F.count("*").alias("n_captures"),
        F.count(F.when(F.col("status_code") != 200, 1)).alias("n_failed"),
        F.count(F.when(lag > 3_600_000_000, 1)).alias("n_late"),
        F.countDistinct("url").alias("n_urls"),
    )
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_promo_cards_once_per_capture_after_restart(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    files = split_log(spark, folder, scratch_dir, parts=3)
    landing = os.path.join(scratch_dir, "landing")
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    words = spark.read.parquet(table_path(folder, "keyword_rules"))
    feed(files[:2], landing)
    streams.classify_promo_stream(streams.read_capture_stream(spark, landing), words, table, ckpt)
    feed(files[2:], landing)
    streams.classify_promo_stream(streams.read_capture_stream(spark, landing), words, table, ckpt)
    got = streams.read_promo_cards(spark, table)
    assert got.count() == got.dropDuplicates(["capture_id", "item_pos"]).count()
    batch = jobs.promo_cards_stream(spark, folder)
    assert normalized(got.collect()) == normalized(batch.select(*got.columns).collect())


def test_a_replayed_batch_is_stored_once(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    store = streams._write_batches(table)
    for batch_id in (0, 1, 1):
        store(spark.range(5).withColumn("batch", F.lit(batch_id)), batch_id)
    assert spark.read.parquet(table).count() == 10
