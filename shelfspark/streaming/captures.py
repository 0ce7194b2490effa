"""The capture log read as an unbounded stream.

Three continuous jobs, all restartable from their checkpoint:

* ``maintain_latest`` keeps the current usable response per (url, request_key). Each
  micro-batch adds its own current captures to ``changes``; every ``merge_every``
  batches, and at the end of a run that stops by itself, they are merged into a new
  complete table below ``merged``. The pick of the newest capture absorbs repeated and
  late rows and replayed batches, so the stream needs no state and no watermark.
* ``hourly_volume`` counts captures, failures, late arrivals and URLs per source
  and capture hour. Copies are dropped by capture_id in state; the per
  (source, hour, url) counts are kept in state and written per batch the same way.
* ``classify_promo_stream`` parses the cards of every usable promotion capture
  once (capture_id de-duplicated in state), classifies them and appends them to a
  table through the exactly-once file sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import text as T
from shelfspark.operators.classify import classify, keyword_rules_of
from shelfspark.plans import extracts
from shelfspark.plans import profiles as P
from shelfspark.session import checkpoint_dir
from shelfspark.sources import captures as C
from shelfspark.sources.tables import CAPTURES


LATEST_SCHEMA = "url string, request_key string, capture_id long, source string, captured_at timestamp, body string"


def read_capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The capture log as a stream: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(CAPTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1) if "/" in path else (".", path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """A path and its Hadoop file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path (local or on any Hadoop file system) is a folder."""
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's checkpoint and output, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _write_batches(table_path: str):
    # A batch gets its folder by a rename once it is complete, so a batch replayed after a
    # restart finds the folder and adds nothing. What a crash left half written stays
    # under a name that readers skip.
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final, fs = _file_system(spark, f"{table_path}/batch_id={batch_id}")
        if fs.exists(final):
            return
        attempt = f"{table_path}/_attempt-{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(attempt)
        if not fs.rename(_file_system(spark, attempt)[0], final):
            raise OSError(f"cannot store batch {batch_id} in {table_path}")
    return write


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def maintain_latest(stream: DataFrame, table_path: str, checkpoint_path: str,
                    available_now: bool = True, trigger_seconds: int = 60, merge_every: int = 100):
    """Starts the current-capture job; waits for it when ``available_now``."""
    usable = C.usable_captures(C.capture_checks(stream))
    store = _write_batches(f"{table_path}/changes")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store(C.latest_captures(batch), batch_id)
        if (batch_id + 1) % merge_every == 0:
            merge_latest(batch.sparkSession, table_path)

    writer = usable.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if available_now:
        _run(query)
        merge_latest(stream.sparkSession, table_path)
    return query


def newest_merge(spark: SparkSession, table_path: str) -> tuple[str | None, int]:
    """The folder of the last complete merge and the last batch in it; (None, -1) before the first."""
    folder, fs = _file_system(spark, f"{table_path}/merged")
    names = [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []
    for name in sorted(names, reverse=True):
        path = f"{table_path}/merged/{name}"
        if fs.exists(_file_system(spark, f"{path}/_SUCCESS")[0]):
            return path, int(name.split("-")[1])
    return None, -1


def _changes_after(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame:
    schema = f"{LATEST_SCHEMA}, batch_id long"
    return spark.read.schema(schema).parquet(f"{table_path}/changes").filter(F.col("batch_id") > batch_id)


def merge_latest(spark: SparkSession, table_path: str) -> None:
    """Merges the changes since the last merge into a new complete table, if there are any.

    The table before and its changes stay for readers that still use them; folders that
    a newer merge covers can be removed at any time after that.
    """
    _, merged_to = newest_merge(spark, table_path)
    folder, fs = _file_system(spark, f"{table_path}/changes")
    newest = max((int(entry.getPath().getName().split("=")[1]) for entry in fs.listStatus(folder)
                  if "=" in entry.getPath().getName()), default=-1) if fs.exists(folder) else -1
    if newest > merged_to:
        rows = read_latest_table(spark, table_path)
        rows.write.parquet(f"{table_path}/merged/upto-{newest:012d}-{uuid.uuid4().hex}")


def read_latest_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current captures: the last merge, brought up to date with the changes after it."""
    path, merged_to = newest_merge(spark, table_path)
    changes = _changes_after(spark, table_path, merged_to)
    if path is None:
        return C.latest_captures(changes)
    merged = spark.read.schema(LATEST_SCHEMA).parquet(path)
    return merged if changes.isEmpty() else C.latest_captures(merged.unionByName(changes.drop("batch_id")))


def _utc_hour(ts):
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def hourly_volume(stream: DataFrame, table_path: str, checkpoint_path: str,
                  late_seconds: int = 3600, available_now: bool = True, trigger_seconds: int = 60):
    """Starts the per-hour volume job; waits for it when ``available_now``."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("captured_at")
    narrow = stream.select(
        "capture_id", "source", "url",
        _utc_hour(F.col("captured_at")).alias("hour"),
        (F.col("status_code").isNull() | (F.col("status_code") != 200)).cast("int").alias("failed"),
        (lag > F.lit(late_seconds * 1_000_000)).cast("int").alias("late"),
    ).dropDuplicates(["capture_id"])
    per_url = narrow.groupBy("source", "hour", "url").agg(
        F.count("*").alias("n_captures"), F.sum("failed").alias("n_failed"), F.sum("late").alias("n_late"))
    writer = (
        per_url.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_write_batches(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if available_now:
        _run(query)
    return query


def read_hourly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Per (source, hour): n_captures, n_failed, n_late, n_urls from the job's batches."""
    changes = spark.read.parquet(table_path)
    newest = changes.groupBy("source", "hour", "url").agg(
        F.max(F.struct("batch_id", "n_captures", "n_failed", "n_late")).alias("s"))
    return newest.groupBy("source", "hour").agg(
        F.sum("s.n_captures").cast("bigint").alias("n_captures"),
        F.sum("s.n_failed").cast("bigint").alias("n_failed"),
        F.sum("s.n_late").cast("bigint").alias("n_late"),
        F.count("*").cast("bigint").alias("n_urls"),
    )


def classify_promo_stream(stream: DataFrame, keyword_rules: DataFrame, table_path: str,
                          checkpoint_path: str, available_now: bool = True, trigger_seconds: int = 60):
    """Starts the promotion-card job; waits for it when ``available_now``."""
    promo = stream.filter(F.col("source") == "promo_mart").dropDuplicates(["capture_id"])
    usable = C.usable_captures(C.capture_checks(promo))
    cards = extracts.promo_cards(usable, ["capture_id", "url", "captured_at"])
    rules = keyword_rules_of(keyword_rules, P.ITEM_TO_CATEGORY)
    store = _write_batches(table_path)

    def classify_batch(batch: DataFrame, batch_id: int) -> None:
        store(classify(batch, "title", rules, "category").select(
            "capture_id", "url", "captured_at", "item_pos", "title", "price_text",
            T.first_int(F.col("price_text")).alias("price"), "category",
        ), batch_id)

    writer = (
        cards.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path).foreachBatch(classify_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if available_now:
        _run(query)
    return query


def read_promo_cards(spark: SparkSession, table_path: str) -> DataFrame:
    """The classified cards, each once even if a batch was written again after a restart."""
    return spark.read.parquet(table_path).drop("batch_id").dropDuplicates(["capture_id", "item_pos"])


# Reference SQL (DuckDB dialect): what the per-hour job holds once the whole log arrived.
CAPTURES_PER_HOUR_SQL = """
WITH d AS (SELECT DISTINCT capture_id, source, url, status_code, captured_at, ingested_at FROM captures)
SELECT source, make_timestamp((epoch_us(captured_at) // 3600000000) * 3600000000) AS hour,
       count(*) AS n_captures,
       count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS n_failed,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(captured_at) > 3600000000) AS n_late,
       count(DISTINCT url) AS n_urls
FROM d GROUP BY source, make_timestamp((epoch_us(captured_at) // 3600000000) * 3600000000)
"""
