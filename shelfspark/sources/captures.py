"""The capture log: validation, the current response per request, recaptures.

The log is at-least-once, so a capture can appear twice, whole. Operators here
either are idempotent under copies (max-style picks) or de-duplicate on
``capture_id`` after narrowing to the columns they need, so bodies are never
shuffled just to drop copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.bloom import bloom_filter, maybe_in
from shelfspark.operators.extract import add_json_validity
from shelfspark.sources.tables import stored

# Columns validation and the current-capture pick need.
CHECK_COLUMNS = ["capture_id", "source", "url", "request_key", "status_code", "captured_at", "body"]


def request_id() -> Column:
    """A number for the request (url, request_key), equal for equal requests."""
    return F.xxhash64("url", "request_key")


def _looks_json() -> Column:
    body = F.col("body")
    first = F.when(body.startswith("\ufeff"), F.substring(body, 2, 1)).otherwise(F.substring(body, 1, 1))
    return first.isin("{", "[")


def capture_checks(captures: DataFrame) -> DataFrame:
    """Adds ``reason``: why no extractor may read a capture, or null when it is usable.

    Checks in order, the first failure wins: ``http_status`` (not 200), ``no_body``
    (null or empty), ``bad_json`` (looks like JSON after one leading U+FEFF but is
    not valid RFC 8259 JSON), ``truncated_html`` (starts with ``<`` but has no
    ``</html>``, ASCII case ignored). Everything but the JSON check is decided in
    the JVM; the JSON check decodes only JSON-looking bodies in Python.
    """
    status_bad = F.col("status_code").isNull() | (F.col("status_code") != 200)
    no_body = F.col("body").isNull() | (F.col("body") == "")
    flagged = add_json_validity(
        captures.withColumn("_looks_json", ~status_bad & ~no_body & _looks_json()), "_looks_json")
    return flagged.withColumn(
        "reason",
        F.when(status_bad, F.lit("http_status"))
        .when(no_body, F.lit("no_body"))
        .when(F.col("_looks_json") & ~F.col("valid_json"), F.lit("bad_json"))
        .when(~F.col("_looks_json") & F.col("body").startswith("<") & ~F.col("body").rlike("(?i)</html>"),
              F.lit("truncated_html")),
    ).drop("_looks_json", "valid_json")


def quarantine(checked: DataFrame) -> DataFrame:
    """One row per distinct failing capture: capture_id, source, url, reason."""
    return (
        checked.filter(F.col("reason").isNotNull())
        .select("capture_id", "source", "url", "reason")
        .dropDuplicates(["capture_id"])
    )


def usable_captures(checked: DataFrame) -> DataFrame:
    """Captures every extractor may read (copies of a capture may still repeat)."""
    return checked.filter(F.col("reason").isNull()).drop("reason")


def latest_captures(usable: DataFrame) -> DataFrame:
    """The current response per (url, request_key): greatest captured_at, then capture_id.

    A max over a struct is idempotent under copies and aggregates partially on the
    map side, so a URL captured many times (the weekly deals page is about a tenth
    of the log) sends one row per map task through the shuffle, not all of them.
    """
    best = F.max(F.struct("captured_at", "capture_id", "source", "body")).alias("best")
    return usable.groupBy("url", "request_key").agg(best).select(
        "url", "request_key",
        F.col("best.capture_id").alias("capture_id"),
        F.col("best.source").alias("source"),
        F.col("best.captured_at").alias("captured_at"),
        F.col("best.body").alias("body"),
    )


def fetch_captures(log: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (with capture_id) and the body that ``log`` has for each capture.

    A Bloom filter over the wanted ids drops the other captures where they are read, so
    their bodies are never shuffled. If the ids are too many for a filter, the join alone
    finds them. Copies of a capture count once.
    """
    bodies = log.select("capture_id", "body")
    ids = bloom_filter(wanted, "capture_id")
    bodies = bodies if ids is None else maybe_in(bodies, "capture_id", ids)
    return wanted.join(bodies, "capture_id").groupBy(*wanted.columns).agg(F.max("body").alias("body"))


def latest_of_log(log: DataFrame) -> DataFrame:
    """The current usable response per (url, request_key), like ``latest_captures``, for a whole log.

    The current captures are picked among narrow rows first, and only their bodies are
    fetched. This reads the log twice, which is cheaper than to sort and shuffle a body
    per request and task.
    """
    newest = F.max(F.struct("captured_at", "capture_id", "source")).alias("best")
    picked = stored(usable_captures(capture_checks(log)).groupBy("url", "request_key").agg(newest).select(
        "url", "request_key", "best.capture_id", "best.source", "best.captured_at"))
    return fetch_captures(log, picked)


def late_captures(captures: DataFrame, min_lag_seconds: int = 86400) -> DataFrame:
    """Captures that reached the table more than ``min_lag_seconds`` after they were fetched."""
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros("captured_at")
    return (
        captures.select("capture_id", "source", "url", "captured_at", lag_micros.alias("lag_micros"))
        .filter(F.col("lag_micros") > F.lit(min_lag_seconds * 1_000_000))
        .dropDuplicates(["capture_id"])
        .select("capture_id", "source", "url", "captured_at",
                F.expr("lag_micros div 1000000").cast("bigint").alias("lag_seconds"))
    )


def with_previous(captures: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Adds ``previous``: a struct of ``fields`` of the capture before, per ``keys``; null for the first.

    ``captures`` are narrow and distinct. To keep heavily recaptured pages from landing
    in one task, every timeline is cut into hours: the capture before is found inside the
    hour by a window, and for the first capture of an hour it is the last one of the hour
    before, taken from a one-row-per-hour summary.
    """
    kept = F.struct(*fields)
    hourly = captures.withColumn("_hour", F.date_trunc("hour", "captured_at"))
    within = Window.partitionBy(*keys, "_hour").orderBy("captured_at", "capture_id")
    last = hourly.groupBy(*keys, "_hour").agg(
        F.max(F.struct("captured_at", "capture_id", kept.alias("kept"))).alias("_last"))
    before = last.select(*keys, "_hour", F.lag("_last.kept").over(Window.partitionBy(*keys).orderBy("_hour")).alias("_before"))
    stepped = hourly.withColumn("_inside", F.lag(kept).over(within)).join(before, [*keys, "_hour"], "left")
    return stepped.withColumn("previous", F.coalesce("_inside", "_before")).drop("_hour", "_inside", "_before")


def changed_pages(usable: DataFrame) -> DataFrame:
    """Recaptures whose body differs from the previous usable capture of the same request.

    Bodies are compared by SHA-256 and length.
    """
    keys = ["url", "request_key"]
    narrow = usable.select(
        *keys, "capture_id", "captured_at", F.sha2("body", 256).alias("digest"), F.length("body").alias("size"),
    ).dropDuplicates(["capture_id"])
    differs = (F.col("previous.digest") != F.col("digest")) | (F.col("previous.size") != F.col("size"))
    return with_previous(narrow, keys, ["capture_id", "digest", "size"]).filter(differs).select(
        *keys, "capture_id", F.col("previous.capture_id").alias("prev_capture_id"), "captured_at")


# Reference SQL (DuckDB dialect) stating what the capture queries return, over
# views named after the tables. The tests compare the Spark jobs with it.

USABLE_CAPTURES_SQL = """
checked AS (
  SELECT *,
    CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'http_status'
         WHEN body IS NULL OR body = '' THEN 'no_body'
         WHEN left(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, 1) IN ('{', '[')
              AND NOT json_valid(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END)
              THEN 'bad_json'
         WHEN left(body, 1) = '<' AND NOT regexp_matches(body, '</[hH][tT][mM][lL]>') THEN 'truncated_html'
    END AS reason
  FROM captures
),
usable AS (SELECT * EXCLUDE (reason) FROM checked WHERE reason IS NULL),
latest AS (
  SELECT url, request_key, capture_id, source, captured_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY url, request_key ORDER BY captured_at DESC, capture_id DESC) AS rn
    FROM usable) WHERE rn = 1
)"""

CAPTURE_QUARANTINE_SQL = f"""
WITH {USABLE_CAPTURES_SQL}
SELECT DISTINCT capture_id, source, url, reason FROM checked WHERE reason IS NOT NULL
"""

LATEST_CAPTURES_SQL = f"""
WITH {USABLE_CAPTURES_SQL}
SELECT * FROM latest
"""

LATE_CAPTURES_SQL = """
SELECT DISTINCT capture_id, source, url, captured_at,
       (epoch_us(ingested_at) - epoch_us(captured_at)) // 1000000 AS lag_seconds
FROM captures
WHERE epoch_us(ingested_at) - epoch_us(captured_at) > 86400000000
"""

CHANGED_PAGES_SQL = f"""
WITH {USABLE_CAPTURES_SQL},
distinct_usable AS (SELECT DISTINCT url, request_key, capture_id, captured_at, body FROM usable),
stepped AS (
  SELECT *, lag(capture_id) OVER w AS prev_capture_id, lag(body) OVER w AS prev_body
  FROM distinct_usable
  WINDOW w AS (PARTITION BY url, request_key ORDER BY captured_at, capture_id)
)
SELECT url, request_key, capture_id, prev_capture_id, captured_at
FROM stepped WHERE prev_capture_id IS NOT NULL AND body <> prev_body
"""


def write_checked_captures(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes the clean and the quarantine table in one pass over the log, and returns both.

    Usable captures go to ``path``/outcome=clean, failing ones, with their reason, to
    ``path``/outcome=quarantine. Both are partitioned by source, so each crawler job
    reads only its own captures. Copies of a capture stay as the log has them.
    """
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome", "source").parquet(path)
    stored = checked.sparkSession.read.schema(checked.withColumn("outcome", outcome).schema).parquet(path)
    clean = stored.filter("outcome = 'clean'").drop("outcome", "reason")
    return clean, stored.filter("outcome = 'quarantine'").drop("outcome")
