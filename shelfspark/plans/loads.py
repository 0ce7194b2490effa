"""The item table that retailer loads append to.

Plain loads append and never upsert, so a rerun stores the same rows again with a new
id and a later create_date. ``repeated_loads`` finds those copies; ``seen_urls``
lists the stored request URLs so a crawl can skip items it already has.
``append_missing`` loads in a way that can be repeated: it adds only what is not stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.sources.tables import kept_table

LOADED_VALUE_COLUMNS = [
    "crawler_name", "request_url", "source", "retailer", "product_name", "category",
    "manufacturer", "brand", "spec", "price", "promo", "new", "status",
]


def repeated_loads(items: DataFrame) -> DataFrame:
    """Rows equal to an earlier stored row in every loaded value: id, first_id, create_date.

    Rows are compared by a digest of their values (null and '' kept apart), so the
    grouping shuffles one narrow key per row; the earliest row per digest is found
    by a partial min, which also keeps a heavily repeated row cheap.
    """
    digest = F.sha2(F.to_json(F.struct(*LOADED_VALUE_COLUMNS)), 256)
    keyed = items.select("id", "create_date", digest.alias("digest"))
    first = keyed.groupBy("digest").agg(F.min(F.struct("create_date", "id")).alias("first"))
    return keyed.join(first, "digest").filter(F.col("first.id") != F.col("id")).select(
        "id", F.col("first.id").alias("first_id"), "create_date")


def seen_urls(items: DataFrame) -> DataFrame:
    """Distinct stored request URLs."""
    return items.select("request_url").distinct()


LOAD_SCHEMA = (
    "crawler_name string, request_url string, source string, retailer string, name string, category string, "
    "manufacturer string, brand string, spec string, price string, promo string, new int, status string, create_date timestamp")


def append_missing(rows: DataFrame, path: str) -> DataFrame:
    """Appends the rows that the table at ``path`` lacks, and returns the whole table.

    Rows are compared in all columns, null and '' apart, by a digest that is stored with
    them, so that only digests of the table are read and shuffled. Repeating a load adds
    nothing, and one that broke off is completed by the next.
    """
    schema = f"{LOAD_SCHEMA}, digest string"
    table = kept_table(rows.sparkSession, path, schema)
    values = rows.withColumn("create_date", F.unix_micros("create_date"))  # JSON would cut it to milliseconds
    digest = F.sha2(F.to_json(F.struct(*(values[field.name] for field in table.schema if field.name != "digest"))), 256)
    missing = values.withColumn("digest", digest).join(table.select("digest"), "digest", "left_anti").dropDuplicates(["digest"])
    missing.withColumn("create_date", F.timestamp_micros("create_date")).select(*table.columns).write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path).drop("digest")


# Reference SQL (DuckDB dialect) for the item-table queries.
_VALUES = ", ".join(LOADED_VALUE_COLUMNS)

REPEATED_LOADS_SQL = f"""
WITH k AS (
  SELECT id, create_date,
         row_number() OVER w AS rn,
         first_value(id) OVER w AS first_id
  FROM loaded_products
  WINDOW w AS (PARTITION BY {_VALUES} ORDER BY create_date, id)
)
SELECT id, first_id, create_date FROM k WHERE rn > 1
"""

SEEN_URLS_SQL = "SELECT DISTINCT request_url FROM loaded_products"
