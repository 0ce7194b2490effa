"""Declared schemas of the input tables and their readers.

Every table is read with its declared schema; nothing is inferred. A table named
``name`` lives at ``<root>/<name>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfspark.session import checkpoint_dir

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SEEDS = T.StructType([
    T.StructField("seed_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("seed_pos", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("code", T.StringType()),
])

KEYWORD_RULES = T.StructType([
    T.StructField("rule_set", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("value", T.StringType()),
])

BRAND_RULES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
])

LOADED_PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("crawler_name", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("retailer", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("spec", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("promo", T.StringType()),
    T.StructField("new", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("create_date", T.TimestampType()),
    T.StructField("create_user_id", T.StringType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS = {
    "captures": CAPTURES,
    "seeds": SEEDS,
    "keyword_rules": KEYWORD_RULES,
    "brand_rules": BRAND_RULES,
    "loaded_products": LOADED_PRODUCTS,
    "pages": PAGES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def kept_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` that a job adds to from run to run; created empty on the first one."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and read back from a new table in the shared checkpoint folder.

    Later plans know the table's size, so Spark can choose join strategies by it.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
