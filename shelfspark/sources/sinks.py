"""Outputs: CSV files as spreadsheet users expect them, and JDBC tables.

CSV: header row, UTF-8 with a byte-order mark (written as U+FEFF in front of the
first header), values quoted only when needed, white space kept. Output is a
folder of part files; ``single_file`` coalesces to one task for small outputs.
CSV cannot tell '' from null, so both come out empty.

JDBC: rows are appended in batches; Spark commits per partition, so a failed job
can leave part of a load behind. ``one_transaction`` writes through a single
partition when all-or-nothing matters more than speed. Appending is not an
upsert: a rerun appends the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def sink_csv(df: DataFrame, path: str, headers: list[str] | None = None,
             order_by: list[str] | None = None, single_file: bool = False,
             columns: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Writes ``df`` as CSV with ``headers`` (default: the column names) to a new folder ``path``.

    ``order_by`` sorts the output (a range shuffle, so part files follow each
    other in order); ``columns`` limits the written columns to those headers.
    ``mode`` is Spark's save mode; replacing an existing folder is the caller's
    explicit choice (``mode="overwrite"``).
    """
    names = headers or df.columns
    renamed = [F.col(c).cast("string").alias(n) for c, n in zip(df.columns, names)]
    ordered = df.orderBy(*order_by) if order_by else df
    out = ordered.select(*renamed)
    if columns:
        out = out.select(*columns)
    if single_file:
        out = out.coalesce(1)
    first = out.columns[0]
    out = out.withColumnRenamed(first, BOM + first)
    (
        out.write.mode(mode)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("quote", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a folder written by ``sink_csv`` back, all columns as strings, BOM removed from the header."""
    df = (
        spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    first = df.columns[0]
    return df.withColumnRenamed(first, first.lstrip(BOM)) if first.startswith(BOM) else df


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
              batch_size: int = 1000, one_transaction: bool = False) -> None:
    """Appends rows to a JDBC table in batches."""
    out = df.coalesce(1) if one_transaction else df
    (
        out.write.mode("append")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 1) -> DataFrame:
    """Reads a JDBC table, split on a numeric column when one is given."""
    props = properties or {}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)
