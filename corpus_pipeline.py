"""Prepares a training corpus from the ``documents`` table.

Languages are identified and texts without one dropped; one document of every group
of near duplicates stays; documents that hold benchmark items go; secrets are masked;
the rest is mixed into a training order by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.decontamination import remove_contaminated
from shelfspark.llm.jobs import CURRICULUM
from shelfspark.llm.languages import keep_identified
from shelfspark.llm.mixing import training_order
from shelfspark.llm.near_duplicates import remove_near_duplicates
from shelfspark.llm.secrets import mask_secrets
from shelfspark.llm.tables import written


def identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return keep_identified(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return remove_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return remove_contaminated(docs, spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return training_order(docs, CURRICULUM, share=1.5, most=2.0)


STAGES = [
    ("languages", identified),
    ("near duplicates", deduplicated),
    ("decontamination", decontaminated),
    ("secrets", masked),
    ("mix", mixed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents``; the result is in training order."""
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, tables)
        docs = written(docs) if place < len(STAGES) else docs
    return docs
