"""The training-data operators applied to whole tables, one job each.

Every job takes (spark, tables), where ``tables`` is the folder that holds
``<table>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.decontamination import find_contamination
from shelfspark.llm.embedding_duplicates import link_embeddings
from shelfspark.llm.languages import predict_languages
from shelfspark.llm.mixing import mix_sources
from shelfspark.llm.near_duplicates import near_duplicates
from shelfspark.llm.quality import text_quality
from shelfspark.llm.ranked_search import ranked_search
from shelfspark.llm.repeated_text import remove_repeated_passages, remove_repeated_strings, with_digest
from shelfspark.llm.secrets import find_secrets
from shelfspark.llm.token_counts import token_counts

# Areas 5, 2 and 1: the large shares come early, the small ones late.
CURRICULUM = [[6.0, 4.0], [2.0, 2.0], [0.5, 1.5]]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose two-word shingle sets are at least 80 per cent alike."""
    return near_duplicates(_table(spark, tables, "documents"), shingle_words=2, percent=80)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold at least 80 per cent of a benchmark item's five-word shingles."""
    return find_contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document a curriculum takes that is half as large again as the corpus."""
    return mix_sources(_table(spark, tables, "documents"), CURRICULUM, share=1.5, most=2.0)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials and other secrets in every document, with their places."""
    return find_secrets(_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    return predict_languages(_table(spark, tables, "documents"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE in the folder that TOKENIZER_DIR names."""
    return token_counts(_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    cut = with_digest(remove_repeated_strings(_table(spark, tables, "documents"), length=400))
    return cut.select("doc_id", F.col("size").alias("n_bytes"), F.col("removed").alias("n_removed"),
                      F.col("spans").alias("n_spans"), "kept_sha256")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    cut = with_digest(remove_repeated_passages(_table(spark, tables, "documents"), length=50))
    return cut.select("doc_id", F.col("size").alias("n_words"), F.col("removed").alias("n_removed"), "kept_sha256")


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return link_embeddings(_table(spark, tables, "embeddings"), least=0.95)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts of every document, and whether it reads like one of the languages."""
    return text_quality(_table(spark, tables, "documents"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), most=10)
