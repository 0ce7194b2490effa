import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_the_columns_of_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder))
        left = docs.count()
        assert docs.columns == columns and rows * 0.7 < left <= rows, name
        rows = left
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*columns, "position"]
    positions = [row.position for row in mixed.select("position").collect()]
    assert positions == sorted(positions) and len(positions) > rows


def test_stages_keep_clashing_columns_and_take_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["_id", "_hash", "_text_hash", "_times", "_row_id", "row", "position", "times", "size", "kept", "hash", "text_key"]
    wide = docs.select("*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names))
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, wide, folder).collect()
        kept = [column for column in names if column != "position" or name != "mix"]
        assert len(rows) > 100 and all(row[column] == f"{column}{row.doc_id}" for row in rows for column in kept), name
        assert stage(spark, docs.limit(0), folder).collect() == [], name
