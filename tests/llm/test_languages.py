import os

from pyspark.sql import functions as F

from shelfspark.llm.languages import keep_identified, predict_languages


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, every = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert every > 250 and right / every > 0.97


def test_odd_rows(spark):
    rows = [(i, "the cat and the dog with the hat", "en", 1) for i in range(10, 20)]
    rows += [(i, "der hund und die katze mit dem hut", "de", 2) for i in range(20, 30)]
    rows += [
            (3, "the dog", None, 3), (4, None, "de", 4), (5, "12 !? \n", "en", 5), (6, "", None, 6), (None, "und der hut", None, 7),
            (3, "the dog", None, 3), (7, "漢字", None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    found = predict_languages(docs).collect()
    languages = sorted((row.doc_id or -1, row.lang_pred) for row in found)
    assert languages[0] == (-1, "de")
    assert [x for x in languages if x[0] == 3] == [(3, "en")] * 2
    assert [x[1] for x in languages if x[0] in (4, 5, 6)] == ["und"] * 3
    assert all(0 <= row.score <= 1 for row in found)
    assert predict_languages(docs.limit(0)).collect() == []
    assert {row.lang_pred for row in predict_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_texts_far_from_every_language_are_dropped(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    # Made-up rows: a language without labels, and letters at random.
    letters = "".join(chr(97 + (i * i * 7 + i // 3 * 11) % 26) + " " * (i % 7 == 0) for i in range(600))
    foreign = [(-1, "Это документ на языке, которого никто не знает. " * 5, None), (-2, letters, None),
               (-3, "Это документ на языке, которого никто не знает.", None)]
    kept = {row.doc_id for row in keep_identified(docs.union(spark.createDataFrame(foreign, docs.schema))).select("doc_id").collect()}
    short = {row.doc_id for row in docs.where("length(text) < 100 and text rlike '[a-z]{2}'").select("doc_id").collect()}
    assert short and short <= kept
    assert not kept & {-1, -2, -3}
