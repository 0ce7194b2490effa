"""CSV and JDBC outputs read back equal."""

import os

from shelfspark.sources.sinks import read_csv, scan_jdbc, sink_csv, sink_jdbc

ROWS = [
    ("a,b", 'say "hi"', " outer ", 1),
    ("", None, "中文 名稱", 2),
    ("line\nbreak", "x", "y", 3),
]


def test_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, "c1 string, c2 string, c3 string, n int")
    path = os.path.join(scratch_dir, "out")
    sink_csv(df, path, headers=["類別", "B", "C", "N"], order_by=["n"], single_file=True)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as f:
        assert f.read(1) == "\ufeff"
    back = read_csv(spark, path)
    assert back.columns == ["類別", "B", "C", "N"]
    got = sorted((r[0] or "", r[1] or "", r[2] or "", int(r[3])) for r in back.collect())
    assert got == sorted((a or "", b or "", c or "", n) for a, b, c, n in ROWS)


def test_csv_of_empty_table(spark, scratch_dir):
    df = spark.createDataFrame([], "a string, b string")
    path = os.path.join(scratch_dir, "empty")
    sink_csv(df, path)
    assert os.path.isdir(path)


def test_jdbc_append_round_trip(spark, scratch_dir):
    url = f"jdbc:derby:memory:shelf{os.getpid()};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(r[0], r[1], r[3]) for r in ROWS], "name string, promo string, n int")
    sink_jdbc(df, url, "LOAD_ROWS", props, batch_size=2)
    sink_jdbc(df, url, "LOAD_ROWS", props, one_transaction=True)
    back = scan_jdbc(spark, url, "LOAD_ROWS", props, partition_column="n", lower=1, upper=3, num_partitions=2)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted([(r[0], r[1], r[3]) for r in ROWS] * 2)
    assert got == want


def test_keyword_csv_and_checked_captures(spark, data_root, scratch_dir):
    from shelfspark.plans import jobs
    from shelfspark.plans.context import Inputs
    from shelfspark.plans.rules import write_keyword_csv
    from shelfspark.sources.captures import write_checked_captures

    folder = os.path.join(data_root, "sf0.001")
    keywords = jobs.export_keywords(spark, folder)
    path = os.path.join(scratch_dir, "keywords")
    write_keyword_csv(keywords, path)
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    with open(os.path.join(path, part), encoding="utf-8") as f:
        lines = f.read().split("\n")
    assert lines[0] == "\ufeffkeyword"
    want = [r["keyword"] for r in keywords.orderBy("pos").collect()]
    back = [r[0] for r in read_csv(spark, path).collect()]
    assert [w or "" for w in back] == [w or "" for w in want]

    inputs = Inputs(spark, folder)
    clean, failing = write_checked_captures(inputs.checked, os.path.join(scratch_dir, "checked"))
    assert failing.select("capture_id").distinct().count() == inputs.rejected.count()
    assert set(clean.columns) == set(inputs.usable.columns)
    assert clean.count() == inputs.usable.count() and clean.select("source").distinct().count() > 1


def test_listing_and_catalog_csv(spark, data_root, scratch_dir):
    from shelfspark.plans import jobs
    from shelfspark.plans.catalogs import write_catalog_csv
    from shelfspark.plans.listings import write_listings_csv

    folder = os.path.join(data_root, "sf0.001")
    promo = jobs.promo_listings_csv(spark, folder)
    path = os.path.join(scratch_dir, "promo")
    write_listings_csv(promo, path, price_col="price", single_file=True)
    back = read_csv(spark, path)
    assert back.columns == ["CATEGORY", "MANUFACTURER", "BRAND", "PRODUCT_NAME", "SPEC", "PRICE", "PROMO",
                            "REQUEST_URL"]
    want = [str(r["price"]) if r["price"] is not None else None
            for r in promo.orderBy("seed_id", "page_no", "item_pos").collect()]
    assert [r["PRICE"] for r in back.collect()] == want

    catalog = jobs.combined_catalog(spark, folder)
    cpath = os.path.join(scratch_dir, "catalog")
    write_catalog_csv(catalog, cpath, single_file=True)
    cback = read_csv(spark, cpath)
    assert cback.columns == ["類別", "子類別", "公司", "品牌", "產品", "規格"]
    assert cback.count() == catalog.count()


def test_load_rows_into_jdbc(spark, data_root):
    from shelfspark.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.promo_load_rows(spark, folder)
    url = f"jdbc:derby:memory:loads{os.getpid()};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sink_jdbc(rows, url, "ITEM_LOADS", props, batch_size=50)
    back = scan_jdbc(spark, url, "ITEM_LOADS", props)
    assert back.columns == rows.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
