"""Helpers for comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["captures", "seeds", "keyword_rules", "brand_rules", "loaded_products", "pages"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalized(rows, cols=None) -> Counter:
    out = Counter()
    for row in rows:
        values = row if cols is None else [row[c] for c in cols]
        out[tuple(_norm(v) for v in values)] += 1
    return out


def assert_same(spark_df, sql: str, folder: str) -> None:
    cols, expected = duckdb_rows(sql, folder)
    got_df = spark_df.select(*cols)
    got = normalized([tuple(r) for r in got_df.collect()])
    want = normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
