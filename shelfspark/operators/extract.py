"""Record extraction from captured bodies (the general HTML and JSON operators).

Each body is parsed once inside an Arrow-batched Python task (``mapInArrow``);
the task emits one row per record with the caller's key columns and a 1-based
position. Select only the key columns and the body before calling, and filter the
captures first: nothing can be pushed through the Python stage.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.functions import html, records
from shelfspark.functions.records import HtmlProfile
from shelfspark.session import ship_code

# Bodies that a task holds as Python strings at a time. Arrow batches are larger, and their
# strings and records together would take several times the memory of the batch.
BODIES = 64

_ARROW_TYPES = {
    T.StringType: pa.string(),
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.BooleanType: pa.bool_(),
}


def _arrow_type(dtype: T.DataType):
    for spark_type, arrow_type in _ARROW_TYPES.items():
        if isinstance(dtype, spark_type):
            return arrow_type
    raise TypeError(f"unsupported column type for extraction: {dtype}")


def small_batches(batches):
    """The rows of Arrow batches in slices of at most ``BODIES``."""
    for batch in batches:
        for start in range(0, batch.num_rows, BODIES):
            yield batch.slice(start, BODIES)


def map_records(df: DataFrame, body_col: str, keys: list[str],
                parser: Callable[[str | None], list[tuple]],
                fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """One output row per record that ``parser`` finds in ``body_col``.

    ``parser`` maps a body to tuples whose items fill ``fields`` in order. Key
    columns are copied onto every record of their row; timestamps travel as
    microseconds and come back as timestamps.
    """
    ship_code()
    stamps = [k for k in keys if isinstance(df.schema[k].dataType, T.TimestampType)]
    cols = list(dict.fromkeys([*keys, body_col]))
    narrow = df.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in cols])
    key_fields = [narrow.schema[k] for k in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField(name, dtype, True) for name, dtype in fields]
    )
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema])
    names = [f.name for f in out_schema]
    n_keys = len(keys)

    def run(batches):
        for batch in small_batches(batches):
            key_values = [batch.column(k).to_pylist() for k in keys]
            bodies = batch.column(body_col).to_pylist()
            columns: list[list] = [[] for _ in names]
            for i, body in enumerate(bodies):
                for rec in parser(body):
                    for j in range(n_keys):
                        columns[j].append(key_values[j][i])
                    for j, value in enumerate(rec):
                        columns[n_keys + j].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(col, type=arrow_schema.field(j).type) for j, col in enumerate(columns)],
                schema=arrow_schema,
            )

    out = narrow.mapInArrow(run, out_schema)
    if stamps:
        out = out.select(*[F.timestamp_micros(c).alias(c) if c in stamps else F.col(c) for c in out.columns])
    return out


def extract_html(df: DataFrame, profile: HtmlProfile, keys: list[str],
                 body_col: str = "body", pos_col: str = "item_pos") -> DataFrame:
    """Applies an HTML profile: one row per record with ``pos_col`` and string fields."""

    def parser(body):
        return records.profile_records(profile, body)

    fields = [(pos_col, T.IntegerType())] + [(n, T.StringType()) for n in profile.field_names]
    return map_records(df, body_col, keys, parser, fields)


def extract_html_many(df: DataFrame, profiles: list[tuple[str, HtmlProfile]], keys: list[str],
                      body_col: str = "body") -> DataFrame:
    """Several profiles over one parse per body: keys, ``kind``, ``item_pos`` and fields ``f1..fN``.

    ``kind`` names the profile (and ``page`` marks one row per body); field ``fi``
    is the profile's i-th field. Parsing once matters because HTML parsing is the
    costliest step of a crawl job.
    """
    width = max(len(p.fields) for _, p in profiles)
    chosen = tuple(profiles)

    def parser(body):
        return records.multi_profile_records(chosen, body, width)

    fields = [("kind", T.StringType()), ("item_pos", T.IntegerType())] + [
        (f"f{i}", T.StringType()) for i in range(1, width + 1)]
    return map_records(df, body_col, keys, parser, fields)


def extract_json_array(df: DataFrame, array_key: str, json_keys: list[tuple[str, str]],
                       keys: list[str], body_col: str = "body",
                       pos_col: str = "pos") -> DataFrame:
    """One row per object element of the top-level JSON array ``array_key``.

    ``json_keys`` pairs each JSON key with its output column name.
    """
    source_keys = tuple(k for k, _ in json_keys)

    def parser(body):
        return records.json_array_records(body, array_key, source_keys)

    fields = [(pos_col, T.IntegerType())] + [(name, T.StringType()) for _, name in json_keys]
    return map_records(df, body_col, keys, parser, fields)


def extract_embedded_html(df: DataFrame, json_key: str, sel: str, out_col: str,
                          keys: list[str], body_col: str = "body") -> DataFrame:
    """Text of the first ``sel`` element of the HTML held in a JSON string field; one row per input."""

    def parser(body):
        return records.embedded_first_text(body, json_key, sel)

    out = map_records(df, body_col, keys, parser,
                      [("_pos", T.IntegerType()), (out_col, T.StringType())])
    return out.drop("_pos")


def html_links(df: DataFrame, keys: list[str], body_col: str = "html") -> DataFrame:
    """Every hyperlink of raw pages: ``item_pos``, ``href`` and ``text`` per ``a`` start tag."""
    return map_records(
        df, body_col, keys, html.link_records,
        [("item_pos", T.IntegerType()), ("href", T.StringType()), ("text", T.StringType())],
    )


def add_json_validity(df: DataFrame, looks_col: str, body_col: str = "body",
                      out_col: str = "valid_json") -> DataFrame:
    """Adds whether each body flagged by ``looks_col`` is one valid RFC 8259 JSON value, null for the rest.

    Only the flagged bodies travel to Python; all other columns stay in the JVM.
    """
    ship_code()

    @F.pandas_udf("boolean")
    def valid(bodies: pd.Series) -> pd.Series:
        return bodies.map(records.is_strict_json, na_action="ignore").astype(object)

    return df.withColumn(out_col, valid(F.when(F.col(looks_col), F.col(body_col))))


def first_record(df: DataFrame, keys: list[str], pos_col: str = "item_pos") -> DataFrame:
    """Keeps the record with the smallest position per key (extraction output is small per key)."""
    others = [c for c in df.columns if c not in keys and c != pos_col]
    picked = F.min(F.struct(F.col(pos_col), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_first." + c).alias(c) for c in others])
