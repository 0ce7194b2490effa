"""Intermediate tables and Arrow-batched column functions shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.session import checkpoint_dir, ship_code


def written(df: DataFrame) -> DataFrame:
    """``df``, computed once and read back from a new Parquet table in the shared checkpoint folder.

    Unlike ``checkpoint()`` this evaluates the plan once, and later plans know the
    table's size, so Spark can choose join strategies by it.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


KEYS = ["text_key", "row_key"]


def keyed_rows(df: DataFrame, text_hash: str, *others: str) -> DataFrame:
    """``df`` as the struct ``row``, with two keys that are never null and equal for equal values.

    ``text_hash`` names a hash column or a text to hash, ``others`` the columns that tell
    rows with equal texts apart. Joining and dropping duplicates by these keys shuffles
    the rows once, and no column of ``df`` can clash with another.
    """
    number = F.xxhash64(text_hash) if df.schema[text_hash].dataType.simpleString() != "bigint" else F.col(text_hash)
    parts = [part for name in others for part in (F.isnull(name), F.col(name))]
    return df.select(number.alias(KEYS[0]), F.xxhash64(*parts).alias(KEYS[1]), F.struct(*df.columns).alias("row"))


def map_columns(df: DataFrame, function: Callable[[dict], dict], schema: str | StructType,
                rows: int = 512) -> DataFrame:
    """Applies ``function`` to slices of at most ``rows`` rows.

    ``function`` gets a list of Python values per column and returns a list or
    array per output column of ``schema``; the number of rows may change.
    """
    ship_code()
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                found = function({name: part.column(i).to_pylist() for i, name in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[field.name], type=field.type) for field in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
