"""Typed records: naming tuple fields, binding rows to a record type, and
saving nested records (the stand-in for serialized object files)."""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PY_TO_SPARK = {int: T.LongType(), str: T.StringType(), float: T.DoubleType(),
                bool: T.BooleanType()}


def name_fields(df: DataFrame, *names: str) -> DataFrame:
    """Give positional fields new names."""
    return df.toDF(*names)


def record_schema(record_type, overrides: dict | None = None) -> T.StructType:
    """StructType of a dataclass; ``overrides`` replaces the Spark type of chosen fields."""
    hints = typing.get_type_hints(record_type)
    fields = []
    for f in dataclasses.fields(record_type):
        hint = hints[f.name]
        args = [a for a in typing.get_args(hint) if a is not type(None)]
        base = args[0] if args else hint
        dtype = (overrides or {}).get(f.name, _PY_TO_SPARK[base])
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind rows to a record type by field name; a missing field raises ``ValueError``.

    The check happens when the plan is built, before any data moves; the
    binding itself is a projection with casts, done on the executors.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks fields of the record type: {missing}")
    return df.to(schema)


def nest(df: DataFrame, key: str, fields: list[str], order: str, out: str = "items") -> DataFrame:
    """One nested record per key with the list of its rows' ``fields`` in ``order``."""
    item = F.struct(*[F.col(c) for c in [order] + [f for f in fields if f != order]])
    return df.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias(out))


def flatten(df: DataFrame, key: str, out: str = "items") -> DataFrame:
    """Inverse of ``nest``: one row per list element, its fields as columns."""
    return df.select(key, F.explode(out).alias("_it")).select(key, "_it.*")


def save_records(df: DataFrame, path: str) -> None:
    """Save nested records (structs, arrays) as Parquet."""
    df.write.mode("overwrite").parquet(path)


def load_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
