"""Joins: shuffled equi-joins, checked broadcasts, last-version lookups,
cogroup, positional zip and the cartesian product.

A side is broadcast only after its size has been checked; larger sides fall
back to a shuffled sort-merge join, where adaptive execution splits skewed
partitions (a hot hospital code or device id) into several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowkit.operators.ordering import row_index

# Upper bounds on a side shipped whole to every executor: rows, and bytes of its values.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Bytes per value of types with a fixed width; other values are measured.
_TYPE_BYTES = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4, "bigint": 8,
               "double": 8, "timestamp": 8, "timestamp_ntz": 8}


def _value_bytes(df: DataFrame, name: str) -> Column:
    """Size of a column's value: its width, its length, or for nested types the length as JSON."""
    kind, value = df.schema[name].dataType.simpleString(), df[f"`{name}`"]
    if kind in _TYPE_BYTES:
        return F.lit(_TYPE_BYTES[kind])
    if kind not in ("string", "binary"):
        value = F.to_json(F.struct(value.alias("v")))
    return F.coalesce(F.octet_length(value), F.lit(0))


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """Return ``(df hinted for broadcast, True)`` when it is measured to be small.

    One distributed pass counts the rows and adds up the bytes of their
    values; both must stay within the bounds, so the shipped table cannot grow
    with the data.  Otherwise the frame comes back unhinted and the join
    shuffles both sides (adaptive execution then splits skewed partitions).
    """
    size = reduce(lambda a, b: a + b, [_value_bytes(df, c) for c in df.columns], F.lit(16).cast("long"))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    if rows <= max_rows and (total or 0) <= max_bytes:
        return F.broadcast(df), True
    return df, False


def equi_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
              null_safe: bool = False, broadcast_right: bool = False,
              max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Equi-join on shared column names, the key columns appearing once.

    With ``null_safe`` a null key matches a null key, as RDD joins do.  With
    ``broadcast_right`` the right side is shipped whole after a size check.
    """
    if broadcast_right:
        right, _ = checked_broadcast(right, max_rows)
    if not null_safe:
        return left.join(right, on, how)
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in on else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_rk_{c}"]) for c in on])
    joined = left.join(renamed, cond, how)
    keys = [F.coalesce(left[c], renamed[f"_rk_{c}"]).alias(c) for c in on]
    rest = [left[c] for c in left.columns if c not in on] + \
           [renamed[c] for c in renamed.columns if not c.startswith("_rk_")]
    return joined.select(*keys, *rest)


def last_version(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the largest ``order`` per ``key`` (the newest version).

    ``max_by`` is a mergeable aggregate, so the reduction runs partially on
    the map side before the shuffle on the key.
    """
    others = [c for c in df.columns if c != key]
    packed = F.max_by(F.struct(*others), F.col(order)).alias("_v")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_v.{c}").alias(c) for c in others])


def broadcast_lookup(big: DataFrame, lookup: DataFrame, key: str, order: str,
                     values: list[str], max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Map-side lookup: one output row per ``big`` row, the last version of the key wins.

    The lookup is reduced to one row per key first, so the left join cannot
    multiply rows; it is then broadcast when small enough.
    """
    small = last_version(lookup.select(key, order, *values), key, order).select(key, *values)
    small, _ = checked_broadcast(small, max_rows)
    return big.join(small, key, "left")


def cogroup(left: DataFrame, right: DataFrame, key: str,
            left_value: str, left_order: str, right_value: str, right_order: str,
            left_out: str, right_out: str) -> DataFrame:
    """For every key found on either side, both ordered value lists.

    Both sides are tagged and unioned, then grouped once on the key (one
    shuffle instead of two plus a full outer join).  Null is one key.  A side
    without the key gives an empty list, never null.  Lists keep null values.
    """
    lo_t = left.schema[left_order].dataType
    lv_t = left.schema[left_value].dataType
    ro_t = right.schema[right_order].dataType
    rv_t = right.schema[right_value].dataType
    lt = left.select(F.col(key).alias("_k"),
                     F.col(left_order).alias("_lo"), F.col(left_value).alias("_lv"),
                     F.lit(None).cast(ro_t).alias("_ro"), F.lit(None).cast(rv_t).alias("_rv"),
                     F.lit(0).alias("_side"))
    rt = right.select(F.col(key).alias("_k"),
                      F.lit(None).cast(lo_t).alias("_lo"), F.lit(None).cast(lv_t).alias("_lv"),
                      F.col(right_order).alias("_ro"), F.col(right_value).alias("_rv"),
                      F.lit(1).alias("_side"))
    both = lt.unionByName(rt)
    lpair = F.when(F.col("_side") == 0, F.struct(F.col("_lo").alias("o"), F.col("_lv").alias("v")))
    rpair = F.when(F.col("_side") == 1, F.struct(F.col("_ro").alias("o"), F.col("_rv").alias("v")))
    grouped = both.groupBy("_k").agg(
        F.array_sort(F.collect_list(lpair)).alias("_l"),
        F.array_sort(F.collect_list(rpair)).alias("_r"))
    return grouped.select(
        F.col("_k").alias(key),
        F.transform("_l", lambda p: p["v"]).alias(left_out),
        F.transform("_r", lambda p: p["v"]).alias(right_out))


def cross_join(left: DataFrame, right: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Cartesian product; the right side is broadcast after a size check."""
    right, _ = checked_broadcast(right, max_rows)
    return left.crossJoin(right)


def zip_rows(left: DataFrame, left_order: list, right: DataFrame, right_order: list,
             index: str = "i") -> DataFrame:
    """Pair rows by position in two explicit orders; unequal lengths raise ``ValueError``.

    Each side gets a distributed 0-based row index (range partitioning plus
    per-partition offsets, never a single-task window); the sides are then
    joined on the index.
    """
    li = row_index(left, left_order, index)
    ri = row_index(right, right_order, index)
    nl, nr = li.count(), ri.count()
    if nl != nr:
        raise ValueError(f"zip_rows needs inputs of equal length, got {nl} and {nr}")
    return li.join(ri, index, "inner")
