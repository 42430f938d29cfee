"""Set operations with the semantics of RDD ``union``, ``intersection`` and ``subtract``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Concatenation by column name; duplicates are kept."""
    return left.unionByName(right)


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides; nulls compare equal (SQL ``INTERSECT``).

    Spark plans ``INTERSECT`` as a semi join of the raw sides followed by a
    distinct; both sides are made distinct first (partial aggregation
    collapses copies on the map side), so a record repeated many times never
    reaches one join task as many rows.
    """
    return left.distinct().intersect(right.select(*left.columns).distinct())


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left row with no equal row on the right, left duplicates kept.

    Equality is field by field and null-safe.  The right side is first
    reduced to its distinct rows, so a hot right value is shuffled once per
    map task, then a left anti join removes all left copies of it.
    """
    cols = left.columns
    r = right.select(*cols).distinct()
    r = r.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, "left_anti")
