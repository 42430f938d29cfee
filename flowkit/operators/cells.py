"""Wide-column cells (row key, family, qualifier, value, version) and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells_to_rows(cells: DataFrame, family: str, qualifiers: list[str],
                  row_key: str = "row_key") -> DataFrame:
    """One row per row key with the newest value of each chosen qualifier, as UTF-8 text.

    One grouped aggregate over all cells: for each qualifier, ``max_by`` of
    the value by version restricted to that cell, which is mergeable and
    needs no pivot.  Every row key present appears; a missing cell is null.
    """
    aggs = []
    for q in qualifiers:
        hit = (F.col("family") == family) & (F.col("qualifier") == q)
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("version"))).alias(q))
    rows = cells.groupBy(row_key).agg(*aggs)
    return rows.select(row_key, *[F.decode(F.col(q), "UTF-8").alias(q) for q in qualifiers])


def rows_to_cells(rows: DataFrame, family: str, fields: list[str],
                  row_key: str = "row_key") -> DataFrame:
    """One cell per non-null field: (row_key, family, qualifier, value as UTF-8 bytes)."""
    long = rows.select(row_key, *[F.col(f).cast("string") for f in fields]) \
               .unpivot(row_key, fields, "qualifier", "text")
    return long.where(F.col("text").isNotNull()).select(
        row_key, F.lit(family).alias("family"), "qualifier",
        F.encode(F.col("text"), "UTF-8").alias("value"))
