"""Running totals within large groups, spread over many tasks.

A window over a whole group would bring a hot group into one task.  Rows are
therefore ordered by a 64-bit hash, whose upper bits cut each group into
``RANGES`` even ranges.  Totals per range are small and summed up first; each
range then only adds up its own rows.  The ranges are fixed by the hash, not
sampled, so a recomputed task puts every row where it was before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096


def running_totals(df: DataFrame, group: str, order: str, measure: str, out: str, ties: tuple[str, ...] = (),
                   ranges: int = RANGES) -> DataFrame:
    """Add ``out``: the sum of ``measure`` over the rows before this one in its group.

    ``group`` must not be null.  ``order`` is a uniformly distributed hash; rows
    with equal hashes are ordered by ``ties``.  ``df`` is read twice, so an
    expensive one should be stored first.
    """
    cut = F.floor(F.shiftright(F.col(order), 32) * F.lit(ranges / 2.0 ** 32)).cast("int")
    rows = df.withColumn("_range", cut)
    totals = rows.groupBy(group, "_range").agg(F.sum(measure).alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_range").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum(measure).over(inside), F.lit(0)))
            .join(starts, [group, "_range"])
            .withColumn(out, F.col("_start") + F.col("_inside"))
            .drop("_range", "_start", "_inside"))
