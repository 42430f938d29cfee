"""Side results gathered during another pass over the rows.

``DataFrame.observe`` computes named aggregates while an action runs; only
the metrics of successful task attempts are merged, so a retried task does
not count twice.  Values that can be many (matching strings) are not
gathered on the driver: the pass writes them as a separate part of its
output instead, and the caller reads that part back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_observing_sum(df: DataFrame, value: str, path: str, name: str = "total") -> float | None:
    """Write ``df`` as Parquet to ``path`` and return the sum of ``value`` observed in that same pass."""
    obs = Observation("side_sum")
    df.observe(obs, F.sum(F.col(value)).alias(name)).write.mode("overwrite").parquet(path)
    return obs.get[name]


def write_with_matches(df: DataFrame, matches: Column, path: str) -> int:
    """Write ``df`` split by whether ``matches`` holds, counting matches in the same pass.

    The matching rows end up under ``path/_match=true``; the observed count
    lets the caller check the side output without another scan.
    """
    obs = Observation("side_matches")
    flagged = df.withColumn("_match", F.coalesce(matches, F.lit(False)))
    flagged.observe(obs, F.count(F.when(F.col("_match"), 1)).alias("matches")) \
           .write.mode("overwrite").partitionBy("_match").parquet(path)
    return obs.get["matches"]
