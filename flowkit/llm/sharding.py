"""Place records in weighted shards by rendezvous hashing.

Every shard bids for a record with a hash of the record's key and the shard's
number, scaled by the shard's weight; the best bid wins.  A new shard takes only
the records for which it bids best, and a removed one gives up only its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowkit.llm.expressions import free_name
from flowkit.llm.prefix import running_totals


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0 and up) that wins ``key``; shards of weight ``w`` get a share in proportion to it."""
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")

    def bid(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("bid"), F.lit(shard).alias("shard"))

    bids = [bid(s, w) for s, w in enumerate(weights)]
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def place_records(records: DataFrame, key: str, weights: list[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless position in its shard.

    Records with a null key all go to one shard.  Rows that share a key share a
    shard and get slots of their own.  ``records`` is read twice; other columns
    travel along, so leave out large ones.  Where ``records`` already has a column
    ``shard`` or ``slot``, it stays, and the new one gets an underscore more.
    """
    placed = records.select(F.struct(*records.columns).alias("row"), F.col(key).alias("key"),
                            rendezvous_shard(F.col(key), weights).alias("shard"),
                            F.xxhash64(F.lit("slot"), *records.columns).alias("hash"), F.lit(1).alias("one"))
    return running_totals(placed, "shard", "hash", "one", "slot", ("key",)).select(
        *[F.col("row")[c].alias(c) for c in records.columns], F.col("shard").alias(free_name("shard", records.columns)),
        F.col("slot").cast("long").alias(free_name("slot", records.columns)))


def write_shards(records: DataFrame, key: str, weights: list[float], path: str) -> None:
    """Write whole records as Parquet, one folder ``shard=N`` per shard; large shards get several files.

    If ``records`` has a column ``shard``, the folders are named ``shard_=N``.
    """
    shard = free_name("shard", records.columns)
    placed = records.withColumn(shard, rendezvous_shard(F.col(key), weights))
    placed.hint("rebalance", shard).write.partitionBy(shard).parquet(path)
