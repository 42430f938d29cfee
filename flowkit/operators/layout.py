"""Partition layout and reuse: coalesce, repartition, hash, rule and range
placement, per-partition views, skew reports, caching and lineage cuts."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.operators.aggregate import ordered_list
from flowkit.session import checkpoint_root, default_parallelism, hadoop_path


def fewer_partitions(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions by merging neighbours; no shuffle is planned."""
    return df.coalesce(n)


def spread_evenly(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions of near-equal size (round-robin shuffle, blind to hot keys)."""
    return df.repartition(n)


def spread_input(df: DataFrame, slots: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's task slots when its scan yields fewer partitions.

    A large input already arrives in many file splits and is returned
    unchanged (no extra shuffle); a small file stored as one row group would
    otherwise put all per-row work (tokenising, parsing) into one task.
    """
    want = slots or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


# Stored bytes whose words one task can count within some hundred MB of memory.
PART_BYTES = 8 * 1024 * 1024


def parts_for(spark: SparkSession, path: str, part_bytes: int = PART_BYTES) -> int:
    """Partitions for work on the files of ``path``: as many as there are task slots, and more when a part would exceed ``part_bytes``."""
    files, target = hadoop_path(spark, path)
    return max(default_parallelism(spark), -(-files.getContentSummary(target).getLength() // part_bytes))


@contextmanager
def shuffled_in(spark: SparkSession, parts: int):
    """Plans made inside the block shuffle into ``parts`` partitions at least; the session's own setting comes back after it."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(parts, int(before))))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def tag_partition(df: DataFrame, out: str = "part") -> DataFrame:
    """Add the number of the partition holding each row."""
    return df.withColumn(out, F.spark_partition_id())


def partition_by_hash(df: DataFrame, n: int, key: str, out: str = "part") -> DataFrame:
    """All rows of a key in one of ``n`` partitions (Spark's Murmur3 hash, not ``hashCode``)."""
    return tag_partition(df.repartition(n, key), out)


def partition_by_rule(df: DataFrame, n: int, rule: Column, out: str = "part") -> DataFrame:
    """Place each row in the partition the user's integer rule names (taken modulo ``n``)."""
    target = F.pmod(rule.cast("int"), F.lit(n))
    return tag_partition(df.repartitionById(n, target), out)


def partition_by_range(df: DataFrame, n: int, key: str, out: str = "part") -> DataFrame:
    """``n`` ordered, roughly equal key ranges chosen from a sample of the key."""
    return tag_partition(df.repartitionByRange(n, key), out)


def glom(df: DataFrame, bucket: str, order: str, out: str = "positions", count: str = "n") -> DataFrame:
    """One list per bucket of the ordered values; empty buckets do not appear."""
    return ordered_list(df, bucket, order, order, out).withColumn(count, F.size(out).cast("bigint"))


def partition_profile(df: DataFrame, bucket: str, key: str, order: str) -> DataFrame:
    """Skew report per bucket: rows, order range, distinct keys and the top key's share.

    Two chained aggregates (per bucket and key, then per bucket) with no join.
    """
    per_key = df.groupBy(bucket, key).agg(
        F.count(F.lit(1)).alias("_c"), F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    return per_key.groupBy(bucket).agg(
        F.sum("_c").cast("bigint").alias("rows"),
        F.min("_lo").alias(f"min_{order}"),
        F.max("_hi").alias(f"max_{order}"),
        F.count(F.lit(1)).cast("bigint").alias(f"{key}s"),
        (F.max("_c") / F.sum("_c")).cast("double").alias("top_share"))


@contextmanager
def kept(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` for reuse inside the block and release it afterwards."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def durable_checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from the stored copy.

    Returns a new DataFrame whose lineage starts at the checkpoint files, so a
    lost executor re-reads them instead of recomputing the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
