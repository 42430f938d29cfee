"""Ordering: total sorts with positions, top-k, and sliding runs.

The row index is the building block for everything positional.  A window
``row_number()`` without a partition key moves every row into one task, so
the index is built instead from range partitioning: rows are split into
ordered ranges, sorted within each range, numbered locally, and shifted by
the sizes of the preceding ranges (one small aggregate over the partition
counts, broadcast back).  Equal sort keys always land in the same range.

Spark samples range bounds with a seed that changes each time the shuffle
is recomputed, so the sorted ranges are stored once in the checkpoint
folder and both the counts and the numbering read that one copy.  A lost
executor then re-reads stored files instead of drawing new bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowkit.operators.layout import durable_checkpoint


def _cols(order) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def row_index(df: DataFrame, order: list, out: str = "i", partitions: int | None = None,
              start: int = 0) -> DataFrame:
    """Append a dense, 0-based (or ``start``-based) position in ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _cols(order)
    ranged = durable_checkpoint(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols))
    tagged = ranged.withColumn("_pid", F.spark_partition_id()) \
                   .withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_off") + local + F.lit(start))
            .drop("_pid", "_mid", "_off"))


def top_n(df: DataFrame, order: list, n: int, rank: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k, no full sort).

    ``rank`` names an optional 1-based position column; it is computed over
    the at most ``n`` rows that remain.
    """
    cols = _cols(order)
    head = df.orderBy(*cols).limit(n)
    if rank:
        head = head.withColumn(rank, F.row_number().over(Window.orderBy(*cols)))
    return head


def sort_with_position(df: DataFrame, order: list, out: str = "seq") -> DataFrame:
    """Total sort: every row with its 1-based position in ``order``."""
    return row_index(df, order, out, start=1)


def position_in_group(df: DataFrame, key: str, order: str, out: str = "i") -> DataFrame:
    """Append each row's 0-based position among the rows of its ``key``, in ``order``.

    The positions come from one index over all rows, so a key that holds much of
    the data is numbered by many tasks.  Null is a key.
    """
    placed = row_index(df, [F.col(key).asc_nulls_first(), F.col(order)], "_g")
    starts = placed.groupBy(F.col(key).alias("_k")).agg(F.min("_g").alias("_start"))
    return placed.join(starts, F.col(key).eqNullSafe(F.col("_k"))) \
        .withColumn(out, F.col("_g") - F.col("_start")).drop("_g", "_k", "_start")


def chunked_lists(df: DataFrame, key: str, order: str, value: str, size: int, chunk: str = "chunk",
                  start_out: str = "start_pos", values_out: str = "values") -> DataFrame:
    """Each key's ordered list of values, cut into numbered chunks of ``size`` (the last may be shorter)."""
    placed = position_in_group(df.select(key, order, value), key, order, "_i")
    chunks = placed.groupBy(key, F.floor(F.col("_i") / size).alias(chunk)).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_i"), F.col(order).alias("o"), F.col(value).alias("v")))).alias("_m"))
    return chunks.select(key, chunk, F.col("_m")[0]["o"].alias(start_out),
                         F.transform("_m", lambda m: m["v"]).alias(values_out))


def sliding_runs(df: DataFrame, key: str, order: str, value: str, size: int,
                 start_out: str = "start_pos", values_out: str = "values", block: int = 10_000) -> DataFrame:
    """Every run of ``size`` consecutive rows per key, in ``order``.

    A key with fewer rows gives one shorter run holding all of them.  Runs
    are formed without a per-key window (a hot key would sit in one task):
    rows get one index over (key, order) and are handled in blocks of ``block``
    rows.  Each block also receives the row before it and the ``size - 1`` rows
    after it, so only rows at the borders are copied.
    """
    placed = row_index(df.select(F.col(key).alias("k"), F.col(order).alias("o"), F.col(value).alias("v")),
                       [F.col("k").asc_nulls_first(), F.col("o")], "g")
    home = F.floor(F.col("g") / block)
    inside = F.col("g") - home * block
    blocks = F.array_compact(F.array(home, F.when((inside < size - 1) & (home > 0), home - 1),
                                     F.when(inside == block - 1, home + 1)))
    rows = placed.withColumn("home", home).withColumn("b", F.explode(blocks))
    order_in_block = Window.partitionBy("b").orderBy("g")
    ahead = F.collect_list(F.struct("k", "o", "v")).over(order_in_block.rowsBetween(0, size - 1))
    runs = rows.select("*", F.lag(F.struct("k")).over(order_in_block).alias("before"), ahead.alias("run")) \
        .where(F.col("home") == F.col("b"))
    runs = runs.withColumn("run", F.expr("filter(run, r -> r.k <=> k)"))
    opens = F.col("before").isNull() | ~F.col("before.k").eqNullSafe(F.col("k"))
    return runs.where((F.size("run") == size) | opens).select(
        F.col("k").alias(key), F.col("o").alias(start_out), F.transform("run", lambda r: r["v"]).alias(values_out))
