"""Keyed and global aggregation.

Built-in aggregates are planned as a partial aggregate before the shuffle and
a final one after it, so a hot key costs one partial row per map task rather
than one row per input row.  Two-level aggregates take an explicit *bucket*
column (a slice, a partition tag) instead of depending on how Spark happened
to split the input; the zero value is applied once per (bucket, key) group
present, and global forms apply it once more at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by_key(df: DataFrame, key, cnt: str = "cnt") -> DataFrame:
    """Rows per key value; a null key is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(cnt))


def sum_by_key(df: DataFrame, key, value, out: str = "total") -> DataFrame:
    """Sum of non-null values per key as bigint (null when a key has none)."""
    return df.groupBy(key).agg(F.sum(_col(value).cast("bigint")).alias(out))


def fold_by_key(df: DataFrame, key, value, zero: int = 0, out: str = "total") -> DataFrame:
    """Fold with addition from ``zero``: ``zero + sum`` per key, ``zero`` when all values are null."""
    return df.groupBy(key).agg(
        (F.lit(zero).cast("bigint") + F.coalesce(F.sum(_col(value).cast("bigint")), F.lit(0)))
        .alias(out))


def product_by_key(df: DataFrame, key, value, out: str = "product") -> DataFrame:
    """Product of the non-null values of each key.

    ``F.product`` is a built-in, mergeable aggregate (partial product per map
    task, then a final product), computed in double precision: exact while
    the product stays below 2**53 and infinite once it passes the double
    range.  Because a long list of scores overflows any fixed-width type, the
    magnitude is also reported exactly enough to compare as ``log10_abs``
    (the sum of log10 of the absolute non-zero factors), together with the
    number of factors and of zero factors.  Keys whose values are all null
    give a null product.
    """
    v = _col(value)
    return df.groupBy(key).agg(
        F.when(F.count(v) > 0, F.product(v.cast("double"))).alias(out),
        F.count(v).alias("factors"),
        F.count(F.when(v == 0, 1)).alias("zeros"),
        F.sum(F.when(v != 0, F.log10(F.abs(v.cast("double"))))).alias("log10_abs"))


def mean_by_key(df: DataFrame, key, value) -> DataFrame:
    """Mean from a (sum, count) state: total, n and mean = total / n, null when n is 0."""
    v = _col(value)
    return df.groupBy(key).agg(
        F.sum(v.cast("bigint")).alias("total"),
        F.count(v).alias("n"),
    ).withColumn("mean", F.when(F.col("n") > 0, F.col("total") / F.col("n")))


def two_level_by_key(df: DataFrame, bucket, key, value, zero: int = 0,
                     inner: str = "max", outer: str = "sum", out: str = "total") -> DataFrame:
    """``aggregateByKey(zero)(seqOp, combOp)`` over explicit buckets.

    Within each (bucket, key) present, ``inner`` folds the values starting
    from ``zero``; across the buckets of a key, ``outer`` merges the results.
    Buckets where a key is absent contribute nothing.
    """
    v = _col(value).cast("bigint")
    z = F.lit(zero).cast("bigint")
    if inner == "max":
        first = F.greatest(z, F.coalesce(F.max(v), z))
    elif inner == "sum":
        first = z + F.coalesce(F.sum(v), F.lit(0))
    elif inner == "min":
        first = F.least(z, F.coalesce(F.min(v), z))
    else:
        raise ValueError(f"unsupported inner fold {inner!r}")
    per_bucket = df.groupBy(bucket, key).agg(first.alias("_m"))
    merge = {"sum": F.sum, "max": F.max, "min": F.min}[outer]
    return per_bucket.groupBy(key).agg(merge("_m").cast("bigint").alias(out))


def two_level_global(df: DataFrame, bucket, value, zero: int = 0, out: str = "total") -> DataFrame:
    """``aggregate(zero)(+, +)`` over explicit buckets: zero once per bucket present, once more overall."""
    z = F.lit(zero).cast("bigint")
    per_bucket = df.groupBy(bucket).agg(
        (z + F.coalesce(F.sum(_col(value).cast("bigint")), F.lit(0))).alias("_s"))
    return per_bucket.agg((z + F.coalesce(F.sum("_s"), F.lit(0))).cast("bigint").alias(out))


def fold_all(df: DataFrame, value, zero: int = 0, out: str = "total") -> DataFrame:
    """Grand total from ``zero``; ``zero`` on empty input or when all values are null."""
    return df.agg((F.lit(zero).cast("bigint")
                   + F.coalesce(F.sum(_col(value).cast("bigint")), F.lit(0))).alias(out))


def reduce_all(df: DataFrame, value, out: str) -> DataFrame:
    """Sum of all values; null on empty input (where an RDD ``reduce`` would throw)."""
    return df.agg(F.sum(_col(value)).alias(out))


def count_rows(df: DataFrame, out: str = "n") -> DataFrame:
    """Number of rows as a one-row DataFrame (zero for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias(out))


def ordered_list(df: DataFrame, key, order, value, out: str, keep_nulls: bool = True) -> DataFrame:
    """All values of each key as an array ordered by ``order``, nulls kept in place.

    ``collect_list`` drops nulls and has no defined order, so structs of
    (order, value) are collected, sorted and unwrapped.  The whole group is one
    array, so a group must fit in one task's memory; the array is the result.
    """
    v = _col(value)
    pair = F.struct(_col(order).alias("o"), v.alias("v"))
    collected = F.array_sort(F.collect_list(pair))
    return df.groupBy(key).agg(F.transform(collected, lambda p: p["v"]).alias(out))


def reduce_fields(df: DataFrame, order: list, text, count_out: str,
                  text_out: str, sep: str = "") -> DataFrame:
    """Merge records field by field: concatenate ``text`` in ``order`` and count the records."""
    pair = F.struct(*[_col(o).alias(f"o{i}") for i, o in enumerate(order)], _col(text).alias("v"))
    merged = F.array_join(F.transform(F.array_sort(F.collect_list(pair)), lambda p: p["v"]), sep)
    return df.agg(merged.alias(text_out), F.count(F.lit(1)).alias(count_out))


def exact_percentiles(df: DataFrame, key: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Per key, the smallest value that at least so many percent of its rows do not exceed, one column per name.

    The results are values that occur, never values in between.  Rows whose value
    is null must be left out before; rows without a key have no result.

    A key's values are not sorted in one task: they are counted in bins that each
    span about 1.6 percent, and only the bins that hold a wanted rank are sorted.
    """
    number = F.col(value).cast("double")
    # Rises with the value; some 90,000 bins cover all doubles.
    bin_ = F.signum(number) * F.rint(F.log1p(F.abs(number)) * 64)
    values = df.groupBy(F.col(key).alias("_k"), bin_.alias("_bin"), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    of_key = Window.partitionBy("_k")
    bins = values.groupBy("_k", "_bin").agg(F.sum("_n").alias("_in")).select(
        "_k", "_bin", "_in", F.sum("_in").over(of_key).alias("_all"),
        (F.sum("_in").over(of_key.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_in")).alias("_below"))

    def reached(rows: Column, percent: int) -> Column:
        return rows * 100 >= F.col("_all") * percent

    wanted = reduce(lambda a, b: a | b, [~reached(F.col("_below"), p) & reached(F.col("_below") + F.col("_in"), p)
                                         for p in percents.values()])
    upto = F.sum("_n").over(Window.partitionBy("_k", "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = values.join(bins.where(wanted), ["_k", "_bin"]).withColumn("_upto", F.col("_below") + upto)
    return ranked.groupBy(F.col("_k").alias(key)).agg(
        *[F.min(F.when(reached(F.col("_upto"), p), F.col("_v"))).alias(name) for name, p in percents.items()])
