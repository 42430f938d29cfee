"""Stream operators: word counts, event-time windows, record deduplication,
keyed state, late records, and joins of two streams.

Every operator takes and returns DataFrames.  They are legal on batch and on
streaming DataFrames alike, except where state is explicit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowkit.functions.text import tokenize

HOUR_US = 3_600_000_000


def words(stream: DataFrame, line: str, word: str = "word", keep: tuple = ()) -> DataFrame:
    """One row per token (JVM ``split(" ")`` semantics) of each line."""
    return stream.select(*keep, F.explode(tokenize(line)).alias(word))


def running_word_count(stream: DataFrame, line: str, word: str = "word", cnt: str = "cnt",
                       keep: tuple = ()) -> DataFrame:
    """Cumulative count per word (and ``keep`` keys) across all batches."""
    return words(stream, line, word, keep).groupBy(*keep, word).agg(F.count(F.lit(1)).alias(cnt))


def dedupe_records(stream: DataFrame, ids: list[str] | None = None, event_time: str | None = None,
                   max_delay: str | None = None) -> DataFrame:
    """Drop delivered copies of a record, identified by (topic, partition, offset).

    By default every identity seen is kept in the state store, partitioned by
    identity hash, so a hot key does not concentrate the state and no late copy
    slips through.  When copies are known to arrive within ``max_delay`` of the
    original (copies carry the original's ``event_time``), pass both to bound the
    state with a watermark; records older than the watermark are then dropped.
    """
    keys = ids or ["topic", "partition", "offset"]
    if event_time and max_delay:
        return stream.withWatermark(event_time, max_delay).dropDuplicatesWithinWatermark(keys)
    return stream.dropDuplicates(keys)


def first_deliveries(stream: DataFrame, ids: list[str], event_time: str, max_delay: str, first_by: list[str]) -> DataFrame:
    """The first delivery of each record, for an update-mode query whose batches arrive in order.

    Copies agree in ``ids`` and ``event_time``.  Of those in one batch the smallest
    by ``first_by`` is taken; its first column must name the batch.  Records that
    the watermark has passed are forgotten, and deliveries of them dropped as
    late, so memory holds no more than ``max_delay`` of records.
    """
    others = [c for c in stream.columns if c not in (*ids, event_time)]
    first = F.min(F.struct(*first_by, *[c for c in others if c not in first_by]))
    seen = stream.withWatermark(event_time, max_delay).groupBy(*ids, event_time).agg(
        first.alias("_first"), F.max(first_by[0]).alias("_latest"))
    # A record changed by a later batch was there before, so only copies arrived.
    return seen.where(F.col("_latest") == F.col(f"_first.{first_by[0]}")).select(
        *[F.col(f"_first.{c}").alias(c) if c in others else F.col(c) for c in stream.columns])


def bucket_start(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` microseconds holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def windowed_counts(stream: DataFrame, ts: str, length: str, slide: str | None, key: str,
                    cnt: str = "cnt") -> DataFrame:
    """Rows per epoch-aligned event-time window and key (windows include start, exclude end)."""
    win = F.window(ts, length, slide) if slide else F.window(ts, length)
    return stream.groupBy(win.alias("w"), key).agg(F.count(F.lit(1)).alias(cnt)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, cnt)


def running_totals(stream: DataFrame, key: str, value: str) -> DataFrame:
    """Per-key running ``rows`` and ``total``, kept across batches.

    Built-in aggregates add up each task's rows before they are sent to the
    key's state, so a hot key costs one row a task and batch.
    """
    return stream.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total"))


def stateful_totals(stream: DataFrame, key: str, value: str) -> DataFrame:
    """The same totals by a Python function over explicit state, as a pattern for state that no aggregate can hold.

    All rows of a key in a batch go through one Python group.
    """
    def fold(group, batches: Iterator[pd.DataFrame], state: GroupState):
        n, total, seen = state.get if state.exists else (0, 0.0, False)
        for pdf in batches:
            n += len(pdf)
            known = pdf[value].dropna()
            total, seen = total + float(known.sum()), bool(seen or len(known))
        state.update((n, total, seen))
        yield pd.DataFrame({key: [group[0]], "rows": [n], "total": [total if seen else None]})

    return stream.select(key, value).groupBy(key).applyInPandasWithState(
        fold, outputStructType=f"{key} string, rows long, total double",
        stateStructType="rows long, total double, seen boolean",
        outputMode="update", timeoutConf=GroupStateTimeout.NoTimeout)


def _equal(on: list[tuple[str, str]]) -> Column:
    """Equality of all pairs; nulls match nothing, which an outer join of streams has to be told."""
    condition = F.lit(True)
    for left, right in on:
        condition = condition & (F.col(left) == F.col(right)) & F.col(left).isNotNull()
    return condition


def _bounded(left: DataFrame, right: DataFrame, left_time: str, right_time: str, how: str, max_delay: str | None):
    def marked(stream: DataFrame, time: str) -> DataFrame:
        has_watermark = "spark.watermarkDelayMs" in stream.schema[time].metadata
        return stream if has_watermark else stream.withWatermark(time, max_delay)

    if max_delay:
        return marked(left, left_time), marked(right, right_time)
    if how != "inner":
        raise ValueError("an outer join of streams needs max_delay, to know when a row can no longer find a partner")
    return left, right


def same_window_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], left_time: str, right_time: str,
                     length: str, how: str = "inner", max_delay: str | None = None) -> DataFrame:
    """Join two streams on equal columns and the same epoch-aligned window of time.

    The streams must not share column names.  The window is part of the key, so a
    hot key is spread over as many parts of the state as it has windows.  With
    ``max_delay`` the state of windows that the watermark has passed is dropped,
    and so are rows that arrive later than that.  Without it all rows are kept,
    and only inner joins are possible.  Adds ``left_window`` and ``right_window``.
    """
    left, right = _bounded(left, right, left_time, right_time, how, max_delay)
    left = left.withColumn("left_window", F.window(left_time, length))
    right = right.withColumn("right_window", F.window(right_time, length))
    return left.join(right, _equal([*on, ("left_window", "right_window")]), how)


def interval_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], left_time: str, right_time: str,
                  before: str, after: str, how: str = "inner", max_delay: str | None = None) -> DataFrame:
    """Join two streams on equal columns where the right row lies within ``before`` and ``after`` the left one.

    Both ends are included.  The streams must not share column names.  With
    ``max_delay`` rows leave the state once no partner can arrive any more, and an
    outer join then returns those without one.
    """
    left, right = _bounded(left, right, left_time, right_time, how, max_delay)
    near = (F.col(right_time) >= F.col(left_time) - F.expr(f"INTERVAL {before}")) & \
        (F.col(right_time) <= F.col(left_time) + F.expr(f"INTERVAL {after}"))
    return left.join(right, _equal(on) & near, how)


def spread_over_slices(left: DataFrame, right: DataFrame, left_time: str, right_time: str, before: str, after: str,
                       slice_us: int = HOUR_US) -> tuple[DataFrame, DataFrame, tuple[str, str]]:
    """Prepare an inner ``interval_join`` of hot keys: cut the left rows by time and send right rows to every slice they can meet.

    Returns both streams and the pair of columns to add to the join's ``on``.
    """
    first = bucket_start(F.col(right_time) - F.expr(f"INTERVAL {after}"), slice_us)
    last = bucket_start(F.col(right_time) + F.expr(f"INTERVAL {before}"), slice_us)
    step = F.expr(f"INTERVAL {slice_us // 1_000_000} SECONDS")
    return (left.withColumn("left_slice", bucket_start(F.col(left_time), slice_us)),
            right.withColumn("right_slice", F.explode(F.sequence(first, last, step))), ("left_slice", "right_slice"))


def window_ends_between(t1: Column, t2: Column, a_us: int, b_us: int, slide_us: int) -> Column:
    """Slide multiples e with max(t1, t2) < e <= min(t1 + a, t2 + b), as an array of timestamps."""
    lo = F.greatest(F.unix_micros(t1), F.unix_micros(t2))
    hi = F.least(F.unix_micros(t1) + F.lit(a_us), F.unix_micros(t2) + F.lit(b_us))
    first = (F.floor(lo / F.lit(slide_us)) + 1) * F.lit(slide_us)
    last = F.floor(hi / F.lit(slide_us)) * F.lit(slide_us)
    ends = F.when(first <= last, F.sequence(first.cast("long"), last.cast("long"), F.lit(slide_us).cast("long")))
    return F.transform(F.coalesce(ends, F.array().cast("array<long>")), lambda e: F.timestamp_micros(e))
