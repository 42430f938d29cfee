"""Draw the documents that resemble a target collection (importance resampling).

Texts are seen as bags of hashed word runs.  A bucket's gain says how much
more often it occurs in the target than in the corpus, a document's weight is
the sum of its gains, and Gumbel noise from the id turns the weights into a
random draw without replacement: the highest scores are drawn.

The score where the draw ends is found by bisection.  Every step is one exact
count over the stored scores, first for the score, then for the id among the
documents that tie there, so nothing is sorted but the drawn rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowkit.llm.word_runs import run_buckets
from flowkit.operators.layout import durable_checkpoint
from flowkit.operators.ordering import row_index

BUCKETS = 10000
LAST_ID = (1 << 63) - 1


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    return run_buckets(batch.column(column), BUCKETS)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the one column of ``texts``; every task adds up its own rows first."""
    name = texts.columns[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _, _ in _texts(batch, name):
                total += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    t, s = target.astype(float) + 1, corpus.astype(float) + 1
    ratio = (t * float(corpus.sum() + BUCKETS)) / (s * float(target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(id, n_words, n_features, weight)`` of ``rows(id, text)``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = [], [], []
            for buckets, ends, n_words in _texts(batch, "text"):
                sums = np.r_[0, np.cumsum(gains[buckets])]
                words.append(n_words)
                features.append(np.diff(ends))
                weights.append(sums[ends[1:]] - sums[ends[:-1]])
            if words:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *(pa.array(np.concatenate(x).astype(np.int64)) for x in
                                           (words, features, weights))], ["id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def gumbel(key: Column, seed: int) -> Column:
    """Repeatable Gumbel noise in thousandths, from a hash of the seed and the id."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digits, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def bisect(low: int, high: int, enough: Callable[[int], bool]) -> int:
    """The smallest number from ``low`` to ``high`` for which ``enough`` holds; it must hold for ``high``."""
    while low < high:
        middle = (low + high) // 2
        if enough(middle):
            high = middle
        else:
            low = middle + 1
    return low


def _cutoff(scored: DataFrame, wanted: int) -> tuple[int, int]:
    """The score and id of the last row drawn when the ``wanted`` first by falling score, then rising id, are."""
    def count(condition: Column) -> int:
        return scored.where(condition).count()

    low, high = scored.agg(F.min("score"), F.max("score")).first()
    score = -bisect(-high, -low, lambda s: count(F.col("score") >= -s) >= wanted)
    rest = wanted - count(F.col("score") > score)
    tied = scored.where(F.col("score") == score)
    first, last = tied.agg(F.min("tie"), F.max("tie")).first()
    return score, bisect(first, last, lambda i: tied.where(F.col("tie") <= i).count() >= rest)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw the best ``percent``.

    Returns ``key, n_features, weight, score, rank``, one row per row of
    ``docs``; other columns are left out, whatever their names.  ``rank`` counts
    the drawn rows from 1 by falling score, ties by rising id, and is null for
    the others.  Only documents of at least ``min_words`` words can be drawn, and
    ``percent`` is of their number, rounded down.

    ``key`` must hold integers.  Null and empty texts have no features and
    weigh 0.  Rows without an id come last among ties; rows that share one are
    each drawn or not on their own.  An empty target only smooths.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text")), bucket_counts(target.select(target_text)))
    scored = durable_checkpoint(
        document_weights(rows, gains).withColumn("score", F.col("weight") + gumbel(F.col("id"), seed))
        .withColumn("tie", F.coalesce("id", F.lit(LAST_ID))))
    eligible = F.col("n_words") >= min_words
    wanted = scored.where(eligible).count() * percent // 100
    columns = [F.col("id").alias(key), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, tie = _cutoff(scored.where(eligible), wanted)
    drawn = eligible & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("tie") <= tie)))
    # Rows equal in score and id may reach past the end of the draw; the rank decides among them.
    ranked = row_index(scored.where(drawn), [F.col("score").desc(), F.col("tie"), "n_features", "weight"], "rank", start=1)
    return scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")).unionByName(
        ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")))
