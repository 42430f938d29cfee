"""Remove lines that repeat across documents, keeping each line's first document.

Two Bloom filters are filled from 64-bit hashes of all lines: the first holds
lines seen once, the second those seen again while already in the first.  A
line outside the second filter is unique for certain and goes no further.
Only suspected repeats are shuffled, and exact digests then confirm them and
find the smallest document id that holds each.

The filters have a fixed size.  They are built in ``SLICES`` slices by the
tasks that receive a slice's hashes, and only the second is sent to all
machines.  With many more lines than ``filter_bytes`` suits (about one line a
byte) more unique lines are suspected and shuffled; the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowkit.operators.layout import durable_checkpoint

FILTER_BYTES = 64 * 1024 * 1024
SLICES = 64
SPACE = " \t\n\x0b\x0c\r"
_HELD_HASHES = 1 << 20


def line_key(line: Column) -> Column:
    """What makes lines equal: no ASCII white space at the ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(SPACE)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(lines: Column, min_chars: int) -> Column:
    """One hash per line, null for lines too short to count."""
    hashed = F.transform(F.transform(lines, line_key), lambda k: F.when(F.char_length(k) >= min_chars, F.xxhash64(k)))
    return hashed


def _address(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each hash the 64-bit word of the filter it uses, and its four bits there."""
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return ((hashes >> np.uint64(24)) % np.uint64(words)).astype(np.int64), bits


def _packed_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct hashes by slice; those that several rows hold are marked at once, so a hot line travels rarely."""
    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        part = (values % np.uint64(SLICES)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        values, counts, edges = values[order], counts[order], np.searchsorted(part[order], np.arange(SLICES + 1))
        cut = [(values[a:b], counts[a:b] > 1) for a, b in zip(edges[:-1], edges[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array([v[~m].tobytes() for v, m in cut], pa.binary()),
             pa.array([v[m].tobytes() for v, m in cut], pa.binary())], ["slice", "single", "several"])

    held, size = [], 0
    for batch in batches:
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        held.append(values)
        size += len(values)
        if size >= _HELD_HASHES:
            yield pack(held)
            held, size = [], 0
    if size:
        yield pack(held)


def _seen_twice(words: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, single, several in zip(*(c.to_pylist() for c in batch.columns)):
                if part not in filters:
                    filters[part] = np.zeros(words, np.uint64), np.zeros(words, np.uint64)
                once, twice = filters[part]
                at, bits = _address(np.frombuffer(single, np.uint64) // np.uint64(SLICES), words)
                again = (once[at] & bits) == bits
                np.bitwise_or.at(twice, at[again], bits[again])
                np.bitwise_or.at(once, at, bits)
                at, bits = _address(np.frombuffer(several, np.uint64) // np.uint64(SLICES), words)
                np.bitwise_or.at(twice, at, bits)
                np.bitwise_or.at(once, at, bits)
        for part, (_, twice) in filters.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([twice.tobytes()], pa.binary())],
                                             ["slice", "bits"])
    return fill


def repeat_filter(hashes: DataFrame, filter_bytes: int = FILTER_BYTES) -> np.ndarray:
    """The filter of hashes seen in two rows or more, as ``(SLICES, words)`` of 64-bit words.

    ``hashes`` has one array column, without nulls or repeats inside a row.
    """
    words = max(1, filter_bytes // 8 // SLICES)
    slices = (hashes.mapInArrow(_packed_hashes, "slice int, single binary, several binary")
              .repartition(SLICES, "slice").mapInArrow(_seen_twice(words), "slice int, bits binary"))
    whole = np.zeros((SLICES, words), np.uint64)
    for row in slices.toLocalIterator():
        whole[row["slice"]] = np.frombuffer(row["bits"], np.uint64)
    return whole


def in_filter(spark, twice: np.ndarray):
    """A function from a hash to whether the filter holds it."""
    shared = spark.sparkContext.broadcast(twice)

    @F.arrow_udf("boolean")
    def held(hashes: pa.Array) -> pa.Array:
        table, values = shared.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)
        at, bits = _address(values // np.uint64(SLICES), table.shape[1])
        return pa.array((table[(values % np.uint64(SLICES)).astype(np.int64), at] & bits) == bits)
    return held


def _suspects(spark, twice: np.ndarray):
    """A function from an array of hashes to the positions of those that the filter holds."""
    shared = spark.sparkContext.broadcast(twice)

    @F.arrow_udf("array<int>")
    def positions(hashes: pa.Array) -> pa.Array:
        table = shared.value
        flat = hashes.flatten()
        known = flat.is_valid().to_numpy(zero_copy_only=False)
        values = flat.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
        at, bits = _address(values // np.uint64(SLICES), table.shape[1])
        hit = known & ((table[(values % np.uint64(SLICES)).astype(np.int64), at] & bits) == bits)
        ends = np.r_[0, np.cumsum(pa.compute.list_value_length(hashes).to_numpy(zero_copy_only=False))].astype(np.int64)
        where = np.flatnonzero(hit)
        starts = np.searchsorted(where, ends)
        row = np.repeat(np.arange(len(hashes)), np.diff(starts))
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(where - ends[row], pa.int32()))
    return positions


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10,
                           filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Whole texts without the lines that a document of smaller id also holds.

    Returns ``key, n_lines, n_dropped, text``, one row per row of ``docs``;
    other columns are left out, whatever their names.  ``n_lines`` counts the
    lines before.  Lines are compared by ``line_key``; keys shorter than
    ``min_chars`` are never dropped.  A line that only one document holds,
    however often, stays.  Null and empty texts have one empty line and come
    back empty.  Rows that share an id count as one document.  Rows without an
    id keep all their lines and take none from others.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    hashed = rows.where("id is not null").select("id", "text", _hashes(_split(F.col("text")), min_chars).alias("hashes"))
    twice = repeat_filter(hashed.select(F.array_distinct(F.array_compact("hashes")).alias("hashes")), filter_bytes)
    suspects = hashed.select("id", F.xxhash64("text").alias("version"), _split(F.col("text")).alias("lines"),
                             _suspects(docs.sparkSession, twice)("hashes").alias("at"))
    suspects = durable_checkpoint(
        suspects.select("id", "version", "lines", F.explode("at").alias("line"))
        .select("id", "version", "line", F.unhex(F.sha2(line_key(F.get("lines", F.col("line"))), 256)).alias("digest")))
    # Stored apart, so that the join below can split a line that very many documents hold over several tasks.
    firsts = durable_checkpoint(suspects.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                                .where("first < last").select("digest", "first"))
    dropped = (suspects.join(firsts, "digest").where("id > first")
               .groupBy("id", "version").agg(F.collect_set("line").alias("dropped")))
    lines = _split(F.col("text"))
    joined = rows.withColumn("version", F.xxhash64("text")).join(dropped, ["id", "version"], "left").select(
        "id", lines.alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return joined.select(F.col("id").alias(key), F.size("lines").cast("long").alias("n_lines"),
                         F.size("dropped").cast("long").alias("n_dropped"),
                         F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n").alias("text"))
