"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold.  The steps:

1. One pass over the texts makes each document's shingle set, its minima under
   ``HASHES`` hash functions, a key per band of minima, and a packed signature
   of the ``LOW_BITS`` lowest bits of every minimum.
2. Documents with equal sets collapse to their smallest id, so copies are never
   paired with each other.
3. Documents that share a band key are candidates.  The packed signatures
   estimate their similarity: equal positions are counted with bit operations
   and corrected for the chance (one in ``2**LOW_BITS``) that different minima
   agree in their low bits.  Pairs clearly below the threshold are dropped.
   Pairs just below it are told apart by parity sketches: each bit holds
   whether an odd number of the set's shingles fall on it, so two sketches
   never differ in more bits than the sets differ in shingles.  A pair whose
   sketches differ too much cannot be a link.
4. Remaining pairs are confirmed on the full shingle sets.

A large group of near copies would have a quadratic number of pairs.  So every
document is first confirmed against the most similar of its bands' leads.  A
band is led by the member that meets the most documents over all its bands: in
a group of edited copies that is the original or the copy nearest to it, to
which the others are more alike than to each other.  This joins most of a group.
Only pairs that are still in different components are then looked at, all of them,
and their links join whole components.

The lower the threshold, the fewer minima a band holds, so that the bands miss a
pair right at the threshold with a probability below one in a million.  The
signature estimate drops one no more often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowkit.llm.components import connected_components
from flowkit.llm.shingles import mix, shingle_sets
from flowkit.operators.layout import durable_checkpoint

HASHES = 192
LOW_BITS = 4
# The bands may miss a pair at the threshold with this probability.
MISSED = 1e-6
# Estimates may fall this many standard errors below the threshold before a pair is dropped.
MARGIN = 5.5
PARITY_BITS = 1024

_WORDS = HASHES // 64
_rng = np.random.default_rng(20240501)
_FACTORS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
_BAND_FACTORS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROW_KEYS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _band_rows(percent: int) -> int:
    """The most minima a band can hold without missing more than ``MISSED`` of the pairs at the threshold."""
    return max((rows for rows in range(1, HASHES + 1)
                if (1 - (percent / 100) ** rows) ** (HASHES // rows) <= MISSED), default=1)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each hash function, in blocks of bounded size."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(low, (short[i:i + 512, None] * _FACTORS + _SHIFTS).min(0), out=low)
    return low


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _long_lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(_signed(rows).ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))


def _signature_rows(batches: Iterator[pa.RecordBatch], width: int, band_rows: int) -> Iterator[pa.RecordBatch]:
    bands = HASHES // band_rows
    for batch in batches:
        ids, texts = batch.columns
        for start in range(0, batch.num_rows, 2000):
            part = texts.slice(start, 2000)
            n = len(part)
            sizes, prints = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            low = np.zeros((n, HASHES), np.uint32)
            odd = np.zeros((n, PARITY_BITS), np.uint8)
            for i, found in enumerate(shingle_sets(part, width)):
                sizes[i] = len(found)
                if len(found):
                    low[i] = _minima(found)
                    prints[i] = found.sum(), mix(found).sum()
                    odd[i] = np.bincount((found % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
            mixed = mix(low.astype(np.uint64) ^ _ROW_KEYS)
            banded = mixed[:, :bands * band_rows].reshape(n, bands, band_rows)
            keys = mix((banded * _BAND_FACTORS[:band_rows]).sum(2) ^ _ROW_KEYS[:bands])
            planes = [np.packbits((mixed >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64)
                      for k in range(LOW_BITS)]
            empty = sizes == 0
            yield pa.RecordBatch.from_arrays([
                ids.slice(start, 2000), pa.array(sizes),
                pa.array(_signed(prints[:, 0]), mask=empty), pa.array(_signed(prints[:, 1]), mask=empty),
                _long_lists(keys), _long_lists(np.hstack(planes)),
                _long_lists(np.packbits(odd, axis=1).view(np.uint64))],
                ["id", "n_shingles", "print_a", "print_b", "bands", "bits", "parity"])


def signatures(docs: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row: id, set size, fingerprint of the whole set (null if empty), band keys, packed low bits, parity sketch."""
    band_rows = _band_rows(percent)
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: _signature_rows(batches, width, band_rows),
        "id long, n_shingles long, print_a long, print_b long, bands array<long>, bits array<long>, "
        "parity array<long>")


def _equal_minima(x: Column, y: Column) -> Column:
    """How many of the ``HASHES`` minima agree in all their retained bits."""
    differ = [F.lit(0).cast("long")] * _WORDS
    for plane in range(LOW_BITS):
        differ = [d.bitwiseOR(x[plane * _WORDS + w].bitwiseXOR(y[plane * _WORDS + w])) for w, d in enumerate(differ)]
    return F.lit(HASHES) - sum(F.bit_count(d) for d in differ)


def _least_equal(threshold: float) -> int:
    """Equal minima below which a pair is taken to be under the threshold."""
    chance = 2.0 ** -LOW_BITS
    agree = chance + (1 - chance) * threshold
    return int(HASHES * agree - MARGIN * (HASHES * agree * (1 - agree)) ** 0.5)


def _may_link(x: Column, y: Column, percent: int) -> Column:
    """False only for pairs whose parity sketches prove that their sets miss the threshold.

    Sets of ``s`` shingles together that differ in ``d`` reach it when ``d * (100 + percent) <= s * (100 - percent)``.
    """
    differ = sum(F.bit_count(x["parity"][w].bitwiseXOR(y["parity"][w])) for w in range(PARITY_BITS // 64))
    return differ * (100 + percent) <= (x["n_shingles"] + y["n_shingles"]) * (100 - percent)


def _set_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            ids, texts = (c.slice(start, 1000) for c in batch.columns)
            sets = pa.array([s.tobytes() for s in shingle_sets(texts, width)], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, sets], ["id", "shingles"])


def _confirmed_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = 100 * shared >= percent * (len(both) - shared)
        yield pa.RecordBatch.from_arrays(list(batch.columns[:2]), ["a", "b"]).filter(pa.array(keep))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold, given by the columns ``names``."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select(*names, "x", "y").mapInArrow(
        lambda batches: _confirmed_rows(batches, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                          percent: int = 80) -> DataFrame:
    """Per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * shared >= percent * union`` over their
    shingle sets.  ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document bearing it.  Null texts and texts without words
    are linked with nothing.  Rows that share an id count as one document.  Rows
    with a null id take no part and are kept, with a null component.  Other
    columns of ``docs`` are not read, whatever their names.
    """
    made = durable_checkpoint(signatures(docs, key, text, width, percent))
    prints = ["print_a", "print_b", "n_shingles"]
    usable = made.where("id IS NOT NULL AND print_a IS NOT NULL")
    first = usable.groupBy(*prints).agg(F.min("id").alias("node"))
    nodes = durable_checkpoint(
        usable.join(first, prints).where("id = node").dropDuplicates(["node", *prints])
        .select("node", "bands", "bits", F.struct("n_shingles", "parity").alias("sketch")))

    entries = nodes.select("node", F.explode("bands").alias("band"))
    several = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = durable_checkpoint(entries.join(several, "band"))
    reach = durable_checkpoint(shared.groupBy("node").agg(F.sum("n").alias("reach")))
    members = reach.select(F.col("node").alias("id"))
    sets = durable_checkpoint(
        docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
        .join(members, "id").select("id", "text")
        .mapInArrow(lambda batches: _set_rows(batches, width), "id long, shingles binary"))

    least = _least_equal(percent / 100)
    bits = nodes.join(members.withColumnRenamed("id", "node"), "node", "left_semi")
    leads = shared.join(reach, "node").groupBy("band").agg(F.max(F.struct("reach", "node"))["node"].alias("lead"))
    led = (shared.join(leads, "band").where("node <> lead").select(F.col("node").alias("a"), F.col("lead").alias("b"))
           .distinct()
           .join(bits.select(F.col("node").alias("a"), F.col("bits").alias("x"), F.col("sketch").alias("x_sketch")), "a")
           .join(bits.select(F.col("node").alias("b"), F.col("bits").alias("y"), F.col("sketch").alias("y_sketch")), "b")
           .where(_may_link(F.col("x_sketch"), F.col("y_sketch"), percent))
           .withColumn("equal", _equal_minima(F.col("x"), F.col("y"))).where(F.col("equal") >= least))
    nearest = led.groupBy("a").agg(F.max(F.struct("equal", "b"))["b"].alias("b"))
    links = durable_checkpoint(_confirmed(nearest, sets, percent))
    groups = connected_components(links)

    placed = durable_checkpoint(shared.join(groups, "node", "left")
                                .select("band", "node", F.coalesce("component", "node").alias("part")))
    several = placed.groupBy("band").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo <> hi")
    apart = placed.join(several.select("band"), "band").join(bits, "node")
    left, right = (apart.select("band", *[F.col(c).alias(f"{side}_{c}") for c in ("node", "part", "bits", "bands", "sketch")])
                   for side in "ab")
    shared_first = F.get(F.filter(F.zip_with("a_bands", "b_bands", lambda x, y: F.when(x == y, x)),
                                  lambda x: x.isNotNull()), F.lit(0))
    rest = (left.join(right, "band").where("a_node < b_node AND a_part <> b_part")
            .where(_may_link(F.col("a_sketch"), F.col("b_sketch"), percent))
            .where(_equal_minima(F.col("a_bits"), F.col("b_bits")) >= least).where(F.col("band") == shared_first)
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), "a_part", "b_part").distinct())
    merged = connected_components(_confirmed(rest, sets, percent, ("a_part", "b_part")))

    return (made.join(first, prints, "left").join(groups, "node", "left")
            .withColumn("part", F.coalesce("component", "node"))
            .join(merged.toDF("part", "whole"), "part", "left")
            .withColumn("component_id", F.coalesce("whole", "part", "id"))
            .select(F.col("id").alias(key), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                            percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group, all columns unchanged.

    Of rows that share an id, the one whose text comes first in order stays (null
    before all others).  Rows with a null id all stay.
    """
    kept = near_duplicate_groups(docs, key, text, width, percent).where("kept").select(F.col(key).alias("id")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    hashable = [F.col("row")[f.name] for f in docs.schema if "map<" not in f.dataType.simpleString()]
    order = Window.partitionBy("id").orderBy("text", F.xxhash64(*hashable))
    one = rows.join(kept, "id", "left_semi").withColumn("place", F.row_number().over(order)).where("place = 1")
    return one.select("row.*").unionByName(docs.where(F.col(key).isNull()))
