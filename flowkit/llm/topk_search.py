"""Exact top-k search by inner product as a Voronoi join.

Some rows serve as pivots.  Every vector belongs to the cell of its nearest
pivot, and each cell is summed up by its size and radius.  For a query ``q``, no
vector of a cell with pivot ``p`` and radius ``r`` scores above
``q.p + |q| * r``.  The pivots are candidates themselves, so the query's k-th
best score among them is a floor.  A query is copied only to cells whose bound
reaches its floor; it is solved there against blocks of the cell's vectors, and
the best of all blocks are merged.  The copies are of queries because they are
few; vectors are copied only if there is more than one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowkit.llm.vectors import is_finite, matrix, pick_pivots
from flowkit.operators.layout import durable_checkpoint

PIVOTS = 64
SCALE = 1024
BLOCK_ROWS = 8192
BLOCK_QUERIES = 16384
STRIP = 1024


def _cells(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch.column(1))
            far = (x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1)
            cell = far.argmin(1)
            radius = np.sqrt(((x - pivots[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(radius)],
                                             ["id", "v", "cell", "radius"])


def _visits(batches: Iterator[pa.RecordBatch], ids: np.ndarray, pivots: np.ndarray, radius: np.ndarray,
            k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            q = matrix(batch.column(1))
            scores = q @ pivots.T
            others = np.where(ids == batch.column(0).to_numpy()[:, None], -np.inf, scores)
            floor = np.sort(others, 1)[:, -k] if len(ids) >= k else np.full(len(q), -np.inf)
            bound = scores + np.sqrt((q * q).sum(1))[:, None] * radius
            row, cell = np.nonzero(bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 >= floor[:, None])
            yield pa.RecordBatch.from_arrays(
                [c.take(pa.array(row)) for c in batch.columns] + [pa.array(cell.astype(np.int32))], ["id", "v", "cell"])


def _best_in_strips(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best of a block for all its queries, ``STRIP`` at a time, so the table of scores stays small."""
    return pa.concat_tables([_best_of_block(rows, queries.slice(at, STRIP), k)
                             for at in range(0, max(1, queries.num_rows), STRIP)])


def _best_of_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best rows of a block for each query of a block, equal scores by smaller id."""
    names = ["query_id", "vec_id", "score"]
    if not rows.num_rows or not queries.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, names)
    rows = rows.sort_by("id")
    ids, asked = rows["id"].to_numpy(), queries["id"].to_numpy()
    x, q = matrix(rows["v"]), matrix(queries["v"])
    if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1] * len(ids) < 2.0 ** 52:
        # Position as a last digit makes all scores of a query different, in exact arithmetic.
        score = q @ x.T
        ranked = score * len(ids) - np.arange(len(ids))
        ranked[asked[:, None] == ids] = -np.inf
        some = min(k, len(ids))
        at = np.argpartition(-ranked, some - 1, axis=1)[:, :some]
    else:
        score = matrix(queries["v"], np.int64) @ matrix(rows["v"], np.int64).T
        own = asked[:, None] == ids
        at = np.lexsort((-score, own), axis=1)[:, :k]
    one = np.repeat(np.arange(len(asked)), at.shape[1])
    at = at.ravel()
    other = ids[at] != asked[one]
    one, at = one[other], at[other]
    return pa.table([asked[one], ids[at], score[one, at].astype(np.int64)], names)


def _search(rows: DataFrame, queries: DataFrame, k: int, pivot_count: int) -> DataFrame:
    """Best rows of each block for queries ``(id, v)`` against ``rows`` with vectors of the same length."""
    ids, pivots = pick_pivots(rows, "id", "v", pivot_count)
    celled = durable_checkpoint(rows.mapInArrow(lambda b: _cells(b, pivots),
                                                "id long, v array<bigint>, cell int, radius double"))
    sizes, radius = np.zeros(len(ids), np.int64), np.full(len(ids), -np.inf)
    for r in celled.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("radius").alias("r")).collect():
        sizes[r.cell], radius[r.cell] = r.n, r.r
    parts = F.element_at(F.lit([max(1, -(-int(n) // BLOCK_ROWS)) for n in sizes]), F.col("cell") + 1)
    visits = durable_checkpoint(queries.mapInArrow(lambda b: _visits(b, ids, pivots, radius, k),
                                                   "id long, v array<bigint>, cell int"))
    asked = np.zeros(len(ids), np.int64)
    for r in visits.groupBy("cell").count().collect():
        asked[r.cell] = r["count"]
    # A cell's rows are copied once for each block of queries that visit it, and not at all without visits.
    blocks = F.element_at(F.lit([-(-int(n) // BLOCK_QUERIES) for n in asked]), F.col("cell") + 1)
    left = (celled.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).where(blocks > 0)
            .select("id", "v", "cell", "part", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block")))
    right = (visits.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .select("id", "v", "cell", "block", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    group = ["cell", "part", "block"]
    return left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(
        lambda a, b: _best_in_strips(a, b, k), "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, every: int, k: int = 10, key: str = "vec_id", vector: str = "embedding",
          scale: int = SCALE, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows of highest inner product for each row whose key is divisible by ``every``.

    Components are taken as ``floor(scale * x)``, so scores are integers and
    exact as long as they fit in a long.  Returns ``query_id, rank, vec_id,
    score``; equal scores go to the smaller id.  A row is no candidate for its own
    id.  Vectors that are null or hold null or non-finite components take no
    part, nor do rows without a key; vectors are only compared with others of the
    same length.  Rows that share a key are candidates each, but only the one with
    the smallest vector asks.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = vectors.where(F.col(key).isNotNull() & is_finite(F.col(vector)) & (F.size(vector) > 0))
    rows = durable_checkpoint(usable.select(F.col(key).cast("long").alias("id"), whole.alias("v")))
    best = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    queries = rows.where(F.col("id") % every == 0).groupBy("id").agg(F.min("v").alias("v"))
    for (length,) in rows.select(F.size("v")).distinct().collect():
        same = rows.where(F.size("v") == length)
        best = best.unionByName(_search(same, queries.where(F.size("v") == length), k, pivots))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
