"""Near-duplicate vectors by int8 tile products with error bounds.

Vectors are compared within their label only.  Equal ones collapse first.  The
rest are cut into tiles, and each pair of tiles is one product of int8 codes.
For unit vectors ``u = s*q + e`` (codes ``q``, scale ``s``, error ``e``), the true
cosine differs from ``s*s'*(q.q')`` by at most ``|s*q|*|e'| + |e|``; the norms
``|e|`` are known for each vector.  Only pairs that may reach the threshold
within this bound are computed in double precision.

Most tile pairs need no product at all: vectors belong to the cell of their
nearest pivot, and two vectors of different cells can only be linked if one lies
within the linking distance of the plane between the cells.  Those near a plane
visit the neighbour cell as guests (always the one of higher number, so that
each pair meets once).  A visit costs a copy of the vector, so a table is cut
into cells only as far as tiles would be: small tables stay in one cell, and
beyond that the number of cells grows with the root of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowkit.llm.components import connected_components
from flowkit.llm.vectors import is_finite, matrix, pick_pivots
from flowkit.operators.layout import durable_checkpoint

# A tile holds vectors of so many bytes in double precision: large tiles mean few copies of each vector.
TILE_BYTES = 16 * 1024 * 1024
# Products computed at a time.
_STRIP = 2_097_152


def tile_rows(length: int) -> int:
    """How many vectors of this length a tile holds."""
    return max(1, min(32768, TILE_BYTES // (8 * max(1, length))))


def cell_count(rows: int, length: int) -> int:
    """Into how many cells a table of ``rows`` vectors is cut."""
    return int(min(4096, max(1, min(rows / tile_rows(length), rows ** 0.5 / 16))))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _place(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, reach: float) -> Iterator[pa.RecordBatch]:
    """Each row in its own cell, and as a guest in cells of higher number that it may have links in."""
    apart = np.sqrt(((pivots[:, None] - pivots[None]) ** 2).sum(2))
    for batch in batches:
        length = batch.column(3).value_lengths().to_numpy(zero_copy_only=False)
        same = np.flatnonzero(length == pivots.shape[1])
        other = np.flatnonzero(length != pivots.shape[1])
        rows, cells, guests = [other], [np.full(len(other), -1)], [np.zeros(len(other), bool)]
        if len(same):
            gap = 2 - 2 * _unit(matrix(batch.column(3).take(pa.array(same)))) @ pivots.T
            home = gap.argmin(1)
            near = gap - gap.min(1, keepdims=True) <= 2 * reach * apart[home] + 1e-6
            row, cell = np.nonzero(near & (np.arange(len(pivots)) > home[:, None]))
            rows += [same, same[row]]
            cells += [home, cell]
            guests += [np.zeros(len(same), bool), np.ones(len(row), bool)]
        taken = batch.take(pa.array(np.concatenate(rows)))
        yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.concatenate(cells).astype(np.int32)),
                                          pa.array(np.concatenate(guests))],
                                         ["id", "label", "copies", "v", "cell", "guest"])


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, and the exact norms of the errors."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.sqrt(((unit - codes * scale[:, None]) ** 2).sum(1)) + 1e-12


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` with cosine ``least`` or more, a strip of ``a`` at a time."""
    ua, ub = _unit(a), _unit(b)
    (qa, sa, ea), (qb, sb, eb) = quantised(ua), quantised(ub)
    wide = qb.astype(np.float32).T
    rounding = 1e-5 + 1.2e-7 * a.shape[1]
    strip = max(1, _STRIP // len(b))
    for i in range(0, len(a), strip):
        part = slice(i, i + strip)
        about = (qa[part].astype(np.float32) @ wide) * sa[part, None] * sb
        slack = (1 + ea[part, None]) * eb + ea[part, None] + rounding
        x, y = np.nonzero(about + slack >= least)
        sure = np.concatenate([(ua[i + x[j:j + 65536]] * ub[y[j:j + 65536]]).sum(1) for j in range(0, len(x), 65536)]
                              or [np.zeros(0)]) >= least
        yield i + x[sure], y[sure]


def _tile_links(rows: pa.Table, least: float) -> pa.Table:
    """Per row with links in this pair of tiles: how many vectors, and the smallest id it is joined to."""
    tile, first = rows["tile"].to_numpy(), rows["i"][0].as_py()
    ids, copies, x = rows["id"].to_numpy(), rows["copies"].to_numpy(), matrix(rows["v"])
    left = np.flatnonzero(tile == first)
    right = left if rows["j"][0].as_py() == first else np.flatnonzero(tile != first)
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a, b in linked_pairs(x[left], x[right], least) if len(left) and len(right) else ():
        a, b = left[a], right[b]
        if right is left:
            a, b = a[a < b], b[a < b]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        for node, others in zip(np.unique(a), np.split(b, np.flatnonzero(np.diff(a)) + 1)):
            old = np.unique(np.r_[group[node], group[others]])
            if len(old) > 1:
                group[np.isin(group, old)] = old[0]
    lead = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lead, group, ids)
    found = links > 0
    return pa.table([ids[found], links[found], lead[group][found]], ["id", "links", "lead"])


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           least: float = 0.98) -> DataFrame:
    """Per row: key, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal, non-null label are linked when their cosine is ``least`` or
    more.  ``n_links`` counts the other vectors linked directly, ``component_id``
    is the smallest key reachable over links, and ``kept`` marks the row bearing
    it.  Vectors that are null, zero, or hold null or non-finite components are
    linked with nothing, nor are vectors of different lengths.  Keys should be
    unique: rows that share one count as linked.  Rows with a null key are kept
    and have no component.
    """
    v = F.col(vector)
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & is_finite(v) & F.exists(v, lambda x: x != 0)
    rows = durable_checkpoint(vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                                             F.when(usable, v).alias("v")))
    valid = rows.where("v IS NOT NULL")
    same = durable_checkpoint(valid.groupBy("label", "v").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    distinct = same.select(F.col("node").alias("id"), "label", "copies", "v")
    common = distinct.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    count = cell_count(common["count"], common.n) if common else 1
    _, pivots = pick_pivots(distinct.where(F.size("v") == (common.n if common else 0)), "id", "v", count)
    pivots = _unit(pivots) if len(pivots) else np.zeros((1, 1))
    reach = (2 - 2 * least) ** 0.5
    item = distinct.schema["v"].dataType.simpleString()
    placed = durable_checkpoint(
        distinct.mapInArrow(lambda b: _place(b, pivots, reach),
                            f"id long, label {distinct.schema['label'].dataType.simpleString()}, copies long, v {item}, "
                            "cell int, guest boolean")
        .withColumn("length", F.size("v")))

    cell = ["label", "length", "cell"]
    tile = F.greatest(F.lit(1), F.least(F.lit(32768), F.floor(TILE_BYTES / (8 * F.col("length")))))
    counts = placed.groupBy(*cell).agg(F.ceil(F.count_if(~F.col("guest")) / tile).cast("int").alias("own"),
                                       F.ceil(F.count_if("guest") / tile).cast("int").alias("visiting"))
    turn = F.xxhash64("id")
    tiled = placed.join(counts.where("own > 0"), cell).withColumn(
        "tile", F.when(F.col("guest"), F.col("own") + F.pmod(turn, F.greatest("visiting", F.lit(1))))
        .otherwise(F.pmod(turn, "own")).cast("int"))
    below = F.transform(F.sequence(F.lit(0), F.least("tile", F.col("own") - 1)),
                        lambda i: F.struct(i.alias("i"), F.col("tile").alias("j")))
    above = F.when(~F.col("guest") & (F.col("tile") + 1 < F.col("own") + F.col("visiting")), F.transform(
        F.sequence(F.col("tile") + 1, F.col("own") + F.col("visiting") - 1),
        lambda j: F.struct(F.col("tile").alias("i"), j.alias("j"))))
    none = F.array().cast("array<struct<i:int,j:int>>")
    found = durable_checkpoint(
        tiled.select(*cell, "id", "copies", "v", "tile", F.explode(F.concat(below, F.coalesce(above, none))).alias("pair"))
        .select(*cell, "id", "copies", "v", "tile", "pair.i", "pair.j")
        .groupBy(*cell, "i", "j").applyInArrow(lambda t: _tile_links(t, least), "id long, links long, lead long"))

    groups = connected_components(found, "id", "lead")
    links = found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    known = (same.join(links, "node", "left").join(groups, "node", "left")
             .select(F.col("label").alias("_label"), F.col("v").alias("_v"), F.coalesce("component", "node").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    match = (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v"))
    return (rows.join(known, match, "left").withColumn("component_id", F.coalesce("component", "id"))
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
