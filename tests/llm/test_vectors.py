import math
import random

import numpy as np
import pytest

from flowkit.llm import embedding_dedup
from flowkit.llm.embedding_dedup import near_duplicate_vectors
from flowkit.llm.topk_search import top_k


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters around the linking angle, copies, and odd values."""
    rng = np.random.default_rng(3)
    made = []
    for cluster in range(40):
        centre = rng.normal(size=16)
        for _ in range(8):
            made.append((centre + rng.normal(size=16) * rng.choice([0, 0.1, 0.16, 0.3])).astype(np.float32).tolist())
    rows = [(i * 5, v, random.Random(i // 8).choice([0, 1, None])) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [math.nan], [math.inf] * 16, [1.0, 2.0], [2.0, 4.0]]
    return rows + [(10000 + 100 * i, v, 1) for i, v in enumerate(odd)]


def _fit(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("tile,cells", [(4096, 1), (20, 1), (4096, 12), (20, 12)])
def test_near_duplicates_match_brute_force(spark, rows, tile, cells, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_BYTES", tile * 16 * 8)
    monkeypatch.setattr(embedding_dedup, "cell_count", lambda rows, length: cells)
    links = {i: [] for i, _, _ in rows}
    for i, v, a in rows:
        for j, w, b in rows:
            if i < j and a is not None and a == b and _fit(v) and _fit(w) and len(v) == len(w) and any(v) and any(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                    links[i].append(j)
                    links[j].append(i)
    expected = set()
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        expected.add((i, len(links[i]), min(seen), i == min(seen)))
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, cell int")
    assert {tuple(r) for r in near_duplicate_vectors(table).collect()} == expected


@pytest.mark.parametrize("pivots", [1, 12, 64])
def test_search_matches_brute_force(spark, rows, pivots):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows if _fit(v)}
    expected = set()
    for q, v in whole.items():
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole.items() if i != q and len(w) == len(v))
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])}
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, rank int")
    assert {tuple(r) for r in top_k(table, every=100, pivots=pivots).collect()} == expected


@pytest.mark.parametrize("scale", [1024, 2 ** 27])
def test_repeated_ids_ask_once_and_are_candidates_each(spark, scale):
    rows = [(0, [1.0, 2.0]), (0, [3.0, 1.0]), (0, [1.0, 2.0])] + [(i, [float(i), 1.0]) for i in range(1, 9)] + [(5, [9.0, 9.0])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=100, k=6, scale=scale).collect()
    scores = sorted((-(v[0] + 2 * v[1]), i) for i, v in rows if i)[:6]
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == \
        [(n + 1, i, int(-s) * scale * scale) for n, (s, i) in enumerate(scores)]


def test_empty_tables(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(table).count() == 0
    assert top_k(table, every=100).count() == 0


def test_tables_are_cut_no_finer_than_tiles():
    assert [embedding_dedup.cell_count(n, 64) for n in (0, 10_000, 100_000, 1_000_000, 10**12)] == [1, 1, 3, 30, 4096]
    assert embedding_dedup.tile_rows(64) * 64 * 8 <= embedding_dedup.TILE_BYTES
