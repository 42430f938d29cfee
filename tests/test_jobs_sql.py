"""Every batch job with a SQL statement of its result is compared with DuckDB,
on the small tables and on the odd tables (nulls, repeated rows and keys)."""

import pytest

from flowkit.plans import fee_jobs, score_jobs


def test_partition_laws_on_score_rows(spark, mid_dir):
    from collections import Counter

    hashed = score_jobs.rows_placed_by_student_hash(spark, mid_dir).collect()
    parts = {}
    for r in hashed:
        parts.setdefault(r["student"], set()).add(r["part"])
    assert all(len(p) == 1 for p in parts.values()) and all(0 <= r["part"] < 8 for r in hashed)
    ranged = sorted((r["pos"], r["part"]) for r in score_jobs.rows_placed_by_position_range(spark, mid_dir).collect())
    assert all(a[1] <= b[1] for a, b in zip(ranged, ranged[1:]))
    sizes = Counter(p for _, p in ranged)
    assert all(len(ranged) / 16 <= c <= 2 * len(ranged) / 8 for c in sizes.values())
    ruled = score_jobs.rows_placed_by_slice_rule(spark, mid_dir).collect()
    assert all(r["part"] == r["slice_id"] % 8 for r in ruled)


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    import glob
    import os

    import pyarrow.parquet as pq
    out = tmp_path_factory.mktemp("empty-tables")
    for f in glob.glob(os.path.join(small_dir, "*.parquet")):
        pq.write_table(pq.read_table(f).slice(0, 0), str(out / os.path.basename(f)))
    return str(out)


def test_samplers_hold_their_bounds_on_scores(spark, mid_dir):
    import math
    n = score_jobs._scores(spark, mid_dir).count()
    kept = score_jobs.bernoulli_scores(spark, mid_dir)
    k = kept.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9)
    assert kept.select("pos").distinct().count() == k
    assert sorted(r[0] for r in kept.select("pos").collect()) == \
        sorted(r[0] for r in score_jobs.bernoulli_scores(spark, mid_dir).select("pos").collect())
    repeated = score_jobs.poisson_scores(spark, mid_dir).count()
    assert abs(repeated - 5 * n) <= 5 * math.sqrt(5 * n)


def test_stamped_rows_share_one_time(spark, small_dir):
    import time
    before = int(time.time() * 1000)
    rows = fee_jobs.fees_stamped_with_time(spark, small_dir).collect()
    stamps = {r["stamped_ms"] for r in rows}
    assert len(rows) == fee_jobs._fees(spark, small_dir).count()
    assert len(stamps) == 1 and before - 1000 <= stamps.pop() <= int(time.time() * 1000) + 1000


def test_partition_tags_cover_every_row(spark, small_dir):
    tagged = score_jobs.rows_with_partition_index(spark, small_dir)
    rows = tagged.collect()
    assert len(rows) == score_jobs._scores(spark, small_dir).count()
    assert all(0 <= r["part"] < max(1, tagged.rdd.getNumPartitions()) for r in rows)
