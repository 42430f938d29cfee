from collections import Counter

from pyspark.sql import functions as F

from flowkit.operators import layout


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_coalesce_does_not_shuffle(spark):
    df = spark.range(0, 1000, 1, 8)
    out = layout.fewer_partitions(df, 3)
    assert out.rdd.getNumPartitions() <= 3 and out.count() == 1000
    assert "Exchange" not in plan_of(out)


def test_spread_evenly_gives_n_even_partitions(spark):
    df = spark.createDataFrame([("hot" if i % 3 else f"k{i}", i) for i in range(3000)], "k string, v int")
    sizes = layout.tag_partition(layout.spread_evenly(df, 16)).groupBy("part").count().collect()
    counts = [r["count"] for r in sizes]
    assert len(counts) == 16 and max(counts) - min(counts) <= 0.05 * 3000 / 16 + 2


def test_partition_by_rule_places_rows_by_key_mod_n(spark):
    df = spark.createDataFrame([(k, "v") for k in [1, 2, 3, 9, 17, -3]], "k int, v string")
    rows = layout.partition_by_rule(df, 8, F.col("k")).collect()
    assert all(r["part"] == r["k"] % 8 for r in rows)


def test_partition_by_hash_keeps_keys_together(spark):
    df = spark.createDataFrame([(f"s{i % 13}", i) for i in range(500)], "k string, v int")
    rows = layout.partition_by_hash(df, 8, "k").collect()
    parts = {}
    for r in rows:
        parts.setdefault(r["k"], set()).add(r["part"])
    assert all(len(p) == 1 for p in parts.values()) and all(0 <= r["part"] < 8 for r in rows)


def test_partition_by_range_is_ordered_and_balanced(spark):
    df = spark.range(0, 4000).toDF("pos")
    rows = layout.partition_by_range(df, 8, "pos").collect()
    by_pos = sorted((r["pos"], r["part"]) for r in rows)
    assert all(a[1] <= b[1] for a, b in zip(by_pos, by_pos[1:]))
    sizes = Counter(r["part"] for r in rows)
    assert all(250 <= n <= 1000 for n in sizes.values())


def test_glom_of_four_slices(spark):
    df = spark.createDataFrame([(i, (i - 1) // 4) for i in range(1, 17)], "v int, s int")
    got = {r["s"]: r["positions"] for r in layout.glom(df, "s", "v").collect()}
    assert got == {0: [1, 2, 3, 4], 1: [5, 6, 7, 8], 2: [9, 10, 11, 12], 3: [13, 14, 15, 16]}


def test_partition_profile(spark):
    df = spark.createDataFrame([(0, "a", 1), (0, "a", 2), (0, "b", 3), (1, "c", 4)], "s int, k string, o int")
    got = {r["s"]: tuple(r) for r in layout.partition_profile(df, "s", "k", "o").collect()}
    assert got[0] == (0, 3, 1, 3, 2, 2 / 3) and got[1] == (1, 1, 4, 4, 1, 1.0)


def test_kept_rows_are_released(spark):
    df = spark.range(0, 10)
    with layout.kept(df) as k:
        assert k.is_cached and k.count() == 10
    assert not df.is_cached


def test_durable_checkpoint_cuts_lineage(spark):
    df = spark.range(0, 50).withColumn("x", F.col("id") * 2)
    stored = layout.durable_checkpoint(df)
    assert sorted(r["x"] for r in stored.collect()) == list(range(0, 100, 2))
    assert "Range" not in plan_of(stored)
