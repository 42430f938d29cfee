import random

import pandas as pd
from pyspark.sql import functions as F

from flowkit.operators import ordering, udx


def _rows():
    rnd = random.Random(8)
    keys = ["hot"] * 700 + ["cold"] * 40 + ["one", None, None, "two", "two"]
    rnd.shuffle(keys)
    return [(k, i, rnd.choice([None, 1, 2, 3])) for i, k in enumerate(keys)]


def _lists(rows):
    lists = {}
    for k, i, v in rows:
        lists.setdefault(k, []).append((i, v))
    return lists


def test_chunks_put_together_give_each_whole_list(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o long, v int").repartition(5)
    got = {(r["k"], r["chunk"]): r for r in ordering.chunked_lists(df, "k", "o", "v", 100).collect()}
    for key, values in _lists(rows).items():
        chunks = [got.pop((key, n)) for n in range((len(values) + 99) // 100)]
        assert [v for c in chunks for v in c["values"]] == [v for _, v in values]
        assert [c["start_pos"] for c in chunks] == [i for i, _ in values[::100]]
    assert not got


def test_sliding_runs_cross_block_borders(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o long, v int").repartition(5)
    for block in (7, 50, 10_000):
        got = ordering.sliding_runs(df, "k", "o", "v", 3, block=block).collect()
        want = []
        for key, values in _lists(rows).items():
            for i in range(max(1, len(values) - 2)):
                want.append((key, values[i][0], [v for _, v in values[i:i + 3]]))
        assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, want))


def test_each_partition_gives_one_state_per_key(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        df = spark.range(0, 4000, numPartitions=3).select(
            F.when(F.col("id") % 5 < 4, "hot").otherwise("cold").alias("subject"), F.col("id").alias("score"))
        states = udx.partition_states(df, udx.stats_partial, udx.stats_merge,
                                      "subject string, n bigint, s double, lo double, hi double").collect()
        assert len(states) == 6 and sum(r["n"] for r in states) == 4000
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_states_merge_alike_however_they_are_split():
    rows = pd.DataFrame({"subject": ["a", "b", "a", None, "b"], "score": [3, None, 5, 2, None]})
    whole = udx.stats_finish(udx.stats_partial(rows))
    parts = udx.stats_finish(udx.stats_merge(pd.concat([udx.stats_partial(rows[:2]), udx.stats_partial(rows[2:])])))
    columns = ["subject", "n", "mean", "lo", "hi"]
    assert whole[columns].astype(str).values.tolist() == parts[columns].astype(str).values.tolist()
