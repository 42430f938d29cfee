import pytest
from pyspark.sql import functions as F

from flowkit.operators import joins, ordering


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_row_index_is_dense_and_ordered(spark, parts):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"), (F.col("id") % 3).alias("g"))
    rows = ordering.row_index(df, ["g", "v"], "i", partitions=parts).collect()
    ordered = sorted(rows, key=lambda r: (r["g"], r["v"]))
    assert [r["i"] for r in ordered] == list(range(500))


def test_sliding_runs_of_three(spark):
    df = spark.createDataFrame([("k", p, p) for p in range(1, 9)] + [("short", 1, 5), ("short", 2, None)],
                               "k string, o int, v int")
    got = sorted((r["k"], r["start_pos"], tuple(r["values"]))
                 for r in ordering.sliding_runs(df, "k", "o", "v", 3).collect())
    assert got == [("k", s, (s, s + 1, s + 2)) for s in range(1, 7)] + [("short", 1, (5, None))]


def test_top_n_and_ranks(spark):
    df = spark.createDataFrame([(v,) for v in [40, 12, 12, 75, -3, 40, 0]], "v int")
    assert [r[0] for r in ordering.top_n(df, [F.col("v").desc()], 7).collect()] == [75, 40, 40, 12, 12, 0, -3]
    ten = spark.range(1, 11).toDF("v")
    assert [r[0] for r in ordering.top_n(ten, ["v"], 3).collect()] == [1, 2, 3]
    assert [r["r"] for r in ordering.top_n(ten, ["v"], 4, rank="r").collect()] == [1, 2, 3, 4]
    assert ordering.top_n(ten.limit(0), ["v"], 1).count() == 0


def test_top_n_plans_a_top_k(spark):
    df = spark.range(0, 100).toDF("v")
    plan = ordering.top_n(df, ["v"], 4)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_zip_rows_pairs_by_position_and_rejects_unequal_lengths(spark):
    a = spark.createDataFrame([(i,) for i in range(1, 6)], "n int")
    b = spark.createDataFrame([(w,) for w in ("oak", "ash", "elm", "fir", "yew")], "w string")
    got = sorted(tuple(r) for r in joins.zip_rows(a, ["n"], b.withColumn("o", F.monotonically_increasing_id()),
                                                   ["o"]).select("i", "n", "w").collect())
    assert [(r[1], r[2]) for r in got] == [(1, "oak"), (2, "ash"), (3, "elm"), (4, "fir"), (5, "yew")]
    with pytest.raises(ValueError):
        joins.zip_rows(a, ["n"], b.limit(4), ["w"])
