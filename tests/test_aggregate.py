import math


from flowkit.operators import aggregate as agg
from flowkit.operators import joins, sets


def two_slices(spark, rows, schema="bucket int, k string, v int"):
    return spark.createDataFrame(rows, schema)


AG6 = [(0, "a", 3), (0, "a", 2), (0, "c", 4), (1, "b", 3), (1, "c", 6), (1, "c", 8)]


def test_aggregate_by_key_sums_slice_maxima(spark):
    got = dict(agg.two_level_by_key(two_slices(spark, AG6), "bucket", "k", "v").collect())
    assert got == {"a": 3, "b": 3, "c": 12}


def test_aggregate_by_key_depends_on_the_buckets(spark):
    one = [(0, k, v) for _, k, v in AG6]
    assert dict(agg.two_level_by_key(two_slices(spark, one), "bucket", "k", "v").collect())["c"] == 8


def test_zero_is_applied_per_bucket(spark):
    df = two_slices(spark, [(0, "x", -4)])
    assert dict(agg.two_level_by_key(df, "bucket", "k", "v", zero=0).collect()) == {"x": 0}
    g = two_slices(spark, [(0, "k", 1), (0, "k", 2), (1, "k", 3), (1, "k", 4)])
    assert agg.two_level_global(g, "bucket", "v", zero=100).first()[0] == 310


def test_fold_and_mean_by_key(spark):
    df = two_slices(spark, AG6)
    assert dict(agg.fold_by_key(df, "k", "v").collect()) == {"a": 5, "b": 3, "c": 18}
    scores = spark.createDataFrame([("a", 88), ("b", 95), ("a", 91), ("b", 93), ("a", 95), ("b", 98),
                                    ("n", None)], "k string, v int")
    got = {r["k"]: r for r in agg.mean_by_key(scores, "k", "v").collect()}
    assert math.isclose(got["a"]["mean"], 91.33333333333333)
    assert math.isclose(got["b"]["mean"], 95.33333333333333)
    assert got["n"]["mean"] is None and got["n"]["n"] == 0 and got["n"]["total"] is None


def test_product_by_key(spark):
    df = spark.createDataFrame([("female", 1), ("male", 5), ("female", 5), ("male", 2), ("none", None)],
                               "k string, v int")
    got = {r["k"]: r["product"] for r in agg.product_by_key(df, "k", "v").collect()}
    assert got == {"female": 5.0, "male": 10.0, "none": None}


def test_ordered_list_keeps_nulls_in_order(spark):
    df = spark.createDataFrame([("g", 2, None), ("g", 1, 7), ("g", 3, 3)], "k string, o int, v int")
    assert agg.ordered_list(df, "k", "o", "v", "vals").first()["vals"] == [7, None, 3]


def test_reduce_fields_concatenates_in_order(spark):
    df = spark.createDataFrame([("a", 1), ("c", 3), ("a", 3), ("d", 5)], "s string, n int")
    row = agg.reduce_fields(df, ["s", "n"], "s", "n_rows", "codes").first()
    assert (row["codes"], row["n_rows"]) == ("aacd", 4)


def test_reduce_all_and_count_on_empty_input(spark):
    empty = spark.createDataFrame([], "v double")
    assert agg.reduce_all(empty, "v", "t").first()["t"] is None
    assert agg.count_rows(empty).first()["n"] == 0
    assert agg.fold_all(empty, "v").first()["total"] == 0


def test_subtract_keeps_left_duplicates_and_matches_nulls(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(r[0] for r in sets.subtract(left, right).collect()) == [1, 1]


def test_intersection_and_union(spark):
    a = spark.createDataFrame([(x,) for x in range(1, 11)] + [(5,)], "v int")
    b = spark.createDataFrame([(x,) for x in range(5, 16)], "v int")
    assert sorted(r[0] for r in sets.intersection(a, b).collect()) == list(range(5, 11))
    assert sets.union_all(a, b).count() == 22


def test_cogroup_gives_empty_lists_for_a_missing_side(spark):
    left = spark.createDataFrame([(1, 10, "a"), (1, 11, None), (None, 12, "n")], "k int, o int, v string")
    right = spark.createDataFrame([(1, 5, 4), (3, 1, 6), (None, 2, 9)], "k int, o int, w int")
    got = {r["k"]: (r["vs"], r["ws"]) for r in joins.cogroup(left, right, "k", "v", "o", "w", "o", "vs", "ws").collect()}
    assert got == {1: (["a", None], [4]), 3: ([], [6]), None: (["n"], [9])}


def test_broadcast_lookup_keeps_the_last_version(spark):
    big = spark.createDataFrame([(1,), (2,), (1,)], "k int")
    lookup = spark.createDataFrame([(1, 1, "x"), (1, 2, "y")], "k int, o int, v string")
    got = sorted(joins.broadcast_lookup(big, lookup, "k", "o", ["v"]).collect())
    assert [tuple(r) for r in got] == [(1, "y"), (1, "y"), (2, None)]


def test_null_safe_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, "l"), (1, "m")], "k int, v string")
    b = spark.createDataFrame([(None, "r"), (1, "s")], "k int, w string")
    assert joins.equi_join(a, b, ["k"], null_safe=True).count() == 2
    assert joins.equi_join(a, b, ["k"]).count() == 1
