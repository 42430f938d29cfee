import pytest

from flowkit.operators import udx


def test_prefix_function_from_sql(spark):
    udx.register_prefix_function(spark, "name_tag", "Name:")
    spark.createDataFrame([("Michael",), ("Andy",), (None,)], "name string").createOrReplaceTempView("tag_people")
    got = [r[0] for r in spark.sql("SELECT name_tag(name) FROM tag_people").collect()]
    assert got == ["Name:Michael", "Name:Andy", None]


def people(spark):
    return spark.createDataFrame([(None, "Michael"), (30, "Andy"), (19, "Justin")], "age bigint, name string")


def test_registered_mean_aggregate(spark):
    udx.register_mean_aggregate(spark, "mean_partials")
    people(spark).repartition(3).createOrReplaceTempView("mean_people")
    assert udx.mean_via_registered_aggregate(spark, "mean_people", "age", "mean_partials", "m").first()["m"] == 24.5
    spark.createDataFrame([], "age bigint").createOrReplaceTempView("no_people")
    assert udx.mean_via_registered_aggregate(spark, "no_people", "age", "mean_partials", "m").first()["m"] is None


def test_record_aggregator_column(spark):
    col = udx.mean_aggregator("age").to_column()
    assert people(spark).select(col.alias("m")).first()["m"] == 24.5
    assert spark.createDataFrame([(None,)], "age bigint").select(col.alias("m")).first()["m"] is None


@pytest.mark.parametrize("parts", [1, 4])
def test_mergeable_aggregate_matches_builtins(spark, parts):
    df = spark.createDataFrame([("math", 70), ("math", None), ("art", 90), ("art", 60), ("none", None)] * 7,
                               "subject string, score int").repartition(parts)
    got = {r["subject"]: tuple(r)[1:] for r in udx.mergeable_aggregate(
        df, "subject", "score", udx.stats_partial, "subject string, n bigint, s double, lo double, hi double",
        udx.stats_merge, udx.stats_finish, "subject string, n bigint, mean double, lo int, hi int").collect()}
    assert got == {"math": (7, 70.0, 70, 70), "art": (14, 75.0, 60, 90), "none": (0, None, None, None)}


def test_pipe_column_runs_the_command(spark):
    df = spark.createDataFrame([(1, "abc Δx"), (2, ""), (3, "q\r")], "id int, line string")
    got = sorted(tuple(r) for r in udx.pipe_column(df, "line", ["tr", "a-z", "A-Z"], "up", ["id"]).collect())
    assert got == [(1, "ABC ΔX"), (2, ""), (3, "Q\r")]


def test_pipe_column_fails_with_the_command(spark):
    df = spark.createDataFrame([(1, "a")], "id int, line string")
    with pytest.raises(Exception):
        udx.pipe_column(df, "line", ["false"], "up", ["id"]).collect()
