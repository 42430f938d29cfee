import math

from pyspark.sql import functions as F

from flowkit.operators import sampling


def test_bernoulli_rate_and_repeatability(spark):
    n, p = 20000, 0.1
    df = spark.range(0, n).toDF("pos")
    a = sampling.bernoulli_sample(df, p, 7, ["pos"])
    kept = a.count()
    assert abs(kept - n * p) <= 5 * math.sqrt(n * p * (1 - p))
    b = sampling.bernoulli_sample(df.repartition(5), p, 7, ["pos"])
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert sorted(r[0] for r in sampling.bernoulli_sample(df, p, 8, ["pos"]).collect()) != \
        sorted(r[0] for r in a.collect())


def test_bernoulli_is_fair_to_a_hot_key(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("pos"), F.when(F.col("id") % 3 == 0, "hot")
                                      .otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("k"))
    kept = sampling.bernoulli_sample(df, 0.1, 3, ["pos"]).where(F.col("k") == "hot").count()
    n_hot = 6667
    assert abs(kept / n_hot - 0.1) <= 5 * math.sqrt(0.1 * 0.9 / n_hot)


def test_poisson_counts(spark):
    n, mean = 20000, 5.0
    df = spark.range(0, n).toDF("pos")
    out = sampling.poisson_sample(df, mean, 11, ["pos"])
    total = out.count()
    assert abs(total - mean * n) <= 5 * math.sqrt(mean * n)
    absent = n - out.select("pos").distinct().count()
    share = absent / n
    assert abs(share - math.exp(-mean)) <= 5 * math.sqrt(math.exp(-mean) / n)
    again = sampling.poisson_sample(df.repartition(3), mean, 11, ["pos"])
    assert again.count() == total


def test_poisson_thresholds_reach_one():
    t = sampling.poisson_thresholds(5.0)
    assert math.isclose(t[0], math.exp(-5.0)) and t == sorted(t) and t[-1] > 1 - 1e-12
