import os

import pytest
from pyspark.sql import functions as F

from flowkit.llm import quality


def test_held_out_accuracy(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    docs, labels = (spark.read.parquet(f"{root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels.where("doc_id % 2 = 0"))
    scored = quality.score(docs, model)
    assert scored.count() == docs.count()
    right = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality").agg(
        F.avg((F.col("quality_score") >= 0.5).cast("int").alias("x"))).collect()
    kept = {r[0]: r[1] for r in right}
    assert kept[1] > 0.98 and kept[0] < 0.15


def test_sparse_sites_stay_near_the_overall_mean(spark):
    rows = [("good", "a", 0.9)] * 500 + [("bad", "a", 0.2)] * 500 + [("bad", None, 0.3)] * 3 + [("new", "a", 0.1)] + [(None, None, 0.6)]
    priors, mean = quality.site_priors(spark.createDataFrame(rows, "site string, path string, p double"), "site", "path")
    prior = {(r[0], r[1]): r[2] for r in priors.collect()}
    assert len(prior) == 5
    assert abs(prior["good", "a"] - 0.9) < 0.01 and abs(prior["bad", "a"] - 0.2) < 0.01
    assert 0.1 < prior["new", "a"] < mean


def test_odd_rows_are_scored(spark):
    rows = [(1, None, None, None, 0.5), (2, "", "s", None, 0.5), (2, "", "s", None, 0.5), (3, "plain words " * 50000, None, "en", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, site double")
    labels = spark.createDataFrame([(1, None), (3, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = quality.score(docs, model)
    assert got.columns == [*docs.columns, "quality_score"]
    assert all(0 < r.quality_score < 1 for r in got.collect()) and got.count() == 4
    assert quality.score(docs.limit(0), model).count() == 0
