"""Allow or block URLs by rules and, where none fits, by a learned model.

The model is a logistic regression on hashed character n-grams of host and path,
trained on a small table of labelled URLs.  Everything runs as Spark SQL
functions and Spark's own learning library inside the JVM.
"""

from __future__ import annotations

import string

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowkit.llm.expressions import let

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 14
SAMPLE = 5_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, the
    path from there to ``?`` or ``#``.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null if none does.

    A rule such as ``example.net/en/`` fits its host and all subdomains, for
    paths that start with its own.  Every rule is tested on every URL, so the
    list should stay at some hundreds.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _grams(column: str, sign: str, size: int) -> Column:
    """Runs of ``size`` characters of a column, marked with its first letter."""
    def runs(text: Column) -> Column:
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                           lambda i: F.concat(F.lit(column[0]), text.substr(i, F.lit(size))))

    return let(F.concat(F.lit(sign), F.col(column), F.lit("$")), runs)


def _with_grams(urls: DataFrame) -> DataFrame:
    """Add the character n-grams of ``host`` and ``path``, told apart by where they stand."""
    return urls.withColumn("_grams", F.concat(*[_grams(c, s, n) for c, s in (("host", "^"), ("path", "")) for n in GRAM_SIZES]))


def train(labelled: DataFrame, sample: int = SAMPLE) -> PipelineModel | None:
    """Fit on ``(host, path, blocked)``, at most ``sample`` different rows chosen by hash; None without both labels."""
    rows = (labelled.where("blocked IS NOT NULL").select("host", "path", "blocked").distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(sample)
            .select("host", "path", F.col("blocked").cast("double").alias("_label")).coalesce(1).cache())
    try:
        if rows.select("_label").distinct().count() < 2:
            return None
        hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True)
        learner = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_blocked",
                                     rawPredictionCol="_raw", probabilityCol="_probability", regParam=0.01, maxIter=30)
        return PipelineModel([hashed, learner.fit(hashed.transform(_with_grams(rows)))])
    finally:
        rows.unpersist()


def judge(urls: DataFrame, key: str, url: str, rules: dict[str, str], labelled: DataFrame | None = None,
          sample: int = SAMPLE) -> DataFrame:
    """Per row: key, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``labelled`` holds ``(host, path, blocked)``.  Without it, the URLs that the
    rules decide are the labelled ones, and the model carries the rules' pattern
    over to all others.  Without examples of both kinds, URLs that no rule fits
    are allowed.  Null and malformed URLs have an empty host and path and are
    judged like any other.
    """
    host, path = host_and_path(F.col(url))
    parsed = urls.select(F.col(key), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parsed.select(key, "host", "path", rule.alias("rule"), verdict.alias("_ruled"))
    if labelled is None:
        labelled = ruled.where("rule IS NOT NULL").select("host", "path", (F.col("_ruled") == "block").alias("blocked"))
    model = train(labelled, sample)
    if model is None:
        guessed = ruled.withColumn("_blocked", F.lit(0.0))
    else:
        guessed = model.transform(_with_grams(ruled))
    learned = F.when(F.col("_blocked") > 0, "block").otherwise("allow")
    return guessed.select(key, "host", "path", "rule", F.coalesce("_ruled", learned).alias("verdict"))
