"""Document quality by a hierarchical empirical Bayes classifier.

A logistic regression on a few text features gives evidence for each document.
Documents of one site tend to be alike, so the evidence of all documents is
also summed up by path and by site.  Each path's mean quality is shrunk toward
its site's, and each site's toward the whole corpus's, the more so the fewer
documents it has and the less sites differ.  A document's posterior combines its
own evidence with that of its path.

The regression is fitted on at most ``SAMPLE`` labelled documents; all other
figures cover every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowkit.operators.joins import checked_broadcast
from flowkit.operators.layout import durable_checkpoint

SAMPLE = 20_000
_PROSE_MARKS = r"""[\p{L}\p{N}\s.,;:'"()\-]+"""


def features(text: Column) -> list[Column]:
    """Signs of boilerplate and noise, each near 0 for running prose; all 0 for texts without characters."""
    length = F.greatest(F.length(text), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) > 0)
    words = F.split(text, r"[\x20\x09-\x0D]+")
    count = F.greatest(F.size(words), F.lit(1))
    odd = F.length(F.regexp_replace(text, _PROSE_MARKS, "")) / length
    capital = F.length(F.regexp_replace(text, "[^A-Z]+", "")) / length
    repeated_lines = 1 - F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1))
    repeated_words = 1 - F.size(F.array_distinct(words)) / count
    figures = [F.sqrt(odd), F.sqrt(capital), repeated_lines, repeated_words, length / count / 10, F.log1p(length) / 10]
    return [F.coalesce(f.cast("double"), F.lit(0.0)) for f in figures]


@dataclass(frozen=True)
class LogisticModel:
    """Log-odds that a document is good: ``bias + sum(weights * features)``."""

    bias: float
    weights: tuple[float, ...]

    def log_odds(self, text: Column) -> Column:
        total = F.lit(self.bias)
        for weight, feature in zip(self.weights, features(text)):
            total = total + F.lit(weight) * feature
        return F.greatest(F.lit(-20.0), F.least(F.lit(20.0), total))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 40) -> tuple[float, np.ndarray]:
    """Newton's method for a ridge-penalised logistic regression on standardised features."""
    centre, spread = x.mean(0), x.std(0) + 1e-9
    z = np.c_[np.ones(len(x)), (x - centre) / spread]
    penalty = np.diag([1e-6] + [ridge] * x.shape[1]) * len(x) ** 0.5
    beta = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        step = np.linalg.solve((z.T * (p * (1 - p))) @ z + penalty, z.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-7:
            break
    return float(beta[0] - (beta[1:] * centre / spread).sum()), beta[1:] / spread


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> LogisticModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Labels are 1 for good and 0 for bad; others are ignored, and of two for one id
    the lower counts.  Of documents that share an id the one with the smallest
    features is used.  Without labels of both kinds the model gives every document
    the same evidence, in favour.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("id")).agg(F.min(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = (docs.select(F.col(key).alias("id"), F.array(*features(F.col(text))).alias("x")).join(F.broadcast(chosen), "id")
            .groupBy("id").agg(F.first("y").alias("y"), F.min("x").alias("x")).collect())
    y = np.array([r.y for r in rows], float)
    if len(set(y)) < 2:
        return LogisticModel(1.0, (0.0,) * len(features(F.lit(""))))
    bias, weights = fit_logistic(np.array([r.x for r in rows]), y)
    return LogisticModel(bias, tuple(map(float, weights)))


def _prior_documents(within: float, groups: float, total: float, squares: float, between: float) -> float:
    """How many documents the parent's mean is worth, from the spread of group means (method of moments)."""
    spread = total - squares / total if total else 0.0
    variance = (between - max(0.0, groups - 1) * within) / spread if spread > 0 else 0.0
    return min(1e9, within / variance) if variance > 0 else 1e9


def site_priors(evidence: DataFrame, site: str, path: str) -> tuple[DataFrame, float]:
    """Posterior mean quality per ``(site, path)`` from ``(site, path, p)``, and the overall mean.

    Two grouped sums and one row for the whole corpus; nulls are groups of their own.
    The sums by path are stored, so that all later figures come from one pass over the texts.
    """
    paths = durable_checkpoint(evidence.groupBy(site, path).agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("q")))
    sites = paths.groupBy(site).agg(F.sum("n").alias("site_n"), F.sum("s").alias("site_s"))
    both = paths.withColumnsRenamed({site: "_site", path: "_path"}).join(
        sites, F.col("_site").eqNullSafe(F.col(site))).drop(site)
    all_docs = paths.agg(F.sum("n"), F.sum("s"), F.sum("q")).first()
    total, mean = float(all_docs[0] or 0), (all_docs[1] or 0.0) / (all_docs[0] or 1)
    within = max(1e-6, (all_docs[2] or 0.0) / max(total, 1.0) - mean * mean)
    by_site = sites.agg(F.count(F.lit(1)), F.sum(F.col("site_n") * F.col("site_n").cast("double")),
                        F.sum(F.col("site_n") * (F.col("site_s") / F.col("site_n") - mean) ** 2)).first()
    by_path = both.agg(F.count(F.lit(1)), F.sum(F.col("n") * F.col("n") * F.lit(1.0)),
                       F.sum(F.col("n") * (F.col("s") / F.col("n") - F.col("site_s") / F.col("site_n")) ** 2)).first()
    for_site = _prior_documents(within, by_site[0], total, by_site[1] or 0.0, by_site[2] or 0.0)
    for_path = _prior_documents(within, by_path[0], total, by_path[1] or 0.0, by_path[2] or 0.0)
    site_mean = (F.lit(for_site * mean) + F.col("site_s")) / (F.lit(for_site) + F.col("site_n"))
    path_mean = (F.lit(for_path) * site_mean + F.col("s")) / (F.lit(for_path) + F.col("n"))
    return both.select("_site", "_path", path_mean.alias("_prior")), mean


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def score(docs: DataFrame, model: LogisticModel, text: str = "text", site: str = "source", path: str = "lang",
          out: str = "quality_score") -> DataFrame:
    """Add the posterior probability that a document is good; other columns are unchanged.

    Null and empty texts have no evidence against them beyond the model's bias
    and their site's record.
    """
    rows = docs.select(F.col(site).alias("site"), F.col(path).alias("path"), F.col(text).alias("text"),
                       F.struct(*docs.columns).alias("row"))
    evidence = rows.select("site", "path", (1 / (1 + F.exp(-model.log_odds(F.col("text"))))).alias("p"))
    priors, mean = site_priors(evidence, "site", "path")
    priors, _ = checked_broadcast(priors)
    match = F.col("site").eqNullSafe(F.col("_site")) & F.col("path").eqNullSafe(F.col("_path"))
    posterior = model.log_odds(F.col("text")) + _log_odds(F.col("_prior")) - _log_odds(F.lit(mean))
    return rows.join(priors, match).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != out],
                                           (1 / (1 + F.exp(-posterior))).alias(out))
