"""Repeatable sampling without and with replacement.

Spark's native ``sample`` seeds a generator per partition, so its result
changes when the input is split differently.  The keyed forms here draw a
uniform number per row from a 64-bit hash of the seed and the row's key
columns, so the same seed and rows give the same sample on any cluster
layout, and hot keys are sampled at the same rate as any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = float(2 ** 53)


def uniform_from_key(seed: int, keys: list) -> Column:
    """A value in [0, 1) from ``xxhash64(seed, keys...)`` using its low 53 bits."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_MANTISSA)


def bernoulli_sample(df: DataFrame, p: float, seed: int, keys: list) -> DataFrame:
    """Keep each row independently with probability ``p``."""
    return df.where(uniform_from_key(seed, keys) < F.lit(p))


def poisson_thresholds(mean: float) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) for k = 0, 1, ... until they reach 1.0 in double precision."""
    out, term, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        if total >= 1.0 or (k > mean and term < 1e-18):
            break
        out.append(total)
        k += 1
        term *= mean / k
    return out


def poisson_sample(df: DataFrame, mean: float, seed: int, keys: list) -> DataFrame:
    """Repeat each row ``k`` times, ``k`` Poisson-distributed with the given mean.

    ``k`` is the number of cumulative thresholds below the row's uniform
    value (inverse-CDF sampling), computed and expanded on the executors.
    """
    u = uniform_from_key(seed, keys)
    thresholds = F.array(*[F.lit(t) for t in poisson_thresholds(mean)])
    k = F.size(F.filter(thresholds, lambda t: t <= u))
    return df.withColumn("_k", k).where(F.col("_k") > 0) \
             .withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("_k")))) \
             .drop("_k", "_rep")
