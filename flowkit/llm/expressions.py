"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    while name.lower() in (t.lower() for t in taken):
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once.

    An expression that stands inside the function of a higher-order call is
    computed again for every element; bound this way it is not.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), F.lit(0))
