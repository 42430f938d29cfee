"""User-defined functions and aggregates, and piping rows through commands.

The fast path is always a JVM-side expression: a SQL function defined by an
expression is inlined into the plan and stays in whole-stage codegen.  Where
user Python is needed it runs on Arrow batches (``mapInPandas``,
``mapInArrow``, pandas aggregates), never row by row, and aggregates keep a
partial phase so that no task ever receives a whole column.
"""

from __future__ import annotations

import os
import subprocess
from dataclasses import dataclass
from typing import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def register_prefix_function(spark: SparkSession, name: str, prefix: str) -> None:
    """Register ``name(s)`` for SQL, returning ``prefix || s`` (null stays null).

    It is a SQL function with an expression body, so Catalyst inlines it and
    no Python worker is involved.
    """
    literal = prefix.replace("'", "''")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
              f"RETURN concat('{literal}', s)")


@pandas_udf(T.DoubleType())
def _mean_of_partials(sums: pd.Series, counts: pd.Series) -> float:
    total = counts.sum()
    if total == 0:
        return None
    return float(sums.sum()) / float(total)


def register_mean_aggregate(spark: SparkSession, name: str) -> None:
    """Register ``name(sum, count)``: a user aggregate that merges partial (sum, count) states.

    A pandas aggregate has no partial phase of its own, so the update step
    is left to built-in ``sum``/``count`` per input partition and only the
    small partial states reach the registered merge-and-finish step.
    """
    spark.udf.register(name, _mean_of_partials)


def mean_via_registered_aggregate(spark: SparkSession, view: str, column: str, fn: str,
                                  out: str) -> DataFrame:
    """SQL calling the registered aggregate over per-partition partial states.

    A neutral state (0, 0) is always added, so empty input still yields one
    row (a null mean), as a SQL aggregate does.
    """
    return spark.sql(f"""
        SELECT {fn}(s, c) AS {out}
        FROM (SELECT sum(CAST({column} AS DECIMAL(38,0))) AS s, count({column}) AS c
              FROM {view} GROUP BY spark_partition_id()
              UNION ALL SELECT CAST(0 AS DECIMAL(38,0)), CAST(0 AS BIGINT))""")


@dataclass
class ColumnAggregator:
    """An aggregator over whole records, used as a column.

    ``buffers`` maps buffer names to built-in aggregate Columns (their zero,
    reduce and merge come from Spark, with a partial phase), and ``finish``
    turns the buffer Columns into the result.
    """
    buffers: dict[str, Column]
    finish: Callable[[dict[str, Column]], Column]

    def to_column(self) -> Column:
        return self.finish(self.buffers)


def mean_aggregator(value: str) -> ColumnAggregator:
    """Exact mean: ``decimal(38,0)`` sum over the count of non-null values, null when none."""
    v = F.col(value)
    return ColumnAggregator(
        buffers={"sum": F.sum(v.cast("decimal(38,0)")), "count": F.count(v)},
        finish=lambda b: F.when(b["count"] > 0, b["sum"].cast("double") / b["count"]))


def mergeable_aggregate(df: DataFrame, key: str, value: str,
                        partial: Callable[[pd.DataFrame], pd.DataFrame], state_schema: str,
                        merge: Callable[[pd.DataFrame], pd.DataFrame],
                        finish: Callable[[pd.DataFrame], pd.DataFrame], out_schema: str) -> DataFrame:
    """Run user code with a mergeable state: one state per key and partition, merged in stages.

    ``partial`` turns a batch of (key, value) rows into states, ``merge`` turns
    states into one per key, and ``finish`` turns those into result rows.  States
    are merged within each partition, then in groups of partitions, then per
    key, so no task receives the states of all partitions one by one.
    """
    states = partition_states(df.select(key, value), partial, merge, state_schema)
    spread = F.floor(F.sqrt(F.lit(max(1, df.sparkSession.sparkContext.defaultParallelism)))).cast("int")
    grouped = states.withColumn("_group", F.pmod(F.spark_partition_id(), spread)) \
        .groupBy(key, "_group").applyInPandas(lambda pdf: merge(pdf.drop(columns="_group")), state_schema)
    return grouped.groupBy(key).applyInPandas(lambda pdf: finish(merge(pdf)), out_schema)


def partition_states(df: DataFrame, partial: Callable[[pd.DataFrame], pd.DataFrame],
                     merge: Callable[[pd.DataFrame], pd.DataFrame], state_schema: str) -> DataFrame:
    """At most one state per key from each partition of ``df``."""
    def per_partition(batches):
        held = None
        for pdf in batches:
            if len(pdf):
                states = partial(pdf)
                held = states if held is None else merge(pd.concat([held, states], ignore_index=True))
        if held is not None:
            yield held

    return df.mapInPandas(per_partition, state_schema)


def stats_partial(pdf: pd.DataFrame) -> pd.DataFrame:
    """State (n, sum, lo, hi) of the non-null scores per subject in one batch."""
    key, value = pdf.columns[0], pdf.columns[1]
    scores = pdf[value].astype("float64")
    return stats_merge(pd.DataFrame({"subject": pdf[key], "n": scores.notna().astype("int64"), "s": scores, "lo": scores,
                                     "hi": scores}))


def stats_merge(states: pd.DataFrame) -> pd.DataFrame:
    """One (n, sum, lo, hi) state per subject from several."""
    by_subject = states.groupby("subject", dropna=False, sort=False)
    return pd.DataFrame({"n": by_subject["n"].sum().astype("int64"), "s": by_subject["s"].sum(min_count=1),
                         "lo": by_subject["lo"].min(), "hi": by_subject["hi"].max()}).reset_index()


def stats_finish(states: pd.DataFrame) -> pd.DataFrame:
    """Result rows: n, mean, lo, hi (null when n is 0)."""
    return pd.DataFrame({"subject": states["subject"], "n": states["n"], "mean": states["s"] / states["n"].where(states["n"] > 0),
                         "lo": states["lo"].astype("Int32"), "hi": states["hi"].astype("Int32")})


def pipe_column(df: DataFrame, column: str, command: list[str], out: str,
                keep: list[str]) -> DataFrame:
    """Pass ``column`` of every row through ``command`` on the executors, one line per row.

    Each Arrow batch becomes one run of the command: the values are written
    to its standard input joined by newlines and its output lines are paired
    back with the rows in order.  A non-zero exit status, or a line count that
    differs from the input, fails the task and therefore the job.
    """
    schema = df.select(*keep).schema.add(out, "string")

    def run(batches):
        env = {**os.environ, "LC_ALL": "C"}
        for batch in batches:
            values = batch.column(column).to_pylist()
            if not values:
                continue
            payload = ("\n".join(values) + "\n").encode("utf-8")
            done = subprocess.run(command, input=payload, capture_output=True, env=env, check=True)
            lines = done.stdout.decode("utf-8").split("\n")[:-1]
            if len(lines) != len(values):
                raise RuntimeError(f"{command[0]} returned {len(lines)} lines for {len(values)}")
            cols = [batch.column(k) for k in keep] + [pa.array(lines, pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=keep + [out])

    return df.select(*keep, column).mapInArrow(run, schema)
