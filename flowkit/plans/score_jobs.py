"""Keyed and global aggregates, layout and sampling over ``score_rows``.

``score_rows`` holds (pos, slice_id, student, subject, score): scores loaded
in ordered slices, with one student holding a large share of the rows.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.operators import aggregate as agg
from flowkit.operators import layout, ordering, sampling, udx
from flowkit.sources import files
from flowkit.sources.tables import read_table
from flowkit.session import work_dir


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_rows")


def total_score_per_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the non-null scores of each subject (null if it has none)."""
    return agg.sum_by_key(_scores(spark, folder), "subject", "score", "total")


TOTAL_SCORE_PER_SUBJECT_SQL = """
SELECT subject, CAST(sum(score) AS BIGINT) AS total FROM score_rows GROUP BY subject
"""


def score_product_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Product of each student's scores, with factor counts and the log10 magnitude."""
    return agg.product_by_key(_scores(spark, folder), "student", "score", "product")


SCORE_PRODUCT_PER_STUDENT_SQL = """
SELECT student, CASE WHEN count(score) > 0 THEN product(CAST(score AS DOUBLE)) END AS product,
       CAST(count(score) AS BIGINT) AS factors, CAST(count(*) FILTER (WHERE score = 0) AS BIGINT) AS zeros,
       sum(log10(abs(CAST(score AS DOUBLE)))) FILTER (WHERE score <> 0) AS log10_abs
FROM score_rows GROUP BY student
"""


def scores_listed_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's scores in position order (nulls in place), their count and sum."""
    df = _scores(spark, folder)
    lists = agg.ordered_list(df, "student", "pos", "score", "scores")
    return lists.select(
        "student", "scores", F.size("scores").cast("bigint").alias("n"),
        F.aggregate("scores", F.lit(0).cast("bigint"),
                    lambda acc, x: acc + F.coalesce(x.cast("bigint"), F.lit(0))).alias("total"))


SCORES_LISTED_PER_STUDENT_SQL = """
SELECT student, list(score ORDER BY pos) AS scores, CAST(count(*) AS BIGINT) AS n,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS total
FROM score_rows GROUP BY student
"""


def positions_by_score_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Row positions grouped by score parity (null parity for a null score)."""
    df = _scores(spark, folder).withColumn("parity", F.pmod(F.col("score"), F.lit(2)).cast("int"))
    return layout.glom(df, "parity", "pos", "positions", "n")


POSITIONS_BY_SCORE_PARITY_SQL = """
SELECT CAST(score % 2 AS INTEGER) AS parity, list(pos ORDER BY pos) AS positions,
       CAST(count(*) AS BIGINT) AS n
FROM score_rows GROUP BY 1
"""


def sum_of_slice_maxima(spark: SparkSession, folder: str, zero: int = 0) -> DataFrame:
    """Per student, the sum over slices of max(zero, the slice's maximum score)."""
    return agg.two_level_by_key(_scores(spark, folder), "slice_id", "student", "score",
                                zero=zero, inner="max", outer="sum", out="total")


SUM_OF_SLICE_MAXIMA_SQL = """
SELECT student, CAST(sum(m) AS BIGINT) AS total FROM (
  SELECT slice_id, student, greatest(0, coalesce(max(score), 0)) AS m
  FROM score_rows GROUP BY slice_id, student) GROUP BY student
"""


def folded_score_per_student(spark: SparkSession, folder: str, zero: int = 0) -> DataFrame:
    """Per student, zero plus the sum of the non-null scores."""
    return agg.fold_by_key(_scores(spark, folder), "student", "score", zero, "total")


FOLDED_SCORE_PER_STUDENT_SQL = """
SELECT student, CAST(coalesce(sum(score), 0) AS BIGINT) AS total FROM score_rows GROUP BY student
"""


def mean_score_per_student(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: total and count of the non-null scores and their mean."""
    return agg.mean_by_key(_scores(spark, folder), "student", "score")


MEAN_SCORE_PER_STUDENT_SQL = """
SELECT student, CAST(sum(score) AS BIGINT) AS total, CAST(count(score) AS BIGINT) AS n,
       CASE WHEN count(score) > 0 THEN sum(score) / count(score) END AS mean
FROM score_rows GROUP BY student
"""


def slice_total_with_zero(spark: SparkSession, folder: str, zero: int = 0) -> DataFrame:
    """zero + sum over slices of (zero + the slice's score sum)."""
    return agg.two_level_global(_scores(spark, folder), "slice_id", "score", zero, "total")


SLICE_TOTAL_WITH_ZERO_SQL = """
SELECT CAST(coalesce(sum(s), 0) AS BIGINT) AS total FROM (
  SELECT slice_id, coalesce(sum(score), 0) AS s FROM score_rows GROUP BY slice_id)
"""


def grand_total_score(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of all non-null scores, 0 when there is none."""
    return agg.fold_all(_scores(spark, folder), "score", 0, "total")


GRAND_TOTAL_SCORE_SQL = """
SELECT CAST(coalesce(sum(score), 0) AS BIGINT) AS total FROM score_rows
"""


def students_per_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Each slice's distinct students, sorted and joined with commas, and their number."""
    df = _scores(spark, folder)
    return df.groupBy("slice_id").agg(F.array_sort(F.collect_set("student")).alias("_s")).select(
        "slice_id", F.array_join("_s", ",").alias("names"), F.size("_s").cast("bigint").alias("n"))


STUDENTS_PER_SLICE_SQL = """
SELECT slice_id, string_agg(DISTINCT student, ',' ORDER BY student) AS names,
       CAST(count(DISTINCT student) AS BIGINT) AS n
FROM score_rows GROUP BY slice_id
"""


def positions_per_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Every slice's positions as one ascending list."""
    return layout.glom(_scores(spark, folder), "slice_id", "pos", "positions", "n")


POSITIONS_PER_SLICE_SQL = """
SELECT slice_id, list(pos ORDER BY pos) AS positions, CAST(count(*) AS BIGINT) AS n
FROM score_rows GROUP BY slice_id
"""


def slice_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per slice: rows, position range, distinct students and the top student's share."""
    return layout.partition_profile(_scores(spark, folder), "slice_id", "student", "pos")


SLICE_SKEW_REPORT_SQL = """
SELECT slice_id, CAST(sum(c) AS BIGINT) AS rows, min(lo) AS min_pos, max(hi) AS max_pos,
       CAST(count(*) AS BIGINT) AS students, CAST(max(c) AS DOUBLE) / sum(c) AS top_share
FROM (SELECT slice_id, student, count(*) AS c, min(pos) AS lo, max(pos) AS hi
      FROM score_rows GROUP BY slice_id, student) GROUP BY slice_id
"""


def rows_placed_by_slice_rule(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Rows placed in partition ``slice_id mod n``, each tagged with its partition."""
    df = _scores(spark, folder).select("pos", "slice_id")
    return layout.partition_by_rule(df, n, F.col("slice_id"), "part")


ROWS_PLACED_BY_SLICE_RULE_SQL = """
SELECT pos, slice_id, CAST(((slice_id % 8) + 8) % 8 AS INTEGER) AS part FROM score_rows
"""


def rows_placed_by_student_hash(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Rows hash-partitioned on the student; every row tagged with its partition."""
    df = _scores(spark, folder).select("pos", "student")
    return layout.partition_by_hash(df, n, "student", "part")


def rows_placed_by_position_range(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Rows split into ``n`` ordered position ranges; every row tagged with its range."""
    df = _scores(spark, folder).select("pos")
    return layout.partition_by_range(df, n, "pos", "part")


def rows_with_partition_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the number of the partition that holds it as read."""
    return layout.tag_partition(_scores(spark, folder).select("pos", "slice_id"), "part")


def doubled_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's position and doubled score (null stays null)."""
    return _scores(spark, folder).select("pos", (F.col("score") * 2).cast("int").alias("doubled"))


DOUBLED_SCORES_SQL = """
SELECT pos, CAST(score * 2 AS INTEGER) AS doubled FROM score_rows
"""


def _double_batches(batches):
    for batch in batches:
        doubled = pc.multiply(batch.column("score"), pa.scalar(2, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("pos"), doubled], names=["pos", "doubled"])


def doubled_scores_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Doubled scores computed by user code called once per partition on Arrow batches."""
    df = _scores(spark, folder).select("pos", "score")
    return df.mapInArrow(_double_batches, "pos bigint, doubled int")


def score_stats_per_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject: count, mean, lowest and highest non-null score, via partial states."""
    df = _scores(spark, folder)
    return udx.mergeable_aggregate(
        df, "subject", "score", udx.stats_partial,
        "subject string, n bigint, s double, lo double, hi double",
        udx.stats_merge, udx.stats_finish, "subject string, n bigint, mean double, lo int, hi int")


SCORE_STATS_PER_SUBJECT_SQL = """
SELECT subject, CAST(count(score) AS BIGINT) AS n, avg(score) AS mean,
       min(score) AS lo, max(score) AS hi
FROM score_rows GROUP BY subject
"""


def score_runs_of_three(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of three consecutive scores per student in position order."""
    return ordering.sliding_runs(_scores(spark, folder), "student", "pos", "score", 3,
                                 "start_pos", "scores")


SCORE_RUNS_OF_THREE_SQL = """
SELECT student, start_pos, scores FROM (
  SELECT student, pos AS start_pos,
         list(score) OVER (PARTITION BY student ORDER BY pos
                           ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS scores,
         count(*) OVER (PARTITION BY student ORDER BY pos
                        ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS k,
         count(*) OVER (PARTITION BY student) AS total,
         row_number() OVER (PARTITION BY student ORDER BY pos) AS rn
  FROM score_rows)
WHERE k = 3 OR (total < 3 AND rn = 1)
"""


def score_chunks_per_student(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """Each student's full list of scores in position order, as numbered chunks of bounded length."""
    return ordering.chunked_lists(_scores(spark, folder), "student", "pos", "score", size, "chunk", "start_pos", "scores")


SCORE_CHUNKS_PER_STUDENT_SQL = """
SELECT student, chunk, min(pos) AS start_pos, list(score ORDER BY pos) AS scores FROM (
  SELECT *, (row_number() OVER (PARTITION BY student ORDER BY pos) - 1) // 100 AS chunk FROM score_rows)
GROUP BY student, chunk
"""


def first_three_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The three rows with the smallest positions."""
    return ordering.top_n(_scores(spark, folder), ["pos"], 3)


FIRST_THREE_ROWS_SQL = """
SELECT * FROM score_rows ORDER BY pos LIMIT 3
"""


def first_row(spark: SparkSession, folder: str) -> DataFrame:
    """The row with the smallest position (no row for an empty table)."""
    return ordering.top_n(_scores(spark, folder), ["pos"], 1)


FIRST_ROW_SQL = """
SELECT * FROM score_rows ORDER BY pos LIMIT 1
"""


def bernoulli_scores(spark: SparkSession, folder: str, p: float = 0.1, seed: int = 7) -> DataFrame:
    """Each row kept with probability ``p``, repeatably for ``seed``."""
    return sampling.bernoulli_sample(_scores(spark, folder), p, seed, ["pos"])


def poisson_scores(spark: SparkSession, folder: str, mean: float = 5.0, seed: int = 7) -> DataFrame:
    """Each row repeated a Poisson(``mean``) number of times, repeatably for ``seed``."""
    return sampling.poisson_sample(_scores(spark, folder), mean, seed, ["pos"])


def mean_score_via_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """The per-student mean, stored in the checkpoint folder and continued from there."""
    stored = layout.durable_checkpoint(mean_score_per_student(spark, folder))
    return stored.select("student", "total", "n", "mean")


def scores_through_orc(spark: SparkSession, folder: str) -> DataFrame:
    """score_rows written as ORC and read back."""
    path = work_dir(spark, "orc") + "/score_rows"
    files.write_format(_scores(spark, folder), path, "orc")
    return files.read_format(spark, path, "orc")


SCORES_THROUGH_ORC_SQL = """
SELECT pos, slice_id, student, subject, score FROM score_rows
"""


def city_subject_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of distinct hospital cities and distinct subjects."""
    from flowkit.operators.joins import cross_join
    cities = read_table(spark, folder, "hospitals").select("city").distinct()
    subjects = _scores(spark, folder).select("subject").distinct()
    return cross_join(cities, subjects)


CITY_SUBJECT_PAIRS_SQL = """
SELECT city, subject FROM (SELECT DISTINCT city FROM hospitals), (SELECT DISTINCT subject FROM score_rows)
"""
