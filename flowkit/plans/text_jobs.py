"""Jobs over landed text lines (``text_lines``: path, line_no, line, mtime).

Lines are kept exactly as stored: tabs, carriage returns, case and Unicode
are never normalised, and files listed twice count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowkit.functions.text import count_words, explode_tokens
from flowkit.functions.records import utf8_or_null
from flowkit.operators import aggregate as agg
from flowkit.operators import joins, layout, ordering, udx
from flowkit.operators.sets import union_all
from flowkit.sources import files
from flowkit.sources.tables import read_table, table_path
from flowkit.session import work_dir
from flowkit.plans.fee_jobs import utc_day


def _lines(spark, folder) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def _spread_lines(spark, folder, *cols) -> DataFrame:
    """Lines (only ``cols``) spread over the task slots before per-line work."""
    return layout.spread_input(_lines(spark, folder).select(*cols))


# Tokens of ``line`` cut at single spaces, trailing empty tokens dropped (DuckDB dialect).
TOKENS_SQL_EXPR = """CASE WHEN line = '' THEN ['']
     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END"""


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every space-separated token over all lines."""
    return count_words(_spread_lines(spark, folder, "line"), "line", "word", "cnt")


WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM (
  SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines) GROUP BY word
"""


def ranked_word_counts(spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Word counts of all files under ``input_dir``, most frequent first, saved as text.

    ``input_dir`` holds the lines as files: ``text`` (plain or compressed), or a
    format with a column ``line``.  ``output_dir`` receives one text line
    ``word<TAB>cnt`` per word in rank order.  Ranks are 1-based, by count
    descending then word ascending by code point.  The ranking is a
    distributed total sort whose partitions are ordered ranges, so each range
    is written as its own part file and the files read in name order give the
    ranked lines, without a second shuffle.
    """
    column = F.col("value" if fmt == "text" else "line").alias("line")
    lines = layout.spread_input(spark.read.format(fmt).load(input_dir).select(column))
    counts = count_words(lines, "line", "word", "cnt")
    ranked = ordering.sort_with_position(counts, [F.col("cnt").desc(), F.col("word").asc()], "rank")
    ranked.sortWithinPartitions("rank") \
          .select(F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("value")) \
          .write.mode("overwrite").text(output_dir)
    return ranked.select("word", "cnt", "rank")


def ranked_word_counts_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """``ranked_word_counts`` with the text_lines table as the input folder."""
    out = work_dir(spark, "ranked-words")
    return ranked_word_counts(spark, f"{folder.rstrip('/')}/text_lines.parquet", out)


RANKED_WORD_COUNTS_OF_TABLE_SQL = f"""
SELECT word, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS BIGINT) AS rank FROM (
  SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM (
    SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines) GROUP BY word)
"""


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    lines = _spread_lines(spark, folder, "path", "line_no", "line")
    return explode_tokens(lines, "line", "token", keep=("path", "line_no"), with_pos="pos") \
        .select("path", "line_no", F.col("pos").cast("int"), "token")


LINE_TOKENS_SQL = f"""
SELECT path, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT path, line_no, {TOKENS_SQL_EXPR} AS t FROM text_lines)
"""


def lines_containing(spark: SparkSession, folder: str, q: str = "tr") -> DataFrame:
    """Lines containing ``q`` as a literal, case-sensitive substring."""
    return _lines(spark, folder).where(F.col("line").contains(q)).select("path", "line_no", "line")


LINES_CONTAINING_SQL = """
SELECT path, line_no, line FROM text_lines WHERE contains(line, 'tr')
"""


def line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines, repeats included."""
    return agg.count_rows(_lines(spark, folder), "n")


LINE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM text_lines
"""


def lines_in_fewer_partitions(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """All lines, merged into at most ``n`` partitions without a shuffle."""
    return layout.fewer_partitions(_lines(spark, folder), n)


LINES_IN_FEWER_PARTITIONS_SQL = """
SELECT path, line_no, line, mtime FROM text_lines
"""


def upper_cased_by_command(spark: SparkSession, folder: str) -> DataFrame:
    """Every line passed through ``tr a-z A-Z`` on the executors."""
    return udx.pipe_column(_spread_lines(spark, folder, "path", "line_no", "line"), "line",
                           ["tr", "a-z", "A-Z"], "upper",
                           ["path", "line_no"])


UPPER_CASED_BY_COMMAND_SQL = """
SELECT path, line_no, translate(line, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS upper
FROM text_lines
"""


def lines_through_gzip(spark: SparkSession, folder: str) -> DataFrame:
    """Lines written as gzip-compressed text and read back (codec chosen by suffix)."""
    path = work_dir(spark, "gzip") + "/lines"
    files.write_lines(_lines(spark, folder), F.col("line"), path, compression="gzip")
    return files.read_lines(spark, path)


LINES_THROUGH_GZIP_SQL = """
SELECT CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS value FROM text_lines
"""


def lines_by_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lines written to a table partitioned by the UTC landing day, read back."""
    path = work_dir(spark, "landing") + "/lines"
    df = _lines(spark, folder).withColumn("day", utc_day(F.col("mtime")))
    files.write_partitioned(df, path, ["day"])
    back = spark.read.schema(df.schema).parquet(path)
    return back.select("path", "line_no", "line", "mtime", F.col("day").cast("date"))


LINES_BY_LANDING_DAY_SQL = """
SELECT path, line_no, line, mtime, CAST(timezone('UTC', mtime) AS DATE) AS day FROM text_lines
"""


def lines_from_files_and_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the files followed by valid UTF-8 line messages (each record once), duplicates kept."""
    left = _lines(spark, folder).select("line")
    msgs = read_table(spark, folder, "topic_records").where(
        (F.col("topic") == "lines") & F.col("value").isNotNull())
    msgs = msgs.dropDuplicates(["topic", "partition", "offset"])
    right = msgs.select(utf8_or_null("value").alias("line")).where(F.col("line").isNotNull())
    return union_all(left, right)


LINES_FROM_FILES_AND_MESSAGES_SQL = """
SELECT line FROM text_lines
UNION ALL
SELECT v FROM (SELECT DISTINCT ON (topic, "partition", "offset") try(decode(value)) AS v
               FROM topic_records WHERE topic = 'lines' AND value IS NOT NULL) WHERE v IS NOT NULL
"""


def lines_until_end_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each file before its first line exactly ``END``; files without it whole."""
    df = _lines(spark, folder)
    ends = df.where(F.col("line") == "END").groupBy("path").agg(F.min("line_no").alias("_end"))
    return df.join(ends, "path", "left").where(
        F.col("_end").isNull() | (F.col("line_no") < F.col("_end"))).select("path", "line_no", "line")


LINES_UNTIL_END_MARKER_SQL = """
SELECT t.path, t.line_no, t.line FROM text_lines t
LEFT JOIN (SELECT path, min(line_no) AS e FROM text_lines WHERE line = 'END' GROUP BY path) m
  ON t.path = m.path
WHERE m.e IS NULL OR t.line_no < m.e
"""


def top_words_per_landing_day(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each UTC landing day, ranked by count then word.

    Counts are aggregated per (day, word) first; the per-day ranking then
    sees one row per distinct word of the day, never the raw tokens.
    """
    lines = layout.spread_input(_lines(spark, folder).select("line", utc_day(F.col("mtime")).alias("day")))
    counts = count_words(lines, "line", "word", "cnt", keys=("day",))
    w = Window.partitionBy("day").orderBy(F.col("cnt").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int"), "word", "cnt")


TOP_WORDS_PER_LANDING_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, word, cnt FROM (
  SELECT day, word, CAST(count(*) AS BIGINT) AS cnt,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT CAST(timezone('UTC', mtime) AS DATE) AS day, unnest({TOKENS_SQL_EXPR}) AS word
        FROM text_lines) GROUP BY day, word) WHERE rank <= 10
"""


def word_weights_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """An index of the landed files by word, each word weighted by how telling it is for its file (TF-IDF).

    A file listed twice counts once.  A word's weight is its number of
    occurrences times the logarithm of how rare it is among all files.
    """
    parts = layout.parts_for(spark, table_path(folder, "text_lines"))
    lines = (_lines(spark, folder).select("path", "line_no", "line").repartition(parts, "path", "line_no")
             .dropDuplicates(["path", "line_no"]))
    files_in_all = _lines(spark, folder).select("path").distinct().count()
    words = lines.select("path", F.explode(F.split("line", " ", -1)).alias("word")).where("word <> ''")
    with layout.shuffled_in(spark, parts):
        counts = layout.durable_checkpoint(words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt")))
        files_with = layout.durable_checkpoint(counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")))
    spread, _ = joins.checked_broadcast(files_with)
    weight = F.col("cnt") * F.log(F.lit(files_in_all + 1.0) / (F.col("files") + 1))
    return counts.join(spread, "word").select("path", "word", "cnt", "files", weight.alias("weight"))


WORD_WEIGHTS_PER_FILE_SQL = """
WITH counts AS (
  SELECT path, word, count(*) AS cnt FROM (
    SELECT path, unnest(string_split(line, ' ')) AS word FROM (SELECT DISTINCT path, line_no, line FROM text_lines))
  WHERE word <> '' GROUP BY path, word)
SELECT path, word, cnt, files, cnt * ln(((SELECT count(DISTINCT path) FROM text_lines) + 1) / (files + 1)) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM counts)
"""
