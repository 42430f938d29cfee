"""File formats: text, compressed text, delimited text, ORC, JSON Lines,
Parquet, LIBSVM, nested record files and save modes.

Writers produce one file per partition and readers split files across
tasks; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Microsecond timestamps with an explicit offset, so delimited text keeps full precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_lines(df: DataFrame, line: Column, path: str, compression: str | None = None) -> None:
    """Write one text line per row, one file per partition (``compression`` e.g. ``"gzip"``)."""
    w = df.select(line.alias("value")).write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines of all files under ``path``; the codec is chosen from each file's suffix.

    By default ``\n``, ``\r\n`` and ``\r`` all end a line; ``line_sep``
    names the only separator instead (so a carriage return inside a line
    survives).
    """
    r = spark.read
    if line_sep is not None:
        r = r.option("lineSep", line_sep)
    return r.text(path)


def tuple_line(*cols) -> Column:
    """``(a,b,...)``: the string form of a tuple of the columns."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))


# Marker written for a missing value in delimited text, so that empty strings and all-null rows survive.
NULL_MARKER = "\\N"


def _csv_options(sep: str, header: bool, multiline: bool = False, null_value: str = NULL_MARKER) -> dict:
    return {"sep": sep, "header": str(header).lower(), "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "timestampFormat": TIMESTAMP_FORMAT,
            "escape": '"', "multiLine": str(multiline).lower(), "nullValue": null_value}


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    null_value: str = NULL_MARKER) -> None:
    """Delimited text keeping spaces, nulls (as ``null_value``) and microsecond timestamps."""
    df.write.mode("overwrite").options(**_csv_options(sep, header, null_value=null_value)).csv(path)


def read_delimited(spark: SparkSession, path: str, schema, sep: str = ",", header: bool = True,
                   multiline: bool = False, null_value: str = NULL_MARKER) -> DataFrame:
    """Read delimited text with a declared schema (no inference pass).

    Files stay splittable unless ``multiline`` is set for values holding
    line breaks.
    """
    return spark.read.options(**_csv_options(sep, header, multiline, null_value)).schema(schema).csv(path)


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "overwrite", **options) -> None:
    """Write by format name (``parquet``, ``orc``, ``json``, ...)."""
    df.write.format(fmt).mode(mode).options(**options).save(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema=None, **options) -> DataFrame:
    """Read by format name; the schema is inferred when none is given."""
    r = spark.read.format(fmt).options(**options)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def save_mode_outcome(df: DataFrame, path: str, mode: str, fmt: str = "parquet") -> tuple[int, bool]:
    """Write ``df`` to an empty ``path``, write it again with ``mode``; return (rows present, second write failed)."""
    df.write.format(fmt).mode("error").save(path)
    failed = False
    try:
        df.write.format(fmt).mode(mode).save(path)
    except AnalysisException:
        failed = True
    n = df.sparkSession.read.format(fmt).load(path).count()
    return n, failed


def write_libsvm(df: DataFrame, path: str, label: str, features: str, row_id: str) -> None:
    """Write (label, array features) rows as LIBSVM text.

    LIBSVM lines hold only a label and sparse features, so the integer
    ``row_id`` travels as one extra, last feature; ``read_libsvm`` strips it
    off again.  Zero features are left out of each line, as the format does.
    """
    from pyspark.ml.functions import array_to_vector
    vec = F.concat(F.col(features).cast("array<double>"), F.array(F.col(row_id).cast("double")))
    df.select(F.col(label).cast("double").alias("label"), array_to_vector(vec).alias("features")) \
      .write.format("libsvm").mode("overwrite").save(path)


def read_libsvm(spark: SparkSession, path: str, dims: int, row_id: str) -> DataFrame:
    """Read LIBSVM text written by ``write_libsvm``: (row_id, label, features array)."""
    from pyspark.ml.functions import vector_to_array
    raw = spark.read.format("libsvm").option("numFeatures", dims + 1).load(path)
    arr = vector_to_array("features")
    return raw.select(arr[dims].cast("bigint").alias(row_id), "label",
                      F.slice(arr, 1, dims).alias("features"))


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Write one folder per value of ``by`` (``col=value``); rows are clustered by it first
    so each task writes few files, and Spark splits large values over several tasks."""
    df.hint("rebalance", *by).write.mode("overwrite").format(fmt).partitionBy(*by).save(path)
