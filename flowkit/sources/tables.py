"""Loading named Parquet tables from a folder, at once or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowkit.session import is_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_bytes: int = 64 << 30) -> DataFrame:
    """Stream the files of ``<folder>/<name>.parquet`` in place, up to ``max_bytes`` of files a batch.

    Nothing is copied or shuffled first, and large files are split between tasks.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", max_bytes)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A file stream watches folders, so a table stored as one file is picked out of the folder around it.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
