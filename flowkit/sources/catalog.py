"""Catalog tables and views: managed and external tables, session and
application-wide views, and SQL over files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{loc}")


def save_managed(df: DataFrame, name: str) -> None:
    """Save as a managed table; the catalog owns its files."""
    df.write.mode("overwrite").saveAsTable(name)


def save_external(df: DataFrame, name: str, path: str, by: list[str] = ()) -> None:
    """Save as an external table over files at ``path``, partitioned ``by`` columns; dropping it keeps the files."""
    df.write.mode("overwrite").option("path", path).partitionBy(*by).saveAsTable(name)


def register_files(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Register existing files as an external catalog table (metadata only, no copy)."""
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=fmt)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as a session view and run ``query`` over it."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)


def share_globally(df: DataFrame, view: str) -> str:
    """Register an application-wide view; returns the qualified name to use from any session."""
    df.createOrReplaceGlobalTempView(view)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{view}"


def sql_on_file(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Select from a file by path, with no table registered."""
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")
