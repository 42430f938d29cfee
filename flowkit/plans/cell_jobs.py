"""Wide-column fruit table stored as versioned cells (``cell_versions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.operators.cells import cells_to_rows
from flowkit.operators.history import valid_until
from flowkit.sources.tables import read_table


def current_fruit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per row key with the newest ``info:name`` and ``info:color`` values as text."""
    cells = read_table(spark, folder, "cell_versions")
    return cells_to_rows(cells, "info", ["name", "color"])


CURRENT_FRUIT_ROWS_SQL = """
SELECT k.row_key, n.v AS name, c.v AS color
FROM (SELECT DISTINCT row_key FROM cell_versions) k
LEFT JOIN (SELECT row_key, decode(arg_max(value, version)) AS v FROM cell_versions
           WHERE family = 'info' AND qualifier = 'name' GROUP BY row_key) n ON k.row_key = n.row_key
LEFT JOIN (SELECT row_key, decode(arg_max(value, version)) AS v FROM cell_versions
           WHERE family = 'info' AND qualifier = 'color' GROUP BY row_key) c ON k.row_key = c.row_key
"""


def fruit_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which price of each fruit held from when to when, one row per stored version of its price cell.

    Values that are not plain decimal numbers give a null price; their period stays.
    """
    cells = read_table(spark, folder, "cell_versions").where("family = 'info' AND qualifier = 'price'")
    text = F.decode("value", "UTF-8")
    history = cells.select("row_key", "version", F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text).cast("double").alias("price"),
                           F.timestamp_millis("version").alias("valid_from"))
    return history.withColumn("valid_to", valid_until("row_key", "valid_from"))


FRUIT_PRICE_HISTORY_SQL = r"""
SELECT row_key, version, CAST(CASE WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN v END AS DOUBLE) AS price,
       timezone('UTC', make_timestamp(version * 1000)) AS valid_from,
       timezone('UTC', make_timestamp(lead(version) OVER (PARTITION BY row_key ORDER BY version) * 1000)) AS valid_to
FROM (SELECT row_key, version, decode(value) AS v FROM cell_versions WHERE family = 'info' AND qualifier = 'price')
"""
