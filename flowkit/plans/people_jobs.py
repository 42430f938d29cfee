"""User records (``person_rows``: name, age, sex per year folder), read as
they came from CSV files: null, odd-cased and padded values are kept as
stored, so every comparison here is exact and null-safe where stated."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowkit.operators import aggregate as agg
from flowkit.operators import sets, udx
from flowkit.operators.side_results import write_with_matches
from flowkit.sources import catalog, files, records
from flowkit.sources.tables import read_table
from flowkit.session import work_dir


def _people(spark, folder) -> DataFrame:
    return read_table(spark, folder, "person_rows")


def adults(spark: SparkSession, folder: str) -> DataFrame:
    """Records with age above 21 (null ages dropped), copied unchanged."""
    return _people(spark, folder).where(F.col("age") > 21).select("name", "age", "sex", "yarn")


ADULTS_SQL = """
SELECT name, age, sex, yarn FROM person_rows WHERE age > 21
"""


def names_with_age_plus_one(spark: SparkSession, folder: str) -> DataFrame:
    """Each name with age + 1 (null stays null)."""
    return _people(spark, folder).select("name", (F.col("age") + 1).cast("int").alias("age_plus_one"))


NAMES_WITH_AGE_PLUS_ONE_SQL = """
SELECT name, CAST(age + 1 AS INTEGER) AS age_plus_one FROM person_rows
"""


def records_per_age(spark: SparkSession, folder: str) -> DataFrame:
    """Records per age value, null age as its own group."""
    return agg.count_by_key(_people(spark, folder), "age", "cnt")


RECORDS_PER_AGE_SQL = """
SELECT age, CAST(count(*) AS BIGINT) AS cnt FROM person_rows GROUP BY age
"""


def people_through_session_view(spark: SparkSession, folder: str) -> DataFrame:
    """All records read back through SQL over a session view."""
    return catalog.sql_over_view(spark, _people(spark, folder), "people",
                                 "SELECT file, name, age, sex, yarn FROM people")


PEOPLE_THROUGH_SESSION_VIEW_SQL = """
SELECT file, name, age, sex, yarn FROM person_rows
"""


def labelled_names(spark: SparkSession, folder: str) -> DataFrame:
    """``Name:`` + name for every record, through a SQL function registered by name."""
    udx.register_prefix_function(spark, "name_label", "Name:")
    _people(spark, folder).createOrReplaceTempView("people")
    return spark.sql("SELECT name_label(name) AS labelled FROM people")


LABELLED_NAMES_SQL = """
SELECT 'Name:' || name AS labelled FROM person_rows
"""


def mean_age_by_registered_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-null ages through a user aggregate registered for SQL."""
    udx.register_mean_aggregate(spark, "mean_of_partials")
    _people(spark, folder).createOrReplaceTempView("people")
    return udx.mean_via_registered_aggregate(spark, "people", "age", "mean_of_partials", "avg_age")


MEAN_AGE_BY_REGISTERED_AGGREGATE_SQL = """
SELECT avg(age) AS avg_age FROM person_rows
"""


def mean_age_by_record_aggregator(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age from an aggregator over whole records, used as a column."""
    return _people(spark, folder).select(udx.mean_aggregator("age").to_column().alias("avg_age"))


MEAN_AGE_BY_RECORD_AGGREGATOR_SQL = MEAN_AGE_BY_REGISTERED_AGGREGATE_SQL


@dataclass
class Person:
    """A user record."""
    name: str | None
    age: int | None
    sex: str | None


def people_bound_to_records(spark: SparkSession, folder: str) -> DataFrame:
    """(name, age, sex) named, bound to the ``Person`` record type and back to a table."""
    raw = _people(spark, folder).select("name", "age", "sex")
    named = records.name_fields(raw, "name", "age", "sex")
    schema = records.record_schema(Person, {"age": T.IntegerType()})
    bound = records.bind(named, schema)
    return bound.select(bound[0].alias("name"), bound["age"], bound["sex"])


PEOPLE_BOUND_TO_RECORDS_SQL = """
SELECT name, age, sex FROM person_rows
"""


def distinct_people(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (name, age, sex) records; nulls compare equal."""
    return _people(spark, folder).select("name", "age", "sex").distinct()


DISTINCT_PEOPLE_SQL = """
SELECT DISTINCT name, age, sex FROM person_rows
"""


def _year(spark, folder, yarn):
    return _people(spark, folder).where(F.col("yarn") == yarn).select("name", "age", "sex")


def people_in_both_years(spark: SparkSession, folder: str, first: int = 2023, second: int = 2024) -> DataFrame:
    """Distinct records present in both years."""
    return sets.intersection(_year(spark, folder, first), _year(spark, folder, second))


PEOPLE_IN_BOTH_YEARS_SQL = """
SELECT name, age, sex FROM person_rows WHERE yarn = 2023
INTERSECT
SELECT name, age, sex FROM person_rows WHERE yarn = 2024
"""


def people_only_in_later_year(spark: SparkSession, folder: str, keep: int = 2024, drop: int = 2023) -> DataFrame:
    """Records of one year with no equal record in the other, duplicates kept."""
    return sets.subtract(_year(spark, folder, keep), _year(spark, folder, drop))


PEOPLE_ONLY_IN_LATER_YEAR_SQL = """
SELECT l.name, l.age, l.sex FROM person_rows l WHERE l.yarn = 2024 AND NOT EXISTS (
  SELECT 1 FROM person_rows r WHERE r.yarn = 2023 AND r.name IS NOT DISTINCT FROM l.name
    AND r.age IS NOT DISTINCT FROM l.age AND r.sex IS NOT DISTINCT FROM l.sex)
"""


def people_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose name is not null, unchanged."""
    return _people(spark, folder).where(F.col("name").isNotNull())


PEOPLE_WITH_NAMES_SQL = """
SELECT file, name, age, sex, yarn FROM person_rows WHERE name IS NOT NULL
"""


def names_containing(spark: SparkSession, folder: str, q: str = "ai") -> DataFrame:
    """Names containing ``q``, gathered as a side output of the pass that writes all records."""
    path = work_dir(spark, "people-pass")
    people = _people(spark, folder)
    write_with_matches(people, F.col("name").contains(q), path)
    schema = T.StructType(people.schema.fields + [T.StructField("_match", T.BooleanType())])
    written = spark.read.schema(schema).parquet(path)
    return written.where(F.col("_match")).select("name")


NAMES_CONTAINING_SQL = """
SELECT name FROM person_rows WHERE contains(name, 'ai')
"""


def json_folder_to_parquet(spark: SparkSession, json_dir: str, parquet_dir: str,
                           empty_schema: str | None = None) -> DataFrame:
    """Load a JSON Lines folder by format name with an inferred schema, save it as Parquet
    and return the Parquet read back.

    Schema inference reads the whole folder once (integers come back as
    bigint, absent fields as null).  An empty folder infers no columns; then
    ``empty_schema`` names the columns of the (empty) result.
    """
    inferred = files.read_format(spark, json_dir, "json")
    if not inferred.columns:
        return spark.createDataFrame([], empty_schema or "value string")
    files.write_format(inferred, parquet_dir, "parquet")
    return files.read_format(spark, parquet_dir, "parquet")

