import datetime as dt
import os
import time

import pytest

from flowkit.plans.people_jobs import json_folder_to_parquet
from flowkit.sources import catalog, files, records


def test_json_folder_to_parquet_infers_bigints(spark, tmp_path):
    src = str(tmp_path / "json")
    with open(os.path.join(src + ".jsonl"), "w") as fh:
        fh.write('{"name":"Michael"}\n{"age":30,"name":"Andy"}\n{"age":19,"name":"Justin"}\n')
    os.makedirs(src)
    os.replace(src + ".jsonl", os.path.join(src, "people.json"))
    back = json_folder_to_parquet(spark, src, str(tmp_path / "pq"))
    assert dict(back.dtypes) == {"age": "bigint", "name": "string"}
    assert sorted((r["name"], r["age"]) for r in back.collect()) == [("Andy", 30), ("Justin", 19), ("Michael", None)]


def test_delimited_round_trip_keeps_spaces_nulls_and_microseconds(spark, tmp_path):
    ts = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)
    df = spark.createDataFrame([(" a ", 1.5, ts), (None, None, None), ("x\ty", -2.0, ts)],
                               "s string, d double, t timestamp")
    path = str(tmp_path / "tsv")
    files.write_delimited(df, path, sep="\t")
    back = files.read_delimited(spark, path, df.schema, sep="\t")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_save_modes(spark, tmp_path):
    df = spark.range(3)
    outcome = {m: files.save_mode_outcome(df, str(tmp_path / m), m) for m in ("append", "overwrite", "ignore", "error")}
    assert outcome == {"append": (6, False), "overwrite": (3, False), "ignore": (3, False), "error": (3, True)}


def test_libsvm_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(0, 1.0, [0.0, 2.5, 0.0]), (1, 0.0, [1.0, 0.0, 3.0])],
                               "rid long, label double, features array<double>")
    files.write_libsvm(df, str(tmp_path / "svm"), "label", "features", "rid")
    back = files.read_libsvm(spark, str(tmp_path / "svm"), 3, "rid")
    assert sorted((r["rid"], r["label"], r["features"]) for r in back.collect()) == \
        [(0, 1.0, [0.0, 2.5, 0.0]), (1, 0.0, [1.0, 0.0, 3.0])]


def test_nested_records_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("p1", 2, "x"), ("p1", 1, None), ("p2", 3, "z")], "k string, id long, code string")
    nested = records.nest(df, "k", ["id", "code"], "id")
    assert [r["id"] for r in nested.where("k = 'p1'").first()["items"]] == [1, 2]
    records.save_records(nested, str(tmp_path / "rec"))
    back = records.flatten(records.load_records(spark, str(tmp_path / "rec")), "k")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.select("k", "id", "code").collect())


def test_binding_requires_every_field(spark):
    from dataclasses import dataclass

    @dataclass
    class Row3:
        name: str
        age: int
        sex: str

    schema = records.record_schema(Row3)
    with pytest.raises(ValueError):
        records.bind(spark.createDataFrame([("a", 1)], "name string, age long"), schema)
    bound = records.bind(spark.createDataFrame([("a", 1, "m")], "name string, age long, sex string"), schema)
    assert bound.first()["age"] == 1


def test_external_table_over_existing_files(spark, tmp_path):
    path = str(tmp_path / "ext")
    spark.range(5).write.parquet(path)
    before = sorted(os.listdir(path))
    catalog.ensure_database(spark, "filesdb", str(tmp_path / "db"))
    catalog.register_files(spark, "filesdb.ids", path)
    assert catalog.read_named(spark, "filesdb.ids").count() == 5
    assert sorted(os.listdir(path)) == before
