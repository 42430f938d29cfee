"""The helpers that keep plans safe at scale: checked broadcasts, input spreading, replay staging."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flowkit.operators import joins, layout
from flowkit.operators.cells import cells_to_rows, rows_to_cells
from flowkit.plans import stream_jobs, text_jobs
from flowkit.session import work_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10).toDF("k")
    hinted, ok = joins.checked_broadcast(small, max_rows=100)
    assert ok
    big, ok = joins.checked_broadcast(spark.range(1000).toDF("k"), max_rows=100)
    assert not ok
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.range(2000).toDF("k")
        assert "BroadcastHashJoin" in plan(left.join(hinted, "k"))
        assert "SortMergeJoin" in plan(left.join(big, "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_spread_input_only_when_the_scan_is_narrow(spark):
    one = spark.range(0, 100, 1, 1)
    assert layout.spread_input(one, 6).rdd.getNumPartitions() == 6
    wide = spark.range(0, 100, 1, 12)
    assert layout.spread_input(wide, 6) is wide


def test_cells_to_rows_takes_the_newest_version(spark):
    cells = spark.createDataFrame([
        ("1", "info", "name", b"apple", 1), ("1", "info", "name", b"pear", 2), ("1", "info", "color", b"", 1),
        ("2", "meta", "name", b"x", 5), ("3", "info", "Name", b"y", 1)],
        "row_key string, family string, qualifier string, value binary, version long")
    got = {r["row_key"]: (r["name"], r["color"]) for r in cells_to_rows(cells, "info", ["name", "color"]).collect()}
    assert got == {"1": ("pear", ""), "2": (None, None), "3": (None, None)}


def test_rows_to_cells_skips_null_fields(spark):
    rows = spark.createDataFrame([("1", "apple", 11), ("2", None, None)], "row_key string, name string, price int")
    got = sorted(tuple(r) for r in rows_to_cells(rows, "info", ["name", "price"]).collect())
    assert got == [("1", "info", "name", bytearray(b"apple")), ("1", "info", "price", bytearray(b"11"))]



def test_few_long_rows_are_not_broadcast(spark):
    long = spark.range(20).select("id", F.repeat(F.lit("x"), 100_000).alias("note"), F.array("id").alias("ids"))
    assert not joins.checked_broadcast(long, max_bytes=1_000_000)[1]
    assert joins.checked_broadcast(long, max_bytes=3_000_000)[1]


def test_one_large_value_is_written_as_several_files(spark, tmp_path):
    from flowkit.sources.files import write_partitioned
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.lit("2024-05-01").alias("day"), F.xxhash64("id").alias("v"))
        write_partitioned(rows, str(tmp_path / "days"), ["day"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(glob.glob(f"{tmp_path}/days/day=*/*.parquet")) > 1
    assert spark.read.parquet(str(tmp_path / "days")).count() == 200_000


def _own_lines(spark, folder):
    """Made-up lines: 30 files with a word of their own and one that all share."""
    spark.range(60).selectExpr("concat('f', id % 30) path", "cast(id div 30 as int) line_no", "concat('all w', id % 30) line",
                               "timestamp_seconds(1714521600 + 10 * (id % 30)) mtime").write.parquet(f"{folder}/text_lines.parquet")
    return str(folder)


def test_parts_grow_with_the_stored_bytes(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"x" * 9001)
    assert layout.parts_for(spark, str(tmp_path), 1000) == 10
    assert layout.parts_for(spark, str(tmp_path)) == spark.sparkContext.defaultParallelism


def test_state_of_windowed_words_is_cut_by_input_size(spark, tmp_path, monkeypatch):
    folder, asked = _own_lines(spark, tmp_path), []
    monkeypatch.setattr(stream_jobs, "parts_for", lambda spark, path: asked.append(path) or 7)
    monkeypatch.setattr(stream_jobs, "work_dir", lambda spark, name: str(tmp_path / name))
    rows = stream_jobs.windowed_word_count_stream(spark, folder).collect()
    assert len(rows) == 60 and all(r["cnt"] == 2 for r in rows)
    assert asked == [f"{folder}/text_lines.parquet"]
    assert len(glob.glob(str(tmp_path / "window-words/checkpoint/state/0/[0-9]*"))) == 7


def test_words_of_files_are_counted_in_parts_by_input_size(spark, tmp_path, monkeypatch):
    folder, counted = _own_lines(spark, tmp_path), []
    keep = layout.durable_checkpoint
    monkeypatch.setattr(layout, "parts_for", lambda spark, path: 13)
    monkeypatch.setattr(layout, "durable_checkpoint", lambda df: counted.append(plan(df)) or keep(df))
    rows = text_jobs.word_weights_per_file(spark, folder).collect()
    assert len(rows) == 60 and {(r["cnt"], r["files"]) for r in rows} == {(2, 1), (2, 30)}
    assert "hashpartitioning(path" in counted[0] and ", 13), REPARTITION_BY_NUM" in counted[0]
