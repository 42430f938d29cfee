from collections import Counter

from pyspark.sql import functions as F

from flowkit.llm.sharding import place_records, rendezvous_shard, write_shards


def test_new_shard_takes_records_only_into_itself(spark):
    keys = spark.range(20000).select("id", rendezvous_shard(F.col("id"), [1.0] * 7).alias("old"),
                                     rendezvous_shard(F.col("id"), [1.0] * 8).alias("new"))
    moved = keys.where("old <> new")
    assert {r.new for r in moved.select("new").distinct().collect()} == {7}
    assert abs(moved.count() / 20000 - 1 / 8) < 0.02


def test_shares_follow_weights(spark):
    shards = spark.range(30000).select(rendezvous_shard(F.col("id"), [1.0, 2.0, 3.0]).alias("s"))
    counts = {r.s: r["count"] for r in shards.groupBy("s").count().collect()}
    assert all(abs(counts[s] / 30000 - (s + 1) / 6) < 0.02 for s in range(3))


def test_slots_are_gapless(spark):
    rows = [(i % 900, f"t{i}") for i in range(1000)] + [(None, None), (None, None), (5, "t5")]
    placed = place_records(spark.createDataFrame(rows, "k long, text string"), "k", [1.0] * 4).collect()
    assert len(placed) == len(rows)
    size = Counter(r.shard for r in placed)
    assert {(r.shard, r.slot) for r in placed} == {(s, i) for s, n in size.items() for i in range(n)}
    empty = spark.createDataFrame([], "k long, text string")
    assert place_records(empty, "k", [1.0]).count() == 0


def test_columns_of_the_same_name_stay(spark, tmp_path):
    rows = spark.createDataFrame([(i, f"mine {i}", i) for i in range(50)], "k long, shard string, hash long")
    placed = place_records(rows, "k", [1.0] * 3)
    assert placed.columns == ["k", "shard", "hash", "shard_", "slot"]
    assert all(r["shard"] == f"mine {r['k']}" for r in placed.collect())
    write_shards(rows, "k", [1.0] * 3, f"{tmp_path}/shards")
    assert {r["shard"] for r in spark.read.parquet(f"{tmp_path}/shards").collect()} == {f"mine {i}" for i in range(50)}


def test_written_shards_hold_all_rows(spark, tmp_path):
    rows = spark.range(500).select(F.col("id").alias("k"), F.lit("x").alias("text"))
    write_shards(rows, "k", [1.0] * 3, f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == 500 and back.select("shard").distinct().count() == 3
