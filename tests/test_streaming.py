import os

import pytest
from pyspark.sql import functions as F

from flowkit.plans import stream_jobs, text_jobs
from flowkit.streaming import ops, sinks
from tests.compare import assert_matches_sql


def test_window_ends_of_a_pair(spark):
    df = spark.createDataFrame([(101, 103)], "a long, b long").select(
        F.timestamp_seconds("a").alias("t1"), F.timestamp_seconds("b").alias("t2"))
    ends = df.select(ops.window_ends_between(F.col("t1"), F.col("t2"), 20_000_000, 60_000_000, 5_000_000)).first()[0]
    assert [int(e.timestamp()) for e in ends] == [105, 110, 115, 120]


STREAM_JOBS = [name[:-4].lower() for name in dir(stream_jobs) if name.endswith("_SQL") and hasattr(stream_jobs, name[:-4].lower())]


def feed_in_order(df, batch, folder, keys, drain):
    """Deliver the rows of each key in turn, draining the query in between."""
    for i, key in enumerate(keys):
        df.where(F.col(batch) == F.lit(key)).write.mode("append").parquet(f"{folder}/_batch={i:06d}")
        drain()


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_matches_sql(spark, small_dir, job):
    df = getattr(stream_jobs, job)(spark, small_dir)
    assert_matches_sql(df, small_dir, getattr(stream_jobs, job.upper() + "_SQL"))


def test_stream_word_counts_equal_the_batch_count(spark, small_dir):
    batch = {tuple(r) for r in text_jobs.word_counts(spark, small_dir).collect()}
    assert {tuple(r) for r in stream_jobs.running_word_count_stream(spark, small_dir).collect()} == batch


def test_session_setting_is_restored(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream_jobs.running_word_count_stream(spark, small_dir)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


@pytest.fixture(scope="module")
def empty_tables(small_dir, tmp_path_factory):
    import glob

    import pyarrow.parquet as pq
    out = tmp_path_factory.mktemp("empty-stream-tables")
    for f in glob.glob(os.path.join(small_dir, "*.parquet")):
        pq.write_table(pq.read_table(f).slice(0, 0), str(out / os.path.basename(f)))
    return str(out)


def test_decoded_topic_stream_equals_batch_decode(spark, small_dir):
    from flowkit.functions import records as rec
    from flowkit.sources.tables import read_table
    records = read_table(spark, small_dir, "topic_records").dropDuplicates(["topic", "partition", "offset"])
    want = {tuple(r) for r in records.select(rec.utf8_lenient("key"), rec.utf8_lenient("value"), "topic", "partition",
                                             "offset", "timestamp", "timestampType").collect()}
    got = {tuple(r) for r in stream_jobs.decoded_topic_stream(spark, small_dir).collect()}
    assert got == want


def test_bounded_view_buy_join_matches_when_the_delay_covers_lateness(spark, small_dir):
    exact = {tuple(r) for r in stream_jobs.hourly_view_buy_pairs(spark, small_dir).collect()}
    bounded = {tuple(r) for r in stream_jobs.hourly_view_buy_pairs(spark, small_dir, max_delay="3650 days").collect()}
    assert bounded == exact


def test_a_slow_stream_raises_instead_of_returning_part(spark, tmp_path):
    import time

    import pytest
    spark.range(40).repartition(4).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    with pytest.raises(TimeoutError):
        sinks.run_drained(stream, str(tmp_path / "ck"), "append", foreach_batch=lambda d, i: time.sleep(3), timeout_s=2)
    seen = []
    sinks.run_drained(stream, str(tmp_path / "ck2"), "append", foreach_batch=lambda d, i: seen.extend(d.collect()))
    assert len(seen) == 40


def test_unreadable_results_are_not_taken_for_empty(spark, tmp_path):
    import pytest
    assert sinks.read_result(spark, str(tmp_path / "never"), "a int").count() == 0
    with pytest.raises(Exception):
        sinks.read_result(spark, str(tmp_path), "a int", "no_such_format").count()


def test_receiver_reads_every_delivery_once(spark, tmp_path):
    from flowkit.streaming import receiver
    receiver.register(spark)
    inbox, got = str(tmp_path / "in"), []
    deliveries = [[("z", 1, "first"), ("z", 2, "END"), ("z", 3, "after the end"), ("y", 1, "whole")],
                  [("a", 1, "second"), ("a", 2, "last")]]

    def drain():
        stream = spark.readStream.format("line_receiver").option("path", inbox).load()
        sinks.run_drained(stream, str(tmp_path / "ck"), "append", trigger={"once": True},
                          foreach_batch=lambda d, i: got.extend(r["line"] for r in d.collect()))

    # The third delivery is there before the second, and has to wait for it.
    for number, rows in ((1, deliveries[0]), (3, [("b", 1, "third")])):
        receiver.stage_sources(spark.createDataFrame(rows, receiver.SCHEMA), inbox, 2, number)
    drain()
    assert sorted(got) == ["first", "whole"]
    receiver.stage_sources(spark.createDataFrame(deliveries[1], receiver.SCHEMA), inbox, 2, 2)
    drain()
    assert sorted(got) == ["first", "last", "second", "third", "whole"]


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_jobs_on_odd_and_empty_tables(spark, odd_dir, empty_tables, job):
    for folder in (odd_dir, empty_tables):
        assert_matches_sql(getattr(stream_jobs, job)(spark, folder), folder, getattr(stream_jobs, job.upper() + "_SQL"))


def test_endless_word_counts_run_until_stopped(spark, tmp_path):
    """Stands for a socket: the query waits for lines, counts each delivery, and ends only when told to."""
    inbox = tmp_path / "in"
    inbox.mkdir()
    lines = spark.readStream.text(str(inbox)).select(F.col("value").alias("line"), F.lit(0).cast("timestamp").alias("mtime"))
    query, writer = stream_jobs.start_arrival_counts(lines, str(tmp_path / "run"), stream_jobs.printed_counts_per_arrival)
    try:
        for name, text in (("a", "x y x\n"), ("b", "x\n")):
            (inbox / name).write_text(text)
            query.processAllAvailable()
            assert query.isActive
    finally:
        query.stop()
    got = sinks.all_batches(spark, writer).select("word", "cnt").collect()
    assert sorted(map(tuple, got)) == [("x", 1), ("x", 2), ("y", 1)]


def test_saved_counts_of_arrivals_in_one_millisecond(spark, tmp_path):
    lines = spark.range(40).select(F.timestamp_micros(F.col("id") + 5_000_000).alias("mtime"),
                                   F.concat(F.lit("same own"), F.col("id").cast("string")).alias("line"))
    lines.repartition(5).write.parquet(str(tmp_path / "in"))
    base = str(tmp_path / "words")
    stream = spark.readStream.schema(lines.schema).parquet(str(tmp_path / "in"))
    for _ in range(2):
        sinks.run_drained(stream, str(tmp_path / f"ck{_}"), "append", foreach_batch=stream_jobs.counts_saved_as_text(base))
        got = sorted(tuple(r) for r in stream_jobs.read_saved_counts(spark, base).collect())
        assert got == sorted([(5000, "(same,40)")] + [(5000, f"(own{i},1)") for i in range(40)])


def _stream_of(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
    return spark.readStream.schema(schema).parquet(str(tmp_path / name))


def test_interval_join_of_any_two_streams(spark, tmp_path):
    """Door openings with the alarms up to ten minutes later."""
    minute = lambda m: F.timestamp_seconds(F.col(m) * 60)
    doors = [("hall", 0), ("hall", 100), ("shed", 50), (None, 50)]
    alarms = [("hall", 0), ("hall", 10), ("hall", 11), ("shed", 49), (None, 50)]

    left = _stream_of(spark, tmp_path, "doors", doors, "door string, m long").select("door", minute("m").alias("opened"))
    right = _stream_of(spark, tmp_path, "alarms", alarms, "place string, n long").select("place", minute("n").alias("rang"))
    with pytest.raises(ValueError):
        ops.interval_join(left, right, [("door", "place")], "opened", "rang", "0 MINUTES", "10 MINUTES", "left_outer")
    left, right, same_slice = ops.spread_over_slices(left, right, "opened", "rang", "0 MINUTES", "10 MINUTES")
    pairs = ops.interval_join(left, right, [("door", "place"), same_slice], "opened", "rang", "0 MINUTES", "10 MINUTES")
    pairs = pairs.select("door", F.unix_seconds("opened").alias("a"), F.unix_seconds("rang").alias("b"))
    got = sinks.run_to_files(pairs, str(tmp_path / "ck"), str(tmp_path / "out")).collect()
    assert sorted((r["door"], r["a"] // 60, r["b"] // 60) for r in got) == [("hall", 0, 0), ("hall", 0, 10)]
