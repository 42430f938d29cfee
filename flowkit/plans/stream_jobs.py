"""Streaming jobs.

Jobs that take ``(spark, folder)`` stream a table's own files in place, run a
query from its own checkpoint until all is read, and return the written result.
The other functions take streams of any origin.  They are the parts of queries
whose batches matter: words per arriving batch, late records, joins that close.

Per-batch outputs are written per batch id with overwrite, so replayed batches
never duplicate rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowkit.functions import records as rec
from flowkit.functions.text import tokenize
from flowkit.operators import history, joins
from flowkit.operators.layout import kept, parts_for
from flowkit.plans.text_jobs import TOKENS_SQL_EXPR
from flowkit.session import work_dir
from flowkit.sources import files, jdbc
from flowkit.sources.tables import read_table, stream_table, table_path
from flowkit.streaming import ops, sinks
from flowkit.streaming import sources as src

MINUTE_US = 60_000_000


def _to_files(stream: DataFrame, name: str) -> DataFrame:
    """Every row of the drained stream, written to files and read back."""
    run = work_dir(stream.sparkSession, name)
    return sinks.run_to_files(stream, f"{run}/checkpoint", f"{run}/output")


def _final_state(counts: DataFrame, name: str, keys: list[str], values: list[str], trigger: dict | None = None,
                 state_parts: int | None = None) -> DataFrame:
    """The last row that a running aggregate gave each key."""
    run = work_dir(counts.sparkSession, name)
    writer = sinks.batch_folder_writer(f"{run}/output")
    sinks.run_drained(counts, f"{run}/checkpoint", "update", trigger=trigger, foreach_batch=writer, state_parts=state_parts)
    return sinks.latest_per_key(counts.sparkSession, writer, keys, values)


# ---- text line streams ---------------------------------------------------


def _line_parts(spark: SparkSession, folder: str) -> int:
    """Parts for the state of words: their number grows with the lines."""
    return parts_for(spark, table_path(folder, "text_lines"))


def stream_tokens_with_length(spark: SparkSession, folder: str) -> DataFrame:
    """Stateless per-line work on a stream: the non-empty tokens of each line with their lengths."""
    lines = stream_table(spark, folder, "text_lines")
    toks = lines.select("path", "line_no", F.explode(tokenize("line", drop_empty=True)).alias("token"))
    return _to_files(toks.withColumn("len", F.char_length("token").cast("int")), "stream-map")


def running_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative word counts over a line stream, emitting only changed words per batch."""
    counts = ops.running_word_count(stream_table(spark, folder, "text_lines"), "line")
    return _final_state(counts, "running-words", ["word"], ["cnt"], state_parts=_line_parts(spark, folder))


def sql_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count written as SQL over a streaming view of tokens."""
    ops.words(stream_table(spark, folder, "text_lines"), "line", "value").createOrReplaceTempView("stream_tokens")
    counts = spark.sql("SELECT value, count(*) AS size FROM stream_tokens GROUP BY value")
    return _final_state(counts, "sql-words", ["value"], ["size"], state_parts=_line_parts(spark, folder))


def windowed_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts in 10-second epoch-aligned windows of arrival time."""
    toks = ops.words(stream_table(spark, folder, "text_lines"), "line", keep=("mtime",))
    counts = ops.windowed_counts(toks, "mtime", "10 seconds", None, "word")
    return _final_state(counts, "window-words", ["window_start", "word"], ["window_end", "cnt"], state_parts=_line_parts(spark, folder)) \
        .select("window_start", "window_end", "word", "cnt")


def word_count_under_two_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """The running word count run with a 2-second processing-time trigger and run-until-drained."""
    out = []
    for name, trigger in (("processing_time", {"processingTime": "2 seconds"}), ("available_now", {"availableNow": True})):
        counts = ops.running_word_count(stream_table(spark, folder, "text_lines"), "line")
        totals = _final_state(counts, f"trigger-{name}", ["word"], ["cnt"], trigger, _line_parts(spark, folder))
        out.append(totals.select(F.lit(name).alias("trigger"), "word", "cnt"))
    return out[0].unionByName(out[1])


def counts_per_arrival(batch: DataFrame, batch_id: int) -> DataFrame:
    """Word counts of a batch of lines, apart for each arrival time in it."""
    toks = batch.select(F.col("mtime").alias("batch_time"), F.explode(tokenize("line")).alias("word"))
    return toks.groupBy("batch_time", "word").agg(F.count(F.lit(1)).alias("cnt"))


def printed_counts_per_arrival(batch: DataFrame, batch_id: int) -> DataFrame:
    """The same counts, the first of them printed on the driver's console."""
    counts = counts_per_arrival(batch, batch_id)
    counts.show(20, truncate=False)
    return counts


def start_socket_word_counts(spark: SparkSession, host: str, port: int, out: str):
    """Count and print the words of each batch of lines from a socket, until the returned query is stopped."""
    lines = src.socket_lines(spark, host, port).select(F.col("value").alias("line"), F.current_timestamp().alias("mtime"))
    return start_arrival_counts(lines, out, printed_counts_per_arrival)[0]


def start_arrival_counts(lines: DataFrame, out: str, count=counts_per_arrival):
    """Apply ``count`` to each batch of an endless line stream; returns the running query and its output folders."""
    writer = sinks.batch_folder_writer(f"{out}/output", count)
    return sinks.start(lines, f"{out}/checkpoint", foreach_batch=writer), writer


def top_words_per_arrival(batch: DataFrame, batch_id: int, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each arrival time in a batch."""
    w = Window.partitionBy("batch_time").orderBy(F.col("cnt").desc(), F.col("word").asc())
    ranked = counts_per_arrival(batch, batch_id).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("batch_time", F.col("rank").cast("int"), "word", "cnt")


def printed_heads(batch: DataFrame, batch_id: int, n: int = 10) -> DataFrame:
    """Print the first ``n`` lines of a batch on the driver's console; returns what was printed."""
    first = batch.orderBy("path", "line_no").limit(n)
    first.show(n, truncate=False)
    return first.select(F.lit(batch_id).alias("batch_id"), "path", "line_no", "line")


def counts_saved_as_text(base: str):
    """A batch function that saves the word counts of each arrival millisecond as lines ``(word,cnt)``.

    They go to the folder ``<base>-<epoch milliseconds>.txt``.  A batch must hold
    all lines of its milliseconds; a batch that runs again overwrites its folders.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        toks = batch.select(F.unix_millis("mtime").alias("batch_ms"), F.explode(tokenize("line")).alias("word"))
        counts = toks.groupBy("batch_ms", "word").agg(F.count(F.lit(1)).alias("cnt"))
        sinks.write_lines_per_group(counts.select("batch_ms", files.tuple_line("word", "cnt").alias("line")),
                                    "batch_ms", "line", lambda ms: f"{base}-{ms}.txt")
    return save


def read_saved_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(batch_ms, line)`` of all folders that ``counts_saved_as_text(base)`` wrote."""
    back = sinks.read_result(spark, f"{base}-*.txt", "value string", "text", lineSep="\n")
    ms = F.regexp_extract(F.input_file_name(), r"-(\d+)\.txt", 1).cast("bigint")
    return back.select(ms.alias("batch_ms"), F.col("value").alias("line"))


def daily_word_totals(lines: DataFrame) -> DataFrame:
    """Running total of each word and the last UTC day it was found on, for an update-mode query."""
    toks = lines.select(F.date_from_unix_date(F.floor(F.unix_seconds("mtime") / 86400).cast("int")).alias("day"),
                        F.explode(tokenize("line")).alias("word"))
    return toks.groupBy("word").agg(F.max("day").alias("day"), F.count(F.lit(1)).alias("total")).select("day", "word", "total")


# ---- user-record, score and fee streams ------------------------------------


def people_stream_into_database(spark: SparkSession, folder: str, url: str | None = None,
                                driver: str | None = None, slices: int = 8) -> DataFrame:
    """Every stream batch inserted into a database table with its batch id; a replayed batch
    overwrites its earlier rows instead of duplicating them.

    Each partition of a batch writes through its own connection (Spark's JDBC
    writer), and the table is read back in ``slices`` parallel queries.  Without
    a URL an in-memory Derby database is used.
    """
    if url is None:
        url, driver = jdbc.embedded_derby_url(f"people_{int(time.time() * 1000)}"), jdbc.DERBY_DRIVER
    table, columns = "people_batches", ["name", "age", "sex", "yarn"]
    people = stream_table(spark, folder, "person_rows").select(*columns)
    empty = spark.createDataFrame([], people.schema.add("slice", "integer").add("batch_id", "long"))
    jdbc.write_table(empty, url, table, "overwrite", driver=driver)

    def insert(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch first removes whatever an earlier, possibly partial, attempt wrote.
        delete = f'DELETE FROM {table} WHERE "batch_id" = {int(batch_id)}'
        jdbc.run_statement(spark, url, delete, driver=driver)
        share = F.pmod(F.monotonically_increasing_id(), F.lit(slices)).cast("int")
        jdbc.append_rows(batch.withColumn("slice", share).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                         url, table, driver=driver)

    sinks.run_drained(people, work_dir(spark, "stream-jdbc") + "/checkpoint", "append", foreach_batch=insert)
    return jdbc.read_key_range(spark, url, table, "slice", 0, slices, slices, driver=driver).select(*columns)


def student_totals(scores: DataFrame) -> DataFrame:
    """Running per-student sum of scores and row count."""
    return scores.groupBy("student").agg(F.sum(F.col("score").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("rows"))


def fee_stream_with_master(spark: SparkSession, folder: str) -> DataFrame:
    """Fee lines streamed and joined as they arrive to the newest master-data version."""
    latest = joins.last_version(read_table(spark, folder, "hospitals")
                                .select("hospitalno", "updated_at", "hosp_name", "city"),
                                "hospitalno", "updated_at").select("hospitalno", "hosp_name", "city")
    latest, _ = joins.checked_broadcast(latest)
    out = stream_table(spark, folder, "fee_items").join(latest, "hospitalno", "left").select(
        "fee_id", "hospitalno", "charged_at", (F.col("qty") * F.col("unit_price")).alias("amount"),
        "hosp_name", "city")
    return _to_files(out, "fee-enrich")


def fee_stream_saved_as_records(spark: SparkSession, folder: str) -> DataFrame:
    """Fee lines streamed and saved batch by batch as typed record files, read back."""
    return _to_files(stream_table(spark, folder, "fee_items"), "fee-records")


def refunds_with_charges(fees: DataFrame, again: DataFrame, max_delay: str) -> DataFrame:
    """Every refund with each charge of the same patient and code in the 30 days before it, or with none.

    ``fees`` and ``again`` are two streams of the same fee lines; copies count
    once.  ``max_delay`` is how much later than newer lines a line may arrive: rows
    are kept for that long, and a refund without charges comes out after it.
    """
    def once(lines: DataFrame) -> DataFrame:
        return lines.withWatermark("charged_at", max_delay).dropDuplicates(["fee_id", "charged_at"])

    refunds = once(fees.where("qty < 0")).select(F.col("fee_id").alias("refund_id"), "patient_no", "fee_code",
                                                 F.col("charged_at").alias("refunded_at"))
    charges = once(again.where("qty > 0")).select(F.col("fee_id").alias("charge_id"), F.col("patient_no").alias("charge_patient"),
                                                  F.col("fee_code").alias("charge_code"), "charged_at")
    pairs = ops.interval_join(refunds, charges, [("patient_no", "charge_patient"), ("fee_code", "charge_code")],
                              "refunded_at", "charged_at", "720 HOURS", "0 HOURS", "left_outer", max_delay)
    return pairs.select("refund_id", "charge_id", "patient_no", "fee_code", "refunded_at", "charged_at")


def records_with_deliveries(records: DataFrame, deliveries: DataFrame, max_delay: str, within: str = "48 HOURS") -> DataFrame:
    """Every record of a topic with each of its deliveries that came ``within`` that time, or with none.

    Records have ``partition, offset, timestamp``; their copies count once.
    Deliveries have ``partition, offset, polled_at``.  ``max_delay`` is how much
    later than newer rows a row may arrive.  Rows are forgotten once no partner
    can arrive any more; then a record without deliveries comes out.
    """
    once = records.select("partition", "offset", "timestamp").withWatermark("timestamp", max_delay) \
        .dropDuplicates(["partition", "offset", "timestamp"])
    polled = deliveries.select(F.col("partition").alias("from_partition"), F.col("offset").alias("from_offset"), "polled_at")
    pairs = ops.interval_join(once, polled, [("partition", "from_partition"), ("offset", "from_offset")],
                              "timestamp", "polled_at", "0 HOURS", within, "left_outer", max_delay)
    return pairs.select("partition", "offset", "timestamp", "polled_at")


def delivery_report(pairs: DataFrame) -> DataFrame:
    """Per record of ``records_with_deliveries``: its first delivery in time, null if it has none, and their number."""
    return pairs.groupBy("partition", "offset", "timestamp").agg(
        F.min("polled_at").alias("delivered_at"), F.count("polled_at").alias("times"))


# ---- message-topic streams -----------------------------------------------

TOPICS = ["lines", "users", "activity"]


def _topics(spark: SparkSession, folder: str, topics: list[str]) -> DataFrame:
    return ops.dedupe_records(src.topic_stream(spark, topics, table_folder=folder))


def decoded_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """All three topics subscribed from the earliest offsets; keys and values decoded to text."""
    return _to_files(_topics(spark, folder, TOPICS).select(
        rec.utf8_lenient("key").alias("key"), rec.utf8_lenient("value").alias("value"),
        "topic", "partition", "offset", "timestamp", "timestampType"), "decode")


def valid_text_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all topics whose key and value are well-formed UTF-8, as text; the others go to a quarantine unchanged.

    Both are written from one pass over each batch, by batch id.
    """
    run = work_dir(spark, "valid-text")
    records = _topics(spark, folder, TOPICS)
    good = F.coalesce(F.is_valid_utf8(F.col("key").cast("string")), F.lit(True)) & \
        F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(True))
    text = [F.col(c).cast("string").alias(c) if c in ("key", "value") else F.col(c) for c in records.columns]

    def split(batch: DataFrame, batch_id: int) -> None:
        with kept(batch):
            batch.where(good).select(*text).write.mode("overwrite").parquet(f"{run}/good/{sinks.BATCH_ID}={batch_id}")
            batch.where(~good).write.mode("overwrite").parquet(f"{run}/quarantine/{sinks.BATCH_ID}={batch_id}")

    sinks.run_drained(records, f"{run}/checkpoint", "append", foreach_batch=split)
    return sinks.read_result(spark, f"{run}/good", records.select(*text).schema).select(*records.columns)


def consumed_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range read per topic partition, recorded per batch after its output is written."""
    run = work_dir(spark, "offsets")

    def ranges(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("topic", "partition").agg(
            F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
            F.count(F.lit(1)).alias("records"))

    writer = sinks.batch_folder_writer(f"{run}/output", ranges)
    sinks.run_drained(_topics(spark, folder, TOPICS).select("topic", "partition", "offset"), f"{run}/checkpoint", "append",
                      foreach_batch=writer)
    return sinks.all_batches(spark, writer).groupBy("topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
        F.sum("records").cast("bigint").alias("records"))


def message_line_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count over the text lines of the ``lines`` topic."""
    lines = _topics(spark, folder, ["lines"]).where("value is not null").select(rec.utf8_lenient("value").alias("line"))
    return _final_state(ops.running_word_count(lines, "line"), "topic-words", ["word"], ["cnt"])


def message_users_sex_counts(spark: SparkSession, folder: str) -> DataFrame:
    """CSV user messages parsed with the declared field order; running count per sex."""
    users = _topics(spark, folder, ["users"]).where("length(value) > 0")
    sex = rec.csv_field(rec.utf8_lenient("value"), 2)
    counts = users.select(F.when(sex != "", sex).alias("sex")).groupBy("sex").agg(F.count(F.lit(1)).alias("cnt"))
    return _final_state(counts, "topic-sex", ["sex"], ["cnt"])


def activity_events(records: DataFrame) -> DataFrame:
    """Activity records whose value is a JSON object, with their action and amount."""
    parsed = records.withColumn("_a", rec.parse_activity(rec.utf8_or_null("value")))
    return parsed.where("_a.ok").select("partition", "offset", "timestamp", rec.utf8_or_null("key").alias("key"),
                                        F.col("_a.action").alias("action"), F.col("_a.amount").alias("amount"))


def _activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity_events(_topics(spark, folder, ["activity"]))


def running_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key purchase count and amount, kept in keyed state across batches."""
    buys = _activity(spark, folder).where("action = 'buy' and key is not null")
    return _final_state(ops.running_totals(buys, "key", "amount"), "purchases", ["key"], ["rows", "total"]) \
        .select("key", F.col("rows").alias("purchases"), F.col("total").alias("amount"))


def activity_window_counts(spark: SparkSession, folder: str, length: str = "10 minutes",
                           slide: str | None = None) -> DataFrame:
    """Activity messages per action in epoch-aligned event-time windows (late rows still counted)."""
    counts = ops.windowed_counts(_activity(spark, folder), "timestamp", length, slide, "action")
    return _final_state(counts, "activity-windows", ["window_start", "action"], ["window_end", "cnt"]) \
        .select("window_start", "window_end", "action", "cnt")


def activity_sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Activity counts per action in 30-minute windows sliding every 10 minutes."""
    return activity_window_counts(spark, folder, "30 minutes", "10 minutes")


def activity_sessions(spark: SparkSession, folder: str, pause: str = "30 minutes") -> DataFrame:
    """Each device's activity in sessions split by longer pauses: length, records and purchases.

    Each batch writes the sessions it sees; pieces of one session from several
    batches, late records included, are joined when the result is read.
    """
    run = work_dir(spark, "sessions")

    def pieces(batch: DataFrame, batch_id: int) -> DataFrame:
        buy = F.col("action") == "buy"
        return history.session_pieces(batch, "key", "timestamp", pause, records=F.count(F.lit(1)), buys=F.count_if(buy),
                                      amount=F.sum(F.when(buy, F.col("amount"))))

    writer = sinks.batch_folder_writer(f"{run}/output", pieces)
    sinks.run_drained(_activity(spark, folder).where("key is not null"), f"{run}/checkpoint", "append", foreach_batch=writer)
    return history.join_pieces(sinks.all_batches(spark, writer), "key", pause, ["records", "buys", "amount"])


def late_record_counts(out: str, delay: str = "10 minutes", length: str = "10 minutes"):
    """Output folders that count each batch's events as on time or late, per window and action.

    For a stream of ``(timestamp, ok, action)`` whose batches arrive in order.  A
    batch's watermark is the latest time of all earlier batches, read from their
    output, less ``delay``; rows that are not ``ok`` move it but are not counted.
    """
    def count(batch: DataFrame, batch_id: int) -> DataFrame:
        latest = None
        if batch_id > 0:
            latest = sinks.all_batches(batch.sparkSession, writer, keep_batch_id=True) \
                .where(F.col(sinks.BATCH_ID) < batch_id).agg(F.max("latest")).first()[0]
        late = F.lit(False) if latest is None else F.col("w.end") <= F.lit(latest) - F.expr(f"INTERVAL {delay}")
        return batch.groupBy(F.window("timestamp", length).alias("w"), "action").agg(
            F.count_if("ok").alias("n"), F.max("timestamp").alias("latest")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action",
            F.when(late, 0).otherwise(F.col("n")).alias("on_time"), F.when(late, F.col("n")).otherwise(0).alias("late"), "latest")

    writer = sinks.batch_folder_writer(out, count)
    return writer


def late_record_totals(spark: SparkSession, writer) -> DataFrame:
    """The counts of all batches added up, without windows that only hold rows not counted."""
    return sinks.all_batches(spark, writer).groupBy("window_start", "window_end", "action").agg(
        F.sum("on_time").alias("on_time"), F.sum("late").alias("late")).where("on_time + late > 0")


def views_and_buys(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two streams from one of activity events: views, and purchases with other column names."""
    views = events.where("action = 'view'").select("partition", "key", F.col("offset").alias("view_offset"),
                                                   F.col("timestamp").alias("t1"))
    buys = events.where("action = 'buy'").select(F.col("partition").alias("buy_partition"), F.col("key").alias("buy_key"),
                                                 F.col("offset").alias("buy_offset"), F.col("timestamp").alias("t2"))
    return views, buys


def hourly_pairs(events: DataFrame, how: str = "inner", max_delay: str | None = None) -> DataFrame:
    """Views and purchases of one device in the same hour; outer forms also give those without a partner."""
    views, buys = views_and_buys(events.where("key is not null") if how == "inner" else events)
    pairs = ops.same_window_join(views, buys, [("key", "buy_key")], "t1", "t2", "1 hour", how, max_delay)
    return pairs.select(F.coalesce("partition", "buy_partition").alias("partition"), F.coalesce("key", "buy_key").alias("key"),
                        F.coalesce("left_window.start", "right_window.start").alias("bucket"), "view_offset", "buy_offset")


def hourly_view_buy_pairs(spark: SparkSession, folder: str, max_delay: str | None = None) -> DataFrame:
    """Stream-stream join of views to buys with equal key in the same event-time hour.

    By default the join keeps all rows in state, so a record arriving days late
    still finds its partners; ``max_delay`` bounds the state.
    """
    return _to_files(hourly_pairs(_activity(spark, folder), "inner", max_delay), "view-buy")


def sliding_window_view_buy_pairs(spark: SparkSession, folder: str, view_minutes: int = 20, buy_minutes: int = 60,
                                  slide_minutes: int = 5, max_delay: str | None = None) -> DataFrame:
    """At every slide, pairs of a view in the last ``view_minutes`` and a buy in the last
    ``buy_minutes`` with the same key, one row per pair and window end.

    Such a pair lies less than the longer of both spans apart, so only those near
    each other are joined.  Hot keys are cut into hours.  ``max_delay`` bounds the
    state, at the price of records that come later.
    """
    views, buys = views_and_buys(_activity(spark, folder).where("key is not null"))
    before, after = f"{buy_minutes} MINUTES", f"{view_minutes} MINUTES"
    views, buys, same_slice = ops.spread_over_slices(views, buys, "t1", "t2", before, after)
    pairs = ops.interval_join(views, buys, [("key", "buy_key"), same_slice], "t1", "t2", before, after, "inner", max_delay)
    ends = ops.window_ends_between(F.col("t1"), F.col("t2"), view_minutes * MINUTE_US, buy_minutes * MINUTE_US,
                                   slide_minutes * MINUTE_US)
    return _to_files(pairs.select("partition", "key", F.explode(ends).alias("window_end"), "view_offset", "buy_offset"),
                     "window-join")


# ---- the same results as plain SQL (DuckDB dialect, tables as views) --------

WORDS_SQL = f"SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines"
ARRIVAL_WORDS_SQL = f"SELECT mtime, unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines"

STREAM_TOKENS_WITH_LENGTH_SQL = f"""
SELECT path, line_no, token, CAST(length(token) AS INTEGER) AS len FROM (
  SELECT path, line_no, unnest({TOKENS_SQL_EXPR}) AS token FROM text_lines) WHERE token <> ''
"""

RUNNING_WORD_COUNT_STREAM_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM ({WORDS_SQL}) GROUP BY word
"""

SQL_WORD_COUNT_STREAM_SQL = f"""
SELECT word AS value, CAST(count(*) AS BIGINT) AS size FROM ({WORDS_SQL}) GROUP BY word
"""

WINDOWED_WORD_COUNT_STREAM_SQL = f"""
SELECT make_timestamp(epoch_us(mtime) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(mtime) // 10000000 * 10000000 + 10000000) AS window_end,
       word, CAST(count(*) AS BIGINT) AS cnt
FROM ({ARRIVAL_WORDS_SQL}) GROUP BY 1, 2, 3
"""

WORD_COUNT_UNDER_TWO_TRIGGERS_SQL = f"""
SELECT t.trigger, w.word, w.cnt FROM (VALUES ('processing_time'), ('available_now')) t(trigger),
  (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM ({WORDS_SQL}) GROUP BY word) w
"""

PEOPLE_STREAM_INTO_DATABASE_SQL = """
SELECT name, age, sex, yarn FROM person_rows
"""

FEE_STREAM_WITH_MASTER_SQL = """
WITH latest AS (SELECT hospitalno, hosp_name, city FROM hospitals
                QUALIFY row_number() OVER (PARTITION BY hospitalno ORDER BY updated_at DESC) = 1)
SELECT f.fee_id, f.hospitalno, f.charged_at, f.qty * f.unit_price AS amount, l.hosp_name, l.city
FROM fee_items f LEFT JOIN latest l ON f.hospitalno = l.hospitalno
"""

FEE_STREAM_SAVED_AS_RECORDS_SQL = """
SELECT * FROM fee_items
"""

CONSUMED_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS records
FROM topic_records GROUP BY topic, "partition"
"""

# Activity records, each identity once, whose value is a JSON object (DuckDB dialect).
ACTIVITY_SQL = """
SELECT "partition", "offset", "timestamp", try(decode("key")) AS key,
       v->>'$.action' AS action, CAST(v->'$.amount' AS DOUBLE) AS amount
FROM (SELECT DISTINCT ON (topic, "partition", "offset") *, try(decode(value)) AS v
      FROM topic_records WHERE topic = 'activity')
WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'"""

RUNNING_PURCHASE_TOTALS_SQL = f"""
SELECT key, CAST(count(*) AS BIGINT) AS purchases, sum(amount) AS amount
FROM ({ACTIVITY_SQL}) WHERE action = 'buy' AND key IS NOT NULL GROUP BY key
"""

ACTIVITY_WINDOW_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us("timestamp") // 600000000 * 600000000) AS window_start,
       make_timestamp(epoch_us("timestamp") // 600000000 * 600000000 + 600000000) AS window_end,
       action, CAST(count(*) AS BIGINT) AS cnt
FROM ({ACTIVITY_SQL}) GROUP BY 1, 2, 3
"""

ACTIVITY_SLIDING_WINDOW_COUNTS_SQL = f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 1800000000) AS window_end,
       action, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT action, epoch_us("timestamp") // 600000000 * 600000000 - k * 600000000 AS s
      FROM ({ACTIVITY_SQL}), range(3) r(k)) GROUP BY 1, 2, 3
"""

VIEWS_SQL = f"SELECT \"partition\", key, \"offset\" AS view_offset, \"timestamp\" AS t1 FROM ({ACTIVITY_SQL}) WHERE action = 'view'"
BUYS_SQL = f"SELECT \"partition\" AS b_partition, key AS b_key, \"offset\" AS buy_offset, \"timestamp\" AS t2 FROM ({ACTIVITY_SQL}) WHERE action = 'buy'"

HOURLY_VIEW_BUY_PAIRS_SQL = f"""
SELECT v."partition", v.key, make_timestamp(epoch_us(v.t1) // 3600000000 * 3600000000) AS bucket,
       v.view_offset, b.buy_offset
FROM ({VIEWS_SQL}) v JOIN ({BUYS_SQL}) b ON v.key = b.b_key
  AND epoch_us(v.t1) // 3600000000 = epoch_us(b.t2) // 3600000000
"""

SLIDING_WINDOW_VIEW_BUY_PAIRS_SQL = f"""
SELECT "partition", key, make_timestamp(e) AS window_end, view_offset, buy_offset FROM (
  SELECT v."partition", v.key, v.view_offset, b.buy_offset,
         unnest(generate_series((greatest(epoch_us(v.t1), epoch_us(b.t2)) // 300000000 + 1) * 300000000,
                                least(epoch_us(v.t1) + 1200000000, epoch_us(b.t2) + 3600000000)
                                  // 300000000 * 300000000, 300000000)) AS e
  FROM ({VIEWS_SQL}) v JOIN ({BUYS_SQL}) b ON v.key = b.b_key)
"""

ACTIVITY_SESSIONS_SQL = f"""
SELECT key, min("timestamp") AS session_start, max("timestamp") AS session_end, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE action = 'buy') AS BIGINT) AS buys, sum(amount) FILTER (WHERE action = 'buy') AS amount
FROM (SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS n
      FROM (SELECT *, CAST("timestamp" > lag("timestamp") OVER (PARTITION BY key ORDER BY "timestamp") + INTERVAL 30 MINUTES
                           AS INTEGER) AS opens FROM ({ACTIVITY_SQL}) WHERE key IS NOT NULL))
GROUP BY key, coalesce(n, 0)
"""

VALID_TEXT_RECORDS_SQL = """
SELECT try(decode(key)) AS key, try(decode(value)) AS value, topic, "partition", "offset", "timestamp", "timestampType"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
WHERE (key IS NULL OR try(decode(key)) IS NOT NULL) AND (value IS NULL OR try(decode(value)) IS NOT NULL)
"""
