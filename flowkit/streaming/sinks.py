"""Stream sinks and runners.

Per-batch outputs are written by ``foreachBatch`` into a folder named by
the batch id with overwrite, so a batch replayed after a failure replaces
its earlier output instead of duplicating it.  Running aggregates in update
mode therefore leave one folder of changed rows per batch; the final state
is the newest row per key, computed by Spark from those folders.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from flowkit.session import default_parallelism, open_folder

BATCH_ID = "_batch_id"


class BatchFolders:
    """A ``foreachBatch`` function writing each (transformed) batch to ``out_dir/_batch_id=<id>``.

    ``run_drained`` records the output schema (the transform applied to an
    empty batch) before the query starts, so the result can be read back
    even when no batch ever ran.
    """

    def __init__(self, out_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        self.out_dir = out_dir
        self.transform = transform
        self.schema: T.StructType | None = None

    def prepare(self, stream: DataFrame) -> None:
        if self.schema is None:
            empty = stream.sparkSession.createDataFrame([], stream.schema)
            self.schema = (self.transform(empty, -1) if self.transform else empty).schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        result = self.transform(batch, batch_id) if self.transform else batch
        result.write.mode("overwrite").parquet(f"{self.out_dir}/{BATCH_ID}={batch_id}")


def batch_folder_writer(out_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    return BatchFolders(out_dir, transform)


def read_result(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                **options) -> DataFrame:
    """Read an output folder with its known schema; a folder never written reads as empty.

    Any other read error is raised.
    """
    try:
        return spark.read.schema(schema).format(fmt).options(**options).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def start(stream: DataFrame, checkpoint: str, output_mode: str = "append", foreach_batch=None,
          sink_format: str | None = None, path: str | None = None, trigger: dict | None = None,
          state_parts: int | None = None) -> StreamingQuery:
    """Start a query that runs until it is stopped.

    The state of grouped or joined streams is cut into ``state_parts`` parts, by
    default as many as the cluster has task slots.  That number is fixed when a
    checkpoint is first used; the session's own setting is left as it was.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        if isinstance(foreach_batch, BatchFolders):
            foreach_batch.prepare(stream)
        writer = writer.foreachBatch(foreach_batch)
    elif sink_format:
        writer = writer.format(sink_format)
        if path:
            writer = writer.option("path", path)
    if trigger:
        writer = writer.trigger(**trigger)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_parts or default_parallelism(spark)))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def run_drained(stream: DataFrame, checkpoint: str, output_mode: str = "update", foreach_batch=None,
                sink_format: str | None = None, path: str | None = None, trigger: dict | None = None,
                timeout_s: float | None = None, state_parts: int | None = None) -> StreamingQuery:
    """Run a query until everything available is processed, and stop it.

    ``trigger`` defaults to ``availableNow``; with a processing-time trigger
    the query is drained with ``processAllAvailable`` and then stopped.
    Failures inside the query are raised here.  There is no time limit unless
    ``timeout_s`` is given; when it passes before the input is drained, the
    query is stopped and ``TimeoutError`` raised, so a partial result is never
    taken for a whole one.
    """
    trig = trigger or {"availableNow": True}
    q = start(stream, checkpoint, output_mode, foreach_batch, sink_format, path, trig, state_parts)
    try:
        if "availableNow" in trig or "once" in trig:
            if timeout_s is None:
                q.awaitTermination()
            elif not q.awaitTermination(timeout_s):
                raise TimeoutError(f"the stream was not drained within {timeout_s} seconds")
        else:
            q.processAllAvailable()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_to_files(stream: DataFrame, checkpoint: str, path: str, fmt: str = "parquet",
                 trigger: dict | None = None) -> DataFrame:
    """Append every row of ``stream`` to files at ``path`` (exactly once through the file
    sink's log), wait until the input is drained, and read the files back."""
    run_drained(stream, checkpoint, "append", sink_format=fmt, path=path, trigger=trigger)
    return read_result(stream.sparkSession, path, stream.schema, fmt)


def _batch_rows(spark: SparkSession, folders: BatchFolders) -> DataFrame:
    schema = T.StructType(folders.schema.fields + [T.StructField(BATCH_ID, T.LongType())])
    return read_result(spark, folders.out_dir, schema)


def latest_per_key(spark: SparkSession, folders: BatchFolders, keys: list[str], values: list[str]) -> DataFrame:
    """Newest emitted row per key across the batch folders of an update-mode query."""
    rows = _batch_rows(spark, folders)
    packed = F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v")
    return rows.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def all_batches(spark: SparkSession, folders: BatchFolders, keep_batch_id: bool = False) -> DataFrame:
    """Union of every batch folder's rows."""
    rows = _batch_rows(spark, folders)
    return rows if keep_batch_id else rows.drop(BATCH_ID)


def write_lines_per_group(df: DataFrame, group: str, line: str, folder_of: Callable[[object], str]) -> int:
    """Write each group's lines into its own text folder ``folder_of(group value)`` in one pass.

    Rows are clustered by the group, so each group is written by exactly one
    task as ``part-00000``; writing the same batch again overwrites the same
    files.  Folders are created through the file system named by the path
    (local, HDFS or object stores via ``pyarrow.fs``).  Returns the number of
    groups written.
    """
    import pyarrow as pa

    def write(batches):
        current, sink, written = None, None, 0
        try:
            for batch in batches:
                groups = batch.column(group).to_pylist()
                lines = batch.column(line).to_pylist()
                for g, text in zip(groups, lines):
                    if g != current:
                        if sink is not None:
                            sink.close()
                        filesystem, base = open_folder(folder_of(g))
                        filesystem.create_dir(base, recursive=True)
                        sink = filesystem.open_output_stream(f"{base}/part-00000")
                        current, written = g, written + 1
                    sink.write((text + "\n").encode("utf-8"))
        finally:
            if sink is not None:
                sink.close()
        yield pa.RecordBatch.from_arrays([pa.array([written], pa.int64())], names=["groups"])

    clustered = df.select(group, line).repartition(group).sortWithinPartitions(group)
    done = clustered.mapInArrow(write, "groups long")
    return int(done.agg(F.sum("groups")).first()[0] or 0)
