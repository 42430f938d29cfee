"""A user-defined line receiver as a Python streaming data source.

Each source is a sequence of lines in line-number order; the receiver
delivers a source's lines until its first line equal to the end marker
(exact match, ``END`` by default) and drops that line and everything after
it.  Sources arrive in deliveries numbered 1, 2, 3 and so on.  A delivery is a
folder ``delivery=N`` of Parquet files (``path``, ``line_no`` and ``line``),
each holding whole sources in order.

The offset is the number of the last delivery read, so file names and listing
order don't matter.  A delivery counts once it is complete and all earlier ones
are, so none is skipped or read by halves.  Each file is one input partition,
read in batches on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from flowkit.session import open_folder

SCHEMA = "path string, line_no int, line string"


class _FilePartition(InputPartition):
    def __init__(self, file: str):
        super().__init__(file)
        self.file = file


def _delivery(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/delivery={number}"


class LineReceiverReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.marker = options.get("end_marker", "END")
        self.last = 0

    def initialOffset(self) -> dict:
        return {"delivery": 0}

    def latestOffset(self) -> dict:
        from pyarrow.fs import FileType
        files, root = open_folder(self.folder)
        while files.get_file_info(_delivery(root, self.last + 1) + "/_SUCCESS").type == FileType.File:
            self.last += 1
        return {"delivery": self.last}

    def partitions(self, start: dict, end: dict):
        from pyarrow.fs import FileSelector
        files, root = open_folder(self.folder)
        return [_FilePartition(info.path) for number in range(start["delivery"] + 1, end["delivery"] + 1)
                for info in files.get_file_info(FileSelector(_delivery(root, number)))
                if info.base_name.endswith(".parquet")]

    def read(self, partition: _FilePartition):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        files, _ = open_folder(self.folder)
        ended = None
        with files.open_input_file(partition.file) as opened:
            for batch in pq.ParquetFile(opened).iter_batches(columns=["path", "line_no", "line"]):
                ends = pc.equal(batch.column("line"), self.marker).fill_null(False).to_numpy(zero_copy_only=False)
                if ended is not None or ends.any():
                    kept, path = [], batch.column("path").to_pylist()
                    for row, end in enumerate(ends):
                        if end and (path[row],) != ended:
                            ended = (path[row],)
                        kept.append((path[row],) != ended)
                    batch = batch.filter(pa.array(kept, pa.bool_()))
                yield batch

    def commit(self, end: dict) -> None:
        pass


class LineReceiver(DataSource):
    """``spark.readStream.format("line_receiver").option("path", folder)``."""

    @classmethod
    def name(cls) -> str:
        return "line_receiver"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return LineReceiverReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(LineReceiver)


def stage_sources(lines: DataFrame, folder: str, files: int, delivery: int = 1, end_marker: str = "END") -> None:
    """Write a delivery of ``files`` Parquet files, each source whole and sorted by line number.

    A source that ended in an earlier delivery stays ended: its later lines are left out.
    """
    lines = lines.select("path", "line_no", "line")
    if delivery > 1:
        earlier = lines.sparkSession.read.schema(SCHEMA + ", delivery int").parquet(folder)
        ended = earlier.where((F.col("delivery") < delivery) & (F.col("line") == end_marker)).select("path").distinct()
        lines = lines.join(ended, "path", "left_anti")
    lines.repartition(files, "path").sortWithinPartitions("path", F.asc_nulls_last("line_no")) \
         .write.parquet(_delivery(folder, delivery))
