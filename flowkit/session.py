"""Session defaults and durable working folders.

Jobs that must write intermediate files (lineage cuts, staged stream input,
stream checkpoints, round-trip outputs) put them under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting names shared storage, so
every executor sees the same files and a lost executor does not lose them.
Only when the setting is absent (a laptop, a test) is a fresh local folder
created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "flowkit", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset, a new
    local folder is made and registered on a single machine; on a cluster that
    is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
        if not root:
            root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not re.match(r"local(\[|$)", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
            root = tempfile.mkdtemp(prefix="flowkit-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    ensure_dir(spark, path)
    return path


def hadoop_path(spark: SparkSession, path: str):
    """The file system that ``path`` names, and the path as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder through the file system that its path names."""
    files, target = hadoop_path(spark, path)
    files.mkdirs(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, target = hadoop_path(spark, path)
    return files.getFileStatus(target).isDirectory()


def open_folder(folder: str):
    """For tasks that write files themselves: the file system of a local, ``hdfs``, ``s3`` or ``s3a`` folder, and its plain path."""
    from pyarrow.fs import FileSystem
    plain = re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", folder))
    return FileSystem.from_uri(plain)


def default_parallelism(spark: SparkSession) -> int:
    """Total task slots of the cluster, used to size stateful shuffles."""
    return max(1, spark.sparkContext.defaultParallelism)
