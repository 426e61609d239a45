"""Table access and the shared output folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS = "air_readings"
SENSOR_FILES = "sensor_files"
REQUESTS = "score_requests"
ADVICE = "advice_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Uses the session's checkpoint directory. Only a local session without one
    gets a fresh temporary folder; on a cluster a missing setting is an error,
    since a machine-local folder is not visible to every executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
                raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
            current = tempfile.mkdtemp(prefix="smogline-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/smogline/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a lookup side only after proving it holds at most max_rows rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    Large inputs already arrive in many splits and pass through unchanged; a
    small input stored as one row group would otherwise be processed by a
    single task, which matters for CPU-heavy per-row work such as parsing.
    Round-robin (not by key) keeps a hot key from landing in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))


def table_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of every file of a table; it changes when the table does."""
    fs, hpath = _status(spark, path)
    files = fs.listFiles(hpath, True)
    state = []
    while files.hasNext():
        status = files.next()
        state.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(state))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
