"""Session-level helpers: shared storage, run folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts go below it, so every
    executor can reach them and they survive the loss of any one machine. When the
    setting is missing, a local session gets a fresh temporary folder; a cluster
    session must name one, since a machine-local folder would not be visible to the
    other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
        if configured:
            # getCheckpointDir() appends a per-application folder; keep its parent
            configured = configured.rstrip("/").rsplit("/", 1)[0]
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF} to a shared folder (for example on HDFS or an "
                "object store) before running jobs that store tables or checkpoints."
            )
        configured = tempfile.mkdtemp(prefix="footprints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/footprints/{label}/{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path`` and the path as Hadoop names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


_stored: dict[DataFrame, str] = {}


def store_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared folder and return it read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation. The
    folder is removed by ``drop_stored`` or when the application ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    fs, hpath = file_system(spark, path)
    fs.deleteOnExit(hpath)
    stored = spark.read.schema(df.schema).parquet(path)
    _stored[stored] = path
    return stored


def drop_stored(table: DataFrame) -> None:
    """Remove the folder of a table that ``store_table`` returned and nothing reads any more."""
    fs, hpath = file_system(table.sparkSession, _stored.pop(table))
    fs.delete(hpath, True)


def file_versions(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the files of a table, on any file system."""
    fs, hpath = file_system(spark, path)
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hpath)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system of that path."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in its file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows; reads at most bound + 1 rows."""
    return df.limit(bound + 1).count() <= bound


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the join falls back to a shuffle join
    (with adaptive skew handling) instead of shipping an unbounded table to every
    executor.
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a batch input over all task slots when it arrives in fewer partitions.

    A large input already comes in many splits and is returned unchanged; a file
    written as one row group would otherwise be parsed by a single task. Streaming
    inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
