"""Where jobs write, and small file-system helpers.

Jobs write under the shared folder the session names as its checkpoint
directory (``spark.checkpoint.dir``), one new sub-folder per run, so every
executor and a restarted driver see the same files. Nothing is ever written to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails if none is configured."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir for this session")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` (not created yet)."""
    return f"{shared_root(spark)}/chainstar/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a path matches a glob pattern."""
    fs, hpath = _fs(spark, pattern)
    return bool(fs.globStatus(hpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never an input or a setting)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path)
