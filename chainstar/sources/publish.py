"""Publishing: SQL names for the star, and checked, versioned table releases."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.sources.storage import path_exists, remove_own_dir


def register_views(spark: SparkSession, views: Mapping[str, DataFrame]) -> DataFrame:
    """Register each DataFrame under its name, in the mapping's order (pass
    dependencies first). Replaces earlier registrations, so it can be rerun.
    Returns each name with the row count read back through that name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
              for name in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


COMMIT_SCHEMA = "version string, committed_at long, row_count long"


def _commits(table_root: str) -> str:
    return f"{table_root}/_commits"


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the version readers should use: the last commit-log entry."""
    log = _commits(table_root)
    if not path_exists(spark, log):
        return None
    last = spark.read.schema(COMMIT_SCHEMA).parquet(log).orderBy(F.col("committed_at").desc(),
                                           F.col("version").desc()).first()
    return None if last is None else f"{table_root}/versions/{last['version']}"


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    path = current_version(spark, table_root)
    return None if path is None else spark.read.parquet(path)


def publish(df: DataFrame, table_root: str,
            check: Callable[[DataFrame], bool]) -> tuple[int, bool, int]:
    """Write ``df`` as a new version beside the current one and adopt it only if
    ``check`` passes on the written rows.

    Readers resolve the current version through an append-only commit log,
    and a version is appended there only once it is completely written and
    checked, so no reader ever sees a partial or rejected version. A rejected
    version (written by this call) is removed. Returns (rows written, checks
    passed, rows of the version current afterwards).
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_root}/versions/{version}"
    df.write.parquet(path)
    written = spark.read.parquet(path)
    rows = written.count()
    passed = bool(check(written))
    if passed:
        entry = spark.createDataFrame([(version, time.time_ns(), rows)],
                                      COMMIT_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(_commits(table_root))
    else:
        remove_own_dir(spark, path)
    current = read_current(spark, table_root)
    return rows, passed, (0 if current is None else current.count())
