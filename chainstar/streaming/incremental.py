"""Building blocks for exactly-once micro-batch processing.

Structured Streaming replays a micro-batch after a failure with the same
batch id and the same input. Everything a batch writes therefore goes to a
partition named after its batch id, written with a dynamic partition
overwrite: a replay replaces the partial output of the failed attempt instead
of adding to it, and reads of earlier state only look at smaller batch ids.
The checkpoint folder records which batches committed, so a restarted query
resumes with the first uncommitted batch.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainstar.operators.dedup import keep_first
from chainstar.sources.storage import any_match, remove_own_dir

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of ``batch_id`` (replacing a failed attempt)."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(path, compression="zstd"))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    # A first batch without rows, or one that failed, leaves a folder without batches.
    if not any_match(spark, f"{path}/{BATCH}=*"):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_before(spark: SparkSession, path: str, batch_id: int, schema=None) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (partition-pruned)."""
    df = read_batches(spark, path, schema)
    return None if df is None else df.filter(F.col(BATCH) < batch_id)


class FirstLoaded:
    """Keeps, across a whole stream, only the first-loaded row of each key.

    Within a batch the smallest ``order`` wins; a key seen in any earlier batch
    wins over the whole batch. NULL keys are one key, as in the batch deduplication.
    """

    def __init__(self, state_path: str, keys: Sequence[str], order: str = "ingest_seq"):
        self.state_path = state_path
        self.keys = list(keys)
        self.order = order

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` whose key is new to the stream, first-loaded.

        The stored keys grow with the whole stream while a batch is small, so
        the history is only scanned: a semi join keeps the stored keys that
        occur in this batch (the batch's keys are the build side, broadcast
        when measured small). These keys then take part in the batch's own
        deduplication, ahead of all its rows. So the batch moves once, and the
        result stays partitioned by the keys for a join that follows.
        """
        key_schema = batch.select(*self.keys).schema.add(BATCH, T.LongType())
        seen = read_before(batch.sparkSession, self.state_path, batch_id, key_schema)
        if seen is None:
            return keep_first(batch, self.keys, self.order)
        batch_keys = batch.select(*[F.col(k).alias(f"_batch_{k}") for k in self.keys])
        hit = functools.reduce(operator.and_, (seen[k].eqNullSafe(batch_keys[f"_batch_{k}"]) for k in self.keys))
        already = seen.join(batch_keys, hit, "left_semi").select(*self.keys, F.lit(False).alias("_new"))
        rows = batch.withColumn("_new", F.lit(True)).unionByName(already, allowMissingColumns=True)
        return keep_first(rows, self.keys, "_new", self.order).filter("_new").drop("_new")

    def remember(self, rows: DataFrame, batch_id: int) -> None:
        """Store the keys of a batch: those of its new rows, or simply of all its rows."""
        write_batch(rows.select(*self.keys), self.state_path, batch_id)


class VersionedTotals:
    """A results table of additive totals per key, one full version per batch.

    Version N = version N-1 plus the batch's totals, regrouped; readers take
    the newest version. A replayed batch rebuilds its version from N-1 again,
    so nothing is counted twice. Versions older than N-1 that this object
    wrote itself are removed as the stream advances.
    """

    def __init__(self, path: str, keys: Sequence[str], sums: Sequence[str]):
        self.path = path
        self.keys = list(keys)
        self.sums = list(sums)
        self._written: list[int] = []

    def apply(self, delta: DataFrame, batch_id: int) -> None:
        spark = delta.sparkSession
        previous = read_before(spark, self.path, batch_id)
        merged = delta.select(*self.keys, *self.sums)
        if previous is not None:
            last = previous.agg(F.max(BATCH)).first()[0]
            if last is not None:
                merged = previous.filter(F.col(BATCH) == last).select(
                    *self.keys, *self.sums).unionByName(merged)
        totals = merged.groupBy(*self.keys).agg(
            *[F.sum(c).alias(c) for c in self.sums])
        write_batch(totals, self.path, batch_id)
        self._expire(spark, batch_id)

    def _expire(self, spark: SparkSession, batch_id: int) -> None:
        """Drop versions this object wrote that no replay can need any more:
        everything older than the version before ``batch_id``."""
        self._written.append(batch_id)
        keep = [b for b in self._written if b >= batch_id - 1]
        for old in (b for b in self._written if b < batch_id - 1):
            remove_own_dir(spark, f"{self.path}/{BATCH}={old}")
        self._written = keep

    def current(self, spark: SparkSession) -> DataFrame | None:
        df = read_batches(spark, self.path)
        if df is None:
            return None
        last = df.agg(F.max(BATCH)).first()[0]
        return df.filter(F.col(BATCH) == last).drop(BATCH)
