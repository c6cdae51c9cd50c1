"""Deduplication by load position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Keep, per key value, the row with the smallest ``order`` (the load position if none is named).

    Keys compare as stored (no trimming or case folding) and NULL keys form one
    group, like SQL GROUP BY. Rows tied on ``order`` are exact copies, so the
    survivor's content is deterministic.

    Plan: ``row_number() == 1`` becomes a partial WindowGroupLimit before the
    shuffle and a final one after it, so every task ships at most one row per
    key. A key holding a third of the table costs one row per map task in the
    exchange, never a third of the table in one reducer.
    """
    return _keep_one(df, keys, *(F.col(c).asc() for c in order or ("ingest_seq",)))


def keep_last(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """Keep, per key value, the row with the largest ``order``; else as ``keep_first``."""
    return _keep_one(df, keys, F.col(order).desc())


def _keep_one(df: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .filter(F.col("_first_rank") == 1)
              .drop("_first_rank"))
