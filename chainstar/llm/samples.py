"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == HELD_OUT


def per_class(rows: DataFrame, label: str, limit: int, order: str = "doc_id") -> DataFrame:
    """About ``limit`` rows of each class at most, chosen by a hash of ``order``.

    The choice is repeatable and needs no sort: each class keeps the share of
    the hash range that holds ``limit`` of its rows on average.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    share = F.lit(None)
    for value, n in sorted(sizes.items()):
        share = F.when(F.col(label) == value, F.lit(min(1.0, limit / n))).otherwise(share)
    place = F.pmod(F.xxhash64(order), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(place < share)
