"""Referential integrity and open-order filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainstar.operators.joins import SPREAD_KEY, spread_match, spread_null_key

CLOSED_STATUSES = ("delivered", "cancelled")


def mark_orphans(child: DataFrame, parent: DataFrame, key: str, mark: str,
                 parent_key: str | None = None, parent_keys_unique: bool = False,
                 carry: Sequence[str] = (), stats_from: DataFrame | None = None,
                 spread_by: Sequence[str] = (), parent_stored: bool = False) -> DataFrame:
    """Add ``mark``: whether a row's ``key`` is unknown to ``parent`` under SQL NOT IN rules.

    A row is an orphan when the parent is empty, or when its key is non-NULL, the
    parent holds no NULL key and no parent row carries that key. So a NULL
    child key is none, a single NULL parent key means that no row is, and with an
    empty parent all are. Keys compare as exact text.

    Spark's own NOT IN rewrite is a null-aware anti join that always
    broadcasts the parent, whatever its size. This plan is a left outer join on
    the key, which Spark may still broadcast when the parent is measured small
    (adaptive execution) and otherwise shuffles; the two parent facts (row
    count, NULL present) are one scalar subquery. With ``spread_by`` (cheap
    columns that differ between rows), child rows with a NULL key are spread
    over all join partitions instead of landing in one.

    ``carry`` names parent columns to attach to the rows (NULL when
    the key had no match); this lets the fact reuse the same join. Carrying
    requires ``parent_keys_unique`` so that no child row is repeated.

    ``stats_from`` may name a cheaper frame with the same emptiness and the
    same NULL-key presence as the parent, such as the raw table a
    deduplicated parent came from (deduplication keeps one row per key,
    NULL included), so the two facts need no deduplication shuffle.

    ``parent_stored`` says that the parent is read from files as it is.
    """
    parent_key = parent_key or key
    if carry and not parent_keys_unique:
        raise ValueError("carrying parent columns needs unique parent keys")
    keys = parent.select(F.col(parent_key).alias("_parent_key"), *carry)
    keys = keys.filter(F.col("_parent_key").isNotNull())
    if not parent_keys_unique:
        keys = keys.dropDuplicates(["_parent_key"])
    # A deduplicated parent is already partitioned by the key. Spark splits the rows
    # of a hot key only if it shuffles both sides for the join itself, so the parent
    # (the small side) is dealt out evenly first.
    # A parent read from files has no such partitioning.
    if not parent_stored:
        keys = keys.repartition(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = keys.withColumn("_parent_hit", F.lit(True))
    stats_source = parent if stats_from is None else stats_from
    stats = stats_source.agg(F.struct(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(parent_key).isNull()).alias("nulls"))).scalar()
    if spread_by:
        spread = spread_null_key(child, key, spread_by)
        joined = spread.join(keys, spread_match(spread, keys, key, "_parent_key"), "left")
    else:
        joined = child.join(keys, child[key] == keys["_parent_key"], "left")
    keep = ((stats["n"] > 0)
            & (F.col(key).isNull() | (stats["nulls"] > 0) | F.col("_parent_hit").isNotNull()))
    out = joined.withColumn(mark, ~keep).drop("_parent_key", "_parent_hit")
    return out.drop(SPREAD_KEY) if spread_by else out


def drop_orphans(child: DataFrame, parent: DataFrame, key: str, **options) -> DataFrame:
    """Remove the rows that ``mark_orphans`` marks; it takes the same options."""
    return mark_orphans(child, parent, key, "_orphan", **options).filter(~F.col("_orphan")).drop("_orphan")


def is_active() -> Column:
    """Whether a cleaned order is neither delivered nor cancelled; NULL without a status."""
    return ~F.col("order_status").isin(*CLOSED_STATUSES)


def active_orders(orders: DataFrame) -> DataFrame:
    """Orders still open: status neither delivered nor cancelled; NULL status excluded."""
    return orders.filter(is_active())
