"""Raw rows that cleaning removes, each with the reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.operators.dedup import keep_first
from chainstar.operators.integrity import mark_orphans
from chainstar.sources.raw import Sources
from chainstar.sources.schemas import RAW_KEYS
from chainstar.sources.storage import write_parquet

REASON, KEPT = "reason", "kept_ingest_seq"


def removed_copies(raw: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Rows that ``keep_first`` removes, with ``reason`` and the ``ingest_seq`` of the kept row.

    A copy is exact if it equals the kept row in every column but ``ingest_seq``, NULLs
    being equal. Keys that occur once are sorted out by a count, so only repeated keys
    and their rows are moved; these are stored under ``path``. The kept rows are the
    small side of every join, so Spark can split the copies of a key that has very many.
    """
    repeated = write_parquet(
        raw.groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
        .agg(F.min("ingest_seq").alias(KEPT), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"),
        f"{path}/keys")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & raw[k].eqNullSafe(repeated[f"_{k}"])
    members = write_parquet(raw.join(repeated, same_key).select(*raw.columns, KEPT), f"{path}/members")
    others = [c for c in raw.columns if c != "ingest_seq"]
    kept = members.where(F.col("ingest_seq") == F.col(KEPT)).select(
        F.col("ingest_seq").alias("_seq"), *[F.col(c).alias(f"_{c}") for c in others])
    equal = F.lit(True)
    for c in others:
        equal = equal & F.col(c).eqNullSafe(F.col(f"_{c}"))
    copies = members.where(F.col("ingest_seq") != F.col(KEPT))
    return (copies.join(kept, copies[KEPT] == kept["_seq"])
            .withColumn(REASON, F.when(equal, "exact_copy").otherwise("changed_copy"))
            .select(*raw.columns, REASON, KEPT))


def rejected_rows(sources: Sources, table: str) -> DataFrame:
    """First-loaded rows that a rule after deduplication removes, with the first reason
    that holds: an unknown product, an unknown supplier, or an order without a date."""
    rows = keep_first(sources.table(table), RAW_KEYS[table])
    columns, reason = rows.columns, F.lit(None).cast("string")
    if table == "purchase_orders":
        reason = F.when(F.coalesce("order_date", F.lit("")) == "", "missing_order_date")
    parents = {"purchase_orders": ("supplier", "product"), "inventory_status": ("product",)}
    for parent in parents.get(table, ()):
        known = sources.table(f"{parent}s")
        rows = mark_orphans(rows, known, f"{parent}_id", f"_no_{parent}", spread_by=("ingest_seq",))
        reason = F.when(F.col(f"_no_{parent}"), f"unknown_{parent}").otherwise(reason)
    return (rows.withColumn(REASON, reason).where(F.col(REASON).isNotNull())
            .withColumn(KEPT, F.lit(None).cast("long")).select(*columns, REASON, KEPT))


def quarantine(sources: Sources, path: str) -> dict[str, DataFrame]:
    """Store every raw row that cleaning removes under ``{path}/{table}``.

    Each has all its raw columns, ``reason`` and ``kept_ingest_seq`` (the row kept
    instead of a copy, else NULL). With the rows that stay they add up to the raw table.
    """
    out = {}
    for table, keys in RAW_KEYS.items():
        removed = removed_copies(sources.table(table), keys, f"{path}/repeated/{table}")
        if table in ("purchase_orders", "inventory_status"):
            removed = removed.unionByName(rejected_rows(sources, table))
        out[table] = write_parquet(removed, f"{path}/{table}")
    return out
