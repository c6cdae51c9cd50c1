"""Audits of the star: size, dangling keys, grain and fan-out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.functions.dates import date_from_text


def orphan_audit(spark: SparkSession, fact: DataFrame, dim_products: DataFrame,
                 dim_suppliers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row counting fact rows whose product, supplier or date key has no
    dimension row (NULL keys included). All zeros means a clean star.

    One pass over the fact counts its rows per single key, partially inside each
    task, so what is shuffled grows with the dimensions and not with the fact.
    """
    dims = {"product_sk": dim_products, "supplier_sk": dim_suppliers, "date_sk": dim_date}

    def entry(key: str):
        return F.struct(F.lit(key).alias("kind"), F.col(key).cast("string").alias("key"))

    counts = (fact.select(F.inline(F.array(*(entry(key) for key in dims))))
              .groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n")))
    known = None
    for key, dim in dims.items():
        keys = dim.select(entry(key).alias("e")).select("e.*").distinct()
        known = keys if known is None else known.unionByName(keys)
    counts = counts.join(known.withColumn("known", F.lit(True)), ["kind", "key"], "left")

    def missing(key: str):
        lost = F.col("known").isNull() & (F.col("kind") == key)
        return F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).cast("bigint")

    return counts.agg(missing("product_sk").alias("orphan_product_keys"),
                      missing("supplier_sk").alias("orphan_supplier_keys"),
                      missing("date_sk").alias("orphan_date_keys"))


def grain_report(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How far ``df`` departs from one row per key value.

    A key value is the exact tuple of key columns, NULLs grouping together.
    One grouped count (partially aggregated before the shuffle) then one
    global aggregate.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(name).alias("object_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
    ).withColumn("excess_rows", F.col("row_count") - F.col("distinct_keys"))


def grain_audit(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    reports = [grain_report(name, df, keys) for name, (df, keys) in tables.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def fanout_orders(typed: DataFrame, dedup_incidents: DataFrame,
                  clean_inventory: DataFrame) -> DataFrame:
    """Per typed order: matching incidents, matching same-day snapshots and
    the fact rows they multiply into, max(1, i) x max(1, s).

    Matches are counted per key before joining, so no fan-out is ever
    materialised and the join inputs are one row per key.
    """
    inc = (dedup_incidents.filter(F.col("order_id").isNotNull())
           .groupBy(F.col("order_id").alias("_inc_order_id"))
           .agg(F.count(F.lit(1)).alias("incident_matches")))
    snaps = (clean_inventory
             .select(F.col("product_id").alias("_snap_product_id"),
                     date_from_text("snapshot_date").alias("_snap_date"))
             .filter(F.col("_snap_product_id").isNotNull() & F.col("_snap_date").isNotNull())
             .groupBy("_snap_product_id", "_snap_date")
             .agg(F.count(F.lit(1)).alias("snapshot_matches")))
    orders = typed.select("order_id", "product_id", "order_date")
    joined = (orders.join(inc, orders["order_id"] == inc["_inc_order_id"], "left")
              .join(snaps, (F.col("product_id") == F.col("_snap_product_id"))
                    & (F.col("order_date") == F.col("_snap_date")), "left"))
    i = F.coalesce(F.col("incident_matches"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("snapshot_matches"), F.lit(0)).cast("bigint")
    return joined.select(
        "order_id",
        i.alias("incident_matches"),
        s.alias("snapshot_matches"),
        (F.greatest(i, F.lit(1)) * F.greatest(s, F.lit(1))).alias("fact_rows"),
    )
