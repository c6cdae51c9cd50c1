"""Stock-position operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainstar.functions.dates import date_from_text


def latest_snapshots(clean_inventory: DataFrame) -> DataFrame:
    """Each product's latest snapshot; of two spellings of that day, the
    first loaded. A per-product first-row window (partial before the shuffle)."""
    dated = clean_inventory.withColumn("snapshot_day", date_from_text("snapshot_date"))
    w = Window.partitionBy("product_id").orderBy(F.col("snapshot_day").desc_nulls_last(),
                                                 F.col("ingest_seq").asc())
    return (dated.withColumn("_latest", F.row_number().over(w))
            .filter(F.col("_latest") == 1).drop("_latest"))


def reorder_alerts(clean_products: DataFrame, clean_inventory: DataFrame) -> DataFrame:
    """Products whose latest available stock (on hand - allocated) is below
    their reorder point, flagged when also below the safety stock level."""
    latest = latest_snapshots(clean_inventory.filter(F.col("product_id").isNotNull())).select(
        "product_id", "snapshot_day",
        (F.col("stock_on_hand") - F.col("stock_allocated")).alias("available_stock"))
    products = clean_products.select("product_id", "reorder_point", "safety_stock_level")
    return (latest.join(products, "product_id")
            .filter(F.col("available_stock") < F.col("reorder_point"))
            .select("product_id", F.col("snapshot_day").alias("snapshot_date"),
                    "available_stock", "reorder_point", "safety_stock_level",
                    (F.col("available_stock") < F.col("safety_stock_level"))
                    .alias("below_safety_stock")))


def days_of_supply_spread(clean_inventory: DataFrame) -> DataFrame:
    """Per product: how many snapshots report days of supply, their mean, and
    the sample standard deviation, minimum and maximum - the uncertainty of
    the stock cover a planner relies on."""
    dos = F.col("days_of_supply_remaining")
    return (clean_inventory.filter(F.col("product_id").isNotNull() & dos.isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.avg(dos.cast("double")).alias("mean_days_of_supply"),
                 F.stddev_samp(dos.cast("double")).alias("stddev_days_of_supply"),
                 F.min(dos).alias("min_days_of_supply"),
                 F.max(dos).alias("max_days_of_supply")))


def stock_cover_alerts(clean_products: DataFrame, clean_suppliers: DataFrame,
                       clean_inventory: DataFrame) -> DataFrame:
    """Products whose latest days of supply is below the time a reorder needs:
    the product's lead time plus its supplier's declared lead-time variance
    (0 when the supplier is unknown). Stock runs out before new stock arrives."""
    latest = latest_snapshots(clean_inventory.filter(F.col("product_id").isNotNull())).select(
        "product_id", F.col("snapshot_day").alias("snapshot_date"),
        F.col("days_of_supply_remaining").alias("days_of_supply"))
    products = clean_products.select("product_id", "supplier_id", "lead_time_days")
    variance = clean_suppliers.select(
        F.col("supplier_id").alias("_sid"),
        F.col("lead_time_variance_days").alias("supplier_variance_days"))
    joined = (latest.join(products, "product_id")
              .join(variance, F.col("supplier_id") == F.col("_sid"), "left"))
    needed = F.col("lead_time_days") + F.coalesce(F.col("supplier_variance_days"), F.lit(0))
    return (joined.withColumn("reorder_days_needed", needed)
            .filter(F.col("days_of_supply") < F.col("reorder_days_needed"))
            .select("product_id", "snapshot_date", "days_of_supply", "lead_time_days",
                    "supplier_variance_days", "reorder_days_needed"))
