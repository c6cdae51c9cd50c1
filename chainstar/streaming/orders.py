"""Streaming jobs over arriving purchase-order files.

Order files arrive in load order; the product, supplier, stock and incident
tables are static. Each micro-batch keeps only orders whose id was never
loaded before (first-loaded across the whole stream), builds their fact rows
against the cleaned static tables, and

* appends them to a stored fact table (``start_order_fact_stream``), or
* folds their per-day delivery totals into a stored results table
  (``start_daily_kpi_stream``). There is no lateness cut-off: an order loaded
  long after later days still lands on its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainstar.plans.star import FactInputs, fact_from_parts, fact_inputs
from chainstar.sources.raw import Sources
from chainstar.sources.schemas import PURCHASE_ORDERS
from chainstar.sources.snapshots import snapshot
from chainstar.streaming.incremental import BATCH, FirstLoaded, VersionedTotals, read_batches, write_batch

DAILY_SUMS = ("fact_rows", "total_quantity_ordered", "total_units_damaged", "on_time_rows")


def stored_fact_inputs(statics: Sources, folder: str) -> FactInputs:
    """Clean the static tables once and store them, so batches only read them.
    A restarted stream finds them stored (committed writes only) and reuses them."""
    inputs = fact_inputs(statics)
    names = ("product_lookup", "dedup_suppliers", "dedup_incidents")
    stored = {name: snapshot(getattr(inputs, name), f"{folder}/{name}") for name in names}
    return FactInputs(**stored, raw_products=statics.products, raw_suppliers=statics.suppliers,
                      stored=True)


def order_stream(spark: SparkSession, orders_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(PURCHASE_ORDERS)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(orders_dir))


def start_batches(stream: DataFrame, process, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``process(batch, batch_id)`` on every micro-batch of a stream."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_order_fact_stream(spark: SparkSession, orders_dir: str, statics: Sources,
                            work_dir: str, files_per_batch: int = 1,
                            available_now: bool = True) -> StreamingQuery:
    """Maintain the fact at ``{work_dir}/fact`` from order files in ``orders_dir``."""
    inputs = stored_fact_inputs(statics, f"{work_dir}/static")
    first_loaded = FirstLoaded(f"{work_dir}/seen_orders", ["order_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(fact_from_parts(first_loaded.new_rows(batch, batch_id), inputs), f"{work_dir}/fact", batch_id)
        first_loaded.remember(batch, batch_id)

    return start_batches(order_stream(spark, orders_dir, files_per_batch), process,
                  f"{work_dir}/checkpoint", available_now)


def stream_fact(spark: SparkSession, work_dir: str) -> DataFrame | None:
    df = read_batches(spark, f"{work_dir}/fact")
    return None if df is None else df.drop(BATCH)


def daily_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("date_sk").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("quantity_ordered").cast("bigint").alias("total_quantity_ordered"),
        F.sum("quantity_damaged").cast("bigint").alias("total_units_damaged"),
        F.count_if(F.col("binary_is_on_time") == 1).alias("on_time_rows"))


def start_daily_kpi_stream(spark: SparkSession, orders_dir: str, statics: Sources,
                           work_dir: str, files_per_batch: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Keep per-day delivery totals at ``{work_dir}/daily`` current."""
    inputs = stored_fact_inputs(statics, f"{work_dir}/static")
    first_loaded = FirstLoaded(f"{work_dir}/seen_orders", ["order_id"])
    totals = VersionedTotals(f"{work_dir}/daily", ["date_sk"], DAILY_SUMS)

    def process(batch: DataFrame, batch_id: int) -> None:
        totals.apply(daily_totals(fact_from_parts(first_loaded.new_rows(batch, batch_id), inputs)), batch_id)
        first_loaded.remember(batch, batch_id)

    return start_batches(order_stream(spark, orders_dir, files_per_batch), process,
                  f"{work_dir}/checkpoint", available_now)


def daily_kpis(spark: SparkSession, work_dir: str) -> DataFrame | None:
    current = VersionedTotals(f"{work_dir}/daily", ["date_sk"], DAILY_SUMS).current(spark)
    if current is None:
        return None
    rate = F.coalesce(F.try_divide(F.col("on_time_rows").cast("double"),
                                   F.col("fact_rows").cast("double")), F.lit(0.0))
    return current.select("date_sk", F.col("fact_rows").cast("bigint"),
                          "total_quantity_ordered", "total_units_damaged",
                          F.col("on_time_rows").cast("bigint"),
                          rate.alias("on_time_delivery_rate"))
