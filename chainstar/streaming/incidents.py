"""Running incident counts and losses per root cause from arriving incident files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainstar.sources.schemas import DELIVERY_INCIDENTS
from chainstar.streaming.incremental import FirstLoaded, VersionedTotals

UNKNOWN_CAUSE = "unknown"
SUMS = ("incidents", "total_loss", "orders_hit")


def cause_of(col="root_cause_category"):
    """Root cause lower-cased and trimmed of spaces; 'unknown' when NULL."""
    return F.coalesce(F.trim(F.lower(F.col(col))), F.lit(UNKNOWN_CAUSE))


def start_incident_loss_stream(spark: SparkSession, incidents_dir: str, work_dir: str,
                               files_per_batch: int = 1,
                               available_now: bool = True) -> StreamingQuery:
    """Fold first-loaded incidents into per-cause totals at ``{work_dir}/totals``.

    Distinct orders per cause are not additive across batches, so the stored
    (cause, order id) pairs act as state: a batch counts only pairs no earlier
    batch has seen.
    """
    first_loaded = FirstLoaded(f"{work_dir}/seen_incidents", ["incident_id"])
    pairs = FirstLoaded(f"{work_dir}/seen_pairs", ["cause", "order_id"])
    totals = VersionedTotals(f"{work_dir}/totals", ["cause"], SUMS)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = first_loaded.new_rows(batch, batch_id).withColumn("cause", cause_of()).persist()
        try:
            hits = pairs.new_rows(
                new.filter(F.col("order_id").isNotNull()).select("cause", "order_id",
                                                                 "ingest_seq"), batch_id)
            hits = hits.persist()
            per_cause = new.groupBy("cause").agg(
                F.count(F.lit(1)).cast("bigint").alias("incidents"),
                F.sum("financial_loss_amount").cast("decimal(38,4)").alias("total_loss"))
            new_hits = hits.groupBy("cause").agg(F.count(F.lit(1)).alias("orders_hit"))
            delta = (per_cause.join(new_hits, "cause", "left")
                     .withColumn("orders_hit", F.coalesce("orders_hit", F.lit(0)).cast("bigint")))
            totals.apply(delta, batch_id)
            pairs.remember(hits, batch_id)
            first_loaded.remember(new, batch_id)
            hits.unpersist()
        finally:
            new.unpersist()

    stream = (spark.readStream.schema(DELIVERY_INCIDENTS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(incidents_dir))
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incident_losses(spark: SparkSession, work_dir: str) -> DataFrame | None:
    current = VersionedTotals(f"{work_dir}/totals", ["cause"], SUMS).current(spark)
    if current is None:
        return None
    return current.select(
        "cause", F.col("incidents").cast("bigint"),
        F.coalesce(F.col("total_loss"), F.lit(0).cast("decimal(38,4)"))
        .cast("decimal(38,4)").alias("total_loss"),
        F.col("orders_hit").cast("bigint"))
