"""A small stored table of the orders still open, kept current from arriving order files.

An order's state is its last-loaded row: a re-export may move it on, close it or open it
again. Each micro-batch stores only what it changes: the rows of orders that are open now,
and the ids of stored orders that are not any more. Every few batches the changes are merged
into a new copy of the open orders, so the work of a batch and of a reader follows the number
of open orders and never the history. Everything is stored under the number of its batch;
a batch that is repeated after a failure replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainstar.operators.dedup import keep_last
from chainstar.operators.integrity import is_active, mark_orphans
from chainstar.operators.repair import type_and_repair_orders
from chainstar.operators.standardize import standardize_orders
from chainstar.sources.raw import Sources
from chainstar.sources.snapshots import snapshot
from chainstar.streaming.incremental import BATCH, read_before, write_batch
from chainstar.streaming.orders import order_stream, start_batches

MERGE_EVERY = 8
OPEN = "is_open"


def known_ids(statics: Sources, folder: str) -> dict[str, DataFrame]:
    """Product and supplier ids, stored once; a restarted stream reuses them."""
    return {key: snapshot(statics.table(table).select(key).distinct(), f"{folder}/{key}")
            for table, key in (("products", "product_id"), ("suppliers", "supplier_id"))}


def latest_states(rows: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """The last-loaded row of every order, cleaned, with ``is_open``.

    An order with an unknown product or supplier isn't open, nor is one without a
    status. Rows without an order id are ignored.
    """
    rows = (keep_last(rows.where("order_id is not null"), ["order_id"])
            .transform(standardize_orders).transform(type_and_repair_orders))
    for key, known in ids.items():
        rows = mark_orphans(rows, known, key, f"_no_{key}", parent_keys_unique=True, spread_by=("ingest_seq",))
    unknown = F.col("_no_product_id") | F.col("_no_supplier_id")
    return rows.withColumn(OPEN, ~unknown & F.coalesce(is_active(), F.lit(False))).drop("_no_product_id", "_no_supplier_id")


class OpenOrders:
    """The stored table under ``path``."""

    def __init__(self, path: str, merge_every: int = MERGE_EVERY):
        self.path, self.merge_every = path, merge_every

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Open orders after all batches before ``batch_id``, None if there was none."""
        merged = read_before(spark, f"{self.path}/merged", batch_id)
        last = None if merged is None else merged.agg(F.max(BATCH)).first()[0]
        changes = read_before(spark, f"{self.path}/changes", batch_id)
        if last is None:
            rows = changes
        else:
            rows = merged.where(F.col(BATCH) == last)
            if changes is not None:
                rows = rows.unionByName(changes.where(F.col(BATCH) > last))
        return None if rows is None else keep_last(rows, ["order_id"]).where(OPEN).drop(OPEN, BATCH)

    def apply(self, states: DataFrame, batch_id: int) -> None:
        """Take over the latest states of some orders."""
        spark, stored = states.sparkSession, self.before(states.sparkSession, batch_id)
        if stored is None:
            changes = states.where(OPEN)
        else:
            ids = stored.select(F.col("order_id").alias("_stored_id"))
            changes = (states.join(ids, states["order_id"] == ids["_stored_id"], "left")
                       .where(F.col(OPEN) | F.col("_stored_id").isNotNull()).drop("_stored_id"))
        write_batch(changes, f"{self.path}/changes", batch_id)
        if batch_id % self.merge_every == self.merge_every - 1:
            merged = self.before(spark, batch_id + 1)
            if merged is not None:
                write_batch(merged.withColumn(OPEN, F.lit(True)).repartitionByRange("order_id")
                            .sortWithinPartitions("order_id"), f"{self.path}/merged", batch_id)

    def current(self, spark: SparkSession) -> DataFrame | None:
        """All open orders; a filter on ``order_id`` reaches the stored files."""
        return self.before(spark, 1 << 62)


def start_open_order_stream(spark: SparkSession, orders_dir: str, statics: Sources, work_dir: str,
                            files_per_batch: int = 1, available_now: bool = True,
                            merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the open orders at ``{work_dir}/open`` current from order files in ``orders_dir``.

    Files must arrive in load order; within a batch the order of rows doesn't matter.
    """
    ids = known_ids(statics, f"{work_dir}/static")
    table = OpenOrders(f"{work_dir}/open", merge_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.apply(latest_states(batch, ids), batch_id)

    return start_batches(order_stream(spark, orders_dir, files_per_batch), process,
                         f"{work_dir}/checkpoint", available_now)


def open_orders(spark: SparkSession, work_dir: str) -> DataFrame | None:
    return OpenOrders(f"{work_dir}/open").current(spark)
