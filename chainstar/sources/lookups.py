"""One stored copy of the orders that serves lookups by id, product, supplier and day.

Rows are sorted along a curve that takes turns between day, supplier and product, so
each row group holds few values of each, and Parquet's statistics, dictionaries and
Bloom filters let Spark skip the groups without a value. Order ids are nearly unique;
their filters alone rule out most groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.sources.storage import new_run_dir, remove_own_dir, write_parquet

BITS = 8
CELL = "_cell"
LOOKUP_IDS = ("order_id", "product_id", "supplier_id")


def curve(*places: Column) -> Column:
    """Position on the curve: the bits of numbers from 0 to 255 in turn, highest first."""
    out = F.lit(0)
    for bit in range(BITS - 1, -1, -1):
        for place in places:
            out = out * 2 + F.shiftright(place, bit).bitwiseAND(1)
    return out


def store_for_lookups(orders: DataFrame, path: str, groups: int = 512,
                      least_rows: int = 500, most_rows: int = 1_000_000) -> DataFrame:
    """Store ``orders`` under ``path`` in about ``groups`` row groups or more.

    A group has between ``least_rows`` and ``most_rows`` rows. Ids take their place by
    hash, days by their share of the time that the orders span. Equal places are split
    by order id, so that a hot product is written by many tasks.
    """
    spark = orders.sparkSession
    staging = new_run_dir(spark, "orders-for-lookups")
    staged = write_parquet(orders, staging)
    span = staged.agg(F.count(F.lit(1)).alias("n"), F.min("order_date").alias("first"),
                      F.max("order_date").alias("last")).first()
    rows = min(max(span.n // groups, least_rows), most_rows)
    days = (span.last - span.first).days + 1 if span.first else 1
    day = F.coalesce(F.floor(F.datediff("order_date", F.lit(span.first)) * (1 << BITS) / days), F.lit(0)).cast("int")
    product, supplier = (F.pmod(F.xxhash64(c), F.lit(1 << BITS)).cast("int") for c in ("product_id", "supplier_id"))
    placed = staged.withColumn(CELL, curve(day, supplier, product))
    writer = (placed.repartitionByRange(CELL, "order_id").sortWithinPartitions(CELL, "order_id").drop(CELL)
              .write.option("parquet.block.row.count.limit", rows))
    for name in LOOKUP_IDS:
        writer = (writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
                  .option(f"parquet.bloom.filter.expected.ndv#{name}", rows))
    writer.parquet(path)
    remove_own_dir(spark, staging)
    return open_for_lookups(spark, path)


def open_for_lookups(spark: SparkSession, path: str) -> DataFrame:
    """The stored orders; a filter ``column = value`` reads only the row groups that may hold it."""
    return spark.read.parquet(path)


def lookup(stored: DataFrame, column: str, value) -> DataFrame:
    """Orders whose ``column`` is exactly ``value``; none if ``value`` is None."""
    return stored.where(F.col(column) == F.lit(value))
