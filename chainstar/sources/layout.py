"""Storage layout of the fact: month partitions, rows sorted by key inside.

Lookups by month prune whole folders; inside a month, files are ordered by
product key then order id, so Parquet row-group statistics let key filters skip
most row groups. Range partitioning on (month, product key, order id) gives
write tasks of similar size however unevenly rows fall over months or
products, instead of one task per month.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.functions.dates import month_code
from chainstar.sources.storage import new_run_dir

PERIOD = "financial_period_code"


def with_period(df: DataFrame, date_col="date_sk") -> DataFrame:
    """Add the 'yyyy-MM' month of ``date_col`` (a column name or a date Column)."""
    return df.withColumn(PERIOD, month_code(date_col))


def arrange(df: DataFrame, sort: Sequence[str | Column] = ("product_sk", "order_id"),
            partitions: int | None = None, date_col="date_sk",
            finish: Callable[[DataFrame], DataFrame] | None = None,
            finished: Sequence[str] = ("product_sk", "order_id", "date_sk")) -> DataFrame:
    """Rows with their month, dealt out by ranges of (month, ``sort``) and sorted so.

    ``finish`` derives the columns to store after the rows were dealt out, so that these
    aren't moved. ``sort`` and ``date_col`` then refer to the rows before it, and
    ``finished`` names the same sort columns and the date after it.
    """
    if finish is None:
        df = with_period(df, date_col)
        keys = after = [PERIOD, *sort]
    else:
        keys, after = [month_code(date_col), *sort], [PERIOD, *finished[:-1]]
    df = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    if finish is not None:
        df = with_period(finish(df), finished[-1])
    return df.sortWithinPartitions(*after)


def write_layout(df: DataFrame, path: str, sort: Sequence[str] = ("product_sk", "order_id"),
                 partitions: int | None = None, date_col="date_sk") -> DataFrame:
    """Store ``df`` partitioned by the month of ``date_col`` and sorted by
    ``sort`` inside each month; returns the stored table (with the month
    column). Rows without a date land in Spark's default partition."""
    return write_arranged(arrange(df, sort, partitions, date_col), path)


def write_arranged(arranged: DataFrame, path: str) -> DataFrame:
    """Store rows that carry their month and are sorted by it, a folder per month."""
    arranged.write.partitionBy(PERIOD).parquet(path, compression="zstd")
    return read_layout(arranged.sparkSession, path, arranged.schema)


def write_sorted(df: DataFrame, path: str, sort: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Store ``df`` range-partitioned and sorted by ``sort`` (no folders), so
    key lookups skip files and row groups by their min/max statistics."""
    ranged = df.repartitionByRange(partitions, *sort) if partitions else \
        df.repartitionByRange(*sort)
    ranged.sortWithinPartitions(*sort).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_layout(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a month-partitioned table with its declared schema (no inference
    of the partition column's type)."""
    return spark.read.schema(schema).parquet(path)


def overwrite_months(spark: SparkSession, rows: DataFrame, path: str,
                     months: Sequence[str]) -> None:
    """Replace the listed month partitions of the table at ``path`` by ``rows``.

    Months present in ``rows`` are rewritten with a dynamic partition
    overwrite; the other listed months are emptied through a static partition
    overwrite with no rows, which makes Spark remove those partitions. Months
    not listed are never touched. ``rows`` is first written to the shared folder,
    so its plan runs once, may read the table itself, and a lost executor costs
    no more than its tasks.
    """
    staged = f"{new_run_dir(spark, 'changed-months')}/rows"
    rows.write.partitionBy(PERIOD).parquet(staged, compression="zstd")
    replace_months(spark, read_layout(spark, staged, rows.schema), path, months)


def replace_months(spark: SparkSession, rows: DataFrame, path: str, months: Sequence[str]) -> None:
    """As ``overwrite_months``, for ``rows`` that are already stored elsewhere."""
    present = {r[0] for r in rows.select(PERIOD).distinct().collect()}
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PERIOD).parquet(path, compression="zstd"))
    stale = [m for m in months if m not in present]
    if not stale:
        return
    data_cols = [f for f in rows.schema.fields if f.name != PERIOD]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    table = f"chainstar_refresh_{uuid.uuid4().hex[:10]}"
    empty = f"{table}_empty"
    spark.createDataFrame([], rows.select(*[f.name for f in data_cols]).schema) \
        .createOrReplaceTempView(empty)
    spark.sql(f"CREATE TABLE {table} ({ddl}, `{PERIOD}` string) USING parquet "
              f"PARTITIONED BY (`{PERIOD}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        for month in stale:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{PERIOD}` = '{month}') "
                      f"SELECT * FROM {empty}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(empty)


def month_counts(table: DataFrame) -> DataFrame:
    return table.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("row_count"))
