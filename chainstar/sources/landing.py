"""Landing CSV exports: good records in a typed table, malformed ones set aside.

``read_csv_export`` fails the whole load on the first malformed value, and Spark looks
only at the columns that a query reads. Landing parses every column of every record
once and stores the result, so later reads don't depend on the CSV text any more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainstar.sources.csv_export import CSV_OPTIONS
from chainstar.sources.schemas import RAW_SCHEMAS
from chainstar.sources.storage import write_parquet

RECORD, REJECTED = "_record", "_rejected"
LANDING_OPTIONS = {**CSV_OPTIONS, "mode": "PERMISSIVE", "multiLine": "true", "columnNameOfCorruptRecord": RECORD}


@dataclass(frozen=True)
class Landed:
    """The typed rows of an export, and its rejected records with their reasons."""

    rows: DataFrame
    rejects: DataFrame


def land_csv_export(spark: SparkSession, source: str, table: str, path: str) -> Landed:
    """Parse the export at ``source`` once and store both sides under ``path``.

    A record is rejected for ``wrong_field_count`` if it has more or fewer fields than
    the table has columns, else for ``bad_value`` if a field doesn't fit its column's type;
    ``bad_column`` names the first such column. ``rejects`` also holds the record's full
    text and its first field. Every record ends up on exactly one side.

    Line breaks inside quotes belong to their field, so Spark reads each file as a
    whole, in one task and as a stream: exports should come as many files.
    """
    columns = RAW_SCHEMAS[table]
    parsed = (spark.read.schema(StructType([*columns]).add(RECORD, "string")).options(**LANDING_OPTIONS).csv(source)
              .withColumn(REJECTED, F.col(RECORD).isNotNull()))
    stored = write_parquet(parsed, f"{path}/records", partition_by=(REJECTED,))
    write_parquet(_explain(stored.where(REJECTED), columns), f"{path}/rejects")
    return open_landed(spark, table, path)


def open_landed(spark: SparkSession, table: str, path: str) -> Landed:
    """Open what ``land_csv_export`` stored under ``path``; rows are read without the rejected ones."""
    columns = RAW_SCHEMAS[table]
    records = spark.read.schema(StructType([*columns]).add(REJECTED, "boolean")).parquet(f"{path}/records")
    return Landed(rows=records.where(~F.col(REJECTED)).select(*columns.names),
                  rejects=spark.read.parquet(f"{path}/rejects"))


def _explain(rejected: DataFrame, columns: StructType) -> DataFrame:
    """Reasons of rejected records.

    Their texts are parsed again with text columns only, where nothing but the number of
    fields can be wrong. A value that was read as text but not in its own type is the bad one.
    """
    wrong = "_wrong_count"
    texts = ", ".join(f"`{name}` string" for name in (*columns.names, wrong))
    options = {k: v for k, v in LANDING_OPTIONS.items() if k not in ("header", "enforceSchema")}
    text = F.from_csv(RECORD, texts, {**options, "columnNameOfCorruptRecord": wrong})
    counted = F.col("_text")[wrong].isNull()
    unfit = F.coalesce(*(F.when(F.col("_text")[c].isNotNull() & F.col(c).isNull(), F.lit(c)) for c in columns.names))
    return rejected.withColumn("_text", text).select(
        F.col("_text")[columns.names[0]].alias("first_field"),
        F.when(counted, "bad_value").otherwise("wrong_field_count").alias("reason"),
        F.when(counted, unfit).alias("bad_column"),
        F.col(RECORD).alias("record"))
